"""The main text of web pages: what markup names as furniture goes, and what a page shares with its neighbour.

A page is cut into lines, one for each block of text.  Menus, headers, footers, sidebars, forms, notices,
adverts and comments that say what they are, by element, role or class, are left out.  If the page
names its article, only that counts, and its paragraphs, headings and lists are sure to stay.  All other
lines are in doubt.  They are compared with those of the page whose address is nearest on the same host:
both lists of lines are aligned by their longest common subsequence, and lines that both have are
taken for the host's template and deleted.

Only hashes of doubtful lines are sorted and compared, so texts never leave the task that reads them.
Pages of one host with the same doubtful lines count once, since a copy would call everything shared.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from keyfold.sources.store import Store

#: Comments, elements whose content isn't markup, and tags; a quoted attribute may hold ">".
_MARKUP = re.compile(
    r"<!--(?:.*?-->|.*)|<(script|style|noscript|template|iframe|textarea|title|xmp)\b[^>]*>(?:.*?</\1\s*>|.*)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:=\s*+(?:"[^"]*"|'[^']*')|[^>])*+)>|<[!?/][^>]*>""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
#: Elements that hold prose, those that only group others, and those that end a line without holding text.
PROSE = set("p h1 h2 h3 h4 h5 h6 li blockquote pre dd dt td th figcaption caption summary".split())
GROUPS = set("html body div section article main ul ol dl table thead tbody tfoot tr figure details center address hgroup".split())
BREAKS = {"hr"}
FURNITURE = set("nav header footer aside form menu dialog button select svg canvas video audio object head search fieldset".split())
ROLES = set("navigation banner contentinfo complementary search alert alertdialog dialog form menu menubar toolbar".split())
#: Words in a class or id that name furniture.
NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion sidebar menu nav navbar navigation breadcrumb breadcrumbs "
    "footer cookie cookies consent gdpr notice notices popup modal newsletter subscribe share sharing social related recommended comment comments "
    "disqus replies pagination pager login signup widget toolbar masthead".split()
)
#: How far a line's place speaks for it: anywhere, in the main part, in the article.
ANYWHERE, MAIN, ARTICLE = range(3)


def _is_furniture(tag: str, attributes: str, place: int) -> bool:
    if tag in ("html", "body"):
        return False
    if tag in FURNITURE:
        return not (tag == "header" and place == ARTICLE)  # an article's own header holds its headline
    for name, value in _NAMES.findall(attributes) if "=" in attributes else ():
        words = set(re.split(r"[^a-z]+", value.lower()))
        if words & ROLES if name.lower() == "role" else words & NAMES and tag not in ("article", "main") or "comment" in words:
            return True
    return False


def page_lines(html: str) -> list[tuple[str, bool]]:
    """The lines of a page that aren't marked as furniture, and whether each is sure to belong to the main text."""
    lines: list[tuple[str, int, bool]] = []
    held: list[str] = []
    # Open elements: name, whether they are furniture, what place they are, whether they hold prose.
    open_elements: list[tuple[str, bool, int, bool]] = [("", False, ANYWHERE, False)]
    open_names: Counter[str] = Counter()

    def end_line() -> None:
        text = " ".join(unescape("".join(held)).split())
        held.clear()
        if text:
            _, _, place, prose = open_elements[-1]
            lines.append((text, place, prose))

    at = 0
    for found in _MARKUP.finditer(html):
        if not open_elements[-1][1]:
            held.append(html[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            held.append(" ")
            continue
        if tag in BREAKS:
            end_line()
            continue
        _, hidden, place, prose = open_elements[-1]
        if found[2]:
            if open_names[tag]:
                end_line()
                closed = ""
                while closed != tag:
                    closed = open_elements.pop()[0]
                    open_names[closed] -= 1
            continue
        block = tag in PROSE or tag in GROUPS or tag in FURNITURE
        furniture = bool(tag) and not hidden and _is_furniture(tag, found[4], place)
        if not block and not furniture or found[4].endswith("/") and tag not in GROUPS:
            continue
        end_line()
        if block and open_elements[-1][0] == "p" or tag in ("li", "dd", "dt", "td", "th") and open_elements[-1][0] == tag:
            open_names[open_elements.pop()[0]] -= 1  # closed by what follows
            _, hidden, place, prose = open_elements[-1]
        # An article within an article is what a reader wrote below it.
        furniture |= tag == "article" and place == ARTICLE
        place = ARTICLE if tag == "article" else max(place, MAIN) if tag == "main" else place
        open_elements.append((tag, hidden or furniture, place, tag in PROSE or prose and tag not in ("div", "section")))
        open_names[tag] += 1
    if not open_elements[-1][1]:
        held.append(html[at:])
    end_line()
    best = max((place for _, place, _ in lines), default=ANYWHERE)
    return [(text, prose and best > ANYWHERE) for text, place, prose in lines if place == best]


def shared_lines(lines: list[int], other: list[int], stride: int = 1024) -> list[int]:
    """Positions in ``lines`` of a longest common subsequence with ``other``.

    A row of the alignment is one number, with a bit for each line of ``other``.  Every ``stride``-th
    row is kept, and those between are made again on the way back, so long pages need little memory.
    """
    places: dict[int, int] = {}
    for k, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << k
    full = (1 << len(other)) - 1

    def rows(start: int, row: int) -> list[int]:
        out = []
        for line in lines[start : start + stride]:
            same = row & places.get(line, 0)
            row = (row + same | row - same) & full
            out.append(row)
        return out

    kept = [full]
    for start in range(0, len(lines), stride):
        kept.append(rows(start, kept[-1])[-1])
    found, column = [], len(other)
    for start in range((len(lines) - 1) // stride * stride, -1, -stride):
        before = kept[start // stride]
        block = [before, *rows(start, before)]
        k = len(block) - 1
        while k and column:
            if block[k] >> column - 1 & 1:
                column -= 1
            else:
                k -= 1
                if block[k] >> column - 1 & 1:
                    found.append(start + k)
                    column -= 1
    return found[::-1]


@F.arrow_udf(ArrayType(StructType().add("text", StringType()).add("doubt", LongType()).add("number", IntegerType())))
def _lines_of(html: pa.Array) -> pa.Array:
    """Lines of each page; those in doubt have a hash, and their number among the page's doubtful lines."""
    ends, texts, doubts, numbers = [0], [], [], []
    for page in html:
        number = 0
        for text, sure in page_lines(page.as_py() or ""):
            texts.append(text)
            doubts.append(None if sure else int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True))
            numbers.append(None if sure else number)
            number += not sure
        ends.append(len(texts))
    columns = [pa.array(texts, pa.string()), pa.array(doubts, pa.int64()), pa.array(numbers, pa.int32())]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["text", "doubt", "number"]))


@F.arrow_udf(ArrayType(IntegerType()))
def _shared(own: pa.Array, other: pa.Array) -> pa.Array:
    return pa.array([shared_lines(a.as_py(), b.as_py()) for a, b in zip(own, other)], pa.list_(pa.int32()))


def _shared_start(a: Column, b: Column) -> Column:
    """How many leading folders two addresses share."""
    same = F.zip_with(F.split(a, "/"), F.split(b, "/"), lambda x, y: x.eqNullSafe(y))
    return F.coalesce(F.array_position(same, False) - 1, F.lit(-1)) + F.when(~F.array_contains(same, False), F.size(same) + 1).otherwise(0)


def template_lines(pages: DataFrame, store: Store) -> DataFrame:
    """``host``, ``doubts`` and ``shared``: the numbers of a page's doubtful lines that its nearest neighbour has too.

    ``pages`` has ``host``, ``path`` and ``doubts``, the hashes of doubtful lines in order.
    """
    page = ["host", "doubts", "path"]
    distinct = pages.where(F.size("doubts") > 0).groupBy("host", "doubts").agg(F.min("path").alias("path"))
    # Ranges of the sorted addresses are numbered one by one and the numbers joined up, so no host is sorted by one task.
    ordered = distinct.repartitionByRange("host", "path", "doubts").sortWithinPartitions("host", "path", "doubts")
    ordered = store.materialize("addresses", ordered.withColumn("at", F.monotonically_increasing_id()))
    piece = F.shiftright("at", 33)
    sizes = ordered.groupBy(piece.alias("piece")).agg(F.count("at").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = ordered.withColumn("piece", piece).join(F.broadcast(sizes.select("piece", earlier.alias("earlier"))), "piece")
    place = F.col("earlier") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    seats = F.explode(F.array(*[F.struct((place - k).alias("place"), F.lit(k).alias("side")) for k in (-1, 0, 1)]))
    around = placed.select(seats.alias("seat"), F.struct(*page).alias("page")).groupBy("seat.place").agg(
        *[F.max(F.when(F.col("seat.side") == k, F.col("page"))).alias(name) for k, name in ((-1, "before"), (0, "own"), (1, "after"))]
    )
    near = {name: F.when(F.col(f"{name}.host") == F.col("own.host"), _shared_start(F.col(f"{name}.path"), F.col("own.path"))) for name in ("before", "after")}
    nearest = F.when(F.coalesce(near["after"], F.lit(-1)) > F.coalesce(near["before"], F.lit(-1)), F.col("after.doubts"))
    nearest = nearest.otherwise(F.when(near["before"].isNotNull(), F.col("before.doubts")))
    pairs = around.where("own is not null").select("own.host", "own.doubts", nearest.alias("other")).where("other is not null")
    return pairs.select("host", "doubts", _shared("doubts", "other").alias("shared")).where(F.size("shared") > 0)


def with_main_text(pages: DataFrame, store: Store) -> DataFrame:
    """``pages`` with ``main_text``, the main text of ``html`` (replacing a column of that name).

    Null and empty pages have an empty text.  Lines are joined by one space.  Pages without an address
    count as one host.
    """
    url = F.coalesce("url", F.lit(""))
    address = {"host": F.lower(F.regexp_extract(url, r"^[^:/?#]*://([^/?#]*)", 1)), "path": F.regexp_extract(url, r"^(?:[^:/?#]*://[^/?#]*)?([^?#]*)", 1)}

    def doubts(lines: Column) -> Column:
        return F.filter(F.transform(lines, lambda line: line["doubt"]), lambda d: d.isNotNull())

    def digest(hashes: Column) -> Column:
        return F.when(F.size(hashes) > 0, F.sha2(F.array_join(hashes.cast("array<string>"), ","), 256))

    lines = _lines_of("html")
    found = template_lines(pages.select(*[c.alias(n) for n, c in address.items()], doubts(lines).alias("doubts")), store)
    # Written first, so that Spark knows its size: while it is small, pages stay where they are.
    template = store.materialize("template", found.select(F.col("host").alias("_host"), digest(F.col("doubts")).alias("_digest"), F.col("shared").alias("_shared")))
    parsed = pages.withColumns({"_lines": lines, "_host": address["host"]}).withColumn("_digest", digest(doubts(F.col("_lines"))))
    shared = F.coalesce("_shared", F.array().cast("array<int>"))
    kept = F.filter("_lines", lambda line: ~F.array_contains(shared, F.coalesce(line["number"], F.lit(-1))))
    text = F.array_join(F.transform(kept, lambda line: line["text"]), " ")
    joined = parsed.join(template, ["_host", "_digest"], "left").withColumn("main_text", text)
    return joined.select([c for c in pages.columns if c != "main_text"] + ["main_text"])
