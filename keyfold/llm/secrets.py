"""Finding credentials in texts, with a trigram index that spares most texts most of the patterns.

Every pattern gives a Boolean query over the trigrams that its matches must contain.  An inverted
index lists, for each of those trigrams, the texts that hold it.  Intersecting and uniting postings
gives each rule's candidates, and only they are searched with the pattern.  A rule whose matches
have no trigram in common searches every text.  All of it is built from Spark's own functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.sources.store import Store


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: What may stand between the lines of a key: line ends, also escaped ones, and marks of quotes and comments.
_BETWEEN = r"""(?:[\s>#*|"',]|\\[nrt])*+"""
#: A private key up to its END line or, where that is missing, to its last base64 line.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:-{0,4}[^-])*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_BETWEEN}[A-Za-z-]++: [^\n\\]*+)*+(?:{_BETWEEN}[A-Za-z0-9+/]{{16,}}+=*+)++"
    rf"""(?:{_BETWEEN}[A-Za-z0-9+/]++=*+(?=[\x20\t\r"',]*(?:\n|\\n|$)))?|)"""
)

RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("key", PRIVATE_KEY),
)

#: Alternatives of one pattern that are told apart; beyond them a part counts as any text.
ALTERNATIVES = 64
#: Stands in a required text where anything may stand.
GAP = "\0"


def required_texts(pattern: str) -> list[str]:
    """What every match contains, for each way to match: literal texts with a gap where anything may stand.

    Understands literals, groups, alternatives and repeats; anything else is a gap.
    """
    body = re.sub(r"^\(\?i\)", "", pattern)
    token = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|\[\^?\]?[^\]]*\]|\(\?[:=]|.", re.DOTALL)
    repeat = re.compile(r"([*+?]|\{(\d+)[^}]*\})[+?]?")

    def joined(before: list[str], after: list[str]) -> list[str]:
        both = [a + b for a, b in product(before, after)]
        return both if len(both) <= ALTERNATIVES else [a + GAP for a in before]

    def alternatives(at: int) -> tuple[list[str], int]:
        done: list[str] = []
        now = [""]
        while at < len(body) and body[at] != ")":
            if body[at] == "|":
                done, now, at = done + now, [""], at + 1
                continue
            part = token.match(body, at)[0]
            if part in ("(", "(?:", "(?="):
                texts, at = alternatives(at + len(part))
                at += 1
                if part == "(?=":
                    texts = [GAP]
            else:
                at += len(part)
                texts = [GAP if part[0] in "[\\.^$" and not re.fullmatch(r"\\[^A-Za-z0-9]", part) else part[-1]]
            if times := repeat.match(body, at):
                at = times.end()
                if times[1] == "?":
                    texts = [*texts, ""]
                elif times[1] == "*" or times[2] == "0":
                    texts = [GAP]
                else:
                    texts = [t + GAP for t in texts]
            now = joined(now, texts)
        return done + now, at

    return alternatives(0)[0]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """A text can match only if it has, in lower case, all trigrams of one of these sets; no sets: any text can."""
    sets = {
        frozenset(run[i : i + 3] for run in text.lower().split(GAP) for i in range(len(run) - 2))
        for text in required_texts(pattern)
    }
    return [] if not all(sets) else sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def candidates(texts: DataFrame, rules: tuple[Rule, ...], store: Store) -> DataFrame:
    """``_text_hash`` and ``_kinds``: the rules with trigrams that each text must be searched for.

    Texts that need no such search are left out.  Equal texts share their postings.
    """
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    needed = sorted({t for q in queries.values() for s in q for t in s})
    folded = texts.select("_text_hash", F.lower("text").alias("folded"))
    held = F.filter(F.array(*[F.when(F.contains("folded", F.lit(t)), F.lit(t)) for t in needed]).cast("array<string>"), lambda t: t.isNotNull())
    postings = store.materialize("trigrams", folded.select(F.explode(held).alias("trigram"), "_text_hash").distinct())

    branches = [(kind, k, s) for kind, q in queries.items() for k, s in enumerate(q)]
    of_trigram = F.create_map(*[F.lit(x) for t in needed for x in (t, [f"{kind}/{k}" for kind, k, s in branches if t in s])])
    size = F.create_map(*[F.lit(x) for kind, k, s in branches for x in (f"{kind}/{k}", len(s))])
    # A text is in the intersection of a branch's postings if it occurs in as many as there are.
    met = postings.select("_text_hash", F.explode(of_trigram[F.col("trigram")]).alias("branch")).groupBy("_text_hash", "branch").count()
    met = met.where(F.col("count") == size[F.col("branch")])
    return met.groupBy("_text_hash").agg(F.collect_set(F.substring_index("branch", "/", 1)).alias("_kinds"))


def spans(text: Column, rule: Rule) -> Column:
    """The matches of a rule as an array of (start, end, kind): code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, rule.pattern, -1)
    # A match begins after all earlier matches and the texts between them.
    ends = F.aggregate(
        F.zip_with(between, matches, lambda b, m: F.struct(F.length(b).alias("skip"), F.length(m).alias("n"))),
        F.array().cast("array<struct<start: int, end: int>>"),
        lambda found, x: F.concat(
            found,
            F.array(
                F.struct(
                    (F.coalesce(F.get(found, F.size(found) - 1)["end"], F.lit(0)) + x["skip"]).alias("start"),
                    (F.coalesce(F.get(found, F.size(found) - 1)["end"], F.lit(0)) + x["skip"] + x["n"]).alias("end"),
                )
            ),
        ),
    )
    measured = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    long_enough = F.filter(
        F.zip_with(ends, measured, lambda s, m: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.length(m).alias("n"))),
        lambda x: x["n"] >= rule.least,
    )
    return F.transform(long_enough, lambda x: F.struct(x["start"], x["end"], F.lit(rule.kind).alias("kind")))


def find_secrets(docs: DataFrame, store: Store, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` (with ``text``) and ``secrets``: an array of (start, end, kind), by start and then in the rules' order.

    A null or empty text has none.  Spans of different rules may overlap.
    """
    none = F.array().cast("array<struct<start: int, end: int, kind: string>>")
    keyed = docs.withColumn("_text_hash", F.xxhash64("text"))
    found = keyed.join(candidates(keyed.select("_text_hash", "text"), rules, store), "_text_hash", "left")
    parts = []
    for rule in rules:
        wanted = F.array_contains("_kinds", rule.kind) if trigram_query(rule.pattern) else F.col("text").rlike(rule.pattern)
        parts.append(F.when(wanted, spans(F.col("text"), rule)).otherwise(none))
    place = F.create_map(*[F.lit(x) for k, r in enumerate(rules) for x in (r.kind, k)])
    ordered = F.array_sort(
        F.transform(F.flatten(F.array(*parts)), lambda s: F.struct(s["start"], place[s["kind"]].alias("place"), s["end"], s["kind"]))
    )
    secrets = F.transform(ordered, lambda s: F.struct(s["start"], s["end"], s["kind"]))
    return found.withColumn("secrets", secrets).drop("_text_hash", "_kinds")


def redacted(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """The text with a mark in place of every span; spans come in order, and those that overlap share one mark."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("upto"))
    spans = F.transform(spans, lambda s: F.struct(s["start"].cast("int").alias("start"), s["end"].cast("int").alias("end")))
    parts = F.aggregate(
        spans,
        start,
        lambda a, s: F.struct(
            F.when(s["start"] < a["upto"], a["done"])
            .otherwise(F.concat(a["done"], F.substring(text, a["upto"] + 1, s["start"] - a["upto"]), F.lit(mark)))
            .alias("done"),
            F.greatest(a["upto"], s["end"]).alias("upto"),
        ),
    )
    rest = F.substring(text, parts["upto"] + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(parts["done"], rest)).otherwise(text)
