"""Finding and removing benchmark passages in training documents.

A benchmark item counts as leaked where a window of its consecutive words occurs in a document.
Each batch of documents is a shard with an FM-index of its own (:mod:`keyfold.llm.fm_index`).
Documents stay where they are: nothing is shuffled, and only the benchmark travels to the tasks,
in blocks of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm.fm_index import FmIndex

WINDOW_WORDS = 10
#: Benchmark characters that are sent to the tasks at once.
BLOCK_CHARS = 16_000_000
#: Words of documents that share one index.
SHARD_WORDS = 1_000_000

#: Lower-case ASCII letters and digits and all bytes above 127 make words; every other byte is a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_SPANS = "array<struct<start: bigint, end: bigint>>"
FOUND = f"struct<n_words: bigint, spans: {_SPANS}, places: {_SPANS}, items: array<string>>"


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


def long_runs(joined: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie in runs of at least ``least``; ``joined`` tells if a position continues into the next."""
    starts = np.flatnonzero(np.append(True, ~joined))
    lengths = np.diff(np.append(starts, len(joined) + 1))
    return np.repeat(lengths >= least, lengths)


class Phrases:
    """The windows of benchmark items as word numbers, each with the items that hold it."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.ids = [i for i, _ in items]
        held: dict[tuple, set[int]] = {}
        for item, (_, text) in enumerate(items):
            codes = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for at in range(max(1, len(codes) - window + 1) if codes else 0):
                held.setdefault(tuple(codes[at : at + window]), set()).add(item)
        by_length: dict[int, list[tuple]] = {}
        for phrase in held:
            by_length.setdefault(len(phrase), []).append(phrase)
        self.groups = [(np.array(p), [sorted(held[x]) for x in p]) for p in by_length.values()]
        self.shortest = min(by_length, default=0)
        pairs = [self._pairs(p[:, :-1], p[:, 1:]).ravel() for p, _ in self.groups]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.array([], np.int64)

    def _pairs(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return a.astype(np.int64) * (len(self.numbers) + 1) + b

    def relevant(self, codes: np.ndarray) -> np.ndarray:
        """Positions that can lie in a phrase: long enough runs of words and word pairs that phrases have."""
        known = codes > 0
        at = np.flatnonzero(long_runs(known[1:] & known[:-1], self.shortest) & known)
        if self.shortest > 1 and len(at) > 1:
            follows = np.diff(at) == 1
            pair = self._pairs(codes[at[:-1]], codes[at[1:]])
            place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            at = at[long_runs(follows & (self.pairs[place] == pair), self.shortest)]
        return at

    def search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and item of every occurrence in a sequence of word numbers (0: not a benchmark word)."""
        at = self.relevant(codes) if self.groups else np.array([], np.int64)
        none = np.array([], np.int64)
        if not len(at):
            return none, none, none
        gaps = np.append(0, np.cumsum(np.diff(at) > 1))
        text = np.zeros(len(at) + gaps[-1] + 1, np.int64)
        origin = np.zeros_like(text)
        text[np.arange(len(at)) + gaps] = codes[at]
        origin[np.arange(len(at)) + gaps] = at
        index = FmIndex(text)
        found = []
        for phrases, held in self.groups:
            phrase, place = index.search(phrases)
            counts = np.array([len(h) for h in held])[phrase]
            items = np.concatenate([held[p] for p in phrase]) if len(phrase) else none
            start = np.repeat(origin[place], counts)
            found.append((start, start + phrases.shape[1], items.astype(np.int64)))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _places(text: bytes, spans: list[dict]) -> list[dict]:
    """Where spans of words stand in a text, in code points."""
    words = [m.span() for m in WORD.finditer(text.decode("utf-8", "replace"))] if spans else []
    return [{"start": words[s["start"]][0], "end": words[s["end"] - 1][1]} for s in spans]


def _search_shard(shard: list[bytes | None], texts: list[list[bytes]], phrases: Phrases) -> list[tuple]:
    """For each document, its number of words, merged spans of leaked words, where they stand, and leaked items.

    ``texts`` has the words of each document of the shard.
    """
    get = phrases.numbers.get
    sizes = np.array([len(words) + 1 for words in texts])
    first = np.cumsum(sizes) - sizes
    codes = np.zeros(sizes.sum(), np.int64)
    for at, words in zip(first, texts, strict=True):
        codes[at : at + len(words)] = np.fromiter(map(get, words, repeat(0)), np.int64, len(words))
    start, end, item = phrases.search(codes)
    spans: list[list] = [[] for _ in texts]
    items: list[list] = [[] for _ in texts]
    if len(start):
        n = len(codes) + 1
        covered = np.cumsum(np.bincount(start, minlength=n) - np.bincount(end, minlength=n)) > 0
        edges = np.flatnonzero(np.diff(np.append(False, covered).astype(np.int8)))
        for a, b in edges.reshape(-1, 2).tolist():
            doc = int(np.searchsorted(first, a, side="right")) - 1
            spans[doc].append({"start": a - int(first[doc]), "end": b - int(first[doc])})
        doc = np.searchsorted(first, start, side="right") - 1
        for pair in np.unique(doc * len(phrases.ids) + item).tolist():
            d, i = divmod(pair, len(phrases.ids))
            if phrases.ids[i] is not None:
                items[d].append(phrases.ids[i])
    return [(len(w), s, _places(t, s), sorted(set(i))) for t, w, s, i in zip(shard, texts, spans, items, strict=True)]


def _finder(text: Column, items: list[tuple[str | None, bytes | None]], window: int) -> Column:
    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        phrases = Phrases(items, window)
        for texts in batches:
            out, shard, words, size = [], [], [], 0
            for t in texts:
                shard.append(t)
                words.append(words_of(t))
                size += len(words[-1])
                if size >= SHARD_WORDS:
                    out += _search_shard(shard, words, phrases)
                    shard, words, size = [], [], 0
            out += _search_shard(shard, words, phrases) if shard else []
            yield pd.DataFrame(out, columns=["n_words", "spans", "places", "items"])

    # A function taken to be deterministic would run again for every filter on what it found.
    return find.asNondeterministic()(text.cast("binary"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` (with ``text``) and a column ``leaks`` of what it shares with ``benchmark`` (``item_id``, ``text``).

    ``leaks`` has ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``spans`` (word
    positions, end exclusive), ``places`` (the same in code points of the text) and ``items`` (ids as
    strings, sorted).  Spans are sorted; those of different blocks of the benchmark may overlap.  An item of fewer words than a window is one window; one without words never occurs.
    Null texts have no words.  An item without an id leaks like any other but isn't listed.
    """
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = max(1, -(-chars // BLOCK_CHARS))
    item = [F.col("item_id").cast("string"), F.col("text").cast("binary")]
    found = []
    for block in range(n_blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block)
        name = f"_leaks_{block}"
        docs = docs.withColumn(name, _finder(F.col("text"), [tuple(r) for r in part.select(*item).collect()], window))
        found.append(name)
    spans, places = (F.array_sort(F.flatten(F.array(*[F.col(f"{name}.{part}") for name in found]))) for part in ("spans", "places"))
    hit = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n")),
        lambda a, s: F.struct(
            F.greatest(a["upto"], s["end"]).alias("upto"),
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["upto"], s["start"]))).alias("n"),
        ),
        lambda a: a["n"],
    )
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{name}.items") for name in found]))))
    leaks = F.struct(
        F.col(f"{found[0]}.n_words"), hit.alias("n_hit"), spans.alias("spans"), places.alias("places"), items.alias("items")
    )
    return docs.withColumn("leaks", leaks).drop(*found)
