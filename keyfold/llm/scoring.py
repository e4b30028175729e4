"""The probability of whole texts under a model learned from training documents.

The running text is predicted bit by bit from what came before it, across word ends too
(:mod:`keyfold.llm.bit_mixing`).  So the order of the words counts, and a text's language needs no
label: the text itself shows it.  The counts behind the predictions are summed by the executors.  What
they say, a byte for each slot, travels to all tasks; the tables grow with the corpus up to a fixed size.

For comparison there is a plain score from the counts of single words.  That vocabulary grows with
the corpus and stays distributed.  Only its most frequent words, of bounded number, travel to the
tasks; a text's other words are looked up with a join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.llm import bit_mixing as bits
from keyfold.llm.shingles import find_words, hash_words
from keyfold.sources.store import Store

#: Words, at most, that are sent to all tasks with their counts, and how often they come at least.
COMMON_WORDS, LEAST_COUNT = 100_000, 16
#: The least and the most slots of a context's table, as powers of two.
SLOT_BITS = (12, 22)
#: Bytes of training text that one task counts: at least so many that it gets to know the contexts it weighs, and at
#: most so few that tasks stay short, yet their tables are small beside what they read.
COUNTED_AT_ONCE = (1 << 24, 1 << 30)
_BLOCK = 1 << 12
_BLOCKS_AT_ONCE = 256


def _parts(n: int, size: int) -> Iterator[slice]:
    return (slice(at, at + size) for at in range(0, n, size))


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (hash of a word, count in training texts), several for a word; count 0 for words of other texts."""
    for batch in batches:
        for part in _parts(len(batch), 1000):
            rows = batch.iloc[part]
            data, starts, ends, first = find_words([t or b"" for t in rows["text"]])
            hashes, which = np.unique(hash_words(data, starts, ends).view(np.int64), return_inverse=True)
            learned = np.repeat(rows["training"].to_numpy(), np.diff(first))
            yield pd.DataFrame({"hash": hashes, "n": np.bincount(which, learned, len(hashes)).astype(np.int64)})


def _count_bytes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(256, np.int64)
    for batch in batches:
        for part in _parts(len(batch), 1000):
            total += bits.count_bytes([t or b"" for t in batch["text"].iloc[part]])
    yield pd.DataFrame({"byte": np.arange(256), "n": total})


def _pack(counts: np.ndarray) -> bytes:
    """Small numbers pack well once their high bytes, all zero, lie together."""
    return zlib.compress(np.ascontiguousarray(counts.view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


def _sum_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What the summed counts of each block say; its rows come one after another, and only their sum is kept.

    Blocks below zero hold lessons, which are just summed.
    """
    block, total = None, None

    def said() -> pd.DataFrame:
        return pd.DataFrame({"block": [block], "said": [(bits.opinion(total.reshape(-1, 2)) if block >= 0 else total).tobytes()]})

    for batch in batches:
        for at, packed in zip(batch["block"].tolist(), batch["counts"], strict=True):
            found = _unpack(packed).astype(np.int64) if at >= 0 else np.frombuffer(packed)
            if at == block:
                total = total + found
                continue
            if block is not None:
                yield said()
            block, total = at, found
    if block is not None:
        yield said()


def _learn_reader(texts: DataFrame, known: np.ndarray, counts: np.ndarray, spelled: float, store: Store) -> bits.Reader:
    """A reader that has learned from every training text (``text``, as bytes).

    ``known`` words, of these ``counts``, have codes of their own; ``spelled`` is the share of all others.
    """
    of_bytes = np.zeros(256, np.int64)
    for byte, n in texts.mapInPandas(_count_bytes, "byte int, n long").groupBy("byte").agg(F.sum("n")).collect():
        of_bytes[byte] = n
    size = int(of_bytes.sum())
    code = bits.Spelling(known, counts, (of_bytes * spelled).astype(np.int64))
    slots = 1 << min(max(size.bit_length() - 3, SLOT_BITS[0]), SLOT_BITS[1])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        learner = bits.Learner(code, slots)
        for batch in batches:
            learner.read([t or b"" for t in batch["text"]])
        lessons = learner.lessons.reshape(bits.PLACES, -1)
        yield pd.DataFrame({"block": -1 - np.arange(bits.PLACES), "counts": [x.tobytes() for x in lessons]})
        blocks = learner.counts.reshape(-1, 2 * _BLOCK)
        some = np.flatnonzero(blocks.any(axis=1))
        for part in _parts(len(some), _BLOCKS_AT_ONCE):
            yield pd.DataFrame({"block": some[part], "counts": [_pack(blocks[b]) for b in some[part]]})

    least, most = COUNTED_AT_ONCE
    tasks = max(min(texts.sparkSession.sparkContext.defaultParallelism, size // least), size // most, 1)
    found = texts.coalesce(tasks).mapInPandas(count, "block long, counts binary")
    found = found.repartition("block").sortWithinPartitions("block").mapInPandas(_sum_blocks, "block long, said binary")
    table = np.full((bits.CONTEXTS, slots), bits.opinion(np.zeros(2)), np.uint8)
    lessons = np.zeros((bits.GATES, bits.CONTEXTS + 1, bits.CONTEXTS))
    for block, said in store.materialize("contexts", found).collect():
        if block >= 0:
            table.reshape(-1, _BLOCK)[block] = np.frombuffer(said, np.uint8)
        else:
            lessons.reshape(bits.PLACES, -1)[-1 - block] = np.frombuffer(said)
    return bits.Reader(code, table, bits.best_weights(lessons))


class WordModel:
    """Learns from ``docs`` (``text``, ``training``) and scores the same documents."""

    def __init__(self, docs: DataFrame, store: Store):
        """A null ``training`` counts as false, a null ``text`` as empty."""
        self.store = store
        self.docs = docs.withColumn("training", F.coalesce("training", F.lit(False)))
        texts = self.docs.select(F.col("training").cast("int").alias("training"), F.col("text").cast("binary").alias("text"))
        counted = texts.mapInPandas(_count_words, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        self.vocabulary = store.materialize("vocabulary", counted)
        # The end of a text is a token too.
        self.ends = self.docs.where("training").count()
        tokens, distinct = self.vocabulary.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first()
        self.tokens, self.distinct = (tokens or 0) + self.ends, distinct + (self.ends > 0)
        context = docs.sparkSession.sparkContext
        known, counts = self._common_words()
        spelled = 1 - int(counts.sum()) / max(self.tokens, 1)
        reader = _learn_reader(texts.where("training = 1").select("text"), known, counts, spelled, store)
        self.model = context.broadcast((counts, reader))

    def _common_words(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes, in order, and counts of the most frequent words."""
        level = F.floor(F.log2(F.col("n"))).cast("int")
        sizes = self.vocabulary.where(F.col("n") >= LEAST_COUNT).groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
        least, total = 64, 0
        for r in sizes:
            total += r["count"]
            if total > COMMON_WORDS:
                break
            least = r["level"]
        common = self.vocabulary.where((F.col("n") >= LEAST_COUNT) & (level >= least)).toPandas().sort_values("hash")
        return common["hash"].to_numpy(np.int64), common["n"].to_numpy(np.int64)

    def _read(self, text: Column) -> Column:
        model, all_of_them = self.model, self.tokens + self.distinct + 1

        @F.pandas_udf("struct<n_words: bigint, n_common: bigint, base: double, rare: array<bigint>, score: double>")
        def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            counts, reader = model.value
            known = np.log10((counts + 1) / all_of_them)
            for batch in batches:
                out = []
                for part in _parts(len(batch), bits.TEXTS_AT_ONCE):
                    words = reader.code.find([t or b"" for t in batch.iloc[part]])
                    there = words.places >= 0
                    base = np.zeros(len(there))
                    base[there] = known[words.places[there]]
                    rare, first = words.hashes.view(np.int64), words.first.tolist()
                    for a, b, score in zip(first[:-1], first[1:], reader.log10_chance(words).tolist(), strict=True):
                        mine = there[a:b]
                        out.append((b - a, int(mine.sum()), base[a:b].sum(), rare[a:b][~mine], score))
                yield pd.DataFrame(out, columns=["n_words", "n_common", "base", "rare", "score"])

        return read(text.cast("binary"))

    def scores(self, keep: list[str]) -> DataFrame:
        """``keep`` of every document and ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte``.

        Scores are log10 probabilities of all words, in their order, and the end; ``base_score`` is that
        of single counts plus one.  An empty text is just its end.
        """
        found = self.docs.select(*keep, F.octet_length("text").alias("_bytes"), self._read(F.col("text")).alias("_found"))
        found = self.store.materialize("texts", found.withColumn("_row", F.monotonically_increasing_id()))
        base = F.log10((F.col("n") + 1) / float(self.tokens + self.distinct + 1))
        rare = found.select("_row", F.explode("_found.rare").alias("hash")).join(self.vocabulary, "hash")
        rare = rare.groupBy("_row").agg(F.count_if(F.col("n") > 0).alias("_known"), F.sum(base).alias("_base"))
        end = float(np.log10((self.ends + 1) / (self.tokens + self.distinct + 1)))
        return found.join(rare, "_row", "left").select(
            *keep,
            (F.col("_found.n_words") + 1).alias("n_tokens"),
            (F.col("_found.n_common") + F.coalesce("_known", F.lit(0)) + int(self.ends > 0)).alias("n_known"),
            F.lit(self.tokens).cast("long").alias("train_tokens"),
            (F.col("_found.base") + F.coalesce("_base", F.lit(0.0)) + end).alias("base_score"),
            F.col("_found.score").alias("score"),
            (-F.col("_found.score") / float(np.log10(2)) / F.nullif("_bytes", F.lit(0))).alias("bits_per_byte"),
        )
