"""Ranked search: the best documents for each query of a stated set, by summed term scores.

Documents are indexed once, in blocks of a bounded number of terms; a block keeps one list of
documents for each term in it.  Spark sends the lists that a group of queries asks for to one task per
block and group, where each query is answered in two ways at once.  Short lists are added up term by
term into accumulators.  These then take part as a single list, whose largest sum is known, in a walk
over the documents that skips through the long lists: a document that can't reach the best ``k``
found so far isn't looked up in them.  The best ``k`` of each block hold the best ``k`` of all.

Scores are whole numbers.  A term in ``df`` of ``N`` documents weighs ``floor(1000 ln((2N+2)/(2df+1)))``,
and in a document where it occurs ``tf`` times that weight is multiplied by
``1e9 tf div (1000 tf + 8m)``, where ``m`` grows with the document's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.sources.store import Store

#: A term is a run of characters outside these ranges; only A-Z are lower-cased.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The same on UTF-8: every byte of a character beyond ASCII belongs to a term.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: A block is closed once it holds this many terms.
BLOCK_TERMS = 1 << 22
#: Queries answered together by one task; more of them are split into groups.
GROUP_QUERIES = 4096
#: Lists of at most this share of a block's documents are short.
SHORT = 1 / 64
#: Documents in the first stretch of the walk; each later one is twice as long.
FIRST_STRETCH = 512

INDEX = "block long, term string, df int, top_tf int, docs array<int>, tfs array<int>, ids array<long>"
RANKED = "query long, doc_id long, score long"
_LISTS = [pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64())]
_INDEX = pa.schema(zip(["block", "term", "df", "top_tf", "docs", "tfs", "ids"], [pa.int64(), pa.string(), pa.int32(), pa.int32(), *_LISTS]))
_RANKED = pa.schema([("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])


def terms_of(text: Column) -> Column:
    """The terms of a text, with repeats; null has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(TERM), F.lit(0))


class _Block:
    """Documents of one block while it is filled."""

    def __init__(self):
        self.numbers: dict[bytes, int] = {}
        self.found: list[np.ndarray] = []
        self.ids: list[int | None] = []
        self.size = 0

    def add(self, doc_id: int | None, text: str | None) -> None:
        terms = (text or "").encode("utf-8", "replace").translate(_FOLD).split()
        if terms:
            numbers = self.numbers
            self.found.append(np.fromiter([numbers.setdefault(t, len(numbers)) for t in terms], np.int64, len(terms)))
            self.ids.append(doc_id)
            self.size += len(terms)

    def rows(self, block: int) -> Iterator[pa.RecordBatch]:
        """One row for each term, and one without a term that holds the documents' ids and lengths."""
        lengths = np.array([len(f) for f in self.found], np.int32)
        keys = np.concatenate(self.found) << 32 | np.repeat(np.arange(len(lengths)), lengths)
        keys, tfs = np.unique(keys, return_counts=True)
        tfs = tfs.astype(np.int32)
        starts = np.searchsorted(keys, np.arange(len(self.numbers) + 1) << 32).astype(np.int32)
        docs = (keys & 0xFFFFFFFF).astype(np.int32)
        n, nothing = len(self.numbers), pa.nulls(len(self.numbers), pa.list_(pa.int64()))
        lists = [pa.ListArray.from_arrays(pa.array(starts), pa.array(values)) for values in (docs, tfs)]
        terms = pa.array(list(self.numbers), pa.binary()).cast(pa.string())
        columns = [pa.array(np.full(n, block)), terms, pa.array(np.diff(starts)), pa.array(np.maximum.reduceat(tfs, starts[:-1])), *lists, nothing]
        yield pa.RecordBatch.from_arrays(columns, schema=_INDEX)
        header = {"block": block, "df": len(lengths), "top_tf": int(lengths.min()), "tfs": lengths, "ids": self.ids}
        yield pa.RecordBatch.from_pylist([header], schema=_INDEX)


def _index_blocks(batches: Iterator[pa.RecordBatch], block_terms: int) -> Iterator[pa.RecordBatch]:
    number, filled = TaskContext.get().partitionId() << 32, _Block()
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            filled.add(doc_id, text.as_py())
            if filled.size >= block_terms:
                yield from filled.rows(number)
                number, filled = number + 1, _Block()
    if filled.size:
        yield from filled.rows(number)


class _Lists:
    """The lists of one block that a group of queries asks for."""

    def __init__(self, rows: pa.Table, n_docs: int, n_terms: int):
        header = rows.filter(pa.compute.is_null(rows["queries"]))
        rows = rows.filter(pa.compute.is_valid(rows["queries"]))
        ids = header["ids"].combine_chunks().flatten()
        self.known = np.asarray(ids.is_valid())
        self.ids = np.asarray(ids.fill_null(np.iinfo(np.int64).max))
        lengths = np.asarray(header["tfs"].combine_chunks().flatten()).astype(np.int64)
        self.discount = 8 * (10 + 90 * lengths * n_docs // n_terms)
        self.docs = [np.asarray(v.values) for v in rows["docs"]]
        self.tfs = [np.asarray(v.values) for v in rows["tfs"]]
        self.weights = rows["weight"].to_pylist()
        least = int(self.discount.min())
        self.bounds = [w * (10**9 * tf // (1000 * tf + least)) for w, tf in zip(self.weights, rows["top_tf"].to_pylist())]
        self.of_query: dict[int, list[int]] = {}
        for place, queries in enumerate(rows["queries"].to_pylist()):
            for q in queries:
                self.of_query.setdefault(q, []).append(place)

    def scores(self, place: int, among: slice | np.ndarray = slice(None)) -> np.ndarray:
        tfs = self.tfs[place][among].astype(np.int64)
        return self.weights[place] * (10**9 * tfs // (1000 * tfs + self.discount[self.docs[place][among]]))

    def accumulated(self, places: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Documents of short lists, ascending, with their summed scores."""
        docs = np.concatenate([self.docs[p] for p in places])
        order = np.argsort(docs, kind="stable")
        docs, scores = docs[order], np.concatenate([self.scores(p) for p in places])[order]
        starts = np.flatnonzero(np.diff(docs, prepend=-1))
        return docs[starts], np.add.reduceat(scores, starts)

    def top(self, places: list[int], best: int, short_share: float, stretch: int) -> tuple[np.ndarray, np.ndarray]:
        """The best documents for these lists: positions and scores, by score, then by id."""
        short = [p for p in places if len(self.docs[p]) <= short_share * len(self.ids)]
        sources = [(self.bounds[p], self.docs[p], p) for p in places if p not in short]
        if short:
            summed, sums = self.accumulated(short)
            sources.append((int(sums.max()), summed, None))
        sources.sort(key=lambda s: s[0])
        reach = np.cumsum([0] + [s[0] for s in sources])

        def looked_up(source: tuple, docs: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(source[1], docs), len(source[1]) - 1)
            hit, out = source[1][at] == docs, np.zeros(len(docs), np.int64)
            out[hit] = sums[at[hit]] if source[2] is None else self.scores(source[2], at[hit])
            return out

        found, scores, least, lo = np.empty(0, np.int64), np.empty(0, np.int64), 1, 0
        while lo < len(self.ids):
            # A document that is only in the first lists can't reach the least score that counts.
            rest = int(np.searchsorted(reach[1:], least))
            if rest == len(sources):
                break
            cut = [s[1][slice(*np.searchsorted(s[1], (lo, lo + stretch)))] for s in sources[rest:]]
            docs = np.unique(np.concatenate(cut)).astype(np.int64)
            sum_here = np.zeros(len(docs), np.int64)
            for k in range(len(sources) - 1, -1, -1):
                likely = sum_here + reach[k + 1] >= least
                docs, sum_here = docs[likely], sum_here[likely]
                if not len(docs):
                    break
                sum_here = sum_here + looked_up(sources[k], docs)
            found, scores = np.concatenate([found, docs]), np.concatenate([scores, sum_here])
            order = np.lexsort((self.ids[found], -scores))[:best]
            order = order[scores[order] > 0]
            found, scores = found[order], scores[order]
            if len(scores) == best:
                least = max(1, int(scores[-1]))
            lo, stretch = lo + stretch, 2 * stretch
        return found, scores


class SearchIndex:
    """An index of the texts of ``docs`` (``doc_id`` and ``text``; other columns play no part), kept in ``store``.

    Null and empty texts have no terms and are never found.  Rows with equal ids are documents of
    their own; a null id sorts after all others.
    """

    def __init__(self, docs: DataFrame, store: Store, block_terms: int = BLOCK_TERMS):
        rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _index_blocks(batches, block_terms), INDEX)
        self.lists, self.store = store.materialize("search_index", rows), store
        size = self.lists.where("term is null").agg(
            F.sum("df").alias("docs"), F.sum(F.aggregate("tfs", F.lit(0).cast("long"), lambda a, n: a + n)).alias("terms")
        )
        self.n_docs, self.n_terms = size.first()

    def search(self, queries: DataFrame, best: int = 10, short: float = SHORT, stretch: int = FIRST_STRETCH) -> DataFrame:
        """The ``best`` documents for the text of each row of ``queries`` (``query``, a unique long, and ``text``).

        Returns ``query``, ``rank`` from 1, ``doc_id`` and ``score``.  Terms count once, documents need
        a score above 0, and equal scores are ordered by ``doc_id``.  Neither ``short``, the share of a
        block's documents that a short list holds at most, nor the first ``stretch`` changes the result.
        """
        groups = -(-queries.count() // GROUP_QUERIES)
        if not self.n_docs or not groups:
            return queries.sparkSession.createDataFrame([], "query long, rank int, doc_id long, score long")
        group = F.pmod(F.xxhash64("query"), F.lit(groups)).alias("group")
        asked = queries.select("query", group, F.explode(F.array_distinct(terms_of(F.col("text")))).alias("term"))
        asked = asked.groupBy("group", "term").agg(F.collect_list("query").alias("queries"))
        common = self.lists.where("term is not null").join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("df").alias("df"))
        weight = F.floor(1000 * F.log((2 * F.lit(self.n_docs) + 2) / (2 * F.col("df") + 1))).alias("weight")
        wanted = self.store.materialize("wanted_lists", asked.join(common.select("term", weight), "term").where("weight > 0"))
        needed = ["block", "group", "queries", "weight", "top_tf", "docs", "tfs", "ids"]
        headers = self.lists.where("term is null").withColumns(
            {"group": F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))), "queries": F.lit(None).cast("array<long>"), "weight": F.lit(None).cast("long")}
        )
        rows = self.lists.where("term is not null").join(wanted, "term").select(needed).unionByName(headers.select(needed))
        n_docs, n_terms = self.n_docs, self.n_terms

        def rank(block: pa.Table) -> pa.Table:
            lists, out = _Lists(block, n_docs, n_terms), []
            for query, places in lists.of_query.items():
                found, scores = lists.top(places, best, short, stretch)
                ids = pa.array(lists.ids[found], mask=~lists.known[found])
                out.append(pa.table([pa.array(np.full(len(found), query)), ids, pa.array(scores)], schema=_RANKED))
            return pa.concat_tables(out) if out else _RANKED.empty_table()

        ranked = rows.groupBy("block", "group").applyInArrow(rank, RANKED)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        return ranked.select("query", F.row_number().over(order).alias("rank"), "doc_id", "score").where(F.col("rank") <= best)
