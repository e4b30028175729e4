"""Documents linked by the Jaccard similarity of their word shingles, and the groups these links form.

The join partitions vertically: the global order of shingles (by hash) is cut into fragments.

1. Equal sets are one node.  Each node emits a signature per fragment (:class:`Fragments`); similar
   nodes share some.  After the signatures that a node may do without, the most frequent ones, few
   are left that dissimilar documents share, even where long passages repeat across the corpus.
2. In each group of nodes with a common signature, all are compared with one leader, the node that
   shares most.  That joins large groups of near copies with one comparison per member.
3. Pairs in a group that are still unconnected are compared too, so no link is lost.

Comparing starts with sizes and bitmaps, which bound how much two sets differ.  For pairs that pass,
the overlap is counted fragment by fragment and summed per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.llm.shingles import Fragments, mix, shingle_sets, sketch
from keyfold.operators.components import connected_components
from keyfold.sources.store import Store

#: Bitmaps have this many 64-bit words; few shingles of a usual document then share a bit.
SKETCH_WORDS = 32
#: Fragments of the shingle order whose overlaps are counted apart.
OVERLAP_PARTS = 8
#: The longest list of wanted texts, about 50 MB, that is sent to all executors.
BROADCAST_ROWS = 2_000_000
_TEXTS_AT_ONCE = 200


def _profile_udf(width: int, percent: int):
    bits = ", ".join(f"bits_{i}: bigint" for i in range(SKETCH_WORDS))

    @F.pandas_udf(f"struct<node: bigint, n: bigint, {bits}, signatures: array<bigint>, rooms: array<bigint>>")
    def profile(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fragments = Fragments(percent)
        none = np.array([], np.int64)
        names = ["node", "n", *(f"bits_{i}" for i in range(SKETCH_WORDS)), "signatures", "rooms"]
        for texts in batches:
            seen = set()
            for start in range(0, len(texts), _TEXTS_AT_ONCE):
                rows = []
                for s in shingle_sets([t or b"" for t in texts[start : start + _TEXTS_AT_ONCE]], width):
                    node = int(mix(mix(s).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0]) if len(s) else None
                    new = node is not None and node not in seen
                    seen.add(node)
                    rows.append((node, len(s), *sketch(s, 64 * SKETCH_WORDS).tolist(), *(fragments.signatures(s) if new else (none, none))))
                yield pd.DataFrame(rows, columns=names).astype({"node": "Int64"})

    return profile


def _parts_udf(width: int):
    @F.pandas_udf("array<array<bigint>>")
    def parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        edges = np.array([(j << 64) // OVERLAP_PARTS for j in range(1, OVERLAP_PARTS)], np.uint64)
        for texts in batches:
            out = []
            for start in range(0, len(texts), _TEXTS_AT_ONCE):
                for s in shingle_sets([t or b"" for t in texts[start : start + _TEXTS_AT_ONCE]], width):
                    out.append(np.split(s.view(np.int64), np.searchsorted(s, edges)))
            yield pd.Series(out, dtype=object)

    return parts


class ShingleJoin:
    """The join of one set of documents with itself; intermediate tables lie in ``store``.

    ``docs`` has ``text``; the other columns are kept.  Documents are similar when
    100 * (shingles in both) >= ``percent`` * (shingles in either).  Texts without words, and null
    texts, have no shingles and are similar to nothing.
    """

    def __init__(self, docs: DataFrame, store: Store, width: int = 5, percent: int = 80):
        self.docs, self.store, self.width, self.percent = docs, store, width, percent

    def groups(self, keep: list[str]) -> DataFrame:
        """``keep`` of every document, ``n_shingles``, and ``group``: equal for documents that links connect.

        Documents without shingles have a null ``group``.
        """
        text = F.col("text").cast("binary")
        profiles = self.docs.select(*keep, F.xxhash64("text").alias("text_hash"), _profile_udf(self.width, self.percent)(text).alias("p"))
        profiles = profiles.select(*keep, "text_hash", "p.*")
        # Profiles without signatures are small; signatures are shuffled once and few of them are kept.
        profiles = self.store.materialize("profiles", profiles)
        postings = self._postings(profiles)
        nodes = self._nodes(profiles, postings)
        stars = self._linked("stars", self._leader_pairs(postings), nodes)
        groups = connected_components(stars, lambda name, df: self.store.materialize(f"stars_{name}", df))
        others = self._linked("others", self._open_pairs(postings, nodes, groups), nodes)
        self.store.discard("open", "postings", "nodes")
        if others.limit(1).count():
            both = stars.unionByName(others)
            groups = connected_components(both, lambda name, df: self.store.materialize(f"all_{name}", df))
        found = profiles.select(*keep, F.col("n").alias("n_shingles"), "node")
        # Copies are one node.  Between two written tables, Spark can split the many rows of one.
        found = found.join(self.store.materialize("groups", groups), "node", "left")
        return found.select(*keep, "n_shingles", F.coalesce("component", "node").alias("group"))

    def _postings(self, profiles: DataFrame) -> DataFrame:
        """(signature, node) where nodes share a signature, without those that a node may do without."""
        pairs = F.explode(F.arrays_zip("signatures", "rooms")).alias("s")
        rows = profiles.select("node", pairs).select("node", F.col("s.signatures").alias("signature"), F.col("s.rooms").alias("room"))
        # A node has many signatures, so one signature can only hold a small share of all rows.
        same = Window.partitionBy("signature")
        shared = rows.withColumns({"low": F.min("node").over(same), "high": F.max("node").over(same)}).where("low < high")
        shared = self.store.materialize("shared", shared.drop("low", "high")).distinct()
        counted = shared.join(shared.groupBy("signature").count(), "signature")
        weak = F.shiftright("room", 16).bitwiseAND(1)
        order = Window.partitionBy("node", F.shiftright("room", 17)).orderBy(weak.desc(), F.desc("count"), "signature")
        kept = counted.withColumn("place", F.row_number().over(order)).where(F.col("place") > F.col("room").bitwiseAND(65535))
        postings = self.store.materialize("postings", kept.select("signature", "node", "count"))
        self.store.discard("shared")
        return postings

    def _nodes(self, profiles: DataFrame, postings: DataFrame) -> DataFrame:
        """Size, bitmap and one text hash of every node that has postings."""
        bits = [f"bits_{i}" for i in range(SKETCH_WORDS)]
        some = profiles.join(postings.select("node").distinct(), "node", "left_semi")
        one = some.groupBy("node").agg(F.min(F.struct("n", *bits, "text_hash")).alias("x"))
        return self.store.materialize("nodes", one.select("node", "x.*"))

    def _may_link(self, a: str, b: str) -> Column:
        """Whether sizes and bitmaps allow two nodes to be similar."""
        n = F.col(f"{a}.n") + F.col(f"{b}.n")
        smaller, larger = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
        bits = [F.bit_count(F.col(f"{a}.bits_{i}").bitwiseXOR(F.col(f"{b}.bits_{i}"))) for i in range(SKETCH_WORDS)]
        differ = reduce(lambda x, y: x + y, bits)
        return (smaller * 100 >= larger * self.percent) & (differ * (100 + self.percent) <= n * (100 - self.percent))

    def _leader_pairs(self, postings: DataFrame) -> DataFrame:
        weight = postings.groupBy("node").agg(F.sum("count").alias("weight"))
        weighed = postings.join(weight, "node")
        leaders = weighed.groupBy("signature").agg(F.max_by("node", F.struct("weight", "node")).alias("leader"))
        pairs = postings.join(leaders, "signature").where("node != leader")
        return pairs.select(F.least("node", "leader").alias("u"), F.greatest("node", "leader").alias("v")).distinct()

    def _open_pairs(self, postings: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
        """Pairs with a common signature that no link connects so far and that may be similar."""
        placed = postings.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        open_ = self.store.materialize("open", placed.join(mixed, "signature", "left_semi").join(nodes, "node"))
        a, b = open_.alias("a"), open_.alias("b")
        apart = (F.col("a.signature") == F.col("b.signature")) & (F.col("a.node") < F.col("b.node"))
        pairs = a.join(b, apart & (F.col("a.component") != F.col("b.component")) & self._may_link("a", "b"))
        return pairs.select(F.col("a.node").alias("u"), F.col("b.node").alias("v")).distinct()

    def _linked(self, name: str, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        """The pairs (u, v) that are similar, by overlaps counted per fragment and summed."""
        u, v = nodes.alias("a"), nodes.alias("b")
        pairs = pairs.join(u, F.col("u") == F.col("a.node")).join(v, F.col("v") == F.col("b.node")).where(self._may_link("a", "b"))
        both = (F.col("a.n") + F.col("b.n")).alias("sizes")
        pairs = self.store.materialize(f"{name}_pairs", pairs.select("u", "v", both))
        ends = pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct()
        wanted = self.store.materialize(f"{name}_texts", nodes.join(ends, "node", "left_semi").select("text_hash", "node"))
        # Two numbers a row: a list of this length may travel, and texts stay where they are; a longer one is shuffled.
        wanted = F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted
        texts = self.docs.select(F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
        texts = texts.join(wanted, "text_hash").dropDuplicates(["node"])
        parts = texts.select("node", F.posexplode(_parts_udf(self.width)("text")).alias("part", "shingles"))
        parts = self.store.materialize(f"{name}_parts", parts)
        left = parts.select(F.col("node").alias("u"), "part", F.col("shingles").alias("of_u"))
        right = parts.select(F.col("node").alias("v"), "part", F.col("shingles").alias("of_v"))
        overlaps = pairs.join(left, "u").join(right, ["v", "part"])
        overlaps = overlaps.groupBy("u", "v", "sizes").agg(F.sum(F.size(F.array_intersect("of_u", "of_v"))).alias("both"))
        similar = overlaps.where(F.col("both") * 100 >= (F.col("sizes") - F.col("both")) * self.percent)
        links = self.store.materialize(f"{name}_links", similar.select("u", "v"))
        self.store.discard(*(f"{name}_{part}" for part in ("pairs", "texts", "parts")))
        return links


def smallest_of_group(grouped: DataFrame, value: str, name: str, store: Store) -> DataFrame:
    """Add the smallest ``value`` of each ``group``; rows without a group keep their own."""
    grouped = store.materialize("grouped", grouped)
    smallest = store.materialize("smallest", grouped.where("group is not null").groupBy("group").agg(F.min(value).alias(name)))
    return grouped.join(smallest, "group", "left").withColumn(name, F.when(F.col("group").isNull(), F.col(value)).otherwise(F.col(name)))
