"""Short codes for vectors: each part of a vector is replaced by the number of the nearest codebook entry.

The codebooks are fitted by rounds of assigning all parts and averaging.  Vectors are kept in blocks, and
for each part position a block holds a tree of balls that is built once.  It is built from the middle: anchors far from each other
take the points nearest to them, pairs of anchors are merged upwards into ever larger balls, and each
anchor's own points are split in the same way.  A ball knows the sum and the number of its points.  In a
round, a ball gets the entries that its parent couldn't rule out and drops those that lie behind another
one for every place in the ball.  Once a single entry is left, all its points belong to it, and the
stored sum is added without looking at any of them.

All arithmetic that decides a result is in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.sources.store import Store

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: A component x is stored as floor(SCALE x), held within LIMIT so that distances stay whole numbers of 64 bits.
SCALE, LIMIT = 256, 1 << 26
#: Vectors in a block, and points that a ball isn't split below.
BLOCK, LEAF = 4096, 24
#: Doubles hold distances exactly while components stay below this.
_EXACT = 1 << 22


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each entry, exact."""
    if max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) < _EXACT:
        p, e = points.astype(np.float64), entries.astype(np.float64)
        return ((p * p).sum(1)[:, None] + (e * e).sum(1) - 2 * p @ e.T).astype(np.int64)
    return ((points[:, None, :] - entries) ** 2).sum(2)


def _anchored(points: np.ndarray) -> np.ndarray:
    """Which of about sqrt(n) anchors each point belongs to; one anchor if all points are equal."""
    owner, away = np.zeros(len(points), np.int64), np.linalg.norm(points - points[0], axis=1)
    anchors = points[:1]
    for new in range(1, int(np.sqrt(len(points))) + 1):
        far = int(away.argmax())
        if away[far] == 0:
            break
        # Only a point more than half as far from its anchor as the new anchor is can be nearer to the new one.
        apart = np.linalg.norm(anchors - points[far], axis=1)
        maybe = np.flatnonzero(away > apart[owner] / 2)
        there = np.linalg.norm(points[maybe] - points[far], axis=1)
        nearer = there < away[maybe]
        owner[maybe[nearer]], away[maybe[nearer]] = new, there[nearer]
        anchors = np.vstack([anchors, points[far]])
    return owner


def _grown(points: np.ndarray, rows: np.ndarray) -> np.ndarray | tuple:
    """A ball as a pair of balls, or as the rows of its points."""
    owner = _anchored(points[rows]) if len(rows) > LEAF else np.zeros(1)
    own = [rows[owner == a] for a in np.unique(owner)] if owner.any() else []
    if not own:
        return rows
    balls = [_grown(points, r) for r in own]
    centres = np.array([points[r].mean(0) for r in own])
    counts = np.array([len(r) for r in own], float)
    radii = np.array([np.linalg.norm(points[r] - c, axis=1).max() for r, c in zip(own, centres)])
    cost = np.linalg.norm(centres[:, None] - centres, axis=2) + radii[:, None] + radii
    np.fill_diagonal(cost, np.inf)
    for _ in range(len(balls) - 1):
        a, b = sorted(divmod(int(cost.argmin()), len(balls)))
        balls[a] = (balls[a], balls[b])
        centres[a] = (centres[a] * counts[a] + centres[b] * counts[b]) / (counts[a] + counts[b])
        counts[a], radii[a] = counts[a] + counts[b], cost[a, b] / 2
        cost[b], cost[:, b] = np.inf, np.inf
        alive = np.isfinite(cost[a])
        cost[a, alive] = cost[alive, a] = (np.linalg.norm(centres - centres[a], axis=1) + radii + radii[a])[alive]
    return balls[a]


def ball_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """``rows`` in tree order, and for each ball its range ``lo`` to ``hi`` there and its children, or -1."""
    rows, balls, waiting = [], [], [(_grown(points.astype(float), np.arange(len(points))), -1, 0)]
    lo = 0
    while waiting:  # depth first, so that a ball's rows lie together
        ball, parent, side = waiting.pop()
        if parent >= 0:
            balls[parent][2 + side] = len(balls)
        if isinstance(ball, tuple):
            waiting += [(ball[1], len(balls), 1), (ball[0], len(balls), 0)]
            balls.append([lo, -1, -1, -1])
        else:
            rows.append(ball)
            balls.append([lo, lo + len(ball), -1, -1])
            lo += len(ball)
    shape = np.array(balls, np.int32)
    for ball in shape[::-1]:
        if ball[2] >= 0:
            ball[1] = shape[ball[3], 1]
    return {"rows": np.concatenate(rows).astype(np.int32), **dict(zip(["lo", "hi", "left", "right"], shape.T.copy()))}


class Balls:
    """The points of one part position of a block, in the order of their tree."""

    def __init__(self, points: np.ndarray, tree: dict[str, np.ndarray]):
        self.points, self.tree = points[tree["rows"]], tree
        lo, hi = tree["lo"], tree["hi"]
        running = np.vstack([np.zeros_like(self.points[:1]), self.points.cumsum(0)])
        self.sums, self.counts = running[hi] - running[lo], hi - lo
        self.centres = self.sums / self.counts[:, None]
        self.radii = np.array([np.linalg.norm(self.points[a:b] - c, axis=1).max() for a, b, c in zip(lo, hi, self.centres)])

    def owned(self, entries: np.ndarray) -> Iterator[tuple[int, int | np.ndarray]]:
        """Balls with the one entry that owns them, and leaves with the entries of each of their points."""
        between = np.linalg.norm(entries[:, None] - entries.astype(float), axis=2)
        balls, left = np.zeros(1, int), np.ones((1, len(entries)), bool)
        while len(balls):
            away = ((self.centres[balls][:, None] - entries) ** 2).sum(2)
            best = np.where(left, away, np.inf).argmin(1)
            lead = away - away[np.arange(len(balls)), best][:, None]
            # Rounding must never drop an entry that is as near as the best: it may have the lower number.
            left &= lead <= 2 * self.radii[balls][:, None] * between[best] + 1e-6 * (1 + away)
            whole = left.sum(1) == 1
            yield from zip(balls[whole].tolist(), best[whole].tolist())
            inner = self.tree["left"][balls] >= 0
            for ball, some in zip(balls[~whole & ~inner], left[~whole & ~inner]):
                listed = np.flatnonzero(some)
                yield int(ball), listed[distances(self.points_of(ball), entries[listed]).argmin(1)]
            split = ~whole & inner
            balls, left = np.concatenate([self.tree["left"][balls[split]], self.tree["right"][balls[split]]]), np.vstack([left[split]] * 2)

    def points_of(self, ball: int) -> np.ndarray:
        return self.points[self.tree["lo"][ball] : self.tree["hi"][ball]]

    def add_to(self, totals: np.ndarray, entries: np.ndarray) -> None:
        """Add the number of points of each entry, and their sums, to the columns of ``totals``."""
        for ball, entry in self.owned(entries):
            if isinstance(entry, int):
                totals[entry, 0] += self.counts[ball]
                totals[entry, 1:] += self.sums[ball]
            else:
                np.add.at(totals[:, 0], entry, 1)
                np.add.at(totals[:, 1:], entry, self.points_of(ball))

    def assigned(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each point and its squared distance, in the order that the points came in."""
        chosen, out = np.empty(len(self.points), np.int64), np.empty((2, len(self.points)), np.int64)
        for ball, entry in self.owned(entries):
            chosen[self.tree["lo"][ball] : self.tree["hi"][ball]] = entry
        out[:, self.tree["rows"]] = chosen, ((self.points - entries[chosen]) ** 2).sum(1)
        return out[0], out[1]


_TREE = "array<struct<points: array<int>, rows: array<int>, lo: array<int>, hi: array<int>, left: array<int>, right: array<int>>>"
_INTS = pa.list_(pa.int32())
_TREES = pa.list_(pa.struct([(name, _INTS) for name in ("points", "rows", "lo", "hi", "left", "right")]))


def _block_of(batch: pa.RecordBatch) -> pa.RecordBatch:
    """One row: the kept columns as lists, and a tree for each part position."""
    vectors = np.asarray(batch["whole"].flatten()).reshape(len(batch), -1)
    trees = []
    for points in np.split(vectors, PARTS, axis=1):
        trees.append({"points": points.ravel(), **ball_tree(points.astype(np.int64))})
    lists = [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch[c]) for c in ("id", "label")]
    return pa.RecordBatch.from_arrays([*lists, pa.array([trees], _TREES)], names=["id", "label", "parts"])


def _balls(parts: pa.ListScalar) -> Iterator[Balls]:
    for part in parts.values:
        tree = {name: np.asarray(part[name].values) for name in ("rows", "lo", "hi", "left", "right")}
        points = np.asarray(part["points"].values).astype(np.int64)
        yield Balls(points.reshape(len(tree["rows"]), -1), tree)


class VectorCodes:
    """Codebooks for the vectors of a table, and the code of each of its rows.

    Rows are left out if their vector is null, empty, holds a null or a component that isn't finite, or
    has another length than the vector of the smallest kept ``id``.  A length that ``PARTS`` doesn't
    divide is an error.  With fewer rows than ``ENTRIES`` there are as many entries as rows.
    """

    def __init__(self, vectors: DataFrame, store: Store, *, id: str, vector: str, label: str):
        usable = F.size(vector) > 0
        usable &= F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        scaled = F.transform(vector, lambda x: F.greatest(F.least(F.floor(SCALE * x.cast("double")), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int"))
        kept = vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(id).alias("id"), F.col(label).alias("label"), scaled.alias("whole"))
        first = [r["whole"] for r in kept.orderBy(F.asc_nulls_last("id"), "whole").limit(ENTRIES).collect()]
        width = len(first[0]) if first else PARTS
        if width % PARTS:
            raise ValueError(f"vectors of {width} components can't be cut into {PARTS} equal parts")
        self.codebooks = np.array([v for v in first if len(v) == width], np.int64).reshape(-1, PARTS, width // PARTS).swapaxes(0, 1)
        types = {c: kept.schema[c].dataType.simpleString() for c in ("id", "label")}
        self.types, self.store = types, store

        def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), BLOCK):
                    yield _block_of(batch.slice(start, BLOCK))

        columns = f"id array<{types['id']}>, label array<{types['label']}>, parts {_TREE}"
        self.blocks = store.materialize("blocks", kept.where(F.size("whole") == width).mapInArrow(blocks, columns))

    def fit(self, rounds: int = ROUNDS) -> None:
        """Move each entry to the mean of its parts, rounded down; an entry without parts stays."""
        for _ in range(rounds):
            codebooks = self.codebooks

            def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                found = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
                for batch in batches:
                    for parts in batch["parts"]:
                        for part, balls in enumerate(_balls(parts)):
                            balls.add_to(found[part], codebooks[part])
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], names=["cell", "total"])

            summed = self.blocks.select("parts").mapInArrow(totals, "cell long, total long").groupBy("cell").agg(F.sum("total").alias("total"))
            found = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
            for cell, total in summed.collect():
                found.flat[cell] = total
            used = found[:, :, :1]
            self.codebooks = np.where(used > 0, found[:, :, 1:] // np.maximum(used, 1), codebooks)

    def codebooks_sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.codebooks.ravel().tolist())).encode()).hexdigest()

    def codes(self) -> DataFrame:
        """``id``, ``label``, ``code`` (two hexadecimal digits a part) and ``error``, the summed squared distances."""
        codebooks = self.codebooks

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for k, parts in enumerate(batch["parts"]):
                    found = [balls.assigned(entries) for balls, entries in zip(_balls(parts), codebooks)]
                    codes = np.stack([f[0] for f in found], 1).astype(np.uint8)
                    text = pa.array([row.tobytes().hex() for row in codes])
                    columns = [batch["id"][k].values, batch["label"][k].values, text, pa.array(sum(f[1] for f in found))]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "label", "code", "error"])

        return self.blocks.mapInArrow(encode, f"id {self.types['id']}, label {self.types['label']}, code string, error long")
