"""Vector codes compared with plain rounds of assigning and averaging."""

import hashlib

import numpy as np
import pytest

from keyfold.llm import vector_codes
from keyfold.llm.vector_codes import Balls, VectorCodes, ball_tree, distances
from keyfold.sources.store import Store


def plain_codes(rows, rounds=2):
    """``rows`` of (id, vector of whole numbers), ascending by id."""
    parts = np.stack([np.array(v).reshape(16, -1) for _, v in rows], 1).astype(object)
    books = parts[:, :64].copy()
    for r in range(rounds + 1):
        away = [((p[:, None] - b[None]) ** 2).sum(2) for p, b in zip(parts, books)]
        near = [np.array([row.tolist().index(min(row)) for row in a]) for a in away]
        if r < rounds:
            for part in range(16):
                for e in range(len(books[part])):
                    own = parts[part][near[part] == e]
                    if len(own):
                        books[part][e] = [int(x) // len(own) for x in own.sum(0)]
    codes = {i: "".join(f"{near[p][k]:02x}" for p in range(16)) for k, (i, _) in enumerate(rows)}
    errors = {i: sum(min(away[p][k]) for p in range(16)) for k, (i, _) in enumerate(rows)}
    return codes, errors, hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()


@pytest.mark.parametrize("points", [
    np.random.default_rng(1).normal(0, 60, (3000, 4)).astype(int),
    np.random.default_rng(2).integers(0, 3, (2000, 2)),
    np.zeros((500, 3), int),
    np.random.default_rng(3).integers(-(1 << 26), 1 << 26, (700, 4)),
    np.array([[5, 6]]),
])
def test_balls_give_each_point_its_nearest_entry(points):
    entries = np.vstack([points[:40], points[:3]])
    balls = Balls(points.astype(np.int64), ball_tree(points))
    away = ((points[:, None].astype(np.int64) - entries) ** 2).sum(2)
    assert (distances(points.astype(np.int64), entries) == away).all()
    chosen, error = balls.assigned(entries)
    assert (chosen == away.argmin(1)).all() and (error == away.min(1)).all()
    totals = np.zeros((len(entries), points.shape[1] + 1), np.int64)
    balls.add_to(totals, entries)
    for e in range(len(entries)):
        own = points[away.argmin(1) == e]
        assert totals[e].tolist() == [len(own), *own.sum(0)]


def test_most_points_are_never_looked_at():
    # Well separated groups, as real vectors have: whole balls fall to one entry.
    rng = np.random.default_rng(4)
    points = (rng.integers(-20, 20, (30, 4)) * 100)[rng.integers(0, 30, 4000)] + rng.integers(-9, 9, (4000, 4))
    balls = Balls(points, ball_tree(points))
    single = sum(balls.counts[b] for b, e in balls.owned(points[:64]) if isinstance(e, int))
    assert single > 0


def test_equals_plain_rounds(spark, scratch, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 128)
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.3, (600, 64)).astype(np.float32)
    vectors[300:330] = vectors[0]
    vectors[5, :8] = [1e30, -1e30, 0, 0, 70000, 0, 0, 0]
    rows = [(int(i), v.tolist(), int(i) % 5 if i % 7 else None, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [], 1, "x"), (902, [None] * 64, 1, "x"), (903, [float("nan")] * 64, 1, "x"),
           (904, [float("inf")] + [0.0] * 63, 1, "x"), (905, [0.0] * 32, 1, "x")]
    table = spark.createDataFrame(rows[::-1] + odd, "vec_id long, embedding array<float>, label int, code string").repartition(3)
    fitted = VectorCodes(table, Store(spark, scratch), id="vec_id", vector="embedding", label="label")
    fitted.fit()
    whole = [(i, [max(-vector_codes.LIMIT, min(vector_codes.LIMIT, int(np.floor(256.0 * x)))) for x in v]) for i, v, _, _ in rows]
    codes, errors, digest = plain_codes(whole)
    assert fitted.codebooks_sha256() == digest
    got = fitted.codes().collect()
    assert {r["id"]: r["code"] for r in got} == codes and {r["id"]: r["error"] for r in got} == errors
    assert {r["id"]: r["label"] for r in got} == {i: label for i, _, label, _ in rows}


def test_few_or_no_vectors(spark, scratch):
    schema = "vec_id long, embedding array<float>, label int"
    for name, rows in (("none", []), ("null", [(1, None, 1)]), ("two", [(1, [0.5] * 16, 1), (2, [-0.5] * 16, None)])):
        fitted = VectorCodes(spark.createDataFrame(rows, schema), Store(spark, f"{scratch}/{name}"), id="vec_id", vector="embedding", label="label")
        fitted.fit()
        assert [r["error"] for r in fitted.codes().collect()] == [0] * (2 if name == "two" else 0)
    with pytest.raises(ValueError):
        VectorCodes(spark.createDataFrame([(1, [0.5] * 17, 1)], schema), Store(spark, f"{scratch}/17"), id="vec_id", vector="embedding", label="label")
