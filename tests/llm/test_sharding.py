"""Shards along a Hilbert curve: the curve's defining property, equal runs, and files that filters can skip."""

from itertools import product

from pyspark.sql import functions as F

from keyfold.llm import sharding
from keyfold.sources.store import Store


def test_the_curve_visits_every_cell_and_moves_one_step_at_a_time(spark):
    for n_axes, bits in [(2, 3), (3, 2)]:
        axes = [f"a{i}" for i in range(n_axes)]
        cells = spark.createDataFrame(list(product(range(1 << bits), repeat=n_axes)), ", ".join(f"{a} int" for a in axes))
        rows = sharding.with_curve_index(cells, axes, bits).orderBy("curve").collect()
        assert [r["curve"] for r in rows] == list(range(1 << (bits * n_axes)))
        for a, b in zip(rows, rows[1:], strict=False):
            assert sum(abs(a[x] - b[x]) for x in axes) == 1


def test_shards_are_equal_and_slots_have_no_gaps(spark):
    rows = [(i, None if i % 7 == 0 else f"s{i % 5}", i * i % 97) for i in range(403)] + [(5, "hot", 1)] * 200
    df = spark.createDataFrame(rows, "doc_id long, source string, n_chars long").withColumn("shard", F.lit("taken"))
    cells = sharding.quantised(df, {"x": sharding.text_rank(F.col("source")), "y": F.col("n_chars")})
    got = sharding.cut_into_shards(
        sharding.with_curve_index(cells, ["x", "y"]), Store.new_run(spark, "test_shards"), 8
    ).collect()
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert sorted(slots) == list(range(8)) and len(got) == 603
    assert {len(s) for s in slots.values()} == {75, 76}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_fewer_rows_than_shards_and_none(spark):
    df = spark.createDataFrame([(1, 3), (2, 1)], "doc_id long, curve long")
    got = sharding.cut_into_shards(df, Store.new_run(spark, "test_shards"), 5).collect()
    assert sorted((r["doc_id"], r["shard"], r["slot"]) for r in got) == [(1, 1, 0), (2, 0, 0)]
    assert sharding.cut_into_shards(df.limit(0), Store.new_run(spark, "test_shards"), 5).count() == 0


def test_filters_on_either_dimension_touch_few_shards(spark, scratch):
    df = spark.range(4096).select("id", (F.col("id") % 64).alias("a"), F.floor(F.col("id") / 64).alias("b"))
    cells = sharding.with_curve_index(sharding.quantised(df, {"x": F.col("a"), "y": F.col("b")}), ["x", "y"])
    sharding.write_shards(sharding.cut_into_shards(cells, Store.new_run(spark, "test_shards"), 16), f"{scratch}/shards")
    stored = spark.read.parquet(f"{scratch}/shards")
    assert stored.count() == 4096
    for column in ("a", "b"):
        assert stored.where(F.col(column) < 8).select("shard").distinct().count() <= 5
