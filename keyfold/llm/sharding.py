"""Shards along a Hilbert curve, so that filters on several columns each skip most files.

Every dimension is quantised at its own quantiles, the cells are put in the order in which a Hilbert
curve visits them, and the rows in that order are cut into runs of equal count.  Neighbours on the
curve are neighbours in every dimension, so each shard spans a small range of all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.sources.store import Store

#: Quantised values of a dimension have this many bits.
BITS = 5


def text_rank(text: Column) -> Column:
    """A number that orders texts by their first seven bytes."""
    head = F.hex(F.substring(text.cast("binary"), 1, 7))
    return F.conv(F.rpad(head, 14, "0"), 16, 10).cast("double")


def quantised(df: DataFrame, dimensions: dict[str, Column], bits: int = BITS) -> DataFrame:
    """Replace each dimension, a number, by the count of quantiles up to it; nulls come first.

    The quantiles are measured over all rows: at most 2 ** bits - 1 numbers a dimension.
    """
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    cuts = df.select([F.percentile_approx(x, shares, 10_000).alias(name) for name, x in dimensions.items()]).first()

    def above(name: str, x: Column) -> Column:
        steps = [F.when(x >= F.lit(c), 1).otherwise(0) for c in sorted(set(cuts[name] or []))]
        return reduce(lambda a, b: a + b, steps, F.lit(0))

    return df.withColumns({name: above(name, x) for name, x in dimensions.items()})


def with_curve_index(df: DataFrame, axes: list[str], bits: int = BITS) -> DataFrame:
    """Add ``curve``: the position on a Hilbert curve of the cell whose coordinates are ``axes``.

    The coordinates, of ``bits`` bits each, are rotated and reflected from the largest cubes down,
    then Gray-coded, and their bits interleaved.  Each step is a projection of its own, so that no
    expression is repeated inside the next one.
    """
    x = [f"_axis_{i}" for i in range(len(axes))]
    df = df.withColumns({c: F.col(a).cast("long") for c, a in zip(x, axes, strict=True)})
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for c in x:
            inside = F.col(c).bitwiseAND(1 << level) != 0
            if c == x[0]:
                df = df.withColumn(c, F.when(inside, F.col(c).bitwiseXOR(F.lit(low))).otherwise(F.col(c)))
                continue
            differ = F.col(x[0]).bitwiseXOR(F.col(c)).bitwiseAND(low)
            change = F.when(inside, F.lit(low)).otherwise(differ)
            df = df.withColumns(
                {
                    x[0]: F.col(x[0]).bitwiseXOR(change),
                    c: F.when(inside, F.col(c)).otherwise(F.col(c).bitwiseXOR(differ)),
                }
            )
    for before, c in zip(x, x[1:], strict=False):
        df = df.withColumn(c, F.col(c).bitwiseXOR(F.col(before)))
    flips = [
        F.when(F.col(x[-1]).bitwiseAND(1 << level) != 0, F.lit((1 << level) - 1)).otherwise(F.lit(0))
        for level in range(1, bits)
    ]
    df = df.withColumn("_flip", reduce(lambda a, b: a.bitwiseXOR(b), flips, F.lit(0)))
    bit = [
        F.shiftleft(F.shiftright(F.col(c).bitwiseXOR(F.col("_flip")), level).bitwiseAND(1), level * len(x) + len(x) - 1 - i)
        for level in range(bits)
        for i, c in enumerate(x)
    ]
    return df.withColumn("curve", reduce(lambda a, b: a.bitwiseOR(b), bit)).drop("_flip", *x)


def cut_into_shards(df: DataFrame, store: Store, n_shards: int, order: str = "curve") -> DataFrame:
    """Add ``shard`` and ``slot``: rows in ``order``, cut into runs whose counts differ by one at most.

    The rows are range-partitioned and written once in that order.  Positions then follow from the
    row counts of the partitions, so no task sees more than its own range; ties are broken by where
    a row was read, which also lets a value that many rows share spread over partitions.
    """
    ranged = (
        df.withColumn("_read", F.monotonically_increasing_id())
        .repartitionByRange(order, "_read")
        .sortWithinPartitions(order, "_read")
        .withColumn("_at", F.monotonically_increasing_id())
    )
    rows = store.materialize("in_order", ranged.drop("_read")).withColumn("_part", F.shiftright("_at", 33))
    counts = rows.groupBy("_part").count()
    # One row per partition of the written table, so the window is small however many rows there are.
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("count").over(Window.partitionBy())
    parts = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_before"), total.alias("_n"))
    position = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    size, larger = F.floor(F.col("_n") / n_shards), F.col("_n") % n_shards
    in_larger = position < larger * (size + 1)
    shard = F.when(in_larger, F.floor(position / (size + 1))).otherwise(larger + F.floor((position - larger * (size + 1)) / size))
    first = F.col("shard") * size + F.least(F.col("shard"), larger)
    return (
        rows.join(F.broadcast(parts), "_part")
        .withColumn("shard", shard.cast("int"))
        .withColumn("slot", (position - first).cast("long"))
        .drop("_part", "_at", "_before", "_n")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a folder of Parquet files for each shard, its rows in the order of their slots.

    A new ``path`` only: nothing that exists is replaced.
    """
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
