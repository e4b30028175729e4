"""Order statistics and consecutive numbering over large columns without a global sort.

Both work from a histogram of the column over fixed-width ranges: the histogram has one row per
non-empty range, so it stays small however large the column is, and only the rows of one range
(for a quantile) or of each range separately (for numbering) are ever sorted together.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.operators.scan import Buckets


def discrete_quantile(values: DataFrame, column: str, q: float, rows_per_bucket: int = 1 << 20) -> int | None:
    """The smallest value v with at least a share ``q`` of the rows <= v (SQL ``percentile_disc``).

    ``values`` should already hold the population (for example distinct seq values).
    """
    stats = values.agg(F.min(column).alias("lo"), F.max(column).alias("hi"), F.count(column).alias("n")).first()
    n = stats["n"]
    if not n:
        return None
    rank = max(1, math.ceil(q * n))  # 1-based rank of the answer
    b = Buckets.from_stats(stats["lo"], stats["hi"], n, rows_per_bucket)
    hist = values.groupBy(b.of(column).alias("b")).agg(F.count(column).alias("n")).orderBy("b").collect()
    seen = 0
    for row in hist:
        if seen + row["n"] >= rank:
            inside = values.where(b.of(column) == row["b"]).orderBy(column).select(column)
            return inside.offset(rank - seen - 1).first()[0]
        seen += row["n"]
    return None


def number_rows(df: DataFrame, order: Sequence[str], *, start: int, bucket_column: str, buckets: Buckets, name: str = "seq") -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in ``order``.

    ``bucket_column`` is a BIGINT that is non-decreasing in ``order`` (its first column, or
    that as microseconds); rows are numbered per range of it, offset by the counts of all
    earlier ranges.  The offsets come from a window over the per-range counts, which has one
    row per non-empty range.
    """
    b = buckets.of(bucket_column)
    with_b = df.withColumn("__b", b)
    counts = with_b.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__b",
        (F.sum("__n").over(Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    inside = Window.partitionBy("__b").orderBy(*order)
    numbered = with_b.join(offsets, "__b").withColumn(
        name, F.lit(start).cast("long") + F.col("__off") + F.row_number().over(inside) - F.lit(1)
    )
    return numbered.drop("__b", "__off")
