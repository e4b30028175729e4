"""The state of a key just before each row of a keyed, ordered log, computed without hot partitions.

Many catalog questions have the form "what was the last X on this key before this row?":
whether a key exists when a create arrives, which brand version was stored when a product
command was processed, when the next change of a key happened.  All of them are a running
"last non-null value" per key in log order.

A plain ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key into one task, and one
key may hold a large share of the log.  ``state_before`` therefore splits large keys into ranges
of the order column ("buckets"):

1. rows are counted per hash of their key, which shows where large keys can be; rows there get
   ``bucket = order div width``, and every other key stays whole;
2. of the split keys, a partial aggregation over the rows that set a value gives, per (key, bucket),
   the last non-null value of each column, and a hash aggregation lists the (key, bucket) pairs present;
3. a window over those summaries (at most two rows per key and bucket, plus one initial row per
   key) carries the state into the start of each bucket;
4. the carried-in states join the rows as the first ones of their bucket, and a window over
   (key, bucket) finishes the scan inside the bucket.

Rows of one large key spread over as many tasks as it has buckets, the only full shuffle of the input
is the one on (key, bucket), and the result is exact for any bucket width.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target number of log rows per bucket.  A key holding a third of the log then still splits
# into tasks of about a third of this many rows.
DEFAULT_ROWS_PER_BUCKET = 1 << 20


# Hashes of keys that rows are counted by, to find large keys.
KEY_HASHES = 4096

# Beyond this many stretches of their own width, ranges are left as uneven as they are.
MOST_STRETCHES = 200


@dataclass(frozen=True)
class Buckets:
    """Ranges of the order column that a scan splits keys into, each of about the same number of rows.

    ``stretches`` lists where ranges of another width begin: ``(start, width, number of the first)``.
    ``single`` marks an input small enough (at most ``rows_per_bucket`` rows) that no key can be
    large; scans then use one window per key instead of the bucketed plan.
    """

    stretches: tuple[tuple[int, int, int], ...] = ((0, 1, 0),)
    single: bool = False
    mirrored: bool = False
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET

    @staticmethod
    def measure(
        frames: Iterable[DataFrame],
        column: str = "seq",
        rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    ) -> Buckets:
        """Choose ranges by how the values of ``column`` lie over ``frames``.

        One small aggregation job reads only that column (pruned at the Parquet scan).  Inputs of more
        than one range are counted per range, and crowded ranges are cut again, so a few outlying
        values don't leave all others in one range.
        """
        cols = None
        for f in frames:
            part = f.select(F.col(column).cast("long").alias("o"))
            cols = part if cols is None else cols.unionByName(part)
        if cols is None:
            return Buckets(single=True)
        row = cols.agg(F.min("o").alias("lo"), F.max("o").alias("hi"), F.count("o").alias("n")).first()
        buckets = Buckets.from_stats(row["lo"], row["hi"], row["n"], rows_per_bucket)
        while not buckets.single and len(buckets.stretches) < MOST_STRETCHES:
            per_range = cols.groupBy(buckets.of("o").alias("b")).agg(F.min("o").alias("lo"), F.max("o").alias("hi"), F.count("o").alias("n"))
            crowded = per_range.where((F.col("n") > 4 * rows_per_bucket) & (F.col("lo") < F.col("hi"))).orderBy("lo").limit(MOST_STRETCHES).collect()
            if not crowded:
                break
            buckets = buckets._cut([(r["lo"], r["hi"], r["n"]) for r in crowded], rows_per_bucket)
        return buckets

    @staticmethod
    def from_stats(lo: int | None, hi: int | None, n: int, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Buckets:
        """Ranges of equal width for ``n`` values that lie evenly between ``lo`` and ``hi``."""
        if not n or lo is None or hi is None:
            return Buckets(single=True)
        return Buckets(((int(lo), _width(int(lo), int(hi), n, rows_per_bucket), 0),), n <= rows_per_bucket, rows_per_bucket=rows_per_bucket)

    def _cut(self, crowded: list[tuple[int, int, int]], rows_per_bucket: int) -> Buckets:
        starts = {start: width for start, width, _ in self.stretches}
        for lo, hi, n in crowded:
            around = max((s for s in starts if s <= lo), default=min(starts))
            # Behind the crowded range, the old width goes on, unless another stretch begins there.
            starts.setdefault(hi + 1, starts[around])
            starts[lo] = _width(lo, hi, n, rows_per_bucket)
        ordered = sorted(starts.items())
        numbered, first = [(*ordered[0], 0)], (ordered[1][0] - 1) // ordered[0][1] + 1
        for (start, width), (end, _) in zip(ordered[1:], [*ordered[2:], ordered[-1]]):
            numbered.append((start, width, first))
            first += -(-(end - start) // width)
        return replace(self, stretches=tuple(numbered))

    def backwards(self) -> Buckets:
        """The same ranges for a scan over the negated order column."""
        return replace(self, mirrored=not self.mirrored)

    def finer(self, parts: int) -> Buckets:
        """Ranges that hold about one of ``parts`` of the rows each."""
        starts, numbered, first = self.stretches, [], 0
        for k, (start, width, _) in enumerate(starts):
            width = max(1, width // parts)
            # The first stretch is numbered from zero of the column, also below its start.
            if k == 1:
                first = (start - 1) // numbered[0][1] + 1
            numbered.append((start, width, first))
            if 0 < k < len(starts) - 1:
                first += -(-(starts[k + 1][0] - start) // width)
        return replace(self, stretches=tuple(numbered), rows_per_bucket=max(1, self.rows_per_bucket // parts))

    def of(self, column: str) -> Column:
        """Bucket of each row, monotone in the order column."""
        value = f"(-`{column}`)" if self.mirrored else f"`{column}`"
        bucket = f"{value} div {self.stretches[0][1]}"
        if len(self.stretches) > 1:
            later = [f"WHEN {value} >= {start} THEN {first} + ({value} - {start}) div {width}" for start, width, first in self.stretches[:0:-1]]
            bucket = f"CASE {' '.join(later)} ELSE {bucket} END"
        return F.expr(f"-({bucket})" if self.mirrored else bucket)


def _width(lo: int, hi: int, n: int, rows_per_bucket: int) -> int:
    span = hi - lo + 1
    return int(max(1, min(-(-span * max(1, rows_per_bucket) // n), 1 << 62)))


def state_before(
    events: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    *,
    buckets: Buckets,
    initial: DataFrame | None = None,
    dedupe: bool = True,
) -> DataFrame:
    """Add ``prev_<name>``: the last non-null ``values[name]`` among earlier rows of the same key.

    ``events``  rows with non-null ``keys``; ordered by ``order`` (the first order column is a
                BIGINT used for bucketing; later ones break ties).
    ``values``  column expressions evaluated per row; null means "this row does not change it".
                Wrap a value in a struct when a deliberate null must be carried (a deletion).
    ``initial`` optional state before the first row: ``keys`` plus one column per value name,
                at most one row per key.
    ``dedupe``  drop rows repeating the full order tuple of an earlier row of the same key
                (redelivered copies); otherwise copies each get their own output row.

    "Earlier" means strictly before in ``order``: a row never sees itself or a copy of itself.
    Inputs of more than one bucket are read once at once, to count the rows per hash of their key.
    """
    keys = list(keys)
    order = list(order)
    names = list(values)
    if buckets.single:
        if initial is not None:
            # only keys the events touch need their initial state (a large table, a small batch)
            initial = initial.join(events.select(*keys).distinct(), keys, "left_semi")
        return _state_before_one_window(events, keys, order, values, initial, dedupe)

    start = initial.select(*keys, *names) if initial is not None else None
    place = F.pmod(F.xxhash64(*keys), F.lit(KEY_HASHES))
    per_place = events.groupBy(place.alias("place")).count()
    large = [r["place"] for r in per_place.where(F.col("count") > buckets.rows_per_bucket).collect()]
    if not large:
        return _state_before_one_window(events, keys, order, values, start, dedupe)

    whole = F.lit(0).cast("long")
    ev = events.withColumn("__b", F.when(place.isin(large), buckets.of(order[0])).otherwise(whole).cast("long"))
    split = ev.where(place.isin(large)).select(*keys, "__b", F.struct(*[F.col(o) for o in order]).alias("__o"), *[values[n].alias(n) for n in names])
    carry = carried_in(split, split, keys, names, start.where(place.isin(large)) if start is not None else None)
    if start is not None:
        carry = carry.unionByName(start.where(~place.isin(large)).withColumn("__b", whole))
    return _state_before_one_window(ev, [*keys, "__b"], order, values, carry, dedupe).drop("__b")


def carried_in(present: DataFrame, changes: DataFrame, keys: Sequence[str], names: Sequence[str], initial: DataFrame | None = None) -> DataFrame:
    """The state at the start of each bucket: ``keys``, ``__b`` and the last non-null value of ``names`` before it.

    ``present`` lists the ``keys`` and ``__b`` asked for, ``changes`` has also ``__o``, the order of its rows, and
    the values, ``initial`` those from before all buckets.
    """
    # Which (key, bucket) pairs occur: a hash aggregation over every row, with a tiny output.
    marks = present.select(*keys, "__b").distinct().withColumn("__kind", F.lit(0))
    # The last value per (key, bucket), over only the rows that set one (for lookups: the table's
    # changes, not the requests).
    setting = changes.where(F.coalesce(*[F.when(F.col(n).isNotNull(), True) for n in names]))
    summary = setting.groupBy(*keys, "__b").agg(*[F.max_by(n, F.when(F.col(n).isNotNull(), F.col("__o"))).alias(n) for n in names])
    marks = marks.unionByName(summary.withColumn("__kind", F.lit(1)), allowMissingColumns=True)
    if initial is not None:
        marks = marks.unionByName(initial.select(*keys, F.lit(None).cast("long").alias("__b"), F.lit(1).alias("__kind"), *names))
    # A bucket's marker sorts before its own summary, so it carries only earlier buckets' state.
    across = Window.partitionBy(*keys).orderBy(F.col("__b").asc_nulls_first(), "__kind").rowsBetween(Window.unboundedPreceding, -1)
    carry = marks.select(*keys, "__b", "__kind", *[F.last(n, ignorenulls=True).over(across).alias(n) for n in names])
    return carry.where("__kind = 0").drop("__kind")


def _state_before_one_window(
    events: DataFrame,
    keys: list[str],
    order: list[str],
    values: Mapping[str, Column],
    initial: DataFrame | None,
    dedupe: bool,
) -> DataFrame:
    """``state_before`` where no key is large: one window per key.

    Initial rows join the events with null order columns, so they sort first in their key.
    """
    names = list(values)
    v = {n: f"__v_{n}" for n in names}
    cols = events.columns
    ev = events.select("*", *[values[n].alias(v[n]) for n in names], F.lit(False).alias("__init"))
    if initial is not None:
        init = initial.select(*keys, *[F.col(n).alias(v[n]) for n in names], F.lit(True).alias("__init"))
        ev = ev.unionByName(init, allowMissingColumns=True)
    order_tuple = F.struct(*[F.col(o) for o in order])
    w = Window.partitionBy(*keys).orderBy(*[F.col(o).asc_nulls_first() for o in order])
    if dedupe:
        first_copy = F.coalesce(F.lag(order_tuple).over(w) != order_tuple, F.lit(True)) | F.col("__init")
        ev = ev.withColumn("__first", first_copy).where("__first").drop("__first")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = ev.select(
        *cols, "__init", *[F.last(v[n], ignorenulls=True).over(before).alias(f"prev_{n}") for n in names]
    )
    return out.where(~F.col("__init")).drop("__init")
