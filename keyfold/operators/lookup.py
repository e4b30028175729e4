"""Lookups of request rows in a keyed table: as of each request's log position, or in a fixed snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyfold.operators.scan import Buckets, carried_in, state_before

# Lookups in several tables cut the log into so many times more ranges than a scan cuts large keys.
FINER = 16


def asof_lookup(
    requests: DataFrame,
    changes: DataFrame,
    *,
    key: Column,
    buckets: Buckets,
    initial: DataFrame | None = None,
    stored: str = "stored",
) -> DataFrame:
    """Add ``stored``: the table value at ``key`` just before each request's ``seq`` (null if absent).

    ``requests`` rows with a ``seq`` column; redelivered copies (same seq and key) are kept once.
    ``changes``  changelog ``(seq, key, value)`` of the table; a null value removes the key.
    ``initial``  ``(key, value)`` as the table stood before every change.

    A change at a lower seq is visible, one at the same or a higher seq is not, so a later change
    of the table never alters an earlier answer.  Rows with a null ``key`` expression are looked
    up under '' by callers that coalesce; here they are never found.
    """
    req_cols = requests.columns
    req = requests.withColumn("__key", key).withColumn("__kind", F.lit(0)).where(F.col("__key").isNotNull())
    ch = changes.select(
        F.col("seq"),
        F.col("key").alias("__key"),
        F.lit(1).alias("__kind"),
        F.struct(F.col("value").alias("v")).alias("__state"),
    )
    both = req.withColumn("__state", F.lit(None).cast(ch.schema["__state"].dataType)).unionByName(
        ch, allowMissingColumns=True
    )
    init = None
    if initial is not None:
        init = initial.select(F.col("key").alias("__key"), F.struct(F.col("value").alias("v")).alias("state"))
    scanned = state_before(
        both,
        keys=["__key"],
        order=["seq", "__kind"],
        values={"state": F.col("__state")},
        buckets=buckets,
        initial=init,
    )
    return scanned.where(F.col("__kind") == 0).select(*req_cols, F.col("prev_state").getField("v").alias(stored))


@dataclass(frozen=True)
class Lookup:
    """A table to look up: its changelog ``(seq, key, value)``, the ``key`` of a request in it, and what to call the value found."""

    stored: str
    key: Column
    changes: DataFrame
    initial: DataFrame | None = None


def asof_lookups(requests: DataFrame, lookups: Sequence[Lookup], *, buckets: Buckets, keep_misses: bool = True) -> DataFrame:
    """``asof_lookup`` in several tables, one after another; without ``keep_misses`` only requests found in all remain.

    Large inputs are cut into ranges of ``seq``.  What each table held at the start of a range joins the requests
    and changes in it, so all lookups of a range happen in one place and the requests are shuffled once.
    """
    cols = requests.columns
    if buckets.single:
        for x in lookups:
            requests = asof_lookup(requests, x.changes, key=x.key, buckets=buckets, initial=x.initial, stored=x.stored)
            requests = requests if keep_misses else requests.where(F.col(x.stored).isNotNull())
        return requests

    piece = buckets.finer(FINER).of("seq").cast("long").alias("__b")
    asked = requests.select("*", piece, F.lit(0).alias("__kind"), *[x.key.alias(f"__key_{x.stored}") for x in lookups])
    asked = asked.where(reduce(Column.__and__, [F.col(f"__key_{x.stored}").isNotNull() for x in lookups]))
    # The keys of requests are found again from their columns, so they needn't be shuffled.
    rows = asked.select(*cols, "__b", "__kind")
    for x in lookups:
        key, state = f"__key_{x.stored}", F.struct(F.col("value").alias("v")).alias(f"__state_{x.stored}")
        changes = x.changes.select("seq", piece, F.lit(1).alias("__kind"), F.col("key").alias(key), state)
        before = x.initial.select(F.col("key").alias(key), state) if x.initial is not None else None
        start = carried_in(asked, changes.withColumn("__o", F.col("seq")), [key], [f"__state_{x.stored}"], before)
        rows = rows.unionByName(changes, allowMissingColumns=True).unionByName(start.where(F.col(f"__state_{x.stored}").isNotNull()), allowMissingColumns=True)
    rows = rows.repartition("__b")
    request = F.coalesce(F.col("__kind") == 0, F.lit(False))
    for x in lookups:
        rows = rows.withColumn(f"__key_{x.stored}", F.when(request, x.key).otherwise(F.col(f"__key_{x.stored}")))
        inside = Window.partitionBy("__b", f"__key_{x.stored}").orderBy(F.col("seq").asc_nulls_first(), F.col("__kind"))
        copy = (F.lag("seq").over(inside) == F.col("seq")) & (F.lag("__kind").over(inside) == 0)
        found = F.last(f"__state_{x.stored}", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, -1))
        rows = rows.select("*", F.coalesce(request & copy, F.lit(False)).alias("__copy"), found["v"].alias(x.stored)).where("not __copy").drop("__copy")
        if not keep_misses:
            rows = rows.where(~request | F.col(x.stored).isNotNull())
    return rows.where(request).select(*cols, *[x.stored for x in lookups])


def snapshot_lookup(requests: DataFrame, table: DataFrame, *, key: Column, stored: str = "stored") -> DataFrame:
    """Add ``stored``: the value of ``table`` (``key``, ``value``) at ``key``, null when absent.

    A plain left equi-join: Spark broadcasts the table when its estimated size is under the
    broadcast threshold and falls back to a sort-merge join otherwise; adaptive execution splits
    skewed keys of the request side.
    """
    t = table.select(F.col("key").alias("__tkey"), F.col("value").alias(stored))
    return requests.join(t, key == F.col("__tkey"), "left").drop("__tkey")
