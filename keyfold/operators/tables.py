"""Folding changelogs into tables, compacting them, and validity intervals of versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.operators.scan import Buckets, state_before


def latest_by_key(
    log: DataFrame,
    *,
    order: Sequence[str] = ("seq",),
    initial: DataFrame | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """Fold a changelog ``(key, value, *order)`` into a table ``(key, value)``.

    Last write wins in ``order``; a null value removes the key; rows with a null key are skipped.
    ``initial`` (``key``, ``value``) is the table before the first row.  Only the changelog is
    aggregated (``max_by`` with partial aggregation, so a key with many changes never gathers in
    one task); initial rows of untouched keys are kept by an anti-join on the changed keys.
    """
    order = list(order)
    rows = log.where(F.col("key").isNotNull()).select(
        "key",
        F.struct(*[F.col(o) for o in order]).alias("__o"),
        F.struct(F.col("value").alias("v"), *[F.col(o) for o in order]).alias("__s"),
    )
    last = rows.groupBy("key").agg(F.max_by("__s", "__o").alias("__s"))
    cols = [F.col("key"), F.col("__s.v").alias("value")]
    if keep_order:
        cols += [F.col(f"__s.{o}").alias(o) for o in order]
    folded = last.where(F.col("__s.v").isNotNull()).select(*cols)
    if initial is None:
        return folded
    # Rows of the initial table whose key no change touched pass through without being shuffled
    # for the aggregation; the anti-join only needs the changed keys.
    untouched = initial.join(last.select("key"), "key", "left_anti").select("key", "value")
    if keep_order:
        untouched = untouched.select("key", "value", *[F.lit(None).cast(log.schema[o].dataType).alias(o) for o in order])
    return folded.unionByName(untouched)


def compact(log: DataFrame, *, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Keep the last row per key, tombstones included, with all columns unchanged."""
    order = list(order)
    cols = log.columns
    packed = log.select("key", F.struct(*[F.col(o) for o in order]).alias("__o"), F.struct(*cols).alias("__r"))
    return packed.groupBy("key").agg(F.max_by("__r", "__o").alias("__r")).select("__r.*")


def version_intervals(
    changelog: DataFrame,
    *,
    buckets: Buckets,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Each stored version with the positions between which it was current.

    Versions are the ``initial`` rows (``valid_from`` null) and the upsert rows of ``changelog``
    (``seq``, ``key``, ``value``; ``valid_from`` = seq).  ``valid_to`` is the seq of the next
    changelog row of the key (upsert or tombstone), null if none.  Tombstones end versions but are
    not versions.  Columns: key, valid_from, valid_to, value.

    The "next change" is a ``state_before`` scan in descending seq order, so keys with long
    histories split over buckets like any other scan.
    """
    rows = changelog.select("seq", "key", "value").withColumn("__rseq", -F.col("seq"))
    nxt = state_before(
        rows,
        keys=["key"],
        order=["__rseq"],
        values={"next_seq": F.col("seq")},
        buckets=buckets.backwards(),
    )
    logged = nxt.where(F.col("value").isNotNull()).select(
        "key",
        F.col("seq").alias("valid_from"),
        F.col("prev_next_seq").alias("valid_to"),
        "value",
    )
    if initial is None:
        return logged
    first = changelog.groupBy("key").agg(F.min("seq").alias("valid_to"))
    prior = initial.join(first, "key", "left").select(
        "key", F.lit(None).cast("long").alias("valid_from"), "valid_to", "value"
    )
    return logged.unionByName(prior)
