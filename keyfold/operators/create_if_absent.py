"""Create-if-absent over a keyed command log: the first create wins until a delete re-opens the key.

Commands are ``(seq, key, value)``: a value is an upsert whose key is derived from the value
(the record key is ignored), a null value with a key is a delete, and a record with neither does
nothing.  The table starts from ``initial``.  For an upsert at key k, the *winner* is the value
stored at k, or the command's value if none is stored.  When the winner's status equals the gate
status, the winner is emitted with the created status; otherwise nothing is emitted.  Deletes are
always forwarded.

The feedback loop (the table is made of the emitted changes) disappears because the state of a
key only depends on the inputs:

* a delete leaves the key absent ("A");
* a gated upsert leaves the key present with a non-gated value ("C"), whether or not it emitted;
* any other upsert changes nothing, except that it turns a stored gated value ("P", only possible
  from the initial table) into an emitted, non-gated one;
* an initial row starts the key as "P" or "C" by its status.

So one ``state_before`` scan gives, for every command, the last of {A, C, P} before it and
whether any command preceded it, which decides the command.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.operators.scan import Buckets, state_before


def create_if_absent(
    commands: DataFrame,
    *,
    key_of: Column,
    buckets: Buckets,
    initial: DataFrame | None = None,
    gate: str = "PENDING",
    created: str = "CREATED",
) -> DataFrame:
    """One decision row per command (copies of a seq once).

    Columns: ``seq``, ``key`` (derived for upserts, verbatim for deletes, null for null records),
    ``value`` (the command's value), ``outcome`` ('null_record', 'deleted', 'created', 'exists',
    'not_pending') and ``emitted`` (the value written to the changelog; null for tombstones and
    for commands that emit nothing).  ``outcome in ('created', 'deleted')`` marks changelog rows.
    """
    base = commands.select("seq", "key", "value")
    is_upsert = F.col("value").isNotNull()
    keyed = base.withColumn("key", F.when(is_upsert, key_of).otherwise(F.col("key")))
    null_records = keyed.where(F.col("value").isNull() & F.col("key").isNull()).dropDuplicates(["seq"])

    events = keyed.where(F.col("key").isNotNull())
    tomb = F.col("value").isNull()
    gated = F.col("value").getField("status") == F.lit(gate)
    value_type = commands.schema["value"].dataType
    init = None
    if initial is not None:
        init = initial.select(
            "key",
            F.when(F.col("value").getField("status") == F.lit(gate), F.lit("P")).otherwise(F.lit("C")).alias("mode"),
            F.lit(None).cast("boolean").alias("touched"),
            F.col("value").alias("stored0"),
        )
    scanned = state_before(
        events,
        keys=["key"],
        order=["seq"],
        values={
            "mode": F.when(tomb, F.lit("A")).when(gated, F.lit("C")),
            "touched": F.lit(True),
            "stored0": F.lit(None).cast(value_type),
        },
        buckets=buckets,
        initial=init,
    )
    stored_gated = (F.col("prev_mode") == "P") & F.col("prev_touched").isNull()
    absent = F.col("prev_mode").isNull() | (F.col("prev_mode") == "A")
    outcome = (
        F.when(tomb, F.lit("deleted"))
        .when(stored_gated, F.lit("created"))
        .when(absent & gated, F.lit("created"))
        .when(absent, F.lit("not_pending"))
        .otherwise(F.lit("exists"))
    )
    emitted = (
        F.when(tomb, F.lit(None).cast(value_type))
        .when(stored_gated, F.col("prev_stored0").withField("status", F.lit(created)))
        .when(absent & gated, F.col("value").withField("status", F.lit(created)))
    )
    decided = scanned.select("seq", "key", "value", outcome.alias("outcome"), emitted.alias("emitted"))
    return decided.unionByName(
        null_records.select(
            "seq",
            F.lit(None).cast("string").alias("key"),
            "value",
            F.lit("null_record").alias("outcome"),
            F.lit(None).cast(value_type).alias("emitted"),
        )
    )


def changelog_of(decisions: DataFrame) -> DataFrame:
    """The changelog ``(seq, key, value)`` of create-if-absent decisions; value null is a tombstone."""
    return decisions.where(F.col("outcome").isin("created", "deleted")).select(
        "seq", "key", F.col("emitted").alias("value")
    )
