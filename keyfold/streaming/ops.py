"""Smaller streaming jobs: taps, redelivery dedup, continuous decoding, create-if-absent with keyed state,
a table kept current, and enrichment from a brand table that changes while the stream runs.

All of them keep their progress in a checkpoint of their own.  The ones with ``foreachBatch`` write
their output under the number of the batch, so a retried batch replaces rather than duplicates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyfold.functions.keys import brand_key
from keyfold.operators.create_if_absent import changelog_of, create_if_absent
from keyfold.operators.scan import DEFAULT_ROWS_PER_BUCKET, Buckets
from keyfold.plans import catalog as cat
from keyfold.plans.merge import TableStore, merge_changes
from keyfold.sources import codec
from keyfold.sources.store import Store
from keyfold.streaming.catalog import read_through


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _append(rows: DataFrame, sink_path: str, checkpoint: str, query_name: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = rows.writeStream.queryName(query_name).format("parquet").option("path", sink_path).option(
        "checkpointLocation", checkpoint).outputMode("append")
    return _start(writer, available_now, processing_time)


def start_tap(source: DataFrame, sink_path: str, checkpoint: str, *, available_now: bool = True,
              processing_time: str | None = None, query_name: str = "tap") -> StreamingQuery:
    """An independent subscriber: every record, copies included, appended to a Parquet sink."""
    rows = source.select("seq", "key", F.col("value.name").alias("name"), F.col("value.picture").alias("picture"),
                         F.col("value.status").alias("status"))
    return _append(rows, sink_path, checkpoint, query_name, available_now, processing_time)


def start_changelog_tap(service: Store, entity: str, sink: Store, *, available_now: bool = True,
                        processing_time: str | None = None, batches_at_once: int = 1000) -> StreamingQuery:
    """A subscriber of the changes of ``entity`` that the service in ``service`` has committed, from the first on.

    The tap follows the service's commits: each is one file that appears once and never changes, so each
    change arrives once, and nothing of a batch that may still be redone.  What it has seen is in the
    folder of ``sink``, which the service knows nothing of.
    """
    schema = "batch long"
    commits = service.spark.readStream.schema(schema).option("maxFilesPerTrigger", batches_at_once).option("maxFileAge", "36500d").json(
        service.path("commits"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A number for each of at most batches_at_once commits.
        numbers = [r["batch"] for r in batch.collect() if service.exists("changelog", entity, f"batch_id={r['batch']}")]
        if numbers:
            paths = [service.path("changelog", entity, f"batch_id={n}") for n in numbers]
            sink.append_changelog(entity, service.spark.read.parquet(*paths), batch_id)

    writer = commits.writeStream.queryName(f"{entity}_tap").option("checkpointLocation", sink.path("checkpoint", entity)).foreachBatch(handle)
    return _start(writer, available_now, processing_time)


def start_dedup(source: DataFrame, sink_path: str, checkpoint: str, *, available_now: bool = True,
                processing_time: str | None = None, query_name: str = "dedup") -> StreamingQuery:
    """Each seq once, also when a copy arrives micro-batches after its original (state never expires)."""
    rows = source.dropDuplicates(["seq"]).select(
        "seq", "ts", "key", F.col("value.name").alias("name"), F.col("value.status").alias("status")
    )
    return _append(rows, sink_path, checkpoint, query_name, available_now, processing_time)


def start_decode(raw: DataFrame, store: Store, checkpoint: str, *, available_now: bool = True,
                 processing_time: str | None = None, query_name: str = "decode") -> StreamingQuery:
    """Raw records decoded as they arrive; records and quarantine written per micro-batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        work = f"decoded/batch_id={batch_id}"
        decoded = store.materialize(work, codec.decode(batch))
        codec.decoded_records(decoded).write.mode("overwrite").parquet(store.path("records", f"batch_id={batch_id}"))
        store.quarantine("raw_records", codec.quarantined_records(decoded), batch_id)
        store.discard(work)

    writer = raw.dropDuplicates(["seq"]).writeStream.queryName(query_name).option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _start(writer, available_now, processing_time)


#: Whether a key is stored, and whether its value is still the initial one with the gate status.
_STATE = "stored boolean, gated boolean"


def creates_if_absent(commands: DataFrame, *, key_of: Column, initial: DataFrame, gate: str = "PENDING", created: str = "CREATED") -> DataFrame:
    """The changelog (``seq``, ``key``, ``value``) of a command stream by create-if-absent, with keyed state that never expires.

    The rules are those of ``operators.create_if_absent``.  A key's state is two flags; no table is read
    again, except that a key seen for the first time looks itself up in ``initial`` (``key``, ``value``).
    The commands of one key and micro-batch are ordered in one task, so limit what a trigger takes in.
    """
    value_type = initial.schema["value"].dataType
    keyed = commands.dropDuplicates(["seq"]).select(
        "seq", F.when(F.col("value").isNotNull(), key_of).otherwise(F.col("key")).alias("key"), F.to_json("value").alias("value"),
        (F.col("value.status") == gate).alias("gated"),
    ).where(F.col("key").isNotNull())
    prior = initial.select("key", F.to_json("value").alias("initial"), (F.col("value.status") == gate).alias("initial_gated"))

    def decide(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches).sort_values("seq")
        first = rows.iloc[0]
        stored, waiting = state.get if state.exists else (first["initial"] is not None, bool(first["initial_gated"]))
        out = []
        for seq, value, gated in zip(rows["seq"], rows["value"], rows["gated"]):
            if value is None:
                out.append((key[0], seq, None))
                stored, waiting = False, False
            elif waiting:
                out.append((key[0], seq, first["initial"]))
                waiting = False
            elif not stored and gated:
                out.append((key[0], seq, value))
                stored = True
        state.update((stored, waiting))
        yield pd.DataFrame(out, columns=["key", "seq", "value"])

    decided = keyed.join(prior, "key", "left").groupBy("key").applyInPandasWithState(
        decide, "key string, seq long, value string", _STATE, "append", GroupStateTimeout.NoTimeout)
    value = F.from_json("value", value_type).withField("status", F.lit(created))
    return decided.select("seq", "key", F.when(F.col("value").isNotNull(), value).alias("value"))


def start_create_if_absent(commands: DataFrame, sink_path: str, checkpoint: str, *, key_of: Column, initial: DataFrame,
                           available_now: bool = True, processing_time: str | None = None,
                           query_name: str = "create_if_absent") -> StreamingQuery:
    """Append the changelog of ``creates_if_absent`` to a Parquet sink."""
    return _append(creates_if_absent(commands, key_of=key_of, initial=initial), sink_path, checkpoint, query_name, available_now, processing_time)


def start_table(changes: DataFrame, store: Store, entity: str, checkpoint: str, *, initial: DataFrame | None = None,
                available_now: bool = True, processing_time: str | None = None,
                query_name: str = "table") -> StreamingQuery:
    """Keep ``entity``'s table current from a changelog stream ``(seq, key, value)``; no state expiry.

    A micro-batch rewrites only the parts of the table that its keys fall into; the table is readable
    as of the last committed one.
    """
    tables = TableStore(store)
    tables.initialize({entity: initial})

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not merge_changes(tables, {entity: batch}, query_name, batch_id):
            read_through(batch)

    writer = changes.writeStream.queryName(query_name).option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _start(writer, available_now, processing_time)


def start_enrich(brand_commands: DataFrame, product_commands: DataFrame, store: Store, checkpoint: str, *,
                 prior_brands: DataFrame | None = None, available_now: bool = True,
                 processing_time: str | None = None, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 query_name: str = "enrich") -> StreamingQuery:
    """Product commands enriched with the brand stored at their position, while brands change.

    Each micro-batch applies its brand commands to the brand table of the previous batch and
    looks every product upsert up as of its own seq; enriched rows are written per batch.
    """
    tagged = brand_commands.select(F.lit("brand").alias("entity"), "seq", "ts", "key", F.col("value").alias("brand_value")).unionByName(
        product_commands.select(F.lit("product").alias("entity"), "seq", "ts", "key", F.col("value").alias("product_value")),
        allowMissingColumns=True,
    ).dropDuplicates(["entity", "seq"])
    tables = TableStore(store)
    tables.initialize({"brand": prior_brands})

    def handle(batch: DataFrame, batch_id: int) -> None:
        if tables.has_batch(query_name, batch_id):
            read_through(batch)
            return
        work = [f"batches/batch_id={batch_id}", f"brand_log/batch_id={batch_id}"]
        rows, base = store.materialize(work[0], batch), tables.read("brand")
        brands = rows.where(F.col("entity") == "brand").select("seq", "key", F.col("brand_value").alias("value"))
        products = rows.where(F.col("entity") == "product").select("seq", "key", F.col("product_value").alias("value"))
        buckets = Buckets.measure([rows], "seq", rows_per_bucket)
        log = store.materialize(work[1], changelog_of(create_if_absent(brands, key_of=brand_key("value"), buckets=buckets, initial=base)))
        found = cat.lookup_brand(cat.product_upserts(products), log, base, buckets).where(F.col("brand").isNotNull())
        found.select(
            "seq", F.col("value.id").alias("id"), F.col("value.name").alias("name"), F.col("value.status").alias("status"),
            F.col("brand.name").alias("brand_name"), F.col("brand.picture").alias("brand_picture"),
            F.col("brand.status").alias("brand_status"),
        ).write.mode("overwrite").parquet(store.path("enriched", f"batch_id={batch_id}"))
        merge_changes(tables, {"brand": log}, query_name, batch_id)
        store.discard(*work)

    writer = tagged.writeStream.queryName(query_name).option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _start(writer, available_now, processing_time)
