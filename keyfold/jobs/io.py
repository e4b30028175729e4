"""Jobs at the edges of the catalog: raw records, bulk uploads, exports and changelog sinks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.jobs.core import catalog_inputs, run_and_store
from keyfold.operators.create_if_absent import changelog_of
from keyfold.operators.scan import Buckets
from keyfold.plans import catalog as cat
from keyfold.plans import views
from keyfold.plans.merge import TableStore, merge_batch
from keyfold.schemas import TOPIC_OF
from keyfold.sources import codec, logs, uploads
from keyfold.sources.publish import CommandLogs
from keyfold.sources.store import Store


PRIOR_FIELD = {"brand": "prior_brands", "category": "prior_categories", "product": "prior_products"}


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records decoded into typed commands; undecodable ones quarantined with a reason."""
    store = Store.new_run(spark, "decode_records")
    decoded = store.materialize("decoded", codec.decode(logs.read_raw_records(spark, data_dir)))
    store.quarantine("raw_records", codec.quarantined_records(decoded))
    return codec.decoded_records(decoded)


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product commands encoded as key/value bytes, one row per command."""
    pc = logs.read_commands(spark, data_dir, "product").dropDuplicates(["seq"])
    return codec.encode(pc)


def catalog_from_records(spark: SparkSession, raw: DataFrame, store: Store, prior: Mapping[str, DataFrame] | None = None) -> cat.CatalogResult:
    """Decode raw records, quarantine failures, and run the catalog from the ``prior`` tables, or from empty ones."""
    decoded = store.materialize("decoded", codec.decode(raw))
    store.quarantine("raw_records", codec.quarantined_records(decoded))
    records = codec.decoded_records(decoded)
    inputs = cat.CatalogInputs(
        brand_commands=codec.as_commands(records, TOPIC_OF["brand"]),
        category_commands=codec.as_commands(records, TOPIC_OF["category"]),
        product_commands=codec.as_commands(records, TOPIC_OF["product"]),
        **{PRIOR_FIELD[e]: table for e, table in (prior or {}).items()},
    )
    return run_and_store(inputs, store, Buckets.measure([records], "seq"))


def catalog_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog built from raw key/value records of the three topics."""
    store = Store.new_run(spark, "catalog_from_raw")
    r = catalog_from_records(spark, logs.read_raw_records(spark, data_dir), store)
    return views.catalog_view(r.brand_table, r.category_table, r.product_table)


def publish_commands(spark: SparkSession, data_dir: str, folder: str | None = None, name: str = "catalog_uploads") -> DataFrame:
    """Upload lines turned into commands and appended to the command logs; invalid lines quarantined.

    What is appended lies in ``folder``.  There, a publication of the same ``name`` is made only once.
    """
    store = Store.at(spark, folder, "publish_commands")
    classified = uploads.classify(logs.read_uploads(spark, data_dir))
    store.quarantine("uploads", uploads.quarantined(classified))
    commands = uploads.published(classified)
    CommandLogs(spark, data_dir, store).publish(name, commands)
    return commands


def catalog_upload_import(spark: SparkSession, data_dir: str, folder: str | None = None, name: str = "catalog_uploads") -> DataFrame:
    """Upload lines appended to the command logs, and applied to the prior catalog tables in (received, upload_id) order.

    In a ``folder`` that has been in use, a publication of the same ``name`` is neither made nor applied again.
    """
    store = Store.at(spark, folder, "catalog_upload_import")
    classified = uploads.classify(logs.read_uploads(spark, data_dir))
    store.quarantine("uploads", uploads.quarantined(classified))
    command_logs = CommandLogs(spark, data_dir, store)
    command_logs.publish(name, uploads.published(classified))
    tables = TableStore(store)
    tables.initialize({e: logs.read_prior(spark, data_dir, e) for e in cat.ENTITIES})
    published = [command_logs.published(e, name) for e in cat.ENTITIES]
    merge_batch(tables, cat.CatalogInputs(*published), f"upload {name}")
    return views.catalog_view(*(tables.read(e) for e in cat.ENTITIES))


def table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current tables as key/value bytes, one dataset per entity."""
    store = Store.new_run(spark, "table_export")
    inputs = catalog_inputs(spark, data_dir)
    r = run_and_store(inputs, store, Buckets.measure(inputs.commands(), "seq"))
    out = None
    for entity, table in (("brand", r.brand_table), ("category", r.category_table), ("product", r.product_table)):
        encoded = codec.encode(table.withColumn("seq", F.lit(0).cast("long"))).select(
            F.lit(entity).alias("entity"), "key", "value"
        )
        written = store.materialize(f"export/{entity}", encoded)
        out = written if out is None else out.unionByName(written)
    return out


def changelog_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand changelog appended as one batch, then the same batch again, and read back."""
    inputs = catalog_inputs(spark, data_dir, ["brand"])
    store = Store.new_run(spark, "changelog_sink")
    log = store.materialize("brand_changelog", changelog_of(cat.brand_decisions(inputs, Buckets.measure(inputs.commands(), "seq"))))
    store.append_changelog("brand", log, batch_id=0)
    store.append_changelog("brand", log, batch_id=0)
    return views.changelog_view("brand", store.changelog("brand").drop("batch_id"))


# Reference SQL (DuckDB dialect) ----------------------------------------------------------------

PUBLISHED_UPLOAD_COMMANDS_SQL = """
WITH n AS (
  SELECT *, lower(regexp_replace(entity, '^\\s+|\\s+$', '', 'g')) AS e,
            lower(regexp_replace(action, '^\\s+|\\s+$', '', 'g')) AS a
  FROM catalog_uploads
)
SELECT upload_id, received, e AS entity,
  CASE WHEN a = 'delete' THEN key END AS key,
  a = 'delete' AS deleted,
  CASE WHEN a = 'upsert' THEN 'PENDING' END AS status,
  CASE WHEN a = 'upsert' AND e = 'product' THEN product_id END AS id,
  CASE WHEN a = 'upsert' THEN name END AS name,
  CASE WHEN a = 'upsert' AND e = 'category' THEN parent END AS parent,
  CASE WHEN a = 'upsert' AND e = 'brand' THEN picture END AS picture,
  CASE WHEN a = 'upsert' AND e = 'product' THEN brand END AS brand_name,
  CASE WHEN a = 'upsert' AND e = 'product' THEN category END AS category_name,
  CASE WHEN a = 'upsert' AND e = 'product' THEN category_parent END AS category_parent
FROM n
WHERE e IN ('brand', 'category', 'product') AND (a = 'upsert' OR (a = 'delete' AND key IS NOT NULL))
"""
