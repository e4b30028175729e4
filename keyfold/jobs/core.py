"""Runnable jobs: each takes a Spark session and the folder holding the catalog tables.

Every job reads the command logs and prior tables with their declared schemas, runs on Spark,
writes the datasets its purpose names (changelogs, tables, quarantines) into a fresh store under
the shared folder, and returns its result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.create_if_absent import changelog_of
from keyfold.operators.scan import DEFAULT_ROWS_PER_BUCKET, Buckets
from keyfold.operators.tables import latest_by_key
from keyfold.plans import catalog as cat
from keyfold.plans import views
from keyfold.plans.merge import TableStore, merge_batch
from keyfold.plans.validation import require_ordered
from keyfold.sources import logs
from keyfold.sources.store import Store


def catalog_inputs(spark: SparkSession, data_dir: str, entities: Sequence[str] = cat.ENTITIES) -> cat.CatalogInputs:
    """The command logs and prior tables of ``entities``; no other table need exist."""
    def c(e: str):
        return logs.read_commands(spark, data_dir, e) if e in entities else None

    def p(e: str):
        return logs.read_prior(spark, data_dir, e) if e in entities else None

    return cat.CatalogInputs(
        brand_commands=c("brand"),
        category_commands=c("category"),
        product_commands=c("product"),
        prior_brands=p("brand"),
        prior_categories=p("category"),
        prior_products=p("product"),
    )


def buckets_for(inputs: cat.CatalogInputs, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> Buckets:
    return Buckets.measure(inputs.commands(), "seq", rows_per_bucket)


def run_and_store(
    inputs: cat.CatalogInputs, store: Store, buckets: Buckets, batch_id: int = 0, write_tables: bool = True
) -> cat.CatalogResult:
    """Run the catalog, append the three changelogs as batch ``batch_id`` and write the tables.

    With ``write_tables`` false the tables are returned unwritten (folded lazily from the prior
    tables and the written changelogs).
    """
    written: dict[str, DataFrame] = {}

    def materialize(name: str, df: DataFrame) -> DataFrame:
        if not name.endswith("_changelog"):
            return store.materialize(f"{name}/batch_id={batch_id}", df)
        entity = name.split("_", 1)[0]
        store.append_changelog(entity, df, batch_id)
        out = store.spark.read.parquet(store.path("changelog", entity, f"batch_id={batch_id}"))
        written[entity] = out
        return out

    result = cat.run_catalog(inputs, buckets, materialize)
    if not write_tables:
        return cat.CatalogResult(
            brand_changelog=written["brand"],
            category_changelog=written["category"],
            product_changelog=written["product"],
            brand_table=result.brand_table,
            category_table=result.category_table,
            product_table=result.product_table,
        )
    tables = {
        "brand": store.write_table("brand", result.brand_table, batch_id),
        "category": store.write_table("category", result.category_table, batch_id),
        "product": store.write_table("product", result.product_table, batch_id),
    }
    return cat.CatalogResult(
        brand_changelog=written["brand"],
        category_changelog=written["category"],
        product_changelog=written["product"],
        brand_table=tables["brand"],
        category_table=tables["category"],
        product_table=tables["product"],
    )


def catalog_of(spark: SparkSession, inputs: cat.CatalogInputs, name: str) -> DataFrame:
    """Run the catalog on given command logs, store its outputs, and return the final tables."""
    store = Store.new_run(spark, name)
    r = run_and_store(inputs, store, buckets_for(inputs))
    return views.catalog_view(r.brand_table, r.category_table, r.product_table)


def stored_catalog(spark: SparkSession, data_dir: str, store: Store, audit: bool = False) -> TableStore:
    """The catalog of the command logs as stored tables; in a store that has them already, nothing is done."""
    inputs = catalog_inputs(spark, data_dir)
    tables = TableStore(store)
    tables.initialize({"brand": inputs.prior_brands, "category": inputs.prior_categories, "product": inputs.prior_products})
    merge_batch(tables, inputs, "command logs", audit=audit)
    return tables


def _catalog(spark: SparkSession, data_dir: str, name: str, write_tables: bool = True) -> cat.CatalogResult:
    inputs = catalog_inputs(spark, data_dir)
    store = Store.new_run(spark, name)
    return run_and_store(inputs, store, buckets_for(inputs), write_tables=write_tables)


# Changelogs -------------------------------------------------------------------------------------

def brand_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand commands validated into a changelog (create if absent, forward deletes)."""
    inputs = catalog_inputs(spark, data_dir, ["brand"])
    store = Store.new_run(spark, "brand_changelog")
    log = changelog_of(cat.brand_decisions(inputs, buckets_for(inputs)))
    store.append_changelog("brand", log)
    return views.changelog_view("brand", store.changelog("brand").drop("batch_id"))


def category_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category commands validated into a changelog under ``name:parent``."""
    inputs = catalog_inputs(spark, data_dir, ["category"])
    store = Store.new_run(spark, "category_changelog")
    log = changelog_of(cat.category_decisions(inputs, buckets_for(inputs)))
    store.append_changelog("category", log)
    return views.changelog_view("category", store.changelog("category").drop("batch_id"))


def product_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted product changes: updates, creates and forwarded deletes."""
    result = _catalog(spark, data_dir, "product_changelog", write_tables=False)
    return views.changelog_view("product", result.product_changelog)


def product_creates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the product changelog made by the create branch."""
    log = product_changelog(spark, data_dir)
    return log.where(~F.col("deleted") & (F.col("status") == cat.CREATED))


def product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the product changelog made by the update branch."""
    return product_changelog(spark, data_dir).where(F.col("status") == cat.UPDATED)


def product_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product tombstones, one per delete command."""
    pc = logs.read_commands(spark, data_dir, "product")
    return cat.product_deletes(pc).dropDuplicates(["seq"])


def merge_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of the create, update and delete branches: the product changelog."""
    log = product_changelog(spark, data_dir)
    creates = log.where(~F.col("deleted") & (F.col("status") == cat.CREATED))
    updates = log.where(~F.col("deleted") & (F.col("status") == cat.UPDATED))
    deletes = log.where(F.col("deleted"))
    return creates.unionByName(updates).unionByName(deletes)


# Enrichment -------------------------------------------------------------------------------------

def _reference_logs(spark: SparkSession, data_dir: str, name: str, entities: Sequence[str] = cat.ENTITIES):
    """Inputs of ``entities`` with the brand and category changelogs, as far as they are among them."""
    inputs = catalog_inputs(spark, data_dir, entities)
    buckets = buckets_for(inputs)
    store = Store.new_run(spark, name)
    brand_log = category_log = None
    if "brand" in entities:
        brand_log = store.materialize("brand_changelog", changelog_of(cat.brand_decisions(inputs, buckets)))
    if "category" in entities:
        category_log = store.materialize("category_changelog", changelog_of(cat.category_decisions(inputs, buckets)))
    return inputs, buckets, store, brand_log, category_log


def product_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product upserts passing the brand and category checks, with stored references embedded."""
    inputs, buckets, store, brand_log, category_log = _reference_logs(spark, data_dir, "product_enriched")
    upserts = cat.product_upserts(inputs.product_commands)
    enriched = cat.enrich_products(upserts, brand_log, category_log, inputs, buckets)
    return enriched.select(
        "seq",
        F.col("value.id").alias("id"),
        F.col("value.name").alias("name"),
        F.col("value.status").alias("status"),
        *stored_reference_columns(),
    )


def stored_reference_columns(brand: bool = True, category: bool = True) -> list:
    """Flat columns of the stored brand and category a lookup found."""
    out = []
    if brand:
        out += [F.col(f"brand.{f}").alias(f"brand_{f}") for f in ("name", "picture", "status")]
    if category:
        out += [F.col(f"category.{f}").alias(f"category_{f}") for f in ("name", "parent", "status")]
    return out


# Tables -----------------------------------------------------------------------------------------

def brand_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current brand table."""
    inputs = catalog_inputs(spark, data_dir, ["brand"])
    store = Store.new_run(spark, "brand_table")
    log = store.materialize("brand_changelog", changelog_of(cat.brand_decisions(inputs, buckets_for(inputs))))
    return views.table_view("brand", store.write_table("brand", latest_by_key(log, initial=inputs.prior_brands)))


def category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current category table."""
    inputs = catalog_inputs(spark, data_dir, ["category"])
    store = Store.new_run(spark, "category_table")
    log = store.materialize("category_changelog", changelog_of(cat.category_decisions(inputs, buckets_for(inputs))))
    return views.table_view("category", store.write_table("category", latest_by_key(log, initial=inputs.prior_categories)))


def product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current product table."""
    return views.table_view("product", _catalog(spark, data_dir, "product_table").product_table)


def catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole batch job: three changelogs written, three current tables returned as one frame.

    Stops before it writes anything if log positions don't order the commands unambiguously.
    """
    require_ordered({e: logs.read_commands(spark, data_dir, e) for e in cat.ENTITIES})
    r = _catalog(spark, data_dir, "catalog_snapshot")
    return views.catalog_view(r.brand_table, r.category_table, r.product_table)


# Reference SQL (DuckDB dialect) ----------------------------------------------------------------
# Create-if-absent as one window per key: the last of {delete -> 'A', PENDING upsert -> 'C'}
# before each command, the prior row's status, and whether any command came before.

def _create_if_absent_sql(commands: str, prior: str, key_expr: str, fields: list[str]) -> str:
    cols = ", ".join(
        f"CASE WHEN tomb THEN NULL WHEN gated_prior THEN v0.{f} ELSE value.{f} END AS {f}" if f != "status"
        else "CASE WHEN tomb THEN NULL ELSE 'CREATED' END AS status"
        for f in fields
    )
    return f"""
WITH cmd AS (SELECT DISTINCT seq, key, value FROM {commands}),
ev AS (
  SELECT seq, CASE WHEN value IS NULL THEN key ELSE {key_expr} END AS k, value, value IS NULL AS tomb
  FROM cmd WHERE value IS NOT NULL OR key IS NOT NULL
),
scan AS (
  SELECT ev.*, p.value AS v0,
    last_value(CASE WHEN tomb THEN 'A' WHEN ev.value.status = 'PENDING' THEN 'C' END IGNORE NULLS)
      OVER (PARTITION BY k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_mode,
    count(*) OVER (PARTITION BY k ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM ev LEFT JOIN {prior} p ON p.key = ev.k
),
decided AS (
  SELECT *,
    last_mode IS NULL AND v0 IS NOT NULL AND v0.status = 'PENDING' AND earlier = 0 AS gated_prior,
    coalesce(last_mode, CASE WHEN v0 IS NULL THEN 'A' ELSE 'C' END) AS mode
  FROM scan
)
SELECT seq, k AS key, tomb AS deleted, {cols}
FROM decided
WHERE tomb OR gated_prior OR (mode = 'A' AND value.status = 'PENDING')
"""


BRAND_CHANGELOG_SQL = _create_if_absent_sql(
    "brand_commands", "prior_brands", "coalesce(value.name, '')", ["name", "picture", "status"]
)
CATEGORY_CHANGELOG_SQL = _create_if_absent_sql(
    "category_commands", "prior_categories", "coalesce(value.name, '') || ':' || coalesce(value.parent, '')",
    ["name", "parent", "status"],
)

PRODUCT_DELETES_SQL = """
SELECT DISTINCT seq, key FROM product_commands WHERE value IS NULL AND key IS NOT NULL
"""
