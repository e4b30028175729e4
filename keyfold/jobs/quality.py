"""Audit, monitoring and data-quality jobs over the command logs and the catalog they produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.keys import brand_key, category_key, joined_key, or_empty
from keyfold.functions.text import folded_text
from keyfold.jobs.core import _catalog, buckets_for, catalog_inputs, category_table, run_and_store
from keyfold.operators.components import connected_components
from keyfold.plans import catalog as cat
from keyfold.plans.validation import log_order_problems, require_ordered
from keyfold.sources import logs
from keyfold.sources.store import Store


# Audit ------------------------------------------------------------------------------------------

def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decision per command, written as a table."""
    inputs = catalog_inputs(spark, data_dir)
    store = Store.new_run(spark, "audit_trail")
    decisions = cat.audit(inputs, buckets_for(inputs), store.materialize)
    return store.materialize("audit", decisions)


def outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of commands per entity and decision."""
    audit = audit_trail(spark, data_dir)
    return audit.groupBy("entity", "outcome").agg(F.count_distinct("seq").alias("commands"))


# Catalog consistency ----------------------------------------------------------------------------

def orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products whose embedded brand or category is no longer in the current tables."""
    r = _catalog(spark, data_dir, "orphan_products")
    brands = r.brand_table.select(F.col("key").alias("bk"), F.lit(True).alias("has_brand"))
    cats = r.category_table.select(F.col("key").alias("ck"), F.lit(True).alias("has_category"))
    p = r.product_table.select(
        "key", brand_key(F.col("value.brand")).alias("bk"), category_key(F.col("value.category")).alias("ck")
    )
    checked = p.join(brands, "bk", "left").join(cats, "ck", "left")
    out = checked.select(
        "key",
        F.col("has_brand").isNull().alias("missing_brand"),
        F.col("has_category").isNull().alias("missing_category"),
    )
    return out.where(F.col("missing_brand") | F.col("missing_category"))


def stale_brand_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products whose embedded brand picture differs from the brand stored now."""
    r = _catalog(spark, data_dir, "stale_brand_copies")
    brands = r.brand_table.select(F.col("key").alias("bk"), F.col("value.picture").alias("current_picture"))
    p = r.product_table.select(
        "key",
        F.col("value.brand.name").alias("brand_name"),
        brand_key(F.col("value.brand")).alias("bk"),
        F.col("value.brand.picture").alias("embedded_picture"),
    )
    joined = p.join(brands, "bk", "inner")
    return joined.where(~F.col("embedded_picture").eqNullSafe(F.col("current_picture"))).select(
        "key", "brand_name", "embedded_picture", "current_picture"
    )


def missing_parent_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current categories whose parent names no current category."""
    table = category_table(spark, data_dir)
    names = table.select(F.col("name").alias("parent_name")).where(F.col("parent_name").isNotNull()).distinct()
    candidates = table.where(or_empty(F.col("parent")) != "").withColumn("parent_name", F.col("parent"))
    return candidates.join(names, "parent_name", "left_anti").select("key", "name", "parent")


def category_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category identities shared by different (name, parent) pairs, since ':' is not escaped."""
    cc = logs.read_commands(spark, data_dir, "category").where(F.col("value").isNotNull()).select("value")
    prior = logs.read_prior(spark, data_dir, "category").select("value")
    pairs = cc.unionByName(prior).select(
        or_empty(F.col("value.name")).alias("name"), or_empty(F.col("value.parent")).alias("parent")
    ).distinct().withColumn("key", joined_key(F.col("name"), F.col("parent")))
    shared = pairs.groupBy("key").agg(F.count(F.lit(1)).alias("pairs")).where(F.col("pairs") > 1).select("key")
    return pairs.join(shared, "key", "left_semi").select("key", "name", "parent")


def near_duplicate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products equal to another one up to case, white space or Unicode form."""
    r = _catalog(spark, data_dir, "near_duplicate_products")
    p = r.product_table.select(
        "key",
        F.col("value.name").alias("name"),
        folded_text(F.col("value.name")).alias("norm_name"),
        folded_text(F.col("value.brand.name")).alias("norm_brand"),
    )
    p = Store.new_run(spark, "near_duplicate_products_folded").materialize("folded", p)
    groups = p.groupBy("norm_name", "norm_brand").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return p.join(groups.select("norm_name", "norm_brand"), ["norm_name", "norm_brand"], "left_semi").select(
        "norm_name", "norm_brand", "key", "name"
    )


def rename_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product ids linked by renames (one command updated id a and created id b), grouped."""
    inputs = catalog_inputs(spark, data_dir)
    store = Store.new_run(spark, "rename_lineage")
    r = run_and_store(inputs, store, buckets_for(inputs))
    log = r.product_changelog.where(F.col("value").isNotNull())
    per_seq = log.groupBy("seq").agg(
        F.max(F.when(F.col("value.status") == cat.UPDATED, F.col("key"))).alias("u"),
        F.max(F.when(F.col("value.status") == cat.CREATED, F.col("key"))).alias("v"),
    )
    edges = per_seq.where(F.col("u").isNotNull() & F.col("v").isNotNull()).select("u", "v")
    comps = connected_components(edges, store.materialize)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comps.join(sizes, "component").select(F.col("node").alias("key"), F.col("component").alias("lineage"), "size")


# Input validation -------------------------------------------------------------------------------

def _all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = []
    for entity in cat.ENTITIES:
        log = logs.read_commands(spark, data_dir, entity)
        frames.append(
            log.select(
                F.lit(entity).alias("entity"), "seq", "ts", "key",
                F.col("value").isNotNull().alias("has_value"),
                F.col("value.status").alias("status"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per command of the three logs, with the number of delivered copies."""
    rows = _all_logs(spark, data_dir)
    return rows.groupBy("entity", "seq").agg(
        F.any_value("ts").alias("ts"),
        F.any_value("key").alias("key"),
        F.any_value("has_value").alias("has_value"),
        F.count(F.lit(1)).alias("copies"),
    )


def inert_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands that can change nothing (empty records, product upserts not PENDING), quarantined."""
    rows = _all_logs(spark, data_dir).dropDuplicates(["entity", "seq"])
    reason = (
        F.when(~F.col("has_value") & F.col("key").isNull(), F.lit("null_record"))
        .when(
            (F.col("entity") == "product") & F.col("has_value") & ~F.coalesce(F.col("status") == cat.PENDING, F.lit(False)),
            F.lit("not_pending"),
        )
    )
    listed = rows.select("entity", "seq", reason.alias("reason")).where(F.col("reason").isNotNull())
    return Store.new_run(spark, "inert_commands").quarantine("inert_commands", listed)


def command_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seq values that break the ordering contract of the three logs."""
    return log_order_problems({e: logs.read_commands(spark, data_dir, e) for e in cat.ENTITIES})


def require_ordered_logs(spark: SparkSession, data_dir: str) -> None:
    """Raise when the logs are not unambiguously ordered; ``catalog_snapshot`` checks this before it starts."""
    require_ordered({e: logs.read_commands(spark, data_dir, e) for e in cat.ENTITIES})


# Sketches for planning --------------------------------------------------------------------------

def hot_lookup_keys(spark: SparkSession, data_dir: str, min_share: float = 0.0075) -> DataFrame:
    """Brand names holding at least ``min_share`` of product upserts (HyperLogLog counts)."""
    pc = logs.read_commands(spark, data_dir, "product").where(F.col("value").isNotNull())
    keyed = pc.select(brand_key(F.col("value.brand")).alias("brand_name"), "seq")
    total = keyed.agg(F.approx_count_distinct("seq", 0.02).alias("n")).first()["n"]
    per_brand = keyed.groupBy("brand_name").agg(F.approx_count_distinct("seq", 0.02).alias("c"))
    shares = per_brand.select("brand_name", (F.col("c") / F.lit(max(total, 1))).cast("double").alias("share"))
    return shares.where(F.col("share") >= min_share)


def distinct_product_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct product names requested per brand (HyperLogLog)."""
    pc = logs.read_commands(spark, data_dir, "product").where(F.col("value").isNotNull())
    keyed = pc.select(brand_key(F.col("value.brand")).alias("brand_name"), or_empty(F.col("value.name")).alias("name"))
    return keyed.groupBy("brand_name").agg(F.approx_count_distinct("name", 0.01).cast("double").alias("products"))


# Reference SQL (DuckDB dialect) ----------------------------------------------------------------

_ALL_COMMANDS = """
  SELECT 'brand' AS entity, seq, ts, key, value IS NOT NULL AS has_value, value.status AS status FROM brand_commands
  UNION ALL
  SELECT 'category', seq, ts, key, value IS NOT NULL, value.status FROM category_commands
  UNION ALL
  SELECT 'product', seq, ts, key, value IS NOT NULL, value.status FROM product_commands
"""

COMMAND_COPIES_SQL = f"""
SELECT entity, seq, any_value(ts) AS ts, any_value(key) AS key, any_value(has_value) AS has_value,
       count(*) AS copies
FROM ({_ALL_COMMANDS}) GROUP BY entity, seq
"""

INERT_COMMANDS_SQL = f"""
SELECT DISTINCT entity, seq,
  CASE WHEN NOT has_value AND key IS NULL THEN 'null_record' ELSE 'not_pending' END AS reason
FROM ({_ALL_COMMANDS})
WHERE (NOT has_value AND key IS NULL)
   OR (entity = 'product' AND has_value AND (status IS NULL OR status <> 'PENDING'))
"""

LOG_ORDER_PROBLEMS_SQL = """
WITH s AS (
  SELECT DISTINCT 'brand' AS entity, seq FROM brand_commands
  UNION ALL SELECT DISTINCT 'category', seq FROM category_commands
  UNION ALL SELECT DISTINCT 'product', seq FROM product_commands
),
v AS (
  SELECT seq FROM (SELECT DISTINCT seq, ts, key, value FROM brand_commands) GROUP BY seq HAVING count(*) > 1
  UNION SELECT seq FROM (SELECT DISTINCT seq, ts, key, value FROM category_commands) GROUP BY seq HAVING count(*) > 1
  UNION SELECT seq FROM (SELECT DISTINCT seq, ts, key, value FROM product_commands) GROUP BY seq HAVING count(*) > 1
)
SELECT seq, 'shared' AS problem FROM s GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT seq, 'conflict' FROM v
"""

CATEGORY_KEY_COLLISIONS_SQL = """
WITH pairs AS (
  SELECT DISTINCT coalesce(value.name, '') AS name, coalesce(value.parent, '') AS parent
  FROM (SELECT value FROM category_commands WHERE value IS NOT NULL UNION ALL SELECT value FROM prior_categories)
),
keyed AS (SELECT name || ':' || parent AS key, name, parent FROM pairs)
SELECT key, name, parent FROM keyed WHERE key IN (SELECT key FROM keyed GROUP BY key HAVING count(*) > 1)
"""
