"""Jobs exposing the single operators of the catalog flow on the real command logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.keys import brand_key, category_key, or_empty, product_id
from keyfold.jobs.core import _reference_logs, stored_reference_columns
from keyfold.operators.lookup import asof_lookup, snapshot_lookup
from keyfold.operators.tables import latest_by_key as fold_latest
from keyfold.plans import catalog as cat
from keyfold.sources import logs


def command_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored product command, copies included, read with the declared envelope."""
    pc = logs.read_commands(spark, data_dir, "product")
    return pc.select("seq", "ts", "key", F.col("value").isNotNull().alias("has_value"), F.col("value.name").alias("name"))


def filter_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product commands that carry a value, whatever their key."""
    pc = logs.read_commands(spark, data_dir, "product")
    return pc.where(F.col("value").isNotNull()).select(
        "seq", "key", F.col("value.id").alias("id"), F.col("value.name").alias("name"), F.col("value.status").alias("status")
    )


def filter_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand deletes: null value with a key; records with neither are dropped."""
    bc = logs.read_commands(spark, data_dir, "brand")
    return bc.where(F.col("value").isNull() & F.col("key").isNotNull()).select("seq", "key")


def rekey_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product upserts keyed by the name of the brand they reference."""
    pc = logs.read_commands(spark, data_dir, "product")
    return pc.where(F.col("value").isNotNull()).select(
        "seq", brand_key(F.col("value.brand")).alias("key"), F.col("value.name").alias("name")
    )


def rekey_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category upserts keyed by their identity ``name:parent``."""
    cc = logs.read_commands(spark, data_dir, "category")
    return cc.where(F.col("value").isNotNull()).select(
        "seq", category_key("value").alias("key"), F.col("value.name").alias("name"), F.col("value.parent").alias("parent")
    )


def rekey_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product upserts keyed by their content-derived id."""
    pc = logs.read_commands(spark, data_dir, "product")
    return pc.where(F.col("value").isNotNull()).select(
        "seq",
        product_id(F.col("value.name"), F.col("value.brand.name")).alias("key"),
        F.col("value.name").alias("name"),
        F.col("value.brand.name").alias("brand_name"),
    )


def name_uuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The derived id of every distinct (name, brand name) pair seen in product upserts."""
    pc = logs.read_commands(spark, data_dir, "product")
    pairs = pc.where(F.col("value").isNotNull()).select(
        or_empty(F.col("value.name")).alias("name"), or_empty(F.col("value.brand.name")).alias("brand_name")
    ).distinct()
    return pairs.select("name", "brand_name", product_id(F.col("name"), F.col("brand_name")).alias("uid"))


def latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product commands folded as a changelog keyed by record key: last write wins, deletes remove."""
    pc = logs.read_commands(spark, data_dir, "product")
    table = fold_latest(pc.select("seq", "key", "value"), keep_order=True)
    return table.select("key", "seq", F.col("value.id").alias("id"), F.col("value.name").alias("name"), F.col("value.status").alias("status"))


def _lookup(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    inputs, buckets, _, brand_log, category_log = _reference_logs(spark, data_dir, f"{entity}_lookup", [entity])
    commands = inputs.brand_commands if entity == "brand" else inputs.category_commands
    log = brand_log if entity == "brand" else category_log
    prior = inputs.prior_brands if entity == "brand" else inputs.prior_categories
    key = brand_key("value") if entity == "brand" else category_key("value")
    upserts = commands.where(F.col("value").isNotNull()).select("seq", key.alias("key"), "value")
    found = asof_lookup(upserts, log, key=F.col("key"), buckets=buckets, initial=prior)
    winner = F.coalesce(F.col("stored"), F.col("value"))
    fields = ["name", "picture", "status"] if entity == "brand" else ["name", "parent", "status"]
    return found.select("seq", "key", F.col("stored").isNotNull().alias("found"), *[winner.getField(f).alias(f) for f in fields])


def brand_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand upsert with the brand stored at its key as of its position (stored wins)."""
    return _lookup(spark, data_dir, "brand")


def category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category upsert with the category stored at its key as of its position (stored wins)."""
    return _lookup(spark, data_dir, "category")


def filter_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand upserts whose lookup winner is still PENDING: the creates."""
    return brand_lookup(spark, data_dir).where(F.col("status") == cat.PENDING)


def status_transition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted brand creates stamped CREATED, other fields unchanged."""
    return filter_pending(spark, data_dir).select("seq", "key", "name", "picture", F.lit(cat.CREATED).alias("status"))


def enrich_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product upserts with the brand stored at their position; unknown brands dropped."""
    inputs, buckets, _, brand_log, _ = _reference_logs(spark, data_dir, "enrich_brand", ["brand", "product"])
    hits = cat.lookup_brand(cat.product_upserts(inputs.product_commands), brand_log, inputs.prior_brands, buckets)
    return hits.where(F.col("brand").isNotNull()).select(
        "seq", F.col("value.id").alias("id"), F.col("value.name").alias("name"), F.col("value.status").alias("status"),
        *stored_reference_columns(category=False),
    )


def enrich_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product upserts with the category stored at their position; unknown categories dropped."""
    inputs, buckets, _, _, category_log = _reference_logs(spark, data_dir, "enrich_category", ["category", "product"])
    hits = cat.lookup_category(cat.product_upserts(inputs.product_commands), category_log, inputs.prior_categories, buckets)
    return hits.where(F.col("category").isNotNull()).select(
        "seq", F.col("value.id").alias("id"), F.col("value.name").alias("name"), F.col("value.status").alias("status"),
        *stored_reference_columns(brand=False),
    )


def enrich_from_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product upserts enriched from the fixed prior brand and category tables in one plain lookup."""
    pc = logs.read_commands(spark, data_dir, "product")
    upserts = cat.product_upserts(pc).dropDuplicates(["seq"])
    b = snapshot_lookup(upserts, logs.read_prior(spark, data_dir, "brand"), key=brand_key(F.col("value.brand")), stored="brand")
    b = b.where(F.col("brand").isNotNull())
    c = snapshot_lookup(b, logs.read_prior(spark, data_dir, "category"), key=category_key(F.col("value.category")), stored="category")
    return c.where(F.col("category").isNotNull()).select(
        "seq", F.col("value.id").alias("id"), F.col("value.name").alias("name"), F.col("value.status").alias("status"),
        *stored_reference_columns(),
    )


def _enriched(spark: SparkSession, data_dir: str, name: str):
    inputs, buckets, store, brand_log, category_log = _reference_logs(spark, data_dir, name)
    upserts = cat.product_upserts(inputs.product_commands)
    enriched = cat.enrich_products(upserts, brand_log, category_log, inputs, buckets)
    return inputs, buckets, store, store.materialize("product_enriched", enriched)


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched product command as an update attempt and a create attempt."""
    _, _, _, enriched = _enriched(spark, data_dir, "fan_out")
    return _fan_out_rows(enriched)


def _fan_out_rows(enriched: DataFrame) -> DataFrame:
    attempts = cat.branch_attempts(enriched)
    return attempts.select("seq", "branch", "key", F.col("command_status").alias("status"))


def _branch_decisions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    inputs, buckets, _, enriched = _enriched(spark, data_dir, name)
    pending = enriched.where(F.col("value.status") == cat.PENDING)
    return cat.product_existence(
        cat.branch_attempts(pending), cat.product_deletes(inputs.product_commands), inputs.prior_products, buckets
    ).where(F.col("branch") != "delete")


def reject_marking(spark: SparkSession, data_dir: str) -> DataFrame:
    """PENDING attempts marked REJECTED where their existence check fails."""
    d = _branch_decisions(spark, data_dir, "reject_marking")
    return d.select("seq", "branch", "key", F.when(F.col("accepted"), F.lit(cat.PENDING)).otherwise(F.lit(cat.REJECTED)).alias("status"))


def require_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched PENDING commands whose supplied id is already a product."""
    d = _branch_decisions(spark, data_dir, "require_existing")
    return d.where((F.col("branch") == "update") & F.col("accepted")).select("seq", "key")


def require_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched PENDING commands whose derived id is not yet a product."""
    d = _branch_decisions(spark, data_dir, "require_absent")
    return d.where((F.col("branch") == "create") & F.col("accepted")).select("seq", "key")


# Reference SQL (DuckDB dialect, tables registered as views under their names) -------------------

PRODUCT_UPSERTS_SQL = """
SELECT seq, key, value.id AS id, value.name AS name, value.status AS status
FROM product_commands WHERE value IS NOT NULL
"""

BRAND_DELETES_SQL = """
SELECT seq, key FROM brand_commands WHERE value IS NULL AND key IS NOT NULL
"""

PRODUCTS_BY_BRAND_SQL = """
SELECT seq, coalesce(value.brand.name, '') AS key, value.name AS name
FROM product_commands WHERE value IS NOT NULL
"""

CATEGORIES_BY_IDENTITY_SQL = """
SELECT seq, coalesce(value.name, '') || ':' || coalesce(value.parent, '') AS key,
       value.name AS name, value.parent AS parent
FROM category_commands WHERE value IS NOT NULL
"""

# uid(s): hex MD5 of s laid out 8-4-4-4-12 with version nibble 3 and variant nibble in 8..b.
_UID = """(substr(md5(S), 1, 8) || '-' || substr(md5(S), 9, 4) || '-3' || substr(md5(S), 14, 3) || '-'
  || translate(substr(md5(S), 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(md5(S), 18, 3)
  || '-' || substr(md5(S), 21, 12))"""

PRODUCTS_BY_DERIVED_ID_SQL = f"""
SELECT seq, {_UID.replace('S', "(coalesce(value.name, '') || ':' || coalesce(value.brand.name, ''))")} AS key,
       value.name AS name, value.brand.name AS brand_name
FROM product_commands WHERE value IS NOT NULL
"""

DERIVED_PRODUCT_IDS_SQL = f"""
SELECT name, brand_name, {_UID.replace('S', "(name || ':' || brand_name)")} AS uid
FROM (SELECT DISTINCT coalesce(value.name, '') AS name, coalesce(value.brand.name, '') AS brand_name
      FROM product_commands WHERE value IS NOT NULL)
"""

LATEST_PRODUCT_COMMAND_BY_KEY_SQL = """
SELECT key, seq, value.id AS id, value.name AS name, value.status AS status
FROM (SELECT key, seq, value, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
      FROM product_commands WHERE key IS NOT NULL)
WHERE rn = 1 AND value IS NOT NULL
"""

PRODUCT_COMMAND_ENVELOPE_SQL = """
SELECT seq, ts, key, value IS NOT NULL AS has_value, value.name AS name FROM product_commands
"""

SNAPSHOT_ENRICHED_PRODUCTS_SQL = """
SELECT p.seq, p.value.id AS id, p.value.name AS name, p.value.status AS status,
       b.value.name AS brand_name, b.value.picture AS brand_picture, b.value.status AS brand_status,
       c.value.name AS category_name, c.value.parent AS category_parent, c.value.status AS category_status
FROM (SELECT DISTINCT seq, value FROM product_commands WHERE value IS NOT NULL) p
JOIN prior_brands b ON b.key = coalesce(p.value.brand.name, '')
JOIN prior_categories c ON c.key = coalesce(p.value.category.name, '') || ':' || coalesce(p.value.category.parent, '')
"""
