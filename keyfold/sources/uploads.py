"""Bulk upload files: lines of entity upserts and deletes turned into catalog commands.

``entity`` and ``action`` are matched after trimming white space and lower-casing; every other
field is kept verbatim.  A line is valid when the entity is brand, category or product and the
action is upsert, or delete with a key.  Invalid lines are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.operators.ordering import number_rows
from keyfold.operators.scan import Buckets
from keyfold.schemas import BRAND, CATEGORY, PRODUCT

ENTITIES = ("brand", "category", "product")
PENDING = "PENDING"


def _word(c: str) -> Column:
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def classify(uploads: DataFrame) -> DataFrame:
    """Upload lines plus ``entity_n``, ``action_n`` (normalized) and ``reason`` (null when valid)."""
    lines = uploads.withColumn("entity_n", _word("entity")).withColumn("action_n", _word("action"))
    reason = (
        F.when(F.col("entity_n").isNull() | ~F.col("entity_n").isin(*ENTITIES), F.lit("unknown entity"))
        .when(F.col("action_n").isNull() | ~F.col("action_n").isin("upsert", "delete"), F.lit("unknown action"))
        .when((F.col("action_n") == "delete") & F.col("key").isNull(), F.lit("delete without key"))
    )
    return lines.withColumn("reason", reason)


def published(classified: DataFrame) -> DataFrame:
    """Valid lines as commands in the published flat layout, one row per line."""
    valid = classified.where(F.col("reason").isNull())
    up = F.col("action_n") == "upsert"
    ent = F.col("entity_n")

    def only(entities: tuple[str, ...], c: Column) -> Column:
        return F.when(up & ent.isin(*entities), c)

    return valid.select(
        "upload_id",
        "received",
        ent.alias("entity"),
        F.when(~up, F.col("key")).alias("key"),
        (~up).alias("deleted"),
        F.when(up, F.lit(PENDING)).alias("status"),
        only(("product",), F.col("product_id")).alias("id"),
        only(ENTITIES, F.col("name")).alias("name"),
        only(("category",), F.col("parent")).alias("parent"),
        only(("brand",), F.col("picture")).alias("picture"),
        only(("product",), F.col("brand")).alias("brand_name"),
        only(("product",), F.col("category")).alias("category_name"),
        only(("product",), F.col("category_parent")).alias("category_parent"),
    )


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("upload_id", "file_name", "line_no", "reason")


def with_seq(commands: DataFrame, start: int, rows_per_bucket: int = 1 << 20) -> DataFrame:
    """Number the commands from ``start`` in (received, upload_id) order."""
    micros = commands.withColumn("__us", F.unix_micros(F.col("received").cast("timestamp")))
    b = Buckets.measure([micros], "__us", rows_per_bucket)
    return number_rows(micros, ["received", "upload_id"], start=start, bucket_column="__us", buckets=b).drop("__us")


def command_logs(commands: DataFrame) -> dict[str, DataFrame]:
    """Split numbered commands into the three command logs ``(seq, ts, key, value)``."""
    c = F.col
    values = {
        "brand": F.struct(c("name").alias("name"), c("picture").alias("picture"), c("status").alias("status")).cast(BRAND),
        "category": F.struct(c("name").alias("name"), c("parent").alias("parent"), c("status").alias("status")).cast(CATEGORY),
        "product": F.struct(
            c("id").alias("id"),
            c("name").alias("name"),
            F.struct(c("brand_name").alias("name"), F.lit(None).cast("string").alias("picture"), F.lit(None).cast("string").alias("status")).alias("brand"),
            F.struct(c("category_name").alias("name"), c("category_parent").alias("parent"), F.lit(None).cast("string").alias("status")).alias("category"),
            c("status").alias("status"),
        ).cast(PRODUCT),
    }
    return {
        e: commands.where(F.col("entity") == e).select(
            "seq", F.col("received").alias("ts"), "key", F.when(~F.col("deleted"), v).alias("value")
        )
        for e, v in values.items()
    }
