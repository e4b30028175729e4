"""Flat column layouts of changelogs and tables, as published to consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALUE_FIELDS = {
    "brand": ["name", "picture", "status"],
    "category": ["name", "parent", "status"],
}
PRODUCT_FIELDS = [
    ("id", "id"),
    ("name", "name"),
    ("status", "status"),
    ("brand_name", "brand.name"),
    ("brand_picture", "brand.picture"),
    ("brand_status", "brand.status"),
    ("category_name", "category.name"),
    ("category_parent", "category.parent"),
    ("category_status", "category.status"),
]
CATALOG_COLUMNS = [
    "entity",
    "key",
    "name",
    "status",
    "parent",
    "picture",
    "id",
    "brand_name",
    "brand_picture",
    "category_name",
    "category_parent",
]


def value_columns(entity: str, value: str = "value") -> list:
    if entity == "product":
        return [F.col(f"{value}.{path}").alias(name) for name, path in PRODUCT_FIELDS]
    return [F.col(f"{value}.{f}").alias(f) for f in VALUE_FIELDS[entity]]


def changelog_view(entity: str, log: DataFrame) -> DataFrame:
    """``seq, key, deleted`` and the value's fields (null on tombstones)."""
    return log.select("seq", "key", F.col("value").isNull().alias("deleted"), *value_columns(entity))


def table_view(entity: str, table: DataFrame) -> DataFrame:
    """``key`` and the stored value's fields."""
    return table.select("key", *value_columns(entity))


def catalog_view(brands: DataFrame, categories: DataFrame, products: DataFrame) -> DataFrame:
    """The three tables as one frame of ``entity, key`` and the union of their value fields."""
    s = "string"
    b = brands.select(
        F.lit("brand").alias("entity"), "key", F.col("value.name").alias("name"), F.col("value.status").alias("status"),
        F.lit(None).cast(s).alias("parent"), F.col("value.picture").alias("picture"),
    )
    c = categories.select(
        F.lit("category").alias("entity"), "key", F.col("value.name").alias("name"), F.col("value.status").alias("status"),
        F.col("value.parent").alias("parent"), F.lit(None).cast(s).alias("picture"),
    )
    p = products.select(
        F.lit("product").alias("entity"), "key", F.col("value.name").alias("name"), F.col("value.status").alias("status"),
        F.lit(None).cast(s).alias("parent"), F.lit(None).cast(s).alias("picture"),
        F.col("value.id").alias("id"), F.col("value.brand.name").alias("brand_name"),
        F.col("value.brand.picture").alias("brand_picture"), F.col("value.category.name").alias("category_name"),
        F.col("value.category.parent").alias("category_parent"),
    )
    out = b.unionByName(c, allowMissingColumns=True).unionByName(p, allowMissingColumns=True)
    return out.select(*[F.col(x).cast(s).alias(x) for x in CATALOG_COLUMNS])
