"""Declared schemas of the catalog entities, command logs and tables.

Logs are always read with these schemas, never inferred ones, so that a null key, a null
value and a value whose fields are all null keep their distinct meanings.
"""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BRAND = StructType(
    [
        StructField("name", StringType()),
        StructField("picture", StringType()),
        StructField("status", StringType()),
    ]
)

CATEGORY = StructType(
    [
        StructField("name", StringType()),
        StructField("parent", StringType()),
        StructField("status", StringType()),
    ]
)

PRODUCT = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("brand", BRAND),
        StructField("category", CATEGORY),
        StructField("status", StringType()),
    ]
)

ENTITY_VALUE = {"brand": BRAND, "category": CATEGORY, "product": PRODUCT}

# Topic names of the raw record feed, by entity.
TOPIC_OF = {"brand": "in-brands", "category": "in-categories", "product": "in-products"}
ENTITY_OF_TOPIC = {v: k for k, v in TOPIC_OF.items()}


def command_log(value: StructType) -> StructType:
    """Envelope of a command log: log position, producer clock, record key and value."""
    return StructType(
        [
            StructField("seq", LongType()),
            StructField("ts", TimestampNTZType()),
            StructField("key", StringType()),
            StructField("value", value),
        ]
    )


def changelog(value: StructType) -> StructType:
    """Accepted changes: the position of the command, the key, and the new value or null for a delete."""
    return StructType([StructField("seq", LongType()), StructField("key", StringType()), StructField("value", value)])


def keyed_table(value: StructType) -> StructType:
    """A materialized table: one value per key."""
    return StructType([StructField("key", StringType()), StructField("value", value)])


RAW_RECORDS = StructType(
    [
        StructField("seq", LongType()),
        StructField("topic", StringType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("ts", TimestampNTZType()),
    ]
)

CATALOG_UPLOADS = StructType(
    [
        StructField("upload_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("received", TimestampNTZType()),
        StructField("entity", StringType()),
        StructField("action", StringType()),
        StructField("key", StringType()),
        StructField("name", StringType()),
        StructField("parent", StringType()),
        StructField("picture", StringType()),
        StructField("brand", StringType()),
        StructField("category", StringType()),
        StructField("category_parent", StringType()),
        StructField("product_id", StringType()),
    ]
)
