"""Decoding raw key/value records into typed commands, and encoding commands back to bytes.

Values are UTF-8 JSON objects.  Decoding is strict and runs entirely in built-in expressions:
the bytes must be valid UTF-8, parse as one JSON document (``try_parse_json``: no single quotes,
no truncation, no duplicate keys) with nothing after it, be an object, and every known field must be a string, null or
missing (nested references: an object, null or missing, whose known fields follow the same
rule).  ``schema_of_variant`` gives the exact JSON type of each field, so a number where a
string belongs is rejected rather than turned into text.  Unknown fields are ignored.
A null value is a delete; an empty value is not a delete but a decoding failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.schemas import BRAND, CATEGORY, ENTITY_OF_TOPIC, PRODUCT

# Known fields of each topic's value: plain strings and nested objects of strings.
STRING_FIELDS = {
    "in-brands": ["name", "picture", "status"],
    "in-categories": ["name", "parent", "status"],
    "in-products": ["id", "name", "status"],
}
OBJECT_FIELDS = {
    "in-brands": {},
    "in-categories": {},
    "in-products": {"brand": ["name", "picture", "status"], "category": ["name", "parent", "status"]},
}
FLAT_COLUMNS = [
    "id", "name", "parent", "picture", "status",
    "brand_name", "brand_picture", "brand_status",
    "category_name", "category_parent", "category_status",
]


def _type_at(v: Column, path: str) -> Column:
    """JSON type of the value at ``path`` ('STRING', 'VOID' for null, 'OBJECT<...>', ...); null if missing."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def _is_text(t: Column) -> Column:
    return t.isNull() | t.isin("STRING", "VOID")


def _is_object(t: Column) -> Column:
    return t.startswith("OBJECT")


def _paths() -> list[str]:
    out: list[str] = []
    for topic, fields in STRING_FIELDS.items():
        out += [f for f in fields if f not in out]
        for obj, subs in OBJECT_FIELDS[topic].items():
            out += [p for p in [obj, *[f"{obj}.{sf}" for sf in subs]] if p not in out]
    return out


def _tcol(path: str) -> str:
    return "__t_" + path.replace(".", "_")


def decode(raw: DataFrame) -> DataFrame:
    """Raw records ``(seq, topic, key, value, ...)`` plus ``reason`` (null when decodable) and flat fields.

    Output columns: the input columns, ``reason``, ``key_text``, ``deleted`` and ``FLAT_COLUMNS``.
    The JSON is parsed once per record and the type of each known field is taken once; the
    checks and the field values then read those columns.
    """
    value_text = F.col("value").cast("string")
    usable = F.col("value").isNotNull() & (F.length("value") > 0) & F.is_valid_utf8(value_text)
    # The parser stops at the end of the first value.  What follows it can't fit into both wrappers.
    wrapped = [F.concat(F.lit(a), value_text, F.lit(b)) for a, b in (("[", "]"), ('{"v":', "}"))]
    alone = F.try_parse_json(wrapped[0]).isNotNull() & F.try_parse_json(wrapped[1]).isNotNull()
    parsed = raw.select(
        "*",
        F.col("key").cast("string").alias("key_text"),
        F.when(usable & alone, F.try_parse_json(value_text)).alias("__v"),
    )
    paths = _paths()
    typed = parsed.select(
        "*",
        F.schema_of_variant(F.col("__v")).alias("__top"),
        *[_type_at(F.col("__v"), f"$.{p}").alias(_tcol(p)) for p in paths],
    )

    def t(p: str) -> Column:
        return F.col(_tcol(p))

    topics = list(STRING_FIELDS)
    reason = (
        F.when(F.col("topic").isNull() | ~F.col("topic").isin(*topics), F.lit("unknown topic"))
        .when(F.col("key").isNotNull() & ~F.is_valid_utf8(F.col("key_text")), F.lit("key is not valid UTF-8"))
        .when(F.col("value").isNull(), F.lit(None).cast("string"))
        .when(F.length(F.col("value")) == 0, F.lit("empty value"))
        .when(~F.is_valid_utf8(value_text), F.lit("value is not valid UTF-8"))
        .when(F.col("__v").isNull(), F.lit("value is not valid JSON"))
        .when(~F.col("__top").startswith("OBJECT"), F.lit("value is not a JSON object"))
    )
    for topic in topics:
        here = F.col("topic") == topic
        for f in STRING_FIELDS[topic]:
            reason = reason.when(here & ~_is_text(t(f)), F.lit(f"field {f} is not a string"))
        for obj, subs in OBJECT_FIELDS[topic].items():
            is_obj = _is_object(t(obj))
            reason = reason.when(here & ~(t(obj).isNull() | (t(obj) == "VOID") | is_obj), F.lit(f"field {obj} is not an object"))
            for sf in subs:
                reason = reason.when(here & is_obj & ~_is_text(t(f"{obj}.{sf}")), F.lit(f"field {obj}.{sf} is not a string"))

    def field(name: str) -> Column:
        out = F.lit(None).cast("string")
        for topic in topics:
            path = None
            if name in STRING_FIELDS[topic]:
                path = name
            for obj, subs in OBJECT_FIELDS[topic].items():
                for sf in subs:
                    if name == f"{obj}_{sf}":
                        path = f"{obj}.{sf}"
            if path is not None:
                out = F.when(F.col("topic") == topic, F.try_variant_get(F.col("__v"), f"$.{path}", "string")).otherwise(out)
        return out

    return typed.select(
        *raw.columns,
        reason.alias("reason"),
        "key_text",
        F.col("value").isNull().alias("deleted"),
        *[field(c).alias(c) for c in FLAT_COLUMNS],
    )


def decoded_records(decoded: DataFrame) -> DataFrame:
    """Decodable records in the published layout, one per seq."""
    return decoded.where(F.col("reason").isNull()).dropDuplicates(["seq"]).select(
        "seq", "topic", F.col("key_text").alias("key"), "deleted", *FLAT_COLUMNS
    )


def quarantined_records(decoded: DataFrame) -> DataFrame:
    """Records that failed to decode: seq, topic, raw key and value bytes, reason."""
    return decoded.where(F.col("reason").isNotNull()).dropDuplicates(["seq"]).select("seq", "topic", "key", "value", "reason")


def as_commands(records: DataFrame, topic: str) -> DataFrame:
    """Decoded records of one topic as a command log ``(seq, key, value)`` of the entity's struct."""
    rows = records.where(F.col("topic") == topic)
    s = F.col
    if ENTITY_OF_TOPIC[topic] == "brand":
        value = F.struct(s("name").alias("name"), s("picture").alias("picture"), s("status").alias("status")).cast(BRAND)
    elif ENTITY_OF_TOPIC[topic] == "category":
        value = F.struct(s("name").alias("name"), s("parent").alias("parent"), s("status").alias("status")).cast(CATEGORY)
    else:
        value = F.struct(
            s("id").alias("id"),
            s("name").alias("name"),
            F.struct(s("brand_name").alias("name"), s("brand_picture").alias("picture"), s("brand_status").alias("status")).alias("brand"),
            F.struct(
                s("category_name").alias("name"), s("category_parent").alias("parent"), s("category_status").alias("status")
            ).alias("category"),
            s("status").alias("status"),
        ).cast(PRODUCT)
    return rows.select("seq", "key", F.when(~F.col("deleted"), value).alias("value"))


def encode(commands: DataFrame) -> DataFrame:
    """Commands ``(seq, key, value)`` as ``(seq, key BINARY, value BINARY)``: UTF-8 key, UTF-8 JSON value.

    Null fields are left out of the JSON, which decodes back to null.
    """
    return commands.select(
        "seq",
        F.col("key").cast("binary").alias("key"),
        F.when(F.col("value").isNotNull(), F.to_json(F.col("value")).cast("binary")).alias("value"),
    )
