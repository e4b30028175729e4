"""Strict decoding of raw records, and the encode/decode round trip."""

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from keyfold import schemas
from keyfold.jobs import core, io
from keyfold.sources import codec

# Made-up raw records for the test, including deliberately broken ones.
RAW = [
    (1, "in-brands", b"Ramo", b'{"name": "Ramo", "picture": "p", "status": "PENDING", "extra": 3}', None),
    (2, "in-brands", b"Ramo", None, None),
    (3, "in-brands", None, b"", "empty value"),
    (4, "in-brands", None, b'{"name": "Ramo"', "value is not valid JSON"),
    (5, "in-brands", None, b"{'name': 'Ramo'}", "value is not valid JSON"),
    (6, "in-brands", None, b'[{"name": "Ramo"}]', "value is not a JSON object"),
    (7, "in-products", None, b'{"id": 17, "brand": {"id": 3}}', "field id is not a string"),
    (8, "in-products", None, b'{"name": "x", "brand": "Ramo"}', "field brand is not an object"),
    (9, "in-products", None, b'{"name": "x", "brand": {"name": 5}}', "field brand.name is not a string"),
    (10, "in-brands", None, b'{"name": "\xc3\x28"}', "value is not valid UTF-8"),
    (11, "in-brands", b"\xff\xfe", b'{"name": "k"}', "key is not valid UTF-8"),
    (12, "in-categories", None, b'{"name": "Caf\xc3\xa9 ", "parent": null}', None),
    (13, "in-products", None, b'{"name": " Pi\xc3\xb1a", "brand": {"name": "Ramo"}, "category": null}', None),
    (14, "in-brands", None, b"null", "value is not a JSON object"),
    (15, "in-other", None, b"{}", "unknown topic"),
    (16, "in-brands", None, b'{"name": "Ramo"} x', "value is not valid JSON"),
    (17, "in-brands", None, b'{"name": "Ramo"}{"name": "b"}', "value is not valid JSON"),
    (18, "in-brands", None, b'{"name": "Ramo"}, "w": 1', "value is not valid JSON"),
    (19, "in-brands", None, b'{"name": "Ramo"}] x', "value is not valid JSON"),
    (1, "in-brands", b"Ramo", b'{"name": "Ramo", "picture": "p", "status": "PENDING", "extra": 3}', None),
]


def raw_frame(spark):
    rows = [(s, t, k, v, None) for s, t, k, v, _ in RAW]
    return spark.createDataFrame(rows, schemas.RAW_RECORDS)


def test_decode_reasons_and_values(spark):
    decoded = codec.decode(raw_frame(spark))
    reasons = {r["seq"]: r["reason"] for r in decoded.collect()}
    assert reasons == {s: why for s, _, _, _, why in RAW}
    ok = {r["seq"]: r for r in codec.decoded_records(decoded).collect()}
    assert sorted(ok) == [1, 2, 12, 13]
    assert ok[1]["name"] == "Ramo" and ok[1]["picture"] == "p" and ok[1]["key"] == "Ramo" and not ok[1]["deleted"]
    assert ok[2]["deleted"] and ok[2]["name"] is None
    assert ok[12]["name"] == "Café " and ok[12]["parent"] is None and ok[12]["id"] is None
    assert ok[13]["name"] == " Piña" and ok[13]["brand_name"] == "Ramo" and ok[13]["category_name"] is None
    q = codec.quarantined_records(decoded).collect()
    assert len(q) == 15 and all(r["reason"] for r in q)


def test_encode_then_decode_gives_back_every_command(spark):
    d = data_dir("sf0.001")
    commands = io.encode_records(spark, d).withColumn("topic", F.lit("in-products")).withColumn(
        "ts", F.lit(None).cast("timestamp_ntz")
    )
    decoded = codec.decode(commands)
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    back = codec.as_commands(codec.decoded_records(decoded), "in-products")
    original = core.catalog_inputs(spark, d).product_commands.dropDuplicates(["seq"]).select("seq", "key", "value")

    def norm(df):
        # a missing nested object and one of all-null fields decode alike
        v = F.col("value")
        flat = [v.getField(f).alias(f) for f in ("id", "name", "status")] + [
            v.getField(o).getField(f).alias(f"{o}_{f}")
            for o, fs in (("brand", ("name", "picture", "status")), ("category", ("name", "parent", "status")))
            for f in fs
        ]
        return sorted(tuple(r) for r in df.select("seq", "key", v.isNull().alias("deleted"), *flat).collect())

    assert norm(back) == norm(original)


def test_table_export_decodes_to_the_stored_values(spark):
    d = data_dir("sf0.001")
    exported = io.table_export(spark, d)
    assert exported.where(F.col("value").isNull()).count() == 0
    products = exported.where(F.col("entity") == "product").select(
        F.lit(1).cast("long").alias("seq"), F.lit("in-products").alias("topic"), "key", "value", F.lit(None).cast("timestamp_ntz").alias("ts")
    )
    decoded = codec.decode(products)
    assert decoded.where(F.col("reason").isNotNull()).count() == 0
    table = core.product_table(spark, d)
    got = sorted((r["key_text"], r["name"], r["brand_name"], r["category_parent"]) for r in decoded.collect())
    want = sorted((r["key"], r["name"], r["brand_name"], r["category_parent"]) for r in table.collect())
    assert got == want


def python_decode(r):
    """A strict decoder written with the json module: the brute-force version of ``codec.decode``."""
    import json

    strings = {"in-brands": ["name", "picture", "status"], "in-categories": ["name", "parent", "status"],
               "in-products": ["id", "name", "status"]}
    objects = {"in-products": {"brand": ["name", "picture", "status"], "category": ["name", "parent", "status"]}}

    def no_duplicates(pairs):
        if len({k for k, _ in pairs}) != len(pairs):
            raise ValueError("duplicate key")
        return dict(pairs)

    def no_constants(_):
        raise ValueError("not JSON")

    t = r["topic"]
    if t not in strings:
        return None
    try:
        key = None if r["key"] is None else r["key"].decode("utf-8")
        if r["value"] is None:
            return (key, True, {})
        if not r["value"]:
            return None
        v = json.loads(r["value"].decode("utf-8"), object_pairs_hook=no_duplicates, parse_constant=no_constants)
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(v, dict):
        return None
    flat = {}
    for f in strings[t]:
        if v.get(f) is not None and not isinstance(v[f], str):
            return None
        flat[f] = v.get(f)
    for o, subs in objects.get(t, {}).items():
        inner = v.get(o)
        if inner is not None and not isinstance(inner, dict):
            return None
        for f in subs:
            x = (inner or {}).get(f)
            if x is not None and not isinstance(x, str):
                return None
            flat[f"{o}_{f}"] = x
    return (key, False, flat)



@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_decode_matches_a_strict_python_decoder(spark, folder):
    import pyarrow.parquet as pq

    from keyfold.sources import logs

    d = data_dir(folder)
    want = {}
    for r in pq.read_table(f"{d}/raw_records.parquet").to_pylist():
        want[r["seq"]] = python_decode(r)
    got = {}
    for r in codec.decoded_records(codec.decode(logs.read_raw_records(spark, d))).collect():
        flat = {c: r[c] for c in codec.FLAT_COLUMNS if r[c] is not None}
        got[r["seq"]] = (r["key"], r["deleted"], flat)
    assert got == {s: (k, dl, {c: x for c, x in f.items() if x is not None}) for s, (k, dl, f) in
                   ((s, w) for s, w in want.items() if w is not None)}
