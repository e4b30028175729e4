"""Declared-schema readers: stored files of another schema are rejected, not coerced."""

import pytest
from conftest import data_dir

from keyfold import schemas
from keyfold.sources import logs
from keyfold.sources.store import Store


def test_declared_read_keeps_null_keys_values_and_copies(spark):
    d = data_dir("odd")
    df = logs.read_commands(spark, d, "product")
    import pyarrow.parquet as pq

    rows = pq.read_table(f"{d}/product_commands.parquet").to_pylist()
    assert df.count() == len(rows)
    assert df.where("value is null and key is null").count() == sum(r["value"] is None and r["key"] is None for r in rows)


def test_other_schema_is_rejected(spark, scratch):
    path = f"{scratch}/wrong"
    spark.createDataFrame([(1, "k", "v")], "seq long, key string, value string").write.parquet(path)
    with pytest.raises(logs.SchemaMismatch):
        logs.read_declared(spark, path, schemas.command_log(schemas.BRAND))
    with pytest.raises(logs.SchemaMismatch):
        logs.stream_declared(spark, path, schemas.command_log(schemas.BRAND))


def test_one_file_of_another_schema_among_many_is_rejected(spark, scratch):
    declared = schemas.command_log(schemas.BRAND)
    good = logs.read_commands(spark, data_dir("sf0.001"), "brand")
    good.repartition(5).write.parquet(f"{scratch}/log")
    assert logs.read_declared(spark, f"{scratch}/log", declared).count() == good.count()
    for name, bad in (("less", good.drop("ts")), ("more", good.withColumn("x", good["seq"])), ("other", good.withColumn("seq", good["seq"].cast("string")))):
        folder = f"{scratch}/{name}"
        good.repartition(3).write.parquet(folder)
        bad.coalesce(1).write.mode("append").parquet(folder)
        for read in (logs.read_declared, logs.stream_declared):
            with pytest.raises(logs.SchemaMismatch):
                read(spark, folder, declared)
