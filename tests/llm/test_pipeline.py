"""Each stage on a few documents, and all of them on the odd tables.  Credentials are made up for the test."""

import random
import struct

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, n_chars long, leaks string, kept string, stratum string"


def stored(spark, scratch, rows):
    docs = [(k, t, "en", len(t or ""), "a", "b", "c") for k, t in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{scratch}/docs")
    return spark.read.parquet(f"{scratch}/docs")


@pytest.fixture()
def words():
    rng = random.Random(8)
    return lambda n: " ".join(f"w{rng.randrange(10**5)}" for _ in range(n))


def test_quality_drops_what_the_base_rules_reject(spark, scratch, words):
    docs = stored(spark, scratch, [(1, words(60)), (2, "too short"), (3, None), (4, "same words " * 40)])
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = pipeline.keep_good_documents(spark, docs, scratch)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [1]


def test_one_document_of_each_group_stays(spark, scratch, words):
    a, b = words(100), words(80)
    docs = stored(spark, scratch, [(5, a), (3, a + " end"), (3, a), (4, b), (None, b), (6, None), (7, None), (8, words(80))])
    kept = pipeline.keep_one_of_each_group(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 4, 6, 7, 8]


def test_passages_and_secrets_go_and_the_rest_stays(spark, scratch, words):
    item = words(12)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = stored(spark, scratch, [(1, f"Start {item} end"), (2, item), (3, "clean"), (4, None), (5, "password=abcdefghijkl x")])
    clean = pipeline.remove_benchmark_passages(spark, docs, scratch)
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in pipeline.redact_secrets(spark, clean, scratch).collect()}
    assert got == {1: ("Start  end", 10), 3: ("clean", 5), 4: (None, 0), 5: ("[REDACTED] x", 12)}


def test_all_stages_on_odd_rows(spark):
    packed = pipeline.run(spark, data_dir("odd"))
    rows = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert rows and all(r["n"] == r["end"] <= 2048 for r in rows)
    some = packed.where("start = 0 and length = doc_tokens").first()
    assert struct.unpack(f"<{some['length']}I", some["tokens"])[-1] == 1
