"""Runnable training-data jobs: each takes a Spark session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import decontamination, licenses, packing, quality, ranking, scoring, secrets, sharding, similarity, vector_codes, warc
from keyfold.llm.main_text import with_main_text
from keyfold.llm.tokens import token_ids
from keyfold.sources.store import Store

#: Ends every document in a packed sequence.
END_OF_DOCUMENT = 1
DOCUMENT_SHARDS = 40
#: What a stored document takes besides its text.
ROW_BYTES = 16


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Whole documents as pieces of token ids, none longer than a training sequence."""
    tokens = token_ids(spark, F.col("text"), tokenizer_file(), END_OF_DOCUMENT)
    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    return packing.cut_pieces(numbered.select("doc_id", "row", tokens.alias("tokens")))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    docs = read(spark, data_dir, "documents")
    pieces = token_pieces(spark, docs).withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")
    packed = packing.pack(pieces, packing.groups_for(packing.most_pieces(docs)), [F.col("row"), F.col("start")])
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and which items they come from."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_leaks(docs, read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "leaks.n_words",
        "leaks.n_hit",
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
        (F.col("leaks.n_hit") > 0).alias("contaminated"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in shards of equal row counts, cut along a curve over source, language and length."""
    docs = read(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    dimensions = {
        "by_source": sharding.text_rank(F.col("source")),
        "by_lang": sharding.text_rank(F.col("lang")),
        "by_length": F.col("n_chars"),
    }
    cells = sharding.with_curve_index(sharding.quantised(docs, dimensions), list(dimensions)).select(
        "doc_id",
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "curve",
    )
    sharded = sharding.cut_into_shards(cells, Store.new_run(spark, "shard_documents"), DOCUMENT_SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to a WARC archive and read back: one row per record, checked by its own bytes."""
    pages = read(spark, data_dir, "pages")
    path = warc.write_archive(pages, Store.new_run(spark, "archive_pages"), key="page_id", uri="url", payload="html")
    records = warc.read_archive(spark, path).where("last").drop("data")

    def page(record_id: Column) -> Column:
        return F.nullif(F.regexp_extract(record_id, "^<urn:record:[0-9]+:(.*)>$", 1), F.lit("")).cast("long")

    revisit = F.col("record_type") == "revisit"
    return records.select(
        page(F.col("record_id")).alias("page_id"),
        F.when(revisit, F.col("stated_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"),
        "record_type",
        page(F.col("refers_to")).alias("refers_to"),
    )


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    store = Store.new_run(spark, "rank_documents")
    items = read(spark, data_dir, "benchmark").select("item_id", "text")
    items = store.materialize("queries", items.withColumn("query", F.monotonically_increasing_id()))
    index = ranking.SearchIndex(read(spark, data_dir, "documents"), store)
    return index.search(items.select("query", "text")).join(items, "query").select("item_id", "rank", "doc_id", "score")


def encode_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for each embedding, with what it loses, for the vector and for all of its label."""
    store = Store.new_run(spark, "encode_embeddings")
    fitted = vector_codes.VectorCodes(read(spark, data_dir, "embeddings"), store, id="vec_id", vector="embedding", label="label")
    fitted.fit()
    coded = store.materialize("codes", fitted.codes())
    # Written first: Spark then knows how few labels there are, and can split a large one if it has to sort.
    by_label = store.materialize("label_errors", coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    joined = coded.alias("c").join(by_label.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label")))
    digest = F.lit(fitted.codebooks_sha256()).alias("codebooks_sha256")
    return joined.select(F.col("id").alias("vec_id"), "code", "error", "label_error", digest)


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each page, without what its markup or a comparison with its neighbour shows to be furniture."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    found = with_main_text(pages, Store.new_run(spark, "extract_main_text"))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of each document under links of 85 % equal four-word shingles."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    store = Store.new_run(spark, "group_similar_documents")
    join = similarity.ShingleJoin(docs, store, width=4, percent=85)
    grouped = similarity.smallest_of_group(join.groups(["doc_id"]), "doc_id", "component_id", store)
    return grouped.select("doc_id", "n_shingles", "component_id")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where credentials stand in each document, by kind."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, Store.new_run(spark, "find_secrets"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = ("assign", "access", "hex")
    base = F.filter("secrets", lambda s: s["kind"].isin(*plain))
    return found.select(
        "doc_id", *map(count, plain), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document passes the quality rules, whose cutoffs are certified for its language."""
    docs = read(spark, data_dir, "documents")
    store = Store.new_run(spark, "judge_quality")
    stratum = F.coalesce("lang", F.lit("")).alias("stratum")
    measured = store.materialize("measured", quality.with_measures(docs).select("doc_id", stratum, "measures"))
    cutoffs = quality.certified_cutoffs(measured, read(spark, data_dir, "labels"), store)
    counts = [f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return quality.with_verdicts(measured, cutoffs).select("doc_id", *counts, "base_failed", "kept")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that whole documents, or single lines of them, are copies of."""
    found = licenses.find_licenses(read(spark, data_dir, "documents"), licenses.known_licenses(spark))
    return found.withColumn("text_digest", F.lower(F.hex("text_digest")))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a model that a seventh of the documents took no part in."""
    docs = read(spark, data_dir, "documents")
    part = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7
    docs = docs.select("doc_id", "text", (part == 2).alias("held_out"), (part != 2).alias("training"))
    model = scoring.WordModel(docs, Store.new_run(spark, "score_documents"))
    return model.scores(["doc_id", "held_out"])
