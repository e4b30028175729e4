"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it kept.  The first four return documents with the columns they
came with; the last returns pieces of token ids, each with its place in a training sequence.  Results
are written between the stages, so a lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm import decontamination, jobs, packing, quality, secrets, similarity
from keyfold.sources.store import Store


def with_text(docs: DataFrame, text: Column, changed: Column, columns: list[str]) -> DataFrame:
    """The documents with a new text, and its length where ``n_chars`` is kept and the text changed."""
    new = docs.withColumn("_changed", changed).withColumn("text", text)
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        new = new.withColumn("n_chars", F.when(F.col("_changed"), length).otherwise(F.col("n_chars")))
    return new.select(columns)


#: Tells a stored row from its copies.
PLACE = ["_file", "_place"]


def placed(docs: DataFrame) -> DataFrame:
    """Documents read from files, with where each row is stored."""
    return docs.select("*", F.xxhash64("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the base rules or a certified quality rule reject.  ``docs`` must be read from files."""
    store = Store.new_run(spark, "keep_good_documents")
    stratum = F.coalesce("lang", F.lit("")).alias("stratum")
    stored = placed(docs)
    measured = store.materialize("measured", quality.with_measures(stored.select("doc_id", "text", stratum, *PLACE)).drop("text"))
    cutoffs = quality.certified_cutoffs(measured, jobs.read(spark, data_dir, "labels"), store)
    rejected = quality.with_verdicts(measured, cutoffs).where("not kept").select(PLACE)
    return stored.join(rejected, PLACE, "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that links of 80 % equal five-word shingles connect, keep the one with the smallest id.

    ``docs`` must be read from files: a row is told from its copies by where it is stored.  Of equal
    ids the first stored one stays.  Documents without words are no copies of each other.
    """
    store = Store.new_run(spark, "keep_one_of_each_group")
    stored = placed(docs)
    grouped = similarity.ShingleJoin(stored, store, width=5, percent=80).groups(["doc_id", *PLACE]).where("group is not null")
    grouped = store.materialize("grouped", grouped.withColumn("rank", F.struct(F.col("doc_id").isNull(), "doc_id", *PLACE)))
    first = store.materialize("first", grouped.groupBy("group").agg(F.min("rank").alias("first")))
    copies = store.materialize("copies", grouped.join(first, "group").where("rank != first").select(PLACE))
    return stored.join(copies, PLACE, "left_anti").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts; a document that holds nothing else goes."""
    found = decontamination.find_leaks(docs, jobs.read(spark, data_dir, "benchmark"))
    hit = F.col("leaks.n_hit") > 0
    left = found.where(~hit | (F.col("leaks.n_hit") < F.col("leaks.n_words")))
    return with_text(left, secrets.redacted(F.col("text"), F.col("leaks.places"), mark=""), hit, docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of every credential; all documents stay."""
    found = secrets.find_secrets(docs, Store.new_run(spark, "redact_secrets"))
    spans = F.col("secrets")
    return with_text(found, secrets.redacted(F.col("text"), spans), F.size(spans) > 0, docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, cut and packed into training sequences."""
    pieces = jobs.token_pieces(spark, docs)
    return packing.pack(pieces, packing.groups_for(packing.most_pieces(docs)), [F.col("row"), F.col("start")]).drop("row")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    store = Store.new_run(spark, "corpus_pipeline")
    docs = jobs.read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store.materialize(name.replace(" ", "_"), stage(spark, docs, data_dir))
    return docs
