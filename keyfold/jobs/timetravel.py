"""Jobs that look at the catalog at other log positions, or rebuild it in steps."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.jobs.core import buckets_for, catalog_inputs, run_and_store, stored_catalog
from keyfold.operators.create_if_absent import changelog_of
from keyfold.operators.ordering import discrete_quantile
from keyfold.operators.tables import latest_by_key, version_intervals
from keyfold.plans import catalog as cat
from keyfold.plans import views
from keyfold.plans.merge import TableStore, merge_batch
from keyfold.sources.store import Store


def product_seq_quantile(inputs: cat.CatalogInputs, q: float) -> int:
    """The ``q`` discrete quantile of the distinct seq values of the product log."""
    return discrete_quantile(inputs.product_commands.select("seq").distinct(), "seq", q)


def tables_at(result: cat.CatalogResult, inputs: cat.CatalogInputs, last_seq: int) -> DataFrame:
    """The catalog as it stood right after ``last_seq``, folded from changelogs computed past it.

    Changes at or before a position never depend on later commands, so the prefix of a longer
    run's changelogs is the changelog of the shorter run.
    """
    cut = F.col("seq") <= F.lit(last_seq)
    return views.catalog_view(
        latest_by_key(result.brand_changelog.where(cut), initial=inputs.prior_brands),
        latest_by_key(result.category_changelog.where(cut), initial=inputs.prior_categories),
        latest_by_key(result.product_changelog.where(cut), initial=inputs.prior_products),
    )


def catalog_as_of(spark: SparkSession, data_dir: str, last_seq: int | None = None) -> DataFrame:
    """The three tables right after position ``last_seq`` (default: median product seq)."""
    inputs = catalog_inputs(spark, data_dir)
    if last_seq is None:
        last_seq = product_seq_quantile(inputs, 0.5)
    upto = inputs.up_to(last_seq)
    store = Store.new_run(spark, "catalog_as_of")
    r = run_and_store(upto, store, buckets_for(upto))
    return views.catalog_view(r.brand_table, r.category_table, r.product_table)


def diff_catalogs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys added, removed or changed between two catalog frames (null-safe value comparison)."""
    value_cols = [c for c in views.CATALOG_COLUMNS if c not in ("entity", "key")]

    def side(df: DataFrame, s: int) -> DataFrame:
        return df.select("entity", "key", F.lit(s).alias("side"), F.struct(*value_cols).alias("v"))

    both = side(before, 1).unionByName(side(after, 2))
    paired = both.groupBy("entity", "key").agg(
        F.max_by("v", F.when(F.col("side") == 1, F.lit(1))).alias("old"),
        F.max_by("v", F.when(F.col("side") == 2, F.lit(1))).alias("new"),
    )
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(~F.col("old").eqNullSafe(F.col("new")), F.lit("changed"))
    )
    return paired.select(
        "entity", "key", change.alias("change"), F.col("old.status").alias("old_status"), F.col("new.status").alias("new_status")
    ).where(F.col("change").isNotNull())


def catalog_diff(spark: SparkSession, data_dir: str, first: int | None = None, second: int | None = None) -> DataFrame:
    """What changed between two positions (default: first and third quartile of product seq)."""
    inputs = catalog_inputs(spark, data_dir)
    if first is None:
        first = product_seq_quantile(inputs, 0.25)
    if second is None:
        second = product_seq_quantile(inputs, 0.75)
    upto = inputs.up_to(second)
    store = Store.new_run(spark, "catalog_diff")
    r = run_and_store(upto, store, buckets_for(upto))
    return diff_catalogs(tables_at(r, inputs, first), tables_at(r, inputs, second))


def seq_ranges(inputs: cat.CatalogInputs, parts: int, after: int | None = None) -> list[tuple[int, int]]:
    """``parts`` consecutive, non-overlapping seq ranges covering every command (past ``after``)."""
    seqs = None
    for log in inputs.commands():
        s = log.select("seq")
        seqs = s if seqs is None else seqs.unionByName(s)
    if after is not None:
        seqs = seqs.where(F.col("seq") > after)
    row = seqs.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return []
    step = -(-(hi - lo + 1) // parts)
    return [(lo + i * step, min(hi, lo + (i + 1) * step - 1)) for i in range(parts) if lo + i * step <= hi]


def planned_ranges(inputs: cat.CatalogInputs, store: Store, parts: int) -> list[tuple[int, int]]:
    """The ranges of all passes, fixed by the first start; commands that came later make one more."""
    schema = "first bigint, last bigint"
    stored = [store.path("plan", p) for p in store.finished("plan")]
    ranges = [tuple(r) for r in store.spark.read.schema(schema).parquet(*stored).orderBy("first").collect()] if stored else []
    later = seq_ranges(inputs, 1, ranges[-1][1]) if ranges else seq_ranges(inputs, parts)
    if later:
        plan = store.spark.createDataFrame(later, schema).coalesce(1)
        plan.write.mode("overwrite").parquet(store.path("plan", f"from-{later[0][0]}"))
    return ranges + later


def backfill(inputs: cat.CatalogInputs, store: Store, parts: int) -> cat.CatalogResult | None:
    """Replay the logs range by range, each pass starting from the tables the previous one wrote.

    A pass writes its changelog rows as batch ``i`` and the tables as version ``i``, then a
    marker; a rerun skips passes whose marker exists and resumes from the last written tables,
    and a pass cut short is redone as a whole (its batch is replaced, not added to).
    """
    buckets = buckets_for(inputs)
    result = None
    for i, (lo, hi) in enumerate(planned_ranges(inputs, store, parts)):
        if store.has_marker(f"pass_{i}"):
            continue
        prev = {e: (store.table(e, i - 1) if i else None) for e in cat.ENTITIES}
        cut = (F.col("seq") >= F.lit(lo)) & (F.col("seq") <= F.lit(hi))
        step = cat.CatalogInputs(
            brand_commands=inputs.brand_commands.where(cut),
            category_commands=inputs.category_commands.where(cut),
            product_commands=inputs.product_commands.where(cut),
            prior_brands=prev["brand"] if i else inputs.prior_brands,
            prior_categories=prev["category"] if i else inputs.prior_categories,
            prior_products=prev["product"] if i else inputs.prior_products,
        )
        result = run_and_store(step, store, buckets, batch_id=i)
        store.write_marker(f"pass_{i}")
    return result


def catalog_backfill(spark: SparkSession, data_dir: str, parts: int = 7, folder: str | None = None) -> DataFrame:
    """The catalog rebuilt in ``parts`` consecutive seq ranges; equals the one-pass snapshot.

    With ``folder``, a backfill that was stopped there goes on after its last finished range.
    """
    inputs = catalog_inputs(spark, data_dir)
    store = Store.at(spark, folder, "catalog_backfill")
    backfill(inputs, store, parts)
    last = store.table_versions("brand")[-1]
    return views.catalog_view(*(store.table(e, last) for e in cat.ENTITIES))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product version with the positions between which it was current."""
    inputs = catalog_inputs(spark, data_dir)
    store = Store.new_run(spark, "product_history")
    buckets = buckets_for(inputs)
    r = run_and_store(inputs, store, buckets, write_tables=False)
    v = version_intervals(r.product_changelog, buckets=buckets, initial=inputs.prior_products)
    return v.select(
        "key", "valid_from", "valid_to",
        F.col("value.name").alias("name"), F.col("value.status").alias("status"),
        F.col("value.brand.name").alias("brand_name"), F.col("value.brand.picture").alias("brand_picture"),
        F.col("value.category.name").alias("category_name"), F.col("value.category.parent").alias("category_parent"),
    )


def brand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every brand version with the positions between which it was live."""
    inputs = catalog_inputs(spark, data_dir, ["brand"])
    buckets = buckets_for(inputs)
    store = Store.new_run(spark, "brand_history")
    log = store.materialize("brand_changelog", changelog_of(cat.brand_decisions(inputs, buckets)))
    v = version_intervals(log, buckets=buckets, initial=inputs.prior_brands)
    return v.select("key", "valid_from", "valid_to", F.col("value.picture").alias("picture"), F.col("value.status").alias("status"))


def changelog_compaction(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The stored product changelog replaced, at once for all its readers, by its last row per key, tombstones kept."""
    tables = stored_catalog(spark, data_dir, Store.at(spark, folder, "changelog_compaction"))
    tables.compact_changelog("product")
    return views.changelog_view("product", tables.changelog("product"))


def catalog_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """New commands merged into stored tables, rewriting only the key ranges they touch."""
    inputs = catalog_inputs(spark, data_dir)
    tables = TableStore(Store.new_run(spark, "catalog_incremental_merge"))
    tables.initialize({"brand": inputs.prior_brands, "category": inputs.prior_categories, "product": inputs.prior_products})
    merge_batch(tables, replace(inputs, prior_brands=None, prior_categories=None, prior_products=None), "new commands")
    merge_batch(tables, replace(inputs, prior_brands=None, prior_categories=None, prior_products=None), "new commands")
    return views.catalog_view(*(tables.read(e) for e in cat.ENTITIES))
