"""Jobs that keep a running catalog in order: recovering dropped commands, refreshing copies, and reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.keys import brand_key, category_key, or_empty
from keyfold.jobs.core import _catalog, buckets_for, catalog_inputs, run_and_store, stored_catalog
from keyfold.jobs.io import catalog_from_records, catalog_upload_import
from keyfold.operators.scan import Buckets, state_before
from keyfold.plans import catalog as cat
from keyfold.plans import views
from keyfold.plans.merge import TableStore, dropped, merge_changes
from keyfold.sources import logs
from keyfold.sources.publish import CommandLogs
from keyfold.sources.store import Store


#: Batches that recover dropped commands are written under this name and a number.
RETRY = "retry "


# Dropped commands -------------------------------------------------------------------------------

def with_current_references(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """``products`` with ``brand`` and ``category``: the records stored now for the references in ``value``, or null."""
    keyed = products.withColumn("_brand", brand_key(F.col("value.brand"))).withColumn("_category", category_key(F.col("value.category")))
    found = keyed.join(brands.select(F.col("key").alias("_brand"), F.col("value").alias("brand")), "_brand", "left")
    return found.join(categories.select(F.col("key").alias("_category"), F.col("value").alias("category")), "_category", "left").drop("_brand", "_category")


def recovered_changes(tables: TableStore) -> DataFrame:
    """Changes by commands whose brand or category was missing when they applied, and is stored now.

    A command is passed over if the product it names, by its id or by the id derived from it, has
    changed since, or if it was recovered before.
    """
    store = tables.store
    waiting = with_current_references(dropped(tables), tables.read("brand"), tables.read("category"))
    waiting = waiting.where("brand is not null and category is not null").withColumn(
        "value", F.col("value").withField("brand", F.col("brand")).withField("category", F.col("category")))
    waiting = store.materialize("found_again", waiting.select("seq", "value"))
    log = tables.changelog("product")
    names = waiting.select("seq", F.explode(F.array(cat.derived_id(), F.nullif(or_empty(F.col("value.id")), F.lit("")))).alias("key"))
    changed = log.groupBy("key").agg(F.max("seq").alias("last"))
    superseded = names.join(changed, "key").where(F.col("last") > F.col("seq")).select("seq")
    retries = tables.counts().where(F.col("writer").startswith(RETRY)).select(F.col("batch").alias("batch_id"))
    recovered = log.join(retries, "batch_id", "left_semi").select("seq")
    waiting = store.materialize("waiting", waiting.join(superseded.unionByName(recovered).distinct(), "seq", "left_anti"))
    attempts = cat.branch_attempts(waiting)
    nothing = attempts.select("seq", "key").where(F.lit(False))
    decisions = cat.product_existence(attempts, nothing, tables.read("product", attempts), Buckets.measure([waiting], "seq"))
    return cat.product_changelog_of(decisions)


def dropped_command_retry(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Product commands that were dropped for a missing brand or category, applied now that both exist.

    Returns the changes this run made.  In a ``folder`` that holds the catalog from an earlier run, what
    was recovered then isn't recovered again.
    """
    tables = stored_catalog(spark, data_dir, Store.at(spark, folder, "dropped_command_retry"), audit=True)
    batch = tables.next_batch()
    merge_changes(tables, {"product": recovered_changes(tables)}, f"{RETRY}{batch}")
    changes = tables.store.changelog_batch("product", batch)
    return changes.select(
        "seq", "key", *[F.col(f"value.{c}").alias(c) for c in ("id", "name", "status")],
        *[F.col(f"value.brand.{c}").alias(f"brand_{c}") for c in ("name", "picture")],
        *[F.col(f"value.category.{c}").alias(f"category_{c}") for c in ("name", "parent")],
    )


# Copies inside products -------------------------------------------------------------------------

def refreshed_products(products: DataFrame, brands: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with ``new``: the value with its brand and category copied anew, UPDATED if that changes anything.

    A copy whose brand or category is no longer stored stays as it is.
    """
    def fields(record: Column, names: tuple[str, ...]) -> Column:
        return F.struct(*[record.getField(n).alias(n) for n in names])

    found = with_current_references(products, brands, categories)
    value = F.col("value")
    brand, category = F.coalesce("brand", value["brand"]), F.coalesce("category", value["category"])
    same = fields(brand, ("name", "picture", "status")).eqNullSafe(fields(value["brand"], ("name", "picture", "status")))
    same &= fields(category, ("name", "parent", "status")).eqNullSafe(fields(value["category"], ("name", "parent", "status")))
    new = value.withField("brand", brand).withField("category", category).withField("status", F.lit(cat.UPDATED))
    return found.select("key", "value", F.when(same, value).otherwise(new).alias("new"), (~same).alias("changed"))


def product_copy_refresh(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The product table after its brand and category copies were brought up to date; changed products are logged."""
    tables = stored_catalog(spark, data_dir, Store.at(spark, folder, "product_copy_refresh"))
    batch = tables.next_batch()
    fresh = refreshed_products(tables.read("product"), tables.read("brand"), tables.read("category")).where("changed")
    # A refresh answers no command: its changes stand behind every position so far.
    last = tables.changelog("product").agg(F.max("seq")).first()[0] or 0
    merge_changes(tables, {"product": fresh.select(F.lit(last + 1).cast("long").alias("seq"), "key", F.col("new").alias("value"))}, f"refresh {batch}")
    return views.table_view("product", tables.read("product"))


# Undoing uploads --------------------------------------------------------------------------------

def full_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All tables as one: ``entity``, ``key`` and the ``fields`` of the stored value, null where an entity lacks them."""
    listed = [c for c, _ in views.PRODUCT_FIELDS] + ["parent", "picture"]
    out = None
    for entity, table in tables.items():
        view = views.table_view(entity, table)
        fields = [(F.col(c) if c in view.columns else F.lit(None)).cast("string").alias(c) for c in listed]
        flat = view.select(F.lit(entity).alias("entity"), "key", F.struct(*fields).alias("fields"))
        out = flat if out is None else out.unionByName(flat)
    return out


def differences(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame], *, gone: str, new: str, other: str) -> DataFrame:
    """``entity``, ``key``, ``change`` and the ``fields`` afterwards, for every key whose stored fields differ, nulls equal to nulls."""
    both = full_values(before).withColumn("later", F.lit(False)).unionByName(full_values(after).withColumn("later", F.lit(True)))
    sides = both.groupBy("entity", "key").agg(*[F.max(F.when(F.col("later") == side, F.col("fields"))).alias(n) for side, n in ((False, "old"), (True, "fields"))])
    change = F.when(F.col("fields").isNull(), gone).when(F.col("old").isNull(), new).otherwise(other)
    return sides.where(~F.col("old").eqNullSafe(F.col("fields"))).select("entity", "key", change.alias("change"), "fields")


def upload_rollback(
    spark: SparkSession, data_dir: str, start: str = "2026-04-01", end: str = "2026-05-01", folder: str | None = None
) -> DataFrame:
    """The catalog brought to where it would be had the upload lines received from ``start`` until before ``end`` never been sent.

    Returns what had to change.  Later lines count too: a product may only have been accepted because an
    undone line created its brand.  So the remaining uploads are applied anew, and the differences stored.
    """
    store = Store.at(spark, folder, "upload_rollback")
    catalog_upload_import(spark, data_dir, store.root)
    tables, uploaded = TableStore(store), CommandLogs(spark, data_dir, store)
    undone = (F.col("ts") >= F.lit(start).cast("timestamp_ntz")) & (F.col("ts") < F.lit(end).cast("timestamp_ntz"))
    remaining = [uploaded.published(e, "catalog_uploads").where(~undone) for e in cat.ENTITIES]
    inputs = cat.CatalogInputs(*remaining, *[logs.read_prior(spark, data_dir, e) for e in cat.ENTITIES])
    r = run_and_store(inputs, Store.new_run(spark, "upload_rollback"), buckets_for(inputs))
    after = {"brand": r.brand_table, "category": r.category_table, "product": r.product_table}
    batch = tables.next_batch()
    found = store.materialize(f"differences/batch_id={batch}", differences(
        {e: tables.read(e) for e in cat.ENTITIES}, after, gone="removed", new="restored", other="reverted"))
    last = F.lit(max(tables.changelog(e).agg(F.max("seq")).first()[0] or 0 for e in cat.ENTITIES) + 1).cast("long")
    changes = {e: found.where(F.col("entity") == e).select("key").join(after[e], "key", "left").select(last.alias("seq"), "key", "value") for e in cat.ENTITIES}
    merge_changes(tables, changes, f"rollback {batch}")
    columns = ["name", "status", "parent", "picture", "id", *(c for c, _ in views.PRODUCT_FIELDS if c.startswith(("brand_", "category_")))]
    return found.select("entity", "key", "change", *[F.col("fields")[c].alias(c) for c in columns])


# Reports ----------------------------------------------------------------------------------------

def names_above(names: DataFrame, store: Store) -> DataFrame:
    """``low`` and ``high``: from each name, every name that can be reached along ``names`` (``low``, ``high``), loops included.

    Each round joins what is known with itself, so paths double in length until nothing new is found.
    """
    known, n = store.materialize("above_0", names.distinct()), -1
    step = 0
    while (found := known.count()) > n:
        n, step = found, step + 1
        further = known.select("low", F.col("high").alias("by")).join(known.select(F.col("low").alias("by"), "high"), "by").select("low", "high")
        known = store.materialize(f"above_{step}", known.unionByName(further).distinct())
    return known


def rolled_up(categories: DataFrame, products: DataFrame, store: Store) -> DataFrame:
    """For each category: how many products belong to it, and how many to it or any category beneath it.

    A parent is only a name, so what lies beneath a category depends on its name alone.  Every product
    belongs to one category, and every category has one parent name: summing per parent name, and then
    over the names that lead up to a category, counts each product once.
    """
    held = products.groupBy(category_key(F.col("value.category")).alias("key")).agg(F.count("*").alias("own"))
    rows = categories.select("key", "value.name", "value.parent").join(held, "key", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    rows = store.materialize("own_products", rows)
    placed = rows.where("parent != ''")
    above = names_above(placed.select(F.col("name").alias("low"), F.col("parent").alias("high")).where("low is not null"), store)
    leads = placed.select(F.col("parent").alias("low"), F.col("parent").alias("high")).unionByName(above.join(placed.select(F.col("parent").alias("low")), "low", "left_semi"))
    leads = store.materialize("leads", leads.distinct())
    per_parent = placed.groupBy(F.col("parent").alias("low")).agg(F.sum("own").alias("n"))
    beneath = leads.join(per_parent, "low").groupBy(F.col("high").alias("name")).agg(F.sum("n").alias("beneath"))
    # A category beneath itself is among those just summed.
    itself = leads.select(F.col("low").alias("parent"), F.col("high").alias("name"), F.lit(True).alias("looped"))
    found = rows.join(beneath, "name", "left").join(itself, ["parent", "name"], "left")
    apart = F.when(F.col("looped"), 0).otherwise(F.col("own"))
    return found.select("key", "name", "parent", F.col("own").alias("own_products"), (apart + F.coalesce("beneath", F.lit(0))).alias("all_products"))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current products per category, alone and with all categories beneath it."""
    r = _catalog(spark, data_dir, "category_rollup")
    return rolled_up(r.category_table, r.product_table, Store.new_run(spark, "category_rollup"))


def catalog_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products added, changed and removed per brand and day, and how many the brand held at the end of the day."""
    inputs = catalog_inputs(spark, data_dir)
    buckets, store = buckets_for(inputs), Store.new_run(spark, "catalog_daily_report")
    r = run_and_store(inputs, store, buckets, write_tables=False)
    return daily_report(r.product_changelog, inputs.prior_products, clock(inputs.commands(), buckets, store), buckets, store)


def clock(command_logs: list[DataFrame], buckets: Buckets, store: Store) -> DataFrame:
    """``seq`` and ``day``: the latest date that any command up to ``seq`` carries, so days never go back."""
    times = command_logs[0].select("seq", "ts")
    for log in command_logs[1:]:
        times = times.unionByName(log.select("seq", "ts"))
    times = store.materialize("times", times.groupBy("seq").agg(F.max("ts").alias("ts")).withColumn("piece", buckets.of("seq")))
    pieces = times.groupBy("piece").agg(F.max("ts").alias("top"))
    before = pieces.select("piece", F.max("top").over(Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    here = F.max("ts").over(Window.partitionBy("piece").orderBy("seq"))
    return times.join(before, "piece").select("seq", F.greatest(here, "before").cast("date").alias("day"))


def daily_report(log: DataFrame, prior_products: DataFrame, days: DataFrame, buckets: Buckets, store: Store) -> DataFrame:
    """Events of the product changelog per day and brand, with the brand's running number of products."""
    brand = F.when(F.col("value").isNotNull(), brand_key(F.col("value.brand")))
    change = log.select("seq", "key", brand.alias("brand"))
    scanned = state_before(change, keys=["key"], order=["seq"], values={"held": F.struct(F.col("brand").alias("name"))}, buckets=buckets,
                           initial=prior_products.select("key", F.struct(brand.alias("name")).alias("held")))
    old, new = F.col("prev_held.name"), F.col("brand")

    def event(name: Column, kind: str) -> Column:
        return F.struct(name.alias("brand_name"), F.lit(kind).alias("event"))

    moved = F.when(old.eqNullSafe(new), F.array(event(new, "changed"))).otherwise(F.array(event(old, "removed"), event(new, "added")))
    events = scanned.select("seq", F.explode(moved).alias("e")).select("seq", "e.*").where("brand_name is not null")
    counts = [F.count_if(F.col("event") == kind).alias(kind) for kind in ("added", "changed", "removed")]
    daily = store.materialize("daily", events.join(days, "seq").groupBy("day", "brand_name").agg(*counts))
    start = prior_products.groupBy(brand_key(F.col("value.brand")).alias("brand_name")).agg(F.count("*").alias("start"))
    running = F.sum(F.col("added") - F.col("removed")).over(Window.partitionBy("brand_name").orderBy("day"))
    held = F.coalesce("start", F.lit(0)) + running
    return daily.join(start, "brand_name", "left").select("day", "brand_name", "added", "changed", "removed", held.alias("in_catalog"))


def catalog_stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commands, accepted changes and quarantined records of each micro-batch that a raw-record service committed.

    A service counts these as it commits (``streaming.catalog.batch_metrics``).  This job gives them for
    micro-batches known by the positions they ended at; input in order has the same effect however it is
    cut, so all of them are counted in one pass.
    """
    store = Store.new_run(spark, "catalog_stream_metrics")
    ends = spark.read.parquet(logs.table_path(data_dir, "raw_record_commits")).select("until_seq").distinct()
    last = ends.agg(F.max("until_seq")).first()[0]
    raw = logs.read_raw_records(spark, data_dir).where(F.col("seq") <= F.lit(last))
    result = catalog_from_records(spark, raw, store, {e: logs.read_prior(spark, data_dir, e) for e in cat.ENTITIES})
    decoded = spark.read.parquet(store.path("work", "decoded")).dropDuplicates(["seq"])
    rows = decoded.select("seq", F.when(F.col("reason").isNull(), "commands").otherwise("quarantined").alias("what"))
    for log in (result.brand_changelog, result.category_changelog, result.product_changelog):
        rows = rows.unionByName(log.select("seq", F.lit("changes").alias("what")))
    kinds = ("commands", "changes", "quarantined")
    per_seq = rows.groupBy("seq").agg(*[F.count_if(F.col("what") == w).alias(w) for w in kinds])
    counts = [F.coalesce(F.sum(w), F.lit(0)).alias(w) for w in kinds]
    return ends.join(with_next(per_seq, ends, Buckets.measure([raw])), "until_seq", "left").groupBy("until_seq").agg(*counts)


def with_next(rows: DataFrame, ends: DataFrame, buckets: Buckets) -> DataFrame:
    """``rows`` with ``until_seq``, the smallest of ``ends`` that isn't below their ``seq``.

    One scan backwards over the positions, which splits into ranges like that of a single hot key.
    """
    events = rows.unionByName(ends.select(F.col("until_seq").alias("seq"), "until_seq"), allowMissingColumns=True)
    events = events.select("*", F.lit(0).alias("all"), (-F.col("seq")).alias("back"), F.col("until_seq").isNull().cast("int").alias("place"))
    found = state_before(events, keys=["all"], order=["back", "place"], values={"end": F.col("until_seq")}, buckets=buckets.backwards())
    return found.where("until_seq is null").select(*rows.columns, F.col("prev_end").alias("until_seq"))
