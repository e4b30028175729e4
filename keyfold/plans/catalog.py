"""The product-catalog rules, composed from the general operators.

Brands and categories: create if absent, forward deletes.  Products: checked against the brand
and the category stored at the command's position and enriched with them, then sent down an
update branch (the supplied id must exist) and a create branch (the derived id must not exist);
deletes are forwarded.  Commands apply one at a time in ascending seq; redelivered copies of a
seq act once.  Every function here returns DataFrames.  They run no job but small counts: ``Buckets.measure``
(called by the jobs) reads the seq columns once, and scans of large inputs count the rows of their keys.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.keys import brand_key, category_key, or_empty, product_id
from keyfold.operators.create_if_absent import changelog_of, create_if_absent
from keyfold.operators.lookup import Lookup, asof_lookup, asof_lookups
from keyfold.operators.scan import Buckets, state_before
from keyfold.operators.tables import latest_by_key

PENDING = "PENDING"
CREATED = "CREATED"
UPDATED = "UPDATED"
REJECTED = "REJECTED"
ENTITIES = ("brand", "category", "product")
#: The name under which an audited run materializes the commands it dropped.
DROPPED = "dropped_commands"

# Materializes an intermediate result (writes it and reads it back) to cut lineage and share it.
Materialize = Callable[[str, DataFrame], DataFrame]


def _same(_: str, df: DataFrame) -> DataFrame:
    return df


@dataclass(frozen=True)
class CatalogInputs:
    """Three command logs ``(seq, key, value)`` and the tables ``(key, value)`` they start from.

    ``prior_products`` may be a function that gives the part of a large table holding some keys.
    """

    brand_commands: DataFrame | None
    category_commands: DataFrame | None
    product_commands: DataFrame | None
    prior_brands: DataFrame | None = None
    prior_categories: DataFrame | None = None
    prior_products: DataFrame | Callable[[DataFrame], DataFrame] | None = None

    def products_at(self, *keyed: DataFrame) -> DataFrame | None:
        """The prior products, or of a large table at least those with a ``key`` of ``keyed``."""
        if self.prior_products is None or isinstance(self.prior_products, DataFrame):
            return self.prior_products
        return self.prior_products(reduce(DataFrame.unionByName, [k.select("key") for k in keyed]))

    def up_to(self, last_seq: int) -> CatalogInputs:
        """The same inputs with only the commands at or before ``last_seq``."""
        cut = F.col("seq") <= F.lit(last_seq)
        return replace(
            self,
            brand_commands=self.brand_commands.where(cut),
            category_commands=self.category_commands.where(cut),
            product_commands=self.product_commands.where(cut),
        )

    def commands(self) -> list[DataFrame]:
        """The logs in use; a job of one entity leaves the others out."""
        return [c for c in (self.brand_commands, self.category_commands, self.product_commands) if c is not None]


@dataclass(frozen=True)
class CatalogResult:
    """Changelogs ``(seq, key, value)`` and final tables ``(key, value)`` of a catalog run."""

    brand_changelog: DataFrame
    category_changelog: DataFrame
    product_changelog: DataFrame
    brand_table: DataFrame
    category_table: DataFrame
    product_table: DataFrame


def brand_decisions(inputs: CatalogInputs, buckets: Buckets) -> DataFrame:
    """Create-if-absent decisions for brand commands, keyed by brand name."""
    return create_if_absent(
        inputs.brand_commands, key_of=brand_key("value"), buckets=buckets, initial=inputs.prior_brands
    )


def category_decisions(inputs: CatalogInputs, buckets: Buckets) -> DataFrame:
    """Create-if-absent decisions for category commands, keyed by ``name:parent``."""
    return create_if_absent(
        inputs.category_commands, key_of=category_key("value"), buckets=buckets, initial=inputs.prior_categories
    )


def product_upserts(product_commands: DataFrame) -> DataFrame:
    return product_commands.where(F.col("value").isNotNull()).select("seq", "key", "value")


def product_deletes(product_commands: DataFrame) -> DataFrame:
    """Tombstones forwarded as they are (copies of a seq kept; dedupe happens in the scans)."""
    return product_commands.where(F.col("value").isNull() & F.col("key").isNotNull()).select("seq", "key")


def lookup_brand(
    upserts: DataFrame, brand_changelog: DataFrame, prior_brands: DataFrame | None, buckets: Buckets
) -> DataFrame:
    """Upserts plus ``brand``: the brand stored at ``coalesce(brand.name, '')`` before the command."""
    return asof_lookup(
        upserts,
        brand_changelog,
        key=brand_key(F.col("value").getField("brand")),
        buckets=buckets,
        initial=prior_brands,
        stored="brand",
    )


def lookup_category(
    upserts: DataFrame, category_changelog: DataFrame, prior_categories: DataFrame | None, buckets: Buckets
) -> DataFrame:
    """Upserts plus ``category``: the category stored at the command's ``name:parent`` before it."""
    return asof_lookup(
        upserts,
        category_changelog,
        key=category_key(F.col("value").getField("category")),
        buckets=buckets,
        initial=prior_categories,
        stored="category",
    )


def enrich_products(
    upserts: DataFrame,
    brand_changelog: DataFrame,
    category_changelog: DataFrame,
    inputs: CatalogInputs,
    buckets: Buckets,
    *,
    keep_misses: bool = False,
) -> DataFrame:
    """Brand check, then category check, as of each command.

    Returns ``seq, key, value, brand, category`` where ``value`` has both references replaced by
    the stored records when both were found.  With ``keep_misses`` every upsert stays (``brand``
    or ``category`` null marks the failed check, the brand being checked first); otherwise only
    commands passing both checks remain.
    """
    brand = Lookup("brand", brand_key(F.col("value").getField("brand")), brand_changelog, inputs.prior_brands)
    category = Lookup("category", category_key(F.col("value").getField("category")), category_changelog, inputs.prior_categories)
    found = asof_lookups(upserts, [brand, category], buckets=buckets, keep_misses=keep_misses)
    both = F.col("brand").isNotNull() & F.col("category").isNotNull()
    return found.withColumn(
        "value",
        F.when(both, F.col("value").withField("brand", F.col("brand")).withField("category", F.col("category")))
        .otherwise(F.col("value")),
    )


def derived_id(value: Column | None = None) -> Column:
    """Product id derived from ``name:brand name`` of an (enriched) product value."""
    v = F.col("value") if value is None else value
    return product_id(v.getField("name"), v.getField("brand").getField("name"))


def branch_attempts(enriched: DataFrame) -> DataFrame:
    """Each enriched command twice: an update attempt under its id and a create attempt under its derived id.

    Columns: ``seq, branch, sub, key, value, command_status`` where ``value`` is already stamped
    for its branch (UPDATED, or CREATED with the derived id), ``command_status`` is the status the
    command arrived with, and ``sub`` orders the two attempts of one command.
    """
    d = derived_id()
    pair = F.array(
        F.struct(
            F.lit("update").alias("branch"),
            F.lit(0).alias("sub"),
            or_empty(F.col("value").getField("id")).alias("key"),
            F.col("value").withField("status", F.lit(UPDATED)).alias("value"),
        ),
        F.struct(
            F.lit("create").alias("branch"),
            F.lit(1).alias("sub"),
            d.alias("key"),
            F.col("value").withField("id", d).withField("status", F.lit(CREATED)).alias("value"),
        ),
    )
    return enriched.select("seq", F.explode(pair).alias("a"), F.col("value.status").alias("command_status")).select(
        "seq", "a.*", "command_status"
    )


def product_existence(
    attempts: DataFrame, deletes: DataFrame, prior_products: DataFrame | None, buckets: Buckets
) -> DataFrame:
    """Attempts and deletes with ``exists``: a product is stored at the key just before the command.

    An update without an id finds no product, unless one was stored under '' from the start: no create makes
    that key.  Such attempts, most of a usual log, are decided without the scan.

    Existence only depends on the inputs: a create attempt leaves the key present whether or
    not it was accepted (it is rejected only when the key already exists), a delete leaves it
    absent, and an update attempt never changes it.  Both attempts of a command see the table
    from before that command.  Returns ``seq, branch, key, value, exists, accepted``.
    """
    dels = deletes.select(
        "seq",
        F.lit("delete").alias("branch"),
        F.lit(2).alias("sub"),
        "key",
        F.lit(None).cast(attempts.schema["value"].dataType).alias("value"),
    )
    rows, hopeless = attempts.drop("command_status"), None
    init = None
    if prior_products is None or prior_products.where("key = ''").isEmpty():
        nameless = (F.col("branch") == "update") & (F.col("key") == "")
        rows, hopeless = rows.where(~nameless), rows.where(nameless)
    rows = rows.unionByName(dels)
    if prior_products is not None:
        init = prior_products.select("key", F.lit(True).alias("present"))
    scanned = state_before(
        rows,
        keys=["key"],
        order=["seq", "sub"],
        values={
            "present": F.when(F.col("branch") == "create", F.lit(True)).when(F.col("branch") == "delete", F.lit(False))
        },
        buckets=buckets,
        initial=init,
    )
    exists = F.coalesce(F.col("prev_present"), F.lit(False))
    accepted = (
        F.when(F.col("branch") == "update", exists).when(F.col("branch") == "create", ~exists).otherwise(F.lit(True))
    )
    decided = scanned.select("seq", "branch", "key", "value", exists.alias("exists"), accepted.alias("accepted"))
    if hopeless is None:
        return decided
    no = F.lit(False)
    return decided.unionByName(hopeless.select("seq", "branch", "key", "value", no.alias("exists"), no.alias("accepted")))


def product_changelog_of(decisions: DataFrame) -> DataFrame:
    return decisions.where("accepted").select("seq", "key", "value")


def run_catalog(
    inputs: CatalogInputs,
    buckets: Buckets,
    materialize: Materialize = _same,
) -> CatalogResult:
    """The whole batch job: three changelogs and three final tables.

    ``materialize(name, df)`` is called on each changelog before it is reused; jobs pass a
    function that writes the changelog dataset and reads it back.
    """
    brand_log = materialize("brand_changelog", changelog_of(brand_decisions(inputs, buckets)))
    category_log = materialize("category_changelog", changelog_of(category_decisions(inputs, buckets)))
    pending = product_upserts(inputs.product_commands).where(F.col("value").getField("status") == F.lit(PENDING))
    # The values hold the brand and category found.
    enriched = enrich_products(pending, brand_log, category_log, inputs, buckets).select("seq", "value")
    enriched = materialize("product_enriched", enriched)
    attempts, deletes = branch_attempts(enriched), product_deletes(inputs.product_commands)
    prior_products = inputs.products_at(attempts, deletes)
    decisions = product_existence(attempts, deletes, prior_products, buckets)
    product_log = materialize("product_changelog", product_changelog_of(decisions))
    return CatalogResult(
        brand_changelog=brand_log,
        category_changelog=category_log,
        product_changelog=product_log,
        brand_table=latest_by_key(brand_log, initial=inputs.prior_brands),
        category_table=latest_by_key(category_log, initial=inputs.prior_categories),
        product_table=latest_by_key(product_log, initial=prior_products),
    )


def audit(inputs: CatalogInputs, buckets: Buckets, materialize: Materialize = _same) -> DataFrame:
    """One decision per command: ``entity, seq, outcome, key``.

    Brand or category: null_record, deleted, created, exists, not_pending.  Product, the first
    that applies: null_record, deleted, unknown_brand, unknown_category, not_pending, created,
    updated, updated_and_created, rejected.  ``key`` is the record key of deletes, the derived
    key of brand and category upserts, and null otherwise.
    """
    bd, cd, checked, attempts = _checked(inputs, buckets, materialize)
    deletes = product_deletes(inputs.product_commands)
    decisions = product_existence(attempts, deletes, inputs.products_at(attempts, deletes), buckets)
    tried = decisions.where(F.col("branch") != "delete").select("seq", "branch", "accepted")
    return _audited(inputs, bd, cd, checked, tried)


def run_audited(inputs: CatalogInputs, buckets: Buckets, materialize: Materialize) -> DataFrame:
    """``audit`` of a batch whose three changelogs are made from the same decisions, and materialized.

    So are the product commands dropped for want of their brand or category (``seq``, ``value``).
    """
    bd, cd, checked, attempts = _checked(inputs, buckets, materialize)
    unknown = F.col("brand").isNull() | F.col("category").isNull()
    materialize(DROPPED, checked.where(unknown & (F.col("value.status") == PENDING)).select("seq", "value"))
    materialize("brand_changelog", changelog_of(bd))
    materialize("category_changelog", changelog_of(cd))
    deletes = product_deletes(inputs.product_commands)
    decisions = product_existence(attempts, deletes, inputs.products_at(attempts, deletes), buckets)
    log = materialize("product_changelog", product_changelog_of(decisions)).where(F.col("value").isNotNull())
    branch = F.when(F.col("value.status") == UPDATED, F.lit("update")).otherwise(F.lit("create"))
    tried = log.select("seq", branch.alias("branch"), F.lit(True).alias("accepted"))
    none = checked.where(_applicable()).select("seq", F.lit("update").alias("branch"), F.lit(False).alias("accepted"))
    return _audited(inputs, bd, cd, checked, tried.unionByName(none))


def _applicable() -> Column:
    """Whether a checked command goes down the branches."""
    pending = F.col("value").getField("status") == F.lit(PENDING)
    return F.col("brand").isNotNull() & F.col("category").isNotNull() & pending


def _checked(inputs: CatalogInputs, buckets: Buckets, materialize: Materialize) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Brand and category decisions, all product upserts with what their checks found, and the attempts of those that pass."""
    bd = materialize("brand_decisions", brand_decisions(inputs, buckets))
    cd = materialize("category_decisions", category_decisions(inputs, buckets))
    upserts = product_upserts(inputs.product_commands)
    checked = materialize("product_checks", enrich_products(upserts, changelog_of(bd), changelog_of(cd), inputs, buckets, keep_misses=True))
    return bd, cd, checked, branch_attempts(checked.where(_applicable()))


def _audited(inputs: CatalogInputs, bd: DataFrame, cd: DataFrame, checked: DataFrame, tried: DataFrame) -> DataFrame:
    """One row per command; ``tried`` has ``seq``, ``branch`` and ``accepted`` of the branch attempts."""
    def simple(entity: str, d: DataFrame) -> DataFrame:
        return d.select(
            F.lit(entity).alias("entity"),
            "seq",
            "outcome",
            F.when(F.col("outcome") == "null_record", F.lit(None).cast("string")).otherwise(F.col("key")).alias("key"),
        )

    pc = inputs.product_commands
    nulls = (
        pc.where(F.col("value").isNull() & F.col("key").isNull())
        .select("seq")
        .dropDuplicates(["seq"])
        .select(F.lit("product").alias("entity"), "seq", F.lit("null_record").alias("outcome"), F.lit(None).cast("string").alias("key"))
    )
    deletes = (
        product_deletes(pc)
        .dropDuplicates(["seq"])
        .select(F.lit("product").alias("entity"), "seq", F.lit("deleted").alias("outcome"), "key")
    )
    pending = F.col("value").getField("status") == F.lit(PENDING)
    early = checked.select(
        F.lit("product").alias("entity"),
        "seq",
        F.when(F.col("brand").isNull(), F.lit("unknown_brand"))
        .when(F.col("category").isNull(), F.lit("unknown_category"))
        .when(~pending | pending.isNull(), F.lit("not_pending"))
        .alias("outcome"),
        F.lit(None).cast("string").alias("key"),
    ).where(F.col("outcome").isNotNull())
    per_command = tried.groupBy("seq").agg(
        F.max(F.when(F.col("branch") == "update", F.col("accepted"))).alias("u"),
        F.max(F.when(F.col("branch") == "create", F.col("accepted"))).alias("c"),
    )
    applied = per_command.select(
        F.lit("product").alias("entity"),
        "seq",
        F.when(F.col("u") & F.col("c"), F.lit("updated_and_created"))
        .when(F.col("u"), F.lit("updated"))
        .when(F.col("c"), F.lit("created"))
        .otherwise(F.lit("rejected"))
        .alias("outcome"),
        F.lit(None).cast("string").alias("key"),
    )
    return (
        simple("brand", bd)
        .unionByName(simple("category", cd))
        .unionByName(nulls)
        .unionByName(deletes)
        .unionByName(early)
        .unionByName(applied)
    )
