"""Plan checks: the batch catalog runs JVM-side, without cartesian products or global windows."""

import re

from conftest import data_dir
from pyspark.sql import functions as F

from keyfold.jobs import core
from keyfold.operators.create_if_absent import changelog_of
from keyfold.operators.lookup import Lookup, asof_lookups
from keyfold.operators.scan import Buckets, state_before
from keyfold.plans import catalog as cat
from keyfold.plans.validation import log_order_problems

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def catalog_plans(spark, rows_per_bucket):
    inputs = core.catalog_inputs(spark, data_dir("sf0.001"))
    b = Buckets.measure(inputs.commands(), "seq", rows_per_bucket)
    brand_log = changelog_of(cat.brand_decisions(inputs, b))
    category_log = changelog_of(cat.category_decisions(inputs, b))
    pending = cat.product_upserts(inputs.product_commands).where(F.col("value.status") == cat.PENDING)
    enriched = cat.enrich_products(pending, brand_log, category_log, inputs, b)
    decisions = cat.product_existence(
        cat.branch_attempts(enriched), cat.product_deletes(inputs.product_commands), inputs.prior_products, b
    )
    return [brand_log, enriched, cat.product_changelog_of(decisions), cat.audit(inputs, b)]


def test_bucketed_and_small_plans_are_clean(spark):
    for rows_per_bucket in (5, 1 << 20):
        for df in catalog_plans(spark, rows_per_bucket):
            plan = plan_of(df)
            for bad in FORBIDDEN:
                assert bad not in plan, bad


def shuffled(df, column: str) -> int:
    """How many shuffles move ``column``."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return len(re.findall(rf"\) Exchange\nInput[^\n]*\b{column}#", plan))


def test_lookups_in_two_tables_shuffle_the_requests_once(spark):
    requests = spark.range(40).selectExpr("id as seq", "id % 3 as a", "id % 5 as b", "repeat('x', 9) as payload")
    changes = spark.range(40).selectExpr("id as seq", "id % 4 as key", "if(id % 7 = 0, null, id) as value")
    lookups = [Lookup("in_a", F.col("a"), changes), Lookup("in_b", F.col("b"), changes, changes.where("seq < 4").select("key", "value"))]
    small, split = (asof_lookups(requests.union(requests), lookups, buckets=Buckets.from_stats(0, 39, 40, n)) for n in (100, 8))
    assert shuffled(split, "payload") == 1
    assert sorted(small.collect(), key=str) == sorted(split.collect(), key=str) and small.count() == 40


def test_keys_that_are_not_large_are_scanned_whole(spark):
    rows = spark.range(60).selectExpr("id as o", "id + 1 as k", "id * 2 as v")
    scanned = state_before(rows, ["k"], ["o"], {"v": F.col("v")}, buckets=Buckets.from_stats(0, 59, 60, 20))
    assert shuffled(scanned, "k") == 1


def test_updates_without_an_id_are_decided_without_the_scan(spark, monkeypatch):
    scanned, scan = [], cat.state_before
    monkeypatch.setattr(cat, "state_before", lambda rows, **k: scanned.append(rows) or scan(rows, **k))
    value = "named_struct('id', if(id < 5, null, 'p'), 'name', 'x', 'brand', named_struct('name', 'b'), 'status', 'PENDING') as value"
    attempts = cat.branch_attempts(spark.range(6).selectExpr("id as seq", value))
    deletes = spark.range(0).selectExpr("id as seq", "string(id) as key")
    stored = attempts.where("seq = 0 and branch = 'update'").select("key", "value")
    small = Buckets.from_stats(0, 5, 6, 100)
    for prior, found in ((None, 0), (stored.where("key = 'p'"), 0), (stored, 5)):
        decisions = cat.product_existence(attempts, deletes, prior, small)
        updates = decisions.where("branch = 'update'")
        assert updates.count() == 6 and updates.where("accepted").count() == found
        assert scanned[-1].where("branch = 'update' and key = ''").count() == found


def test_checking_positions_moves_no_values(spark):
    log = core.catalog_inputs(spark, data_dir("sf0.001")).product_commands
    problems = log_order_problems({"product": log})
    assert shuffled(problems, "value") == 0 and shuffled(problems, "seq") > 0


def test_status_gate_and_columns_reach_the_scan(spark):
    enriched = catalog_plans(spark, 5)[1]
    plan = plan_of(enriched)
    assert "EqualTo(value.status,PENDING)" in plan
    assert "ReadSchema: struct<seq:bigint,value:struct<brand:struct<name:string>" in plan
