"""Consistency reports, validation and estimates against brute-force versions."""

import random

import pytest
from conftest import data_dir
from helpers import read_log, read_prior

import model
from keyfold import schemas
from keyfold.functions.text import fold
from keyfold.jobs import core, quality
from keyfold.operators.components import connected_components
from keyfold.plans import catalog as cat
from keyfold.plans.validation import UnorderedLogs
from keyfold.sources import logs
from keyfold.sources.store import Store


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(60)]
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 20)]  # one long chain
    edges += [tuple(rng.sample(nodes[20:], 2)) for _ in range(25)]
    df = spark.createDataFrame(edges, "u string, v string")
    store = Store.new_run(spark, "test_components")
    got = {r["node"]: r["component"] for r in connected_components(df, store.materialize).collect()}
    want = union_find(edges)
    assert got == {k: want[k] for k in want}


def catalog_model(d):
    commands = {e: read_log(d, f"{e}_commands") for e in cat.ENTITIES}
    prior = {"brand": read_prior(d, "prior_brands"), "category": read_prior(d, "prior_categories"),
             "product": read_prior(d, "prior_products")}
    return model.run(commands, prior)


def e(x):
    return "" if x is None else x


def test_reports_match_model(spark):
    d = data_dir("sf0.001")
    m = catalog_model(d)
    orphans = {r["key"]: (r["missing_brand"], r["missing_category"]) for r in quality.orphan_products(spark, d).collect()}
    want = {}
    for k, v in m.products.items():
        mb = e(v["brand"]["name"]) not in m.brands
        mc = model.category_key(v["category"]) not in m.categories
        if mb or mc:
            want[k] = (mb, mc)
    assert orphans == want
    stale = sorted(tuple(r) for r in quality.stale_brand_copies(spark, d).collect())
    want_stale = sorted(
        (k, v["brand"]["name"], v["brand"]["picture"], m.brands[e(v["brand"]["name"])]["picture"])
        for k, v in m.products.items()
        if e(v["brand"]["name"]) in m.brands and v["brand"]["picture"] != m.brands[e(v["brand"]["name"])]["picture"]
    )
    assert stale == want_stale
    names = {v["name"] for v in m.categories.values()}
    missing = sorted(tuple(r) for r in quality.missing_parent_categories(spark, d).collect())
    assert missing == sorted((k, v["name"], v["parent"]) for k, v in m.categories.items() if e(v["parent"]) != "" and v["parent"] not in names)
    groups = {}
    for k, v in m.products.items():
        groups.setdefault((fold(v["name"]), fold(v["brand"]["name"])), []).append((k, v["name"]))
    near = sorted(tuple(r) for r in quality.near_duplicate_products(spark, d).collect())
    assert near == sorted((g[0], g[1], k, n) for g, ks in groups.items() if len(ks) > 1 for k, n in ks)
    edges = []
    for seq in {s for s, _, _ in m.changelog["product"]}:
        rows = [(k, v) for s, k, v in m.changelog["product"] if s == seq and v is not None]
        u = [k for k, v in rows if v["status"] == "UPDATED"]
        c = [k for k, v in rows if v["status"] == "CREATED"]
        if u and c:
            edges.append((u[0], c[0]))
    comp = union_find(edges)
    sizes = {}
    for x, root in comp.items():
        sizes[root] = sizes.get(root, 0) + 1
    lineage = sorted(tuple(r) for r in quality.rename_lineage(spark, d).collect())
    assert lineage == sorted((x, root, sizes[root]) for x, root in comp.items())


def test_audit_and_counts_match_model(spark):
    d = data_dir("sf0.001")
    m = catalog_model(d)
    counts = {(r["entity"], r["outcome"]): r["commands"] for r in quality.outcome_counts(spark, d).collect()}
    want = {}
    for ent, _, outcome, _ in m.audit:
        want[(ent, outcome)] = want.get((ent, outcome), 0) + 1
    assert counts == want


def test_estimates_within_tolerance(spark):
    d = data_dir("sf0.01")
    pc = [r for r in read_log(d, "product_commands") if r[2] is not None]
    seqs = {}
    for s, _, v in pc:
        seqs[s] = e((v.get("brand") or {}).get("name"))
    share = {}
    for b in seqs.values():
        share[b] = share.get(b, 0) + 1 / len(seqs)
    hot = {r["brand_name"]: r["share"] for r in quality.hot_lookup_keys(spark, d).collect()}
    assert all(b in hot for b, x in share.items() if x >= 0.01)
    assert all(share.get(b, 0) >= 0.005 for b in hot)
    assert all(abs(hot[b] - share[b]) <= 0.1 * share[b] for b in hot)
    names = {}
    for _, _, v in pc:
        names.setdefault(e((v.get("brand") or {}).get("name")), set()).add(e(v.get("name")))
    est = {r["brand_name"]: r["products"] for r in quality.distinct_product_estimate(spark, d).collect()}
    assert set(est) == set(names)
    assert all(abs(est[b] - len(n)) <= 0.05 * len(n) for b, n in names.items())


def test_log_order_problems(spark):
    schema = schemas.command_log(schemas.BRAND)
    brand = spark.createDataFrame([(1, None, "a", None), (1, None, "a", None), (2, None, "a", None), (2, None, "b", None)], schema)
    category = spark.createDataFrame([(3, None, "x", None), (1, None, "x", None)], schemas.command_log(schemas.CATEGORY))
    product = spark.createDataFrame([], schemas.command_log(schemas.PRODUCT))
    got = sorted(tuple(r) for r in quality.log_order_problems({"brand": brand, "category": category, "product": product}).collect())
    assert got == [(1, "shared"), (2, "conflict")]


def test_ambiguous_logs_stop_the_catalog_job(spark, scratch):
    d = data_dir("sf0.001")
    for name in ("brand_commands", "category_commands", "product_commands", "prior_brands", "prior_categories", "prior_products"):
        spark.read.parquet(f"{d}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    taken = logs.read_commands(spark, d, "product").limit(1).first()["seq"]
    spark.createDataFrame([(taken, None, "x", None)], schemas.command_log(schemas.BRAND)).write.mode("append").parquet(f"{scratch}/brand_commands.parquet")
    with pytest.raises(UnorderedLogs, match=str(taken)):
        core.catalog_snapshot(spark, scratch)
