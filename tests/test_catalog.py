"""The batch catalog against the sequential model: a golden scenario, the real tables, random logs."""

from __future__ import annotations

import pytest
from conftest import data_dir
from helpers import read_log, read_prior
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import model
from keyfold import schemas
from keyfold.jobs.core import catalog_inputs
from keyfold.operators.scan import Buckets
from keyfold.plans import catalog as cat


def frozen(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(True)
    return tuple(sorted((k, frozen(x) if isinstance(x, dict) else x) for k, x in v.items()))


def spark_log(df):
    return sorted(((r["seq"], r["key"], frozen(r["value"])) for r in df.collect()), key=repr)


def model_log(rows):
    return sorted(((s, k, frozen(v)) for s, k, v in rows), key=repr)


def spark_table(df):
    return sorted(((r["key"], frozen(r["value"])) for r in df.collect()), key=repr)


def model_table(d):
    return sorted(((k, frozen(v)) for k, v in d.items()), key=repr)


def inputs_from(spark, commands: dict, prior: dict | None = None) -> cat.CatalogInputs:
    prior = prior or {}

    def log(entity):
        rows = [(s, None, k, v) for s, k, v in commands.get(entity, [])]
        return spark.createDataFrame(rows, schemas.command_log(schemas.ENTITY_VALUE[entity]))

    def table(entity):
        if entity not in prior:
            return None
        rows = list(prior[entity].items())
        return spark.createDataFrame(rows, schemas.keyed_table(schemas.ENTITY_VALUE[entity]))

    return cat.CatalogInputs(
        brand_commands=log("brand"),
        category_commands=log("category"),
        product_commands=log("product"),
        prior_brands=table("brand"),
        prior_categories=table("category"),
        prior_products=table("product"),
    )


def check_against_model(spark, inputs, commands, prior, rows_per_bucket):
    expected = model.run(commands, prior)
    b = Buckets.measure(inputs.commands(), "seq", rows_per_bucket)
    r = cat.run_catalog(inputs, b)
    assert spark_log(r.brand_changelog) == model_log(expected.changelog["brand"])
    assert spark_log(r.category_changelog) == model_log(expected.changelog["category"])
    assert spark_log(r.product_changelog) == model_log(expected.changelog["product"])
    assert spark_table(r.brand_table) == model_table(expected.brands)
    assert spark_table(r.category_table) == model_table(expected.categories)
    assert spark_table(r.product_table) == model_table(expected.products)
    audit = sorted(tuple(x) for x in cat.audit(inputs, b).select("entity", "seq", "outcome", "key").collect())
    assert audit == sorted(expected.audit)
    return expected


# Golden scenario --------------------------------------------------------------------------------

def brand(name, picture=None, status="PENDING"):
    return {"name": name, "picture": picture, "status": status}


def category(name, parent="", status="PENDING"):
    return {"name": name, "parent": parent, "status": status}


def product(name, b, c, pid="", status="PENDING"):
    return {"id": pid, "name": name, "brand": {"name": b, "picture": None, "status": None},
            "category": {"name": c[0], "parent": c[1], "status": None}, "status": status}


A = "02e87ebc-4b55-33da-aba5-0488f57fa2c0"
B = "fd5f50d6-2f7c-3ea7-a6ab-c48d1d6b5127"
C = "3feaffb5-7137-31c4-90d6-b36724219745"
D = "46219e99-ff35-3957-a588-9f961e645ef9"
E = "8f35f3b9-f078-35c1-9ee2-6df3d0488fad"

GOLDEN = {
    "category": [
        (1, None, category("Postres")), (2, None, category("Dulces")), (3, None, category("Tortas", "Postres")),
        (4, None, category("Limpieza")), (23, "Nope:", None), (24, None, category("Orphan", "Missing")),
    ],
    "brand": [
        (5, None, brand("Ramo", "a")), (6, None, brand("Ramo", "b")), (11, None, brand("Noel")),
        (18, "Ramo", None), (20, None, brand("Ramo", "c")), (22, None, brand("Other", status="CREATED")),
    ],
    "product": [
        (7, None, product("Chocoramo", "Ramo", ("Postres", ""))),
        (8, None, product("Barra de Chocoramo", "Ramo", ("Postres", ""))),
        (9, None, product("Gansito", "Ramo", ("Postres", ""))),
        (10, None, product("Caramelos", "Noel", ("Dulces", ""))),
        (12, None, product("Caramelos", "Noel", ("Dulces", ""), pid="bogus")),
        (13, None, product("Chocoramo", "Ramo", ("Dulces", ""))),
        (14, None, product("Chocoramo", "Ramo", ("Dulces", ""), pid=A)),
        (15, None, product("Chocoramo XL", "Ramo", ("Dulces", ""), pid=A)),
        (16, C, None),
        (17, None, None),
        (19, None, product("Gansito", "Ramo", ("Postres", ""))),
        (21, None, product("Gansito", "Ramo", ("Postres", ""))),
    ],
}


@pytest.mark.parametrize("rows_per_bucket", [1, 3, 1 << 20])
def test_golden_scenario(spark, rows_per_bucket):
    inputs = inputs_from(spark, GOLDEN)
    expected = check_against_model(spark, inputs, GOLDEN, None, rows_per_bucket)
    log = {(s, k): v for s, k, v in expected.changelog["product"]}
    assert sorted(log) == sorted([(7, A), (8, B), (9, C), (12, D), (14, A), (15, A), (15, E), (16, C), (21, C)])
    assert log[(7, A)]["brand"]["picture"] == "a" and log[(21, C)]["brand"]["picture"] == "c"
    assert log[(15, A)]["status"] == "UPDATED" and log[(15, E)]["status"] == "CREATED"
    assert len(expected.changelog["category"]) == 6 and len(expected.changelog["brand"]) == 4
    assert (len(expected.categories), len(expected.brands), len(expected.products)) == (5, 2, 5)


def test_prior_pending_brand_is_created_once(spark):
    # a stored brand still PENDING is emitted as CREATED by the first upsert of any status
    prior = {"brand": {"Ramo": brand("Ramo", "old")}}
    commands = {"brand": [(1, None, brand("Ramo", "new", status="CREATED")), (2, None, brand("Ramo", "x"))]}
    inputs = inputs_from(spark, commands, prior)
    expected = check_against_model(spark, inputs, commands, prior, 1)
    assert expected.changelog["brand"] == [(1, "Ramo", brand("Ramo", "old", "CREATED"))]


def test_colliding_category_keys_find_each_other(spark):
    commands = {"category": [(1, None, category("a:b", "c")), (2, None, category("a", "b:c"))]}
    inputs = inputs_from(spark, commands)
    expected = check_against_model(spark, inputs, commands, None, 1)
    assert [k for _, k, _ in expected.changelog["category"]] == ["a:b:c"]


def test_copies_act_once(spark):
    commands = {
        "brand": [(1, None, brand("X")), (1, None, brand("X")), (2, "X", None), (2, "X", None), (3, None, brand("X"))],
        "category": [(4, None, category("K"))],
        "product": [(5, None, product("P", "X", ("K", ""))), (5, None, product("P", "X", ("K", ""))), (6, None, None), (6, None, None)],
    }
    inputs = inputs_from(spark, commands)
    check_against_model(spark, inputs, commands, None, 1)


# The real tables --------------------------------------------------------------------------------

@pytest.mark.parametrize("folder,rows_per_bucket", [("sf0.001", 5), ("sf0.001", 1 << 20), ("odd", 50)])
def test_tables_match_model(spark, folder, rows_per_bucket):
    d = data_dir(folder)
    commands = {e: read_log(d, f"{e}_commands") for e in cat.ENTITIES}
    prior = {
        "brand": read_prior(d, "prior_brands"),
        "category": read_prior(d, "prior_categories"),
        "product": read_prior(d, "prior_products"),
    }
    check_against_model(spark, catalog_inputs(spark, d), commands, prior, rows_per_bucket)


# Random logs ------------------------------------------------------------------------------------

NAMES = st.sampled_from(["a", "b", "a:b", "", None])
STATUS = st.sampled_from(["PENDING", "PENDING", "CREATED", "pending", None])


@st.composite
def random_logs(draw):
    seqs = draw(st.lists(st.integers(1, 60), min_size=1, max_size=40, unique=True))
    entities = draw(st.lists(st.sampled_from(cat.ENTITIES), min_size=len(seqs), max_size=len(seqs)))
    commands = {e: [] for e in cat.ENTITIES}
    for seq, e in zip(seqs, entities):
        kind = draw(st.sampled_from(["upsert", "upsert", "upsert", "delete", "null"]))
        if kind == "null":
            row = (seq, None, None)
        elif kind == "delete":
            key = draw(st.sampled_from(["a", "b", "a:b", "", ":", "a:", model.uid("a:a"), model.uid("b:b")]))
            row = (seq, key, None)
        elif e == "brand":
            row = (seq, None, brand(draw(NAMES), draw(st.sampled_from(["p", "q", None])), draw(STATUS)))
        elif e == "category":
            row = (seq, None, category(draw(NAMES), draw(NAMES), draw(STATUS)))
        else:
            pid = draw(st.sampled_from(["", None, model.uid("a:a"), model.uid("b:b"), "bogus"]))
            row = (seq, None, product(draw(NAMES), draw(NAMES), (draw(NAMES), draw(NAMES)), pid=pid, status=draw(STATUS)))
        commands[e].append(row)
        if draw(st.booleans()) and draw(st.booleans()):
            commands[e].append(row)  # a redelivered copy
    prior = {
        "brand": {"a": brand("a", "s", draw(STATUS))},
        "category": {"a:": category("a", "", draw(STATUS))},
        "product": {model.uid("a:a"): product("a", "a", ("a", ""), pid=model.uid("a:a"), status="CREATED")},
    }
    return commands, prior


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(random_logs(), st.sampled_from([1, 4, 1 << 20]))
def test_random_logs_match_model(spark, logs_and_prior, rows_per_bucket):
    commands, prior = logs_and_prior
    check_against_model(spark, inputs_from(spark, commands, prior), commands, prior, rows_per_bucket)
