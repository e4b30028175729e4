"""The values of every single-step query, compared with a sequential run that notes what each command meets."""

import pytest
from conftest import data_dir
from helpers import read_log, read_prior, spark_rows, sorted_rows

import model
from keyfold.jobs import core, io, ops
from keyfold.plans import catalog as cat
from model import e


class Witness(model.Model):
    """Notes, for each product command, the stored brand and category, and which of its two products exist."""

    def __init__(self):
        super().__init__()
        self.met = []

    def _product(self, seq, key, value):
        if value is not None:
            brand = self.brands.get(e((value.get("brand") or {}).get("name")))
            category = self.categories.get(model.category_key(value.get("category") or {}))
            keys = (e(value.get("id")), brand and model.uid(f"{e(value.get('name'))}:{e(brand.get('name'))}"))
            self.met.append((seq, value, brand, category, keys, tuple(k in self.products for k in keys)))
        super()._product(seq, key, value)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def run(request):
    d, m = data_dir(request.param), Witness()
    for name, table in (("brands", m.brands), ("categories", m.categories), ("products", m.products)):
        table.update(read_prior(d, f"prior_{name}"))
    rows = {}
    for entity in cat.ENTITIES:
        for seq, key, value in read_log(d, f"{entity}_commands"):
            rows.setdefault((seq, entity), (key, value))
    for (seq, entity), (key, value) in sorted(rows.items()):
        m.apply(entity, seq, key, value)
    return d, m


def flat(record, *names):
    return [(record or {}).get(n) for n in names]


def changes(m, entity, *names):
    return [(s, k, v is None, *flat(v, *names)) for s, k, v in m.changelog[entity]]


def both(m):
    return [r for r in m.met if r[2] is not None and r[3] is not None]


BRAND, CATEGORY = ("name", "picture", "status"), ("name", "parent", "status")
COMMAND = ("id", "name", "status")


def wanted(m):
    lookups = {entity: [(s, k, found, *flat(v, *names)) for s, k, found, v in m.lookups[entity]] for entity, names in (("brand", BRAND), ("category", CATEGORY))}
    pending = [r for r in lookups["brand"] if r[5] == "PENDING"]
    attempts = [(s, branch, keys[n], v.get("status"), there[n]) for s, v, _, _, keys, there in both(m) for n, branch in enumerate(("update", "create"))]
    tried = [(s, branch, k, there == (branch == "update")) for s, branch, k, status, there in attempts if status == "PENDING"]
    products = [(s, k, v is None, *flat(v, *COMMAND), *flat((v or {}).get("brand"), *BRAND), *flat((v or {}).get("category"), *CATEGORY)) for s, k, v in m.changelog["product"]]
    return {
        ops.brand_lookup: lookups["brand"],
        ops.category_lookup: lookups["category"],
        ops.filter_pending: pending,
        ops.status_transition: [(s, k, name, picture, "CREATED") for s, k, _, name, picture, _ in pending],
        ops.enrich_brand: [(s, *flat(v, *COMMAND), *flat(b, *BRAND)) for s, v, b, _, _, _ in m.met if b is not None],
        ops.enrich_category: [(s, *flat(v, *COMMAND), *flat(c, *CATEGORY)) for s, v, _, c, _, _ in m.met if c is not None],
        ops.fan_out: [a[:4] for a in attempts],
        ops.reject_marking: [(s, branch, k, "PENDING" if passed else "REJECTED") for s, branch, k, passed in tried],
        ops.require_existing: [(s, k) for s, branch, k, passed in tried if branch == "update" and passed],
        ops.require_absent: [(s, k) for s, branch, k, passed in tried if branch == "create" and passed],
        core.product_enriched: [(s, *flat(v, *COMMAND), *flat(b, *BRAND), *flat(c, *CATEGORY)) for s, v, b, c, _, _ in both(m)],
        core.merge_changelog: products,
        core.product_creates: [r for r in products if r[5] == "CREATED"],
        core.product_updates: [r for r in products if r[5] == "UPDATED"],
        io.changelog_sink: changes(m, "brand", *BRAND),
    }


@pytest.mark.parametrize("job", [
    ops.brand_lookup, ops.category_lookup, ops.filter_pending, ops.status_transition, ops.enrich_brand, ops.enrich_category, ops.fan_out,
    ops.reject_marking, ops.require_existing, ops.require_absent, core.product_enriched, core.merge_changelog, core.product_creates,
    core.product_updates, io.changelog_sink,
], ids=lambda job: job.__name__)
def test_values(spark, run, job):
    d, m = run
    rows = wanted(m)[job]
    assert spark_rows(job(spark, d)) == sorted_rows(rows) and rows
