"""Catalogs built from upload lines and from raw records, against the sequential model."""

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from helpers import read_prior
from test_codec import python_decode

import model
from keyfold.jobs import io
from keyfold.plans.views import CATALOG_COLUMNS


def model_view(m):
    rows = []
    for k, v in m.brands.items():
        rows.append(("brand", k, v.get("name"), v.get("status"), None, v.get("picture"), None, None, None, None, None))
    for k, v in m.categories.items():
        rows.append(("category", k, v.get("name"), v.get("status"), v.get("parent"), None, None, None, None, None, None))
    for k, v in m.products.items():
        b, c = v.get("brand") or {}, v.get("category") or {}
        rows.append(("product", k, v.get("name"), v.get("status"), None, None, v.get("id"), b.get("name"),
                     b.get("picture"), c.get("name"), c.get("parent")))
    return sorted(rows, key=repr)


def view_rows(df):
    return sorted((tuple(r) for r in df.select(*CATALOG_COLUMNS).collect()), key=repr)


def upload_commands(d):
    """Upload lines as model commands, by the upload rules, in (received, upload_id) order."""
    out = []
    for r in sorted(pq.read_table(f"{d}/catalog_uploads.parquet").to_pylist(), key=lambda r: (r["received"], r["upload_id"])):
        entity = (r["entity"] or "").strip().lower() if r["entity"] is not None else None
        action = (r["action"] or "").strip().lower() if r["action"] is not None else None
        if entity not in ("brand", "category", "product"):
            continue
        if action == "delete" and r["key"] is not None:
            out.append((entity, r["key"], None))
        elif action == "upsert":
            if entity == "brand":
                v = {"name": r["name"], "picture": r["picture"], "status": "PENDING"}
            elif entity == "category":
                v = {"name": r["name"], "parent": r["parent"], "status": "PENDING"}
            else:
                v = {"id": r["product_id"], "name": r["name"], "status": "PENDING",
                     "brand": {"name": r["brand"], "picture": None, "status": None},
                     "category": {"name": r["category"], "parent": r["category_parent"], "status": None}}
            out.append((entity, None, v))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_upload_import_matches_model(spark, folder):
    d = data_dir(folder)
    m = model.Model()
    m.brands.update(read_prior(d, "prior_brands"))
    m.categories.update(read_prior(d, "prior_categories"))
    m.products.update(read_prior(d, "prior_products"))
    for i, (entity, key, value) in enumerate(upload_commands(d)):
        m.apply(entity, i, key, value)
    assert view_rows(io.catalog_upload_import(spark, d)) == model_view(m)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalog_from_raw_matches_model(spark, folder):
    d = data_dir(folder)
    entity_of = {"in-brands": "brand", "in-categories": "category", "in-products": "product"}
    commands = {"brand": [], "category": [], "product": []}
    for r in pq.read_table(f"{d}/raw_records.parquet").to_pylist():
        decoded = python_decode(r)
        if decoded is None:
            continue
        key, deleted, flat = decoded
        entity = entity_of[r["topic"]]
        if deleted:
            value = None
        elif entity == "product":
            value = {"id": flat["id"], "name": flat["name"], "status": flat["status"],
                     "brand": {f: flat[f"brand_{f}"] for f in ("name", "picture", "status")},
                     "category": {f: flat[f"category_{f}"] for f in ("name", "parent", "status")}}
        else:
            value = dict(flat)
        commands[entity].append((r["seq"], key, value))
    assert view_rows(io.catalog_from_raw(spark, d)) == model_view(model.run(commands))
