"""Publishing, recovery, refreshes and reports compared with plain sequential versions."""

from collections import Counter

import pytest
from conftest import data_dir
from helpers import read_log, read_prior

import model
from keyfold.jobs import io, upkeep
from keyfold.plans import catalog as cat
from keyfold.sources import logs, uploads
from keyfold.sources.publish import CommandLogs
from keyfold.sources.store import Store

CATEGORY = "key string, value struct<name: string, parent: string, status: string>"
PRODUCT = "key string, value struct<category: struct<name: string, parent: string>>"


@pytest.fixture(scope="module")
def sf():
    d = data_dir("sf0.001")
    prior = {"brand": read_prior(d, "prior_brands"), "category": read_prior(d, "prior_categories"), "product": read_prior(d, "prior_products")}
    return d, {e: read_log(d, f"{e}_commands") for e in cat.ENTITIES}, prior


def test_published_commands_stand_after_all_others_once(spark, sf, scratch, monkeypatch):
    d, commands, _ = sf
    store = Store(spark, scratch)
    lines = uploads.published(uploads.classify(logs.read_uploads(spark, d)))
    wanted = [(r["entity"], r["key"], r["name"]) for r in lines.orderBy("received", "upload_id").collect()]
    top = max(s for rows in commands.values() for s, _, _ in rows)
    put, faster = Store.put_text, CommandLogs(spark, d, store)

    def overtaken(self, text, *parts):
        monkeypatch.setattr(Store, "put_text", put)
        assert faster.publish("other", lines.limit(3))
        return put(self, text, *parts)

    monkeypatch.setattr(Store, "put_text", overtaken)
    move = Store.move
    monkeypatch.setattr(Store, "move", lambda self, *a: (_ for _ in ()).throw(OSError("stopped")) if "product" in a[0] and faster.next_seq(faster._records()) > top + 4 else move(self, *a))
    with pytest.raises(OSError):
        CommandLogs(spark, d, store).publish("uploads", lines)
    monkeypatch.setattr(Store, "move", move)
    for _ in range(2):
        assert not CommandLogs(spark, d, store).publish("uploads", lines)
    got = []
    for e in cat.ENTITIES:
        got += [(r["seq"], (e, r["key"], r["value"] and r["value"]["name"])) for r in faster.published(e, "uploads").collect()]
        assert faster.read(e).count() == len(commands[e]) + faster.published(e).count()
    assert [s for s, _ in sorted(got)] == list(range(top + 4, top + 4 + len(wanted)))
    assert [c for _, c in sorted(got)] == wanted


def test_rollup_equals_a_graph_search(spark, scratch):
    # Categories are (name, parent): a tree, a loop of three, one beneath itself, two of one name, one without a parent in the table.
    pairs = [("a", ""), ("b", "a"), ("c", "b"), ("d", "b"), ("x", "z"), ("y", "x"), ("z", "y"), ("w", "x"), ("s", "s"), ("n", "a"), ("n", "x"), ("m", "n"),
             ("o", "gone"), ("p", None), (None, "b"), ("", "a"), ("A", "a")]
    categories = [(f"{n or ''}:{p or ''}", (n, p, "CREATED")) for n, p in pairs]
    products = [(f"{k}", (pairs[k % len(pairs)],)) for k in range(120)] + [("stray", (("q", "q"),)), ("none", (None,))]
    got = upkeep.rolled_up(spark.createDataFrame(categories, CATEGORY), spark.createDataFrame(products, PRODUCT), Store(spark, scratch)).collect()
    own = Counter(f"{c[0] or ''}:{c[1] or ''}" for _, (c,) in products if c)
    want = {}
    for key, (name, parent, _) in categories:
        beneath, waiting = set(), [name]
        while waiting:
            above = waiting.pop()
            for k, (n, p, _) in categories:
                if p and p == above and k not in beneath:
                    beneath.add(k)
                    waiting.append(n)
        want[key] = (own[key], sum(own[k] for k in beneath | {key}))
    assert len(got) == len(categories)
    assert {r["key"]: (r["own_products"], r["all_products"]) for r in got} == want


def test_dropped_commands_are_recovered_once(spark, sf, scratch):
    d, commands, prior = sf
    m = model.run(commands, prior)
    dropped = {s for e, s, outcome, _ in m.audit if e == "product" and outcome.startswith("unknown")}
    last = {}
    for s, k, _ in m.changelog["product"]:
        last[k] = max(s, last.get(k, s))
    m.changelog["product"], want = [], []
    for seq, key, value in sorted({s: (s, k, v) for s, k, v in commands["product"]}.values(), key=lambda r: r[0]):
        if seq in dropped and (brand := m.brands.get((value["brand"] or {}).get("name") or "")) is not None:
            names = {model.uid(f"{value['name'] or ''}:{brand['name'] or ''}"), value["id"] or None} - {None}
            if all(last.get(k, seq) <= seq for k in names):
                m.apply("product", seq, key, value)
    want = sorted((s, k, v["id"], v["status"], v["brand"]["name"]) for s, k, v in m.changelog["product"])
    got = upkeep.dropped_command_retry(spark, d, scratch)
    assert sorted(tuple(r) for r in got.select("seq", "key", "id", "status", "brand_name").collect()) == want
    assert want and upkeep.dropped_command_retry(spark, d, scratch).count() == 0
    table = upkeep.TableStore(Store(spark, scratch)).read("product")
    assert {r["key"]: r["value"]["status"] for r in table.collect()} == {k: v["status"] for k, v in m.products.items()}


def test_copies_are_refreshed_once(spark, sf, scratch):
    d, commands, prior = sf
    m, want, changed = model.run(commands, prior), {}, 0
    for k, v in m.products.items():
        new = dict(v, brand=m.brands.get((v["brand"] or {}).get("name") or "", v["brand"]),
                   category=m.categories.get(model.category_key(v["category"] or {}), v["category"]))
        changed += new != v
        want[k] = (v["status"] if new == v else "UPDATED", (new["brand"] or {}).get("picture"), (new["category"] or {}).get("status"))
    for run in range(2):
        got = upkeep.product_copy_refresh(spark, d, scratch)
        assert {r["key"]: (r["status"], r["brand_picture"], r["category_status"]) for r in got.collect()} == want
        log = upkeep.TableStore(Store(spark, scratch)).changelog("product")
        assert log.count() == len(m.changelog["product"]) + changed and changed


def test_daily_report(spark, sf):
    d, commands, prior = sf
    import pyarrow.parquet as pq

    times = sorted((r["seq"], r["ts"]) for e in cat.ENTITIES for r in pq.read_table(f"{d}/{e}_commands.parquet").to_pylist())
    day, top = {}, None
    for seq, ts in times:
        top = ts if top is None else max(top, ts)
        day[seq] = top.date()
    name = lambda v: (v["brand"] or {}).get("name") or ""
    held = {k: name(v) for k, v in prior["product"].items()}
    count, want = Counter(held.values()), {}
    for seq, key, value in sorted(model.run(commands, prior).changelog["product"], key=lambda r: r[:2]):
        old, new = held.get(key), None if value is None else name(value)
        for brand, event, by in [(new, 1, 0)] if old == new else [(old, 2, -1), (new, 0, 1)]:
            if brand is not None:
                count[brand] += by
                row = want.setdefault((day[seq], brand), [0, 0, 0, 0])
                row[event] += 1
                row[3] = count[brand]
        held.pop(key, None) if new is None else held.__setitem__(key, new)
    got = {(r["day"], r["brand_name"]): [r["added"], r["changed"], r["removed"], r["in_catalog"]] for r in upkeep.catalog_daily_report(spark, d).collect()}
    assert got == want


def test_metrics_of_committed_batches(spark, sf):
    d, _, prior = sf
    import pyarrow.parquet as pq

    ends = sorted(r["until_seq"] for r in pq.read_table(f"{d}/raw_record_commits.parquet").to_pylist())
    got = {r["until_seq"]: r for r in upkeep.catalog_stream_metrics(spark, d).collect()}
    assert sorted(got) == ends
    decoded = io.decode_records(spark, d).collect()
    good = {r["seq"]: r for r in decoded}
    every = {r["seq"] for r in pq.read_table(f"{d}/raw_records.parquet").to_pylist()}
    of = {"in-brands": "brand", "in-categories": "category", "in-products": "product"}
    rows = {e: [] for e in cat.ENTITIES}
    for r in decoded:
        r, e = r.asDict(), of[r["topic"]]
        value = {"name": r["name"], "picture": r["picture"], "parent": r["parent"], "status": r["status"], "id": r["id"],
                 "brand": {"name": r["brand_name"]}, "category": {"name": r["category_name"], "parent": r["category_parent"]}}
        rows[e].append((r["seq"], r["key"], None if r["deleted"] else value))
    m, after = model.run(rows, prior), -1
    for end in ends:
        inside = lambda s: after < s <= end
        changes = sum(inside(s) for e in cat.ENTITIES for s, _, _ in m.changelog[e])
        want = (sum(map(inside, good)), changes, sum(inside(s) for s in every - good.keys()))
        assert (got[end]["commands"], got[end]["changes"], got[end]["quarantined"]) == want
        after = end


def test_rollback_equals_a_run_without_the_undone_lines(spark, sf, scratch):
    d, _, prior = sf
    published = uploads.published(uploads.classify(logs.read_uploads(spark, d))).orderBy("received", "upload_id").collect()
    start, end = "2026-04-01", "2026-05-01"

    def tables(lines):
        rows = {e: [] for e in cat.ENTITIES}
        for seq, r in enumerate(lines):
            value = {"name": r["name"], "picture": r["picture"], "parent": r["parent"], "status": r["status"], "id": r["id"],
                     "brand": {"name": r["brand_name"]}, "category": {"name": r["category_name"], "parent": r["category_parent"]}}
            rows[r["entity"]].append((seq, r["key"], None if r["deleted"] else value))
        m = model.run(rows, prior)
        kept = {"brand": ("name", "picture", "status"), "category": ("name", "parent", "status")}
        out = {(e, k): tuple(v.get(c) for c in kept[e]) for e, t in (("brand", m.brands), ("category", m.categories)) for k, v in t.items()}
        for k, v in m.products.items():
            parts = [(v[e] or {}).get(c) for e in ("brand", "category") for c in kept[e]]
            out["product", k] = (v["id"], v["name"], v["status"], *parts)
        return out

    before, after = tables(published), tables(r for r in published if not start <= str(r["received"]) < end)
    want = {k: "removed" if k not in after else "restored" if k not in before else "reverted"
            for k in before.keys() | after.keys() if before.get(k) != after.get(k)}
    got = upkeep.upload_rollback(spark, d, start, end, scratch).collect()
    assert {(r["entity"], r["key"]): r["change"] for r in got} == want and len(got) == len(want) > 0
    assert {r["status"] for r in got if r["change"] == "removed"} <= {None}
    assert upkeep.upload_rollback(spark, d, start, end, scratch).count() == 0
