"""Streams equal the batch result for any split into micro-batches, across restarts and retries."""

import os
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from helpers import read_log, read_prior

import model
from keyfold import schemas
from keyfold.functions.keys import category_key
from keyfold.jobs.core import catalog_inputs
from keyfold.plans import catalog as cat
from keyfold.sources import logs
from keyfold.sources.store import Store
from keyfold.streaming import ops as sops


def frozen(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(True)
    return tuple(sorted((k, frozen(x) if isinstance(x, dict) else x) for k, x in v.items()))


def cuts(src, parts):
    seqs = sorted({s for e in cat.ENTITIES for s, _, _ in read_log(src, f"{e}_commands")})
    step = -(-len(seqs) // parts)
    return [(seqs[i], seqs[min(i + step, len(seqs)) - 1]) for i in range(0, len(seqs), step)]


def stage(src, dst, ranges, first=0, copy_of=None):
    """Write each log's rows of each seq range as one file, oldest first (arrival order)."""
    for e in cat.ENTITIES:
        os.makedirs(f"{dst}/{e}", exist_ok=True)
        table = pq.read_table(f"{src}/{e}_commands.parquet")
        for i, (lo, hi) in enumerate(ranges, start=first):
            part = table.filter(pc.and_(pc.greater_equal(table["seq"], lo), pc.less_equal(table["seq"], hi)))
            path = f"{dst}/{e}/part-{i:03d}.parquet"
            pq.write_table(part, path)
            os.utime(path, (time.time() + i, time.time() + i))
        if copy_of is not None:
            # a redelivered copy of an early command, arriving in a later file
            part = table.filter(pc.equal(table["seq"], copy_of[e])) if copy_of.get(e) is not None else table.slice(0, 0)
            path = f"{dst}/{e}/part-{first + len(ranges):03d}-copy.parquet"
            pq.write_table(part, path)
            os.utime(path, (time.time() + 100, time.time() + 100))


def sources(spark, staged):
    return {e: logs.stream_declared(spark, f"{staged}/{e}", schemas.command_log(schemas.ENTITY_VALUE[e]), maxFilesPerTrigger=1)
            for e in cat.ENTITIES}


def expected(src):
    commands = {e: read_log(src, f"{e}_commands") for e in cat.ENTITIES}
    prior = {"brand": read_prior(src, "prior_brands"), "category": read_prior(src, "prior_categories"),
             "product": read_prior(src, "prior_products")}
    return model.run(commands, prior)


def priors(spark, src):
    return {e: logs.read_prior(spark, src, e) for e in cat.ENTITIES}


def wait(q):
    q.awaitTermination(900)
    assert not q.isActive
    if q.exception() is not None:
        raise q.exception()


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.001")


def test_dedup_tap_and_table_streams(spark, src, scratch):
    staged = f"{scratch}/in"
    first_seq = {e: read_log(src, f"{e}_commands")[0][0] for e in cat.ENTITIES}
    stage(src, staged, cuts(src, 3), copy_of=first_seq)
    product = logs.stream_declared(spark, f"{staged}/product", schemas.command_log(schemas.PRODUCT), maxFilesPerTrigger=1)
    wait(sops.start_dedup(product, f"{scratch}/dedup", f"{scratch}/ck1"))
    rows = spark.read.parquet(f"{scratch}/dedup")
    assert rows.count() == rows.select("seq").distinct().count() == len({s for s, _, _ in read_log(src, "product_commands")})
    brand = logs.stream_declared(spark, f"{staged}/brand", schemas.command_log(schemas.BRAND), maxFilesPerTrigger=1)
    wait(sops.start_tap(brand, f"{scratch}/tap", f"{scratch}/ck2"))
    assert spark.read.parquet(f"{scratch}/tap").count() == len(read_log(src, "brand_commands")) + 1


def test_keyed_state_creates_if_absent(spark, scratch):
    src = data_dir("odd")
    table = pq.read_table(f"{src}/category_commands.parquet")
    seqs = sorted(table["seq"].to_pylist())
    edges = [seqs[0], seqs[len(seqs) // 3], seqs[len(seqs) // 3 + 1], seqs[2 * len(seqs) // 3], seqs[-1]]
    os.makedirs(f"{scratch}/in")
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        last = pc.less_equal(table["seq"], hi) if i == 3 else pc.less(table["seq"], hi)
        copies = table.filter(pc.less(table["seq"], lo)).slice(0, 5)
        pq.write_table(pa.concat_tables([table.filter(pc.and_(pc.greater_equal(table["seq"], lo), last)), copies]), f"{scratch}/in/{i}.parquet")
        commands = logs.stream_declared(spark, f"{scratch}/in", schemas.command_log(schemas.CATEGORY))
        wait(sops.start_create_if_absent(commands, f"{scratch}/out", f"{scratch}/ck", key_of=category_key("value"),
                                         initial=logs.read_prior(spark, src, "category")))
    m = model.run({"category": read_log(src, "category_commands")}, {"category": read_prior(src, "prior_categories")})
    got = [(r["seq"], r["key"], frozen(r["value"])) for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert sorted(got, key=repr) == sorted(((s, k, frozen(v)) for s, k, v in m.changelog["category"]), key=repr)


def brands_at_commands(src):
    """Product commands with the brand stored when each is applied."""
    m, rows = model.Model(), {}
    m.brands.update(read_prior(src, "prior_brands"))
    for entity in ("brand", "product"):
        for seq, key, value in read_log(src, f"{entity}_commands"):
            rows.setdefault((seq, entity), (key, value))
    for (seq, entity), (key, value) in sorted(rows.items()):
        if entity == "brand":
            m.apply("brand", seq, key, value)
        elif value is not None and (brand := m.brands.get((value["brand"] or {}).get("name") or "")) is not None:
            yield seq, brand
