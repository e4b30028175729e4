"""Comparison helpers for tests."""

from __future__ import annotations

import duckdb

CATALOG_TABLES = [
    "brand_commands", "category_commands", "product_commands", "raw_records",
    "prior_brands", "prior_categories", "prior_products", "catalog_uploads",
]


def _norm(x):
    if isinstance(x, float):
        return round(x, 9)
    if isinstance(x, (bytes, bytearray, memoryview)):
        return bytes(x)
    if isinstance(x, dict):
        return tuple(sorted((k, _norm(v)) for k, v in x.items()))
    return x


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def sorted_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    return sorted_rows(tuple(r) for r in df.collect())


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    con = duckdb.connect()
    for t in CATALOG_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return sorted_rows(con.execute(sql).fetchall())


def read_log(data_dir: str, name: str) -> list[tuple]:
    import pyarrow.parquet as pq

    return [(r["seq"], r["key"], r["value"]) for r in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()]


def read_prior(data_dir: str, name: str) -> dict:
    import pyarrow.parquet as pq

    return {r["key"]: r["value"] for r in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()}
