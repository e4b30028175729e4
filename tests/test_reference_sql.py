"""Queries whose result plain SQL can state, compared with that SQL run by DuckDB."""

import pytest
from conftest import data_dir
from helpers import duckdb_rows, spark_rows

from keyfold.jobs import core, io, ops, quality

CASES = [
    (core.brand_changelog, core.BRAND_CHANGELOG_SQL),
    (core.category_changelog, core.CATEGORY_CHANGELOG_SQL),
    (core.product_deletes, core.PRODUCT_DELETES_SQL),
    (ops.filter_upserts, ops.PRODUCT_UPSERTS_SQL),
    (ops.filter_tombstones, ops.BRAND_DELETES_SQL),
    (ops.rekey_field, ops.PRODUCTS_BY_BRAND_SQL),
    (ops.rekey_composite, ops.CATEGORIES_BY_IDENTITY_SQL),
    (ops.rekey_uuid, ops.PRODUCTS_BY_DERIVED_ID_SQL),
    (ops.name_uuid, ops.DERIVED_PRODUCT_IDS_SQL),
    (ops.latest_by_key, ops.LATEST_PRODUCT_COMMAND_BY_KEY_SQL),
    (ops.command_source, ops.PRODUCT_COMMAND_ENVELOPE_SQL),
    (ops.enrich_from_snapshot, ops.SNAPSHOT_ENRICHED_PRODUCTS_SQL),
    (quality.redelivery_dedup, quality.COMMAND_COPIES_SQL),
    (quality.inert_commands, quality.INERT_COMMANDS_SQL),
    (quality.command_log_validation, quality.LOG_ORDER_PROBLEMS_SQL),
    (quality.category_key_collisions, quality.CATEGORY_KEY_COLLISIONS_SQL),
    (io.publish_commands, io.PUBLISHED_UPLOAD_COMMANDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, folder, job, sql):
    d = data_dir(folder)
    got = spark_rows(job(spark, d))
    want = duckdb_rows(sql, d)
    assert len(got) == len(want)
    assert got == want
