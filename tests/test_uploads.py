"""Bulk upload lines: classification, published commands and their numbering."""

import datetime as dt

from keyfold import schemas
from keyfold.operators.scan import Buckets
from keyfold.operators.ordering import discrete_quantile, number_rows
from keyfold.sources import uploads

T0 = dt.datetime(2026, 3, 1)


def line(uid, entity, action, key=None, name=None, minutes=0, **kw):
    row = dict(upload_id=uid, file_name="f.csv", line_no=uid, received=T0 + dt.timedelta(minutes=minutes),
               entity=entity, action=action, key=key, name=name, parent=None, picture=None, brand=None,
               category=None, category_parent=None, product_id=None)
    row.update(kw)
    return row


LINES = [
    line(1, " Brand\t", "UPSERT ", name="Ramo", picture="p", minutes=5),
    line(2, "product", "upsert", name="P", brand="Ramo", category="K", category_parent="", product_id="x", minutes=1),
    line(3, "category", "delete", key="K:", minutes=2),
    line(4, "category", "delete", minutes=3),
    line(5, "variant", "upsert", name="v", minutes=4),
    line(6, "brand", "insert", name="v", minutes=4),
    line(7, None, "upsert", minutes=4),
    line(8, "brand", "upsert", name="Ramo", minutes=1),
]


def test_classify_and_publish(spark):
    df = spark.createDataFrame([tuple(r[f.name] for f in schemas.CATALOG_UPLOADS) for r in LINES], schemas.CATALOG_UPLOADS)
    c = uploads.classify(df)
    reasons = {r["upload_id"]: r["reason"] for r in c.collect()}
    assert reasons == {1: None, 2: None, 3: None, 4: "delete without key", 5: "unknown entity",
                       6: "unknown action", 7: "unknown entity", 8: None}
    pub = {r["upload_id"]: r for r in uploads.published(c).collect()}
    assert pub[1]["entity"] == "brand" and pub[1]["status"] == "PENDING" and pub[1]["picture"] == "p" and pub[1]["key"] is None
    assert pub[2]["id"] == "x" and pub[2]["brand_name"] == "Ramo" and pub[2]["picture"] is None
    assert pub[3]["deleted"] and pub[3]["key"] == "K:" and pub[3]["name"] is None and pub[3]["status"] is None
    numbered = uploads.with_seq(uploads.published(c), 100, rows_per_bucket=1)
    order = [r["upload_id"] for r in numbered.orderBy("seq").collect()]
    assert order == [2, 8, 3, 1]
    assert sorted(r["seq"] for r in numbered.collect()) == [100, 101, 102, 103]


def test_number_rows_and_quantile(spark):
    df = spark.createDataFrame([(i * 7 % 50, i) for i in range(50)], "o long, i long")
    for rpb in (1, 4, 1000):
        b = Buckets.from_stats(0, 49, 50, rpb)
        n = number_rows(df, ["o", "i"], start=10, bucket_column="o", buckets=b)
        rows = sorted((r["o"], r["i"], r["seq"]) for r in n.collect())
        assert [s for _, _, s in rows] == list(range(10, 60))
    assert discrete_quantile(df, "o", 0.5, rows_per_bucket=3) == 24
    assert discrete_quantile(df, "o", 0.25, rows_per_bucket=3) == 12
