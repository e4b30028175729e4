"""``state_before`` against a brute-force scan, for bucketed and one-window plans."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyfold.operators.scan import Buckets, state_before


def brute(rows, initial):
    out = {}
    for i, (k, o, s, val) in enumerate(rows):
        earlier = [r for r in rows if r[0] == k and (r[1], r[2]) < (o, s)]
        earlier.sort(key=lambda r: (r[1], r[2]))
        last = initial.get(k)
        for r in earlier:
            if r[3] is not None:
                last = r[3]
        out[(k, o, s)] = last
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(st.sampled_from(["h", "h", "h", "x", "y"]), st.integers(-50, 50), st.integers(0, 1),
                  st.one_of(st.none(), st.integers(0, 9))),
        min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1], r[2]),
    ),
    st.dictionaries(st.sampled_from(["h", "x", "z"]), st.integers(100, 109), max_size=3),
    st.sampled_from([1, 3, 1000]),
)
def test_state_before_matches_brute_force(spark, rows, initial, rows_per_bucket):
    df = spark.createDataFrame(rows, "k string, o long, s int, val int")
    init = spark.createDataFrame(list(initial.items()), "k string, last int") if initial else None
    b = Buckets.measure([df], "o", rows_per_bucket)
    got = state_before(df, ["k"], ["o", "s"], {"last": F.col("val")}, buckets=b, initial=init)
    result = {(r["k"], r["o"], r["s"]): r["prev_last"] for r in got.collect()}
    assert result == brute(rows, initial)


def test_copies_are_dropped_and_do_not_see_each_other(spark):
    rows = [("k", 1, 5), ("k", 1, 5), ("k", 2, 7), ("k", 2, 7), ("k", 3, None)]
    df = spark.createDataFrame(rows, "k string, o long, val int")
    for rpb in (1, 1000):
        b = Buckets.from_stats(1, 3, 5, rpb)
        got = sorted(tuple(r) for r in state_before(df, ["k"], ["o"], {"v": F.col("val")}, buckets=b).select("o", "prev_v").collect())
        assert got == [(1, None), (2, 5), (3, 7)]


def test_outlying_positions_leave_a_hot_key_spread_over_many_buckets(spark):
    dense = [*range(-500, 4000), *range(10**9, 10**9 + 3000, 3)]
    values = [*dense, 5 * 10**12, -(10**15), 1 << 60]
    df = spark.createDataFrame([(v,) for v in values], "o long")
    b = Buckets.measure([df], "o", 50)
    for buckets, column, sign in ((b, "o", 1), (b.backwards(), "back", -1)):
        rows = df.withColumn("back", -df["o"]).select("o", buckets.of(column).alias("b")).collect()
        found = [r["b"] for r in sorted(rows, key=lambda r: sign * r["o"])]
        assert found == sorted(found)
        assert max(found.count(x) for x in set(found)) <= 4 * 50 + 1


def test_a_scan_backwards_sees_later_rows(spark):
    rows = [("k", o, o) for o in [*range(300), 10**12]]
    df = spark.createDataFrame(rows, "k string, o long, val long").withColumn("back", -F.col("o"))
    b = Buckets.measure([df], "o", 20)
    got = state_before(df, ["k"], ["back"], {"v": F.col("val")}, buckets=b.backwards())
    assert {r["o"]: r["prev_v"] for r in got.collect()} == {**{o: o + 1 for o in range(299)}, 299: 10**12, 10**12: None}
