"""Property tests: the bucketed scan and the as-of join equal brute-force
versions for any input, bucket size and partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators.joins import asof_join
from rillet.operators.scan import Previous, Running, id_bucket, ordered_scan

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1, max_size=40)


def brute_force(rows):
    out, state = {}, {}
    for seq, (key, value) in enumerate(rows):
        s = state.setdefault(key, {"sum": None, "max": None, "count": 0, "prev": None,
                                   "first": None, "seen": False})
        if value is not None:
            s["sum"] = value if s["sum"] is None else s["sum"] + value
            s["max"] = value if s["max"] is None else max(s["max"], value)
        s["count"] += 1
        if not s["seen"]:
            s["first"], s["seen"] = value, True
        out[seq] = (s["sum"], s["max"], s["count"], s["prev"], s["first"])
        s["prev"] = value
    return out


@settings(max_examples=12, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, width=st.integers(1, 12), parts=st.integers(1, 4))
def test_scan_matches_brute_force(spark, rows, width, parts):
    data = [(seq, key, value) for seq, (key, value) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k int, v int").repartition(parts)
    s = ordered_scan(df, ["k"], [F.col("seq")], id_bucket("seq", width),
                     running=[Running("sum_v", "sum", F.col("v")),
                              Running("max_v", "max", F.col("v")),
                              Running("n", "count", F.lit(1)),
                              Running("first_v", "first", F.col("v"))],
                     previous=[Previous("prev_v", F.col("v"))])
    got = {r.seq: (r.sum_v, r.max_v, r.n, r.prev_v, r.first_v) for r in s.collect()}
    assert got == brute_force(rows)


versions_strategy = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 30), st.one_of(st.none(), st.integers(0, 9)),
              st.booleans()),
    max_size=15)
facts_strategy = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 2)), st.integers(0, 35)),
                          min_size=1, max_size=20)


def asof_brute_force(versions, facts):
    out = {}
    for fid, (key, t) in enumerate(facts):
        best = None
        for seq, (vk, vt, value, dead) in enumerate(versions):
            if key is not None and vk == key and vt <= t and (best is None or (vt, seq) > best[0]):
                best = ((vt, seq), value, dead)
        out[fid] = None if best is None or best[2] else ("v", best[1])
    return out


@settings(max_examples=10, deadline=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions=versions_strategy, facts=facts_strategy, bucket=st.integers(1, 20))
def test_asof_join_matches_brute_force(spark, versions, facts, bucket):
    v = spark.createDataFrame([(k, t, val, dead, seq) for seq, (k, t, val, dead) in
                               enumerate(versions)],
                              "k int, t long, val int, dead boolean, seq long"
                              ).withColumn("vt", F.timestamp_seconds("t"))
    f = spark.createDataFrame([(fid, k, t) for fid, (k, t) in enumerate(facts)],
                              "fid long, k int, t long").withColumn("ft", F.timestamp_seconds("t"))
    got = asof_join(f, v, ["k"], "ft", "vt", "seq", ["val"],
                    ends_version=F.col("dead"), how="left", bucket_seconds=bucket).collect()
    live = asof_join(f, v.withColumn("_one", F.lit(1)), ["k"], "ft", "vt", "seq", ["_one"],
                     ends_version=F.col("dead"), how="inner", bucket_seconds=bucket).collect()
    matched = {r.fid for r in live}
    result = {r.fid: (("v", r.val) if r.fid in matched else None) for r in got}
    assert result == asof_brute_force(versions, facts)
