"""Operators on small literal inputs, including the odd cases (ties, nulls,
gaps, tombstones) and tiny buckets that force carries between buckets."""

import datetime as dt
import time
from decimal import Decimal
from pyspark.sql import functions as F

from rillet.functions import scalar
from rillet.operators.changelog import aggregate_changelog, to_changelog
from rillet.operators.joins import asof_join, interval_join, version_intervals
from rillet.operators.patterns import adjacent_pairs, runs
from rillet.operators.routing import even_odd, route
from rillet.operators.scan import Previous, Running, id_bucket, ordered_scan, position
from rillet.sources.topics import parse_json_events, rejected_json_events

T0 = dt.datetime(1970, 1, 1)


def ts(seconds):
    return T0 + dt.timedelta(seconds=seconds)


# Sensor readings made up for the test: seq, sensor, level, load.  Sensor 4 has
# a tied highest level, sensor 6 a single reading.
READINGS = [(10, 4, 17, 250), (20, 4, 23, 90), (30, 9, 8, 41), (40, 4, 23, 310), (50, 4, 5, 12),
            (60, 9, 8, 77), (70, 9, 31, 6), (80, 6, 2, 1000)]


def running_by_loop(rows):
    """The running values that a loop over the rows gives."""
    seen, out = {}, {}
    for seq, sensor, level, load in rows:
        earlier = seen.setdefault(sensor, [])
        before = earlier[-1][1] if earlier else None
        earlier.append((level, load))
        top = max(level for level, _ in earlier)
        holder = next(load for level, load in earlier if level == top)
        out[seq] = (top, earlier[0][1], sum(x for _, x in earlier), holder, len(earlier), before)
    return out


def test_running_max_first_sum_and_max_by(spark):
    df = spark.createDataFrame(READINGS, "seq long, k int, a int, v int")
    for width in (1, 20, 30, 1000):
        s = ordered_scan(df, ["k"], [F.col("seq")], id_bucket("seq", width), running=[
            Running("max_a", "max", F.col("a")),
            Running("first_v", "first", F.col("v")),
            Running("sum_v", "sum", F.col("v")),
            Running("holder", "max", F.struct(F.col("a"), (-F.col("seq")).alias("n"), "v")),
            position("pos")],
            previous=[Previous("prev_v", F.col("v"))])
        got = {r.seq: (r.max_a, r.first_v, r.sum_v, r.holder.v, r.pos, r.prev_v)
               for r in s.collect()}
        assert got == running_by_loop(READINGS)


# Page views made up for the test: seq, visitor, page.
VIEWS = [(2, "P", "tent"), (3, "Q", "tent"), (5, "Q", "tent"), (6, "P", "tent"), (7, "P", "tent"),
         (9, "P", "tent"), (10, "P", "stove"), (11, "Q", "rope"), (12, "P", "tent"), (14, "Q", "tent"),
         (15, "Q", "tent"), (16, "Q", "tent"), (17, "Q", "tent")]


def test_consecutive_patterns(spark):
    df = spark.createDataFrame(VIEWS, "seq long, user string, item string")
    tent = F.col("item") == "tent"
    for width in (1, 4, 100):
        b = id_bucket("seq", width)
        per_user = {(r.first_seq, r.second_seq) for r in
                    adjacent_pairs(df, ["user"], "seq", tent, ["seq"], b).collect()}
        assert per_user == {(2, 6), (6, 7), (7, 9), (3, 5), (14, 15), (15, 16), (16, 17)}
        whole = {(r.first_seq, r.second_seq) for r in
                 adjacent_pairs(df, [], "seq", tent, ["seq"], b, same=["user"]).collect()}
        assert whole == per_user - {(2, 6)}
        found = {(r.first_seq, r.last_seq, r.run_length) for r in
                 runs(df, ["user"], "seq", tent, 3, b).collect()}
        assert found == {(2, 9, 4), (14, 17, 4)}


def test_changelog_and_net_counts(spark):
    df = spark.createDataFrame([(1, 7, "a"), (2, 7, "b"), (3, 8, "a"), (4, 7, "a")],
                               "id long, u long, x string")
    log = to_changelog(df, ["u"], "id", ["id", "x"], id_bucket("id", 1))
    got = sorted((r.u, r._seq, r._op, r.id, r.x) for r in log.collect())
    assert got == [(7, 1, "+I", 1, "a"), (7, 2, "-U", 1, "a"), (7, 3, "+U", 2, "b"),
                   (7, 4, "-U", 2, "b"), (7, 5, "+U", 4, "a"), (8, 1, "+I", 3, "a")]
    net = {r.x: r.n for r in aggregate_changelog(log, ["x"], "n").collect()}
    assert net == {"a": 2}


def test_asof_join_versions_tombstones_and_null_values(spark):
    # Labels of two depots over time, with a null label, a deletion and a tie.
    versions = spark.createDataFrame([
        (5, "red", 100, 1, False), (5, "blue", 160, 2, False), (5, None, 200, 3, False),
        (5, None, 260, 4, True), (5, "green", 300, 5, False), (8, "plain", 50, 6, False),
        (8, "loser", 90, 7, False), (8, "winner", 90, 8, False)],
        "depot int, label string, t long, seq long, dead boolean"
    ).withColumn("vt", F.timestamp_seconds("t"))
    expected = {("too early", 5, 99): None, ("at start", 5, 100): "red", ("inside", 5, 159): "red",
                ("at change", 5, 160): "blue", ("null label", 5, 230): None,
                ("deleted", 5, 280): None, ("made again", 5, 900): "green", ("tie", 8, 90): "winner",
                ("other key", 8, 60): "plain", ("unknown key", 6, 100): None, ("no key", None, 100): None}
    facts = spark.createDataFrame(list(expected), "case string, depot int, t long"
                                  ).withColumn("ft", F.timestamp_seconds("t"))
    for bucket_seconds in (1, 7, 3600):
        got = asof_join(facts, versions, ["depot"], "ft", "vt", "seq", ["label"],
                        ends_version=F.col("dead"), bucket_seconds=bucket_seconds).collect()
        assert {(r.case, r.depot, r.t): r.label for r in got} == expected
        inner = asof_join(facts, versions, ["depot"], "ft", "vt", "seq", ["label"],
                          ends_version=F.col("dead"), how="inner",
                          bucket_seconds=bucket_seconds).collect()
        # a live version with a null label still matches
        assert {r.case for r in inner} == {k[0] for k, v in expected.items() if v} | {"null label"}


def test_version_intervals(spark):
    ch = spark.createDataFrame([("EUR", 1, 1, Decimal("1.10"), "+I"), ("EUR", 2, 5, Decimal("1.20"), "+U"),
                                ("EUR", 3, 5, Decimal("1.30"), "+U"), ("EUR", 4, 9, None, "-D")],
                               "currency string, off long, t long, rate decimal(32,2), kind string"
                               ).withColumn("st", F.timestamp_seconds("t"))
    v = version_intervals(ch, ["currency"], "st", "off", F.col("kind") == "-D", ["rate"])
    got = sorted((r.valid_from, r.valid_to, r.rate) for r in v.collect())
    assert got == [(ts(1), ts(5), Decimal("1.10")), (ts(5), ts(9), Decimal("1.30"))]


def test_interval_join_bounds_inclusive(spark):
    left = spark.createDataFrame([(1, 100), (2, 100)], "lk long, lt long").withColumn(
        "ltime", F.timestamp_seconds("lt"))
    right = spark.createDataFrame([(1, 95), (1, 105), (1, 106), (2, 94)], "rk long, rt long"
                                  ).withColumn("rtime", F.timestamp_seconds("rt"))
    inner = interval_join(left, right, [("lk", "rk")], "ltime", "rtime", -5, 5)
    assert sorted((r.lk, r.rt) for r in inner.collect()) == [(1, 95), (1, 105)]
    full = interval_join(left, right, [("lk", "rk")], "ltime", "rtime", -5, 5, how="full")
    padded = sorted((r.lk or 0, r.rk or 0, r.rt or 0) for r in full.collect()
                    if r.lk is None or r.rk is None)
    assert padded == [(0, 1, 106), (0, 2, 94), (2, 0, 0)]
    assert len(full.collect()) == 5


def test_routes_and_parity(spark):
    df = spark.createDataFrame([(-3, 200000, "refund"), (2, 5, "purchase"), (4, None, "view"),
                                (6, None, "refund")], "id long, amount long, action string")
    routed = route(df, [("large", F.col("amount") >= 100000),
                        ("purchase", F.col("action") == "purchase"),
                        ("refund", F.col("action") == "refund")])
    assert sorted((r.id, r.route) for r in routed.collect()) == \
        [(-3, "large"), (2, "purchase"), (6, "refund")]
    assert [r.b for r in df.select(even_odd(F.col("id")).alias("b")).collect()] == \
        ["odd", "even", "even", "even"]


def test_functions(spark):
    df = spark.createDataFrame([("abcdef", 0), ("ab", 5), ("SKU-001234", 6), ("", None)],
                               "s string, age int")
    rows = df.select(scalar.substring_range(F.col("s"), 1, 3, True).alias("i"),
                     scalar.substring_range(F.col("s"), 1, 3, False).alias("e"),
                     scalar.substring_range(F.col("s"), 4, 9, True).alias("i2"),
                     scalar.profile_struct(F.col("age")).alias("p"),
                     scalar.profile_name(F.struct(F.col("age").alias("age"))).alias("n"),
                     scalar.age_series(F.col("age")).alias("a")).collect()
    assert [(r.i, r.e) for r in rows] == [("bcd", "bc"), ("b", "b"), ("KU-", "KU"), ("", "")]
    assert rows[2].i2 == "001234"
    assert rows[0].p.asDict() == {"age": 0, "name": "name2", "totalBalance": Decimal("2.20")}
    assert rows[1].p.name == "name1" and rows[3].p is None
    assert [r.n for r in rows] == ["name2", "name1", "name2", None]
    assert [r.a for r in rows] == [[1], [1], [1, 2, 3], None]


def test_param_pairs(spark):
    df = spark.createDataFrame([("slot=feed&&ad=A1&=x&flag&k=v=w",), ("",), (None,), ("&&",)],
                               "p string")
    got = [r.pp for r in df.select(scalar.param_pairs(F.col("p")).alias("pp")).collect()]
    assert [(x.param_key, x.param_value) for x in got[0]] == \
        [("slot", "feed"), ("ad", "A1"), ("", "x"), ("flag", None), ("k", "v=w")]
    assert got[1] == [] and got[2] is None and got[3] == []


def test_lookup_enrich_misses_timeouts_and_order(spark):
    from pyspark.sql import types as T

    from rillet.operators.lookup import lookup_enrich

    def open_store():
        import time

        def fetch(keys):
            # a made-up store: key 13 never answers in time, multiples of 5 are unknown
            if 13 in keys:
                time.sleep(1.5)
            return {k: {"name": f"n{k}"} for k in keys if k % 5}
        return fetch

    ids = [7, 13, 5, 1, 20, 3, 7, None, 13]
    df = spark.createDataFrame([(i, k) for i, k in enumerate(ids)], "pos int, k long").coalesce(1)
    out = lookup_enrich(df, "k", open_store, T.StructType([T.StructField("name", T.StringType())]),
                        capacity=2, timeout=0.3, retries=1, chunk=1,
                        on_timeout={"name": ""}).collect()
    assert [r.pos for r in out] == list(range(len(ids)))
    assert [r.name for r in out] == ["n7", "", None, "n1", None, "n3", "n7", None, ""]


def test_slow_lookups_hold_up_no_others_and_are_sent_again(spark):
    from rillet.plans.messages import messages_from_age_store
    from rillet.plans.profiles import actions_from_profile_store

    def open_store():
        import time
        asked = {}

        def fetch(keys):
            # a made-up store: "a" and "b" never answer in time, "c" only when asked again
            (key,) = keys
            asked[key] = asked.get(key, 0) + 1
            if key in ("a", "b", 1, 2) or (key == "c" and asked[key] == 1):
                time.sleep(3)
            return {key: {"age": 30 + asked[key], "user_name": "x"}}
        return fetch

    events = spark.createDataFrame(list(enumerate("abcdefgh")), "n int, user_id string").coalesce(1)
    got = messages_from_age_store(events, open_store, capacity=2).collect()
    assert [(r.n, r.age) for r in got] == list(enumerate([None, None, 32, 31, 31, 31, 31, 31]))
    actions = spark.createDataFrame([(k,) for k in range(1, 9)], "user_id long").coalesce(1)
    got = actions_from_profile_store(actions, open_store).collect()
    assert [r.user_name for r in got] == ["", ""] + ["x"] * 6


def test_sql_functions_match_column_functions(spark, data_root):
    from rillet.functions.sql import register_sql_functions, sql_over

    register_sql_functions(spark)
    ch = spark.read.parquet(f"{data_root}/odd/profile_changes.parquet")
    via_sql = sql_over(spark, {"changes": ch}, """
        SELECT change_id, profile_struct(age) AS p,
               profile_name(named_struct('age', age, 'name', user_name)) AS n
        FROM changes""").collect()
    via_cols = ch.select("change_id", scalar.profile_struct(F.col("age")).alias("p"),
                         scalar.profile_name(F.struct(F.col("age").alias("age"))).alias("n")
                         ).collect()
    assert sorted(map(tuple, via_sql)) == sorted(map(tuple, via_cols))
    series = sql_over(spark, {"changes": ch}, """
        SELECT c.change_id, c.age, s.n FROM changes c, LATERAL age_series(c.age) s""")
    cols = ch.where(F.col("age").isNotNull()).select(
        "change_id", "age", F.explode(scalar.age_series(F.col("age"))).alias("n"))
    assert sorted(map(tuple, series.collect())) == sorted(map(tuple, cols.collect()))
    sliced = spark.sql("SELECT substring_range('SKU-001234', 4, 9, true) AS i, "
                       "substring_range('SKU-001234', 4, 9, false) AS e").collect()[0]
    assert (sliced.i, sliced.e) == ("001234", "00123")


def test_generated_table_and_stream_agree(spark):
    from rillet.sources.generate import Field, generate_table

    fields = {"sku_id": Field("string", length=1), "price": Field("int", low=1, high=1_000_000),
              "tags": Field("strings", length=3, width=5),
              "level": Field("choice", values=("gold", "silver")),
              "double_id": Field("index", fn=lambda i: i * 2)}
    a = generate_table(spark, fields, 500, seed=7, partitions=3).collect()
    b = generate_table(spark, fields, 500, seed=7, partitions=1).collect()
    assert a == b
    assert all(1 <= r.price <= 1_000_000 and len(r.sku_id) == 1 and len(r.tags) <= 3
               and r.level in ("gold", "silver") and r.double_id == 2 * r.id for r in a)
    assert generate_table(spark, fields, 500, seed=8).collect() != a


def test_interval_lookup_boundaries_and_open_end(spark):
    from rillet.operators.joins import interval_lookup

    day = 86400
    periods = spark.createDataFrame([(1, 100, 200), (2, 200, 3 * day), (3, 3 * day, None)],
                                    "sid int, s long, e long").select(
        "sid", F.timestamp_seconds("s").alias("start"),
        F.timestamp_seconds("e").alias("end"))
    facts = spark.createDataFrame([(1, 50), (2, 100), (3, 199), (4, 200), (5, 2 * day + 7),
                                   (6, 3 * day), (7, 9 * day)], "fid int, t long").withColumn(
        "ts", F.timestamp_seconds("t"))
    for bucket in (60, 86400):
        got = {r.fid: r.sid for r in interval_lookup(facts, "ts", periods, "start", "end",
                                                     ["sid"], bucket_seconds=bucket).collect()}
        # before the first interval: no row; starts are inclusive, ends exclusive
        assert got == {2: 1, 3: 1, 4: 2, 5: 2, 6: 3, 7: 3}


def test_only_single_json_objects_are_events(spark):
    # Message texts made up for the test; only the first three are one JSON object.
    object_ = '{"userID":"a","productID":1}'
    texts = [object_, f"  {object_} ", "{}", f"{object_} trailing", f"{object_}{object_}",
             f"{object_},{object_}", "{'userID':'a'}", "", "null", f"[{object_}]", "7", None, '{"userID":']
    frame = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    assert sorted(r.n for r in parse_json_events(frame, "text", ["n"]).collect()) == [0, 1, 2]
    assert sorted(r.n for r in rejected_json_events(frame, "text", ["n"]).collect()) == [*range(3, 13)]
