"""Visits, funnels, changelog statistics, version changes and message decoding on small
rows made up for each case."""

import datetime as dt
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from rillet.operators.changelog import changelog_stats, version_changes
from rillet.operators.patterns import funnel
from rillet.operators.sessions import sessions
from rillet.sources.topics import RATE_IMAGE, parse_json_events, read_cdc, rejected_json_events

START = dt.datetime(2025, 6, 1)


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


@pytest.mark.parametrize("slice_seconds", [3600, 50])
def test_sessions_do_not_depend_on_slices(spark, slice_seconds):
    rng = random.Random(1)
    rows, want = [], set()
    for user in range(5):
        # User 0 is active for days without a break.
        times = sorted(rng.randrange(4000) for _ in range(30)) if user else range(0, 300_000, 900)
        visit = []
        for t in [*times, None]:
            if visit and (t is None or t - visit[-1] > 1000):
                want.add((user, at(visit[0]), at(visit[-1]), len(visit)))
                visit = []
            visit.append(t)
        rows += [(user, at(t), i) for i, t in enumerate(times)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows + rows[:40], "user int, time timestamp, no int")
    got = sessions(frame, ["user"], "time", 1000, {"n": F.lit(1)}, slice_seconds, drop_copies=True)
    assert got.columns == ["user", "session_start", "session_end", "n"]
    assert set(map(tuple, got.collect())) == want


def test_funnel_equals_a_walk_through_the_events(spark):
    rng = random.Random(2)
    events = [(key, rng.choice("vcpx"), at(rng.randrange(6))) for key in range(300)
              for _ in range(rng.randint(0, 7))]
    want = {}
    for key in {key for key, _, _ in events}:
        mine = sorted(((t, "vcpx".index(kind)) for k, kind, t in events if k == key))
        step = 0
        for _, kind in mine:
            step += kind == step < 3
        if step:
            want[key] = step
    frame = spark.createDataFrame(events, "key int, kind string, time timestamp")
    got = funnel(frame, ["key"], "time", *(F.col("kind") == kind for kind in "vcp"))
    assert {r.key: r.steps for r in got.collect()} == want


def test_changelog_stats_after_withdrawals(spark):
    rng = random.Random(3)
    held, log = [], []
    for _ in range(400):
        if held and rng.random() < 0.48:
            log.append((*held.pop(rng.randrange(len(held))), rng.choice(["-U", "-D"])))
        else:
            held.append((rng.choice(["a", "b", None]), rng.choice([None, 1, 5, 9, 9, -4])))
            log.append((*held[-1], rng.choice(["+I", "+U"])))
    log += [("gone", 3, "+I"), ("gone", 3, "-D"), ("blank", None, "+I")]
    held.append(("blank", None))
    want = set()
    for key in {key for key, _ in held}:
        values = [v for k, v in held if k == key and v is not None]
        want.add((key, sum(k == key for k, _ in held), *(
            (sum(values), sum(values) / len(values), min(values), max(values)) if values else (None,) * 4)))
    got = changelog_stats(spark.createDataFrame(log, "key string, value int, _op string"), ["key"], "value")
    assert set(map(tuple, got.collect())) == want


def test_replaying_version_changes_rebuilds_every_version(spark):
    rng = random.Random(4)
    versions = {no: {key: (rng.choice(["x", "X", None]), rng.choice([1, None])) for key in range(40)
                     if rng.random() < 0.7} for no in (2, 3, 7, 8)}
    frame = spark.createDataFrame([(no, key, *row) for no, rows in versions.items() for key, row in rows.items()],
                                  "no int, key int, name string, age int")
    changes = version_changes(frame, "no", ["key"], ["name", "age"]).collect()
    table = {}
    for no in versions:
        for r in (r for r in changes if r.no == no):
            assert (r.op == "c") == (r.key not in table)
            if r.op == "d":
                del table[r.key]
            else:
                assert table.get(r.key) != (r.name, r.age)
                table[r.key] = (r.name, r.age)
        assert table == versions[no]


# Made-up messages: whole objects, then text that only starts or ends like one.
GOOD = ['{"userID":"a","productID":1}', ' {"userID":"a]","productID":"2"} ', "{}", '{"userID":"a","more":[1,2]}']
BAD = ['{"userID":"a","productID":1}] trailing', '{"userID":"a"}]}', '{"userID":"a"}}', '{"userID":"a"} {}',
       '{"userID":"a"}, {"userID":"b"}', "{'userID':'a'}", '{"userID":"a"', "[]", "[{}]", "null", "1", "", "x]", None]


def test_messages_are_whole_objects_and_others_are_counted(spark):
    frame = spark.createDataFrame(list(enumerate(GOOD + BAD)), "no int, message string")
    bad = Observation()
    got = parse_json_events(frame, "message", ["no"], counted=bad).collect()
    assert {r.no for r in got} == set(range(len(GOOD)))
    assert bad.get["bad"] == len(BAD)
    assert {r.no for r in rejected_json_events(frame, "message", ["no"]).collect()} == set(
        range(len(GOOD), len(GOOD + BAD)))
    rate = '{"op":"c","after":{"currency":"EUR","conversion_rate":1.5},"source":{"ts_ms":0}}'
    feed = spark.createDataFrame([(1, rate), (2, rate + "] x"), (3, rate[:-1])], "no int, message string")
    bad = Observation()
    assert [r.no for r in read_cdc(feed, "message", RATE_IMAGE, ["no"], bad).collect()] == [1]
    assert bad.get["bad"] == 2


def test_a_message_is_decoded_once(spark):
    frame = spark.createDataFrame([(1, "{}")], "no int, message string")
    plan = parse_json_events(frame, "message", ["no"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2  # the object, and the check for texts with a bracket


def plain_json(value):
    if value is None:
        return "null"
    if isinstance(value, int):
        return str(value)
    short = {'"': '\\"', "\\": "\\\\", "\b": "\\b", "\t": "\\t", "\n": "\\n", "\f": "\\f", "\r": "\\r"}
    return '"' + "".join(short.get(c) or (f"\\u{ord(c):04X}" if c < " " else c) for c in value) + '"'
