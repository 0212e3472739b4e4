"""Stream forms reach the same table as the batch forms.

Each input table is split into arrival-ordered files and replayed one file
per micro-batch; one job is stopped half way and resumed from its checkpoint.
"""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import data_dir, diff
from rillet.plans import actions as batch_actions
from rillet.plans import ads as batch_ads
from rillet.plans import checkins as batch_checkins
from rillet.plans import messages as batch_messages
from rillet.plans import profiles as batch_profiles
from rillet.streaming import closing, jobs
from rillet.streaming.sinks import read_merged, read_upserts
from rillet.streaming.sources import table_stream

PARTS = 4


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


@pytest.fixture(scope="module")
def replay(spark, base):
    """Folder per table with the rows split into ``PARTS`` files by arrival."""
    root = tempfile.mkdtemp(prefix="rillet-replay-")
    order = {"user_actions": "action_id", "action_messages": "msg_offset",
             "checkin_lines": "line_no", "text_lines": "line_id", "profile_changes": "change_id",
             "ad_impressions": "row_time", "ad_clicks": "row_time"}
    for table, col in order.items():
        df = spark.read.parquet(f"{base}/{table}.parquet")
        bounds = df.approxQuantile(col, [i / PARTS for i in range(1, PARTS)], 0.0) \
            if col != "row_time" else None
        if bounds is None:
            ts = df.select(F.unix_micros(col).alias("t"))
            bounds = ts.approxQuantile("t", [i / PARTS for i in range(1, PARTS)], 0.0)
            key = F.unix_micros(col)
        else:
            key = F.col(col)
        edges = [None, *bounds, None]
        for i in range(PARTS):
            part = df
            if edges[i] is not None:
                part = part.where(key > edges[i])
            if edges[i + 1] is not None:
                part = part.where(key <= edges[i + 1])
            part.coalesce(1).write.mode("append").parquet(f"{root}/{table}")
    return root


def _stream(spark, replay, base, table):
    schema = spark.read.parquet(f"{base}/{table}.parquet").schema
    return table_stream(spark, f"{replay}/{table}", schema)


def _run(writer):
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination(600)
    assert q.exception() is None


def _to_memory(df, mode):
    name = "q" + next(tempfile._get_candidate_names())
    return df.writeStream.format("memory").queryName(name).outputMode(mode).option(
        "checkpointLocation", tempfile.mkdtemp(prefix="rillet-ck-")), name


def _memory_rows(spark, writer_name, mode="append"):
    writer, name = writer_name
    _run(writer)
    return spark.table(name).collect()


def test_product_price_stats_upserts(spark, replay, base):
    out = tempfile.mkdtemp(prefix="rillet-out-")
    ck = tempfile.mkdtemp(prefix="rillet-ck-")
    acts = _stream(spark, replay, base, "user_actions")
    _run(jobs.product_price_stats(acts, out, ck))
    got = read_upserts(spark, out, "sku_id string, count_result long, sum_result long, "
                                   "avg_result long, min_result long, max_result long").collect()
    assert diff(got, batch_actions.product_price_stats(spark, base).collect()) == ""


def test_parse_messages_with_quarantine(spark, replay, base):
    out = tempfile.mkdtemp(prefix="rillet-out-")
    msgs = _stream(spark, replay, base, "action_messages")
    _run(jobs.parse_action_messages(msgs, out, tempfile.mkdtemp(prefix="rillet-ck-")))
    events = spark.read.parquet(f"{out}/events").drop("batch_id").collect()
    bad = spark.read.parquet(f"{out}/bad").drop("batch_id").collect()
    assert diff(events, batch_messages.parse_action_messages(spark, base).collect()) == ""
    assert diff(bad, batch_messages.bad_action_messages(spark, base).collect()) == ""


def test_checkin_enrich_with_quarantine(spark, replay, base):
    out = tempfile.mkdtemp(prefix="rillet-out-")
    lines = _stream(spark, replay, base, "checkin_lines")
    cities = spark.read.parquet(f"{base}/cities.parquet")
    _run(jobs.checkin_city_enrich(lines, cities, out, tempfile.mkdtemp(prefix="rillet-ck-")))
    good = spark.read.parquet(f"{out}/checkins").drop("batch_id").collect()
    bad = spark.read.parquet(f"{out}/quarantine").drop("batch_id").collect()
    assert diff(good, batch_checkins.checkin_city_enrich(spark, base).collect()) == ""
    assert diff(bad, batch_checkins.bad_checkin_lines(spark, base).collect()) == ""


def test_current_profiles_merge_resumes(spark, base):
    src = tempfile.mkdtemp(prefix="rillet-src-")
    table = tempfile.mkdtemp(prefix="rillet-table-")
    ck = tempfile.mkdtemp(prefix="rillet-ck-")
    changes = spark.read.parquet(f"{base}/profile_changes.parquet")
    cut = changes.approxQuantile("change_id", [0.5], 0.0)[0]
    changes.where(F.col("change_id") <= cut).write.parquet(f"{src}/part=1")
    _run(jobs.current_profiles(table_stream(spark, src, changes.schema), table, ck))
    half = read_merged(spark, table).count()
    # the rest of the log arrives later; the job resumes from its checkpoint
    changes.where(F.col("change_id") > cut).write.parquet(f"{src}/part=2")
    _run(jobs.current_profiles(table_stream(spark, src, changes.schema), table, ck))
    got = read_merged(spark, table).select("user_id", "user_name", "age", "sex", "city_id",
                                           "changed_at").collect()
    assert half > 0
    assert diff(got, batch_profiles.current_profiles_upsert(spark, base).collect()) == ""


def test_first_arrival_per_user(spark, replay, base):
    acts = _stream(spark, replay, base, "user_actions")
    rows = _memory_rows(spark, _to_memory(jobs.first_arrival_per_user(acts), "append"))
    assert diff(rows, batch_actions.first_arrival_per_user(spark, base).collect()) == ""


def test_running_max_amount(spark, replay, base):
    acts = _stream(spark, replay, base, "user_actions")
    rows = _memory_rows(spark, _to_memory(jobs.running_max_amount(acts), "append"))
    assert diff(rows, batch_actions.running_max_amount(spark, base).collect()) == ""


def test_pairwise_amount_average(spark, replay, base):
    acts = _stream(spark, replay, base, "user_actions")
    rows = _memory_rows(spark, _to_memory(jobs.pairwise_amount_average(acts), "append"))
    assert diff(rows, batch_actions.pairwise_amount_average(spark, base).collect()) == ""


def test_click_within_4h_join(spark, replay, base):
    imps = _stream(spark, replay, base, "ad_impressions")
    clicks = _stream(spark, replay, base, "ad_clicks")
    rows = _memory_rows(spark, _to_memory(
        jobs.click_within_4h_join(imps, clicks, lateness="2 days"), "append"))
    assert diff(rows, batch_ads.click_within_4h_join(spark, base).collect()) == ""


@pytest.mark.parametrize("how", ["left", "full"])
def test_click_within_5s_outer_joins(spark, replay, base, how):
    imps = _stream(spark, replay, base, "ad_impressions")
    clicks = _stream(spark, replay, base, "ad_clicks")
    job = jobs.click_within_5s_left_join if how == "left" else jobs.click_within_5s_full_join
    ref = batch_ads.click_within_5s_left_join if how == "left" else batch_ads.click_within_5s_full_join
    rows = _memory_rows(spark, _to_memory(job(imps, clicks, lateness="2 days"), "append"))
    expected = ref(spark, base).collect()
    # padded rows are emitted once the watermark passes them; rows still within
    # the lateness at the end of the replay are not emitted yet
    got = {tuple(r) for r in rows}
    assert got <= {tuple(r) for r in expected}
    matched = {tuple(r) for r in expected if r.click_id is not None and r[0] is not None}
    assert matched <= got


@pytest.mark.parametrize("kind", ["first", "latest"])
def test_first_and_latest_action_tables(spark, replay, base, kind):
    acts = _stream(spark, replay, base, "user_actions")
    job = jobs.first_action_per_user if kind == "first" else jobs.latest_action_per_user
    ref = batch_actions.first_action_per_user if kind == "first" else batch_actions.latest_action_per_user
    rows = _memory_rows(spark, _to_memory(job(acts), "complete"))
    assert diff(rows, ref(spark, base).collect()) == ""


def test_refreshing_dimension_reloads_on_period(spark):
    from rillet.streaming.dimensions import RefreshingDimension

    now = [0.0]
    dim = RefreshingDimension(lambda s: s.range(3), 600, clock=lambda: now[0])
    dim.get(spark)
    now[0] = 599
    dim.get(spark)
    assert dim.loads == 1
    now[0] = 600
    assert dim.get(spark).count() == 3 and dim.loads == 2


def test_snapshot_enrich_stream(spark, replay, base):
    from rillet.streaming.dimensions import RefreshingDimension, snapshot_enrich

    out = tempfile.mkdtemp(prefix="rillet-out-")
    snap = RefreshingDimension(lambda s: batch_profiles.latest_snapshot(s, base), 3600)
    msgs = _stream(spark, replay, base, "action_messages")
    _run(snapshot_enrich(msgs, snap, out, tempfile.mkdtemp(prefix="rillet-ck-")))
    got = spark.read.parquet(f"{out}/events").drop("batch_id").collect()
    ev = batch_messages.parse_action_messages(spark, base)
    latest = batch_profiles.latest_snapshot(spark, base)
    expected = (ev.join(latest, ev.user_id == latest.user_key)
                .select("msg_partition", "msg_offset", "user_id", "event_time_text",
                        "event_type", "product_id", "user_name", "user_age").collect())
    assert snap.loads == 1
    assert diff(got, expected) == ""


def test_cached_profile_names_stream(spark, replay, base):
    from rillet.streaming.dimensions import RefreshingDimension, cached_profile_names

    out = tempfile.mkdtemp(prefix="rillet-out-")
    profiles = RefreshingDimension(
        lambda s: batch_profiles.current_profiles_upsert(s, base), 600)
    acts = _stream(spark, replay, base, "user_actions")
    _run(cached_profile_names(acts, profiles, out, tempfile.mkdtemp(prefix="rillet-ck-")))
    rows = spark.read.parquet(f"{out}/actions").collect()
    got = {r.action_id: r.user_name for r in rows}
    cur = {r.user_id: r.user_name for r in
           batch_profiles.current_profiles_upsert(spark, base).collect()}
    acts_all = batch_actions.distinct_actions(spark, base, "user_id").collect()
    assert len(rows) == len(got) == len(acts_all)
    assert all(got[a.action_id] == cur.get(a.user_id, "") for a in acts_all)


def test_latest_action_changelog_nets_to_batch(spark, replay, base):
    from rillet.operators.changelog import aggregate_changelog

    acts = _stream(spark, replay, base, "user_actions")
    rows = _memory_rows(spark, _to_memory(jobs.latest_action_changelog(acts), "append"))
    log = spark.createDataFrame(rows, jobs.CHANGELOG_SCHEMA)
    # replaying the changelog per user leaves exactly the user's last action
    net = (log.withColumn("s", F.when(F.col("_op").isin("+I", "+U"), 1).otherwise(-1))
           .groupBy("user_id", "action_id", "action").agg(F.sum("s").alias("s"))
           .where("s > 0").select("user_id", "action_id", "action"))
    last = batch_actions.actions(spark, base).groupBy("user_id").agg(
        F.max_by(F.struct("action_id", "action"), "action_id").alias("r")).select(
        "user_id", "r.action_id", "r.action")
    assert diff(net.collect(), last.collect()) == ""
    counts = aggregate_changelog(log, ["action"], "users").collect()
    assert diff(counts, batch_actions.net_latest_action_counts(spark, base).collect()) == ""


def test_net_latest_action_counts_table(spark, replay, base):
    from rillet.streaming.sinks import read_merged

    table = tempfile.mkdtemp(prefix="rillet-table-")
    acts = _stream(spark, replay, base, "user_actions")
    _run(jobs.net_latest_action_counts(acts, table, tempfile.mkdtemp(prefix="rillet-ck-")))
    got = read_merged(spark, table).where("users > 0").collect()
    assert diff(got, batch_actions.net_latest_action_counts(spark, base).collect()) == ""


def test_first_action_user_counts_stream(spark, replay, base):
    out = tempfile.mkdtemp(prefix="rillet-out-")
    acts = _stream(spark, replay, base, "user_actions")
    _run(jobs.first_action_user_counts(acts, out, tempfile.mkdtemp(prefix="rillet-ck-")))
    got = read_merged(spark, f"{out}/counts").collect()
    assert diff(got, batch_actions.first_action_user_counts(spark, base).collect()) == ""


def test_top_skus_stream_and_changelog(spark, replay, base):
    out = tempfile.mkdtemp(prefix="rillet-out-")
    acts = _stream(spark, replay, base, "user_actions")
    _run(jobs.top_skus_per_action(acts, out, tempfile.mkdtemp(prefix="rillet-ck-"), n=5))
    top = read_merged(spark, f"{out}/top").collect()
    exact = {(r.action, r.sku_id): r.cnt for r in
             batch_actions.distinct_actions(spark, base, "action", "sku_id",
                                            where=F.col("sku_id").isNotNull())
             .groupBy("action", "sku_id").count().withColumnRenamed("count", "cnt").collect()}
    per_kind = {}
    for r in top:
        assert exact[(r.action, r.sku_id)] == r.cnt
        per_kind.setdefault(r.action, []).append(r.cnt)
    for kind, kept in per_kind.items():
        dropped = [c for (a, s), c in exact.items() if a == kind]
        assert len(kept) == min(5, len(dropped)) and min(kept) >= sorted(dropped)[-len(kept)]
    # replaying the changelog gives the final table
    log = spark.read.parquet(f"{out}/changes")
    net = (log.withColumn("s", F.when(F.col("_op") == "+I", 1).otherwise(-1))
           .groupBy("action", "sku_id", "cnt", "rownum").agg(F.sum("s").alias("s"))
           .where("s > 0").drop("s").collect())
    assert diff(net, top) == ""


def test_split_even_odd_stream(spark, replay, base):
    out = tempfile.mkdtemp(prefix="rillet-out-")
    acts = _stream(spark, replay, base, "user_actions")
    _run(jobs.split_even_odd(acts, out, tempfile.mkdtemp(prefix="rillet-ck-")))
    got = (spark.read.parquet(f"{out}/even").unionByName(spark.read.parquet(f"{out}/odd"))
           .drop("batch_id").collect())
    assert diff(got, batch_actions.split_even_odd(spark, base).collect()) == ""


@pytest.mark.parametrize("full", [False, True])
def test_impression_click_changelog_nets_to_batch(spark, replay, base, full):
    imps = _stream(spark, replay, base, "ad_impressions")
    clicks = _stream(spark, replay, base, "ad_clicks")
    rows = _memory_rows(spark, _to_memory(jobs.impression_click_changelog(imps, clicks, full),
                                          "append"))
    log = spark.createDataFrame(rows, jobs.JOIN_CHANGELOG_SCHEMA)
    keep = ["show_log_id", "show_params", "show_time", "click_log_id", "click_id",
            "click_params", "click_time"]
    net = (log.withColumn("s", F.when(F.col("_op") == "+I", 1).otherwise(-1))
           .groupBy(*keep).agg(F.sum("s").alias("s")))
    assert net.where("s < 0 OR s > 1").count() == 0
    got = net.where("s = 1").select(*keep)
    if full:
        expected = batch_ads.impression_click_full_join(spark, base)
    else:
        expected = batch_ads.impression_click_left_join(spark, base).select(
            F.col("log_id").alias("show_log_id"), "show_params", "show_time",
            F.when(F.col("click_id").isNotNull(), F.col("log_id")).alias("click_log_id"),
            "click_id", "click_params", "click_time")
    assert diff(got.collect(), expected.collect()) == ""


def _released_subset(got, expected, time_of, final_mark):
    """Emitted rows are exact, and every row the final watermark has passed is emitted."""
    got_set, exp = {tuple(r) for r in got}, {tuple(r) for r in expected}
    assert got_set <= exp
    due = {tuple(r) for r in expected if time_of(r) <= final_mark}
    assert due <= got_set and len(due) > 0


def test_hourly_range_sum_stream(spark, replay, base):
    import datetime as dt

    from rillet.streaming import ordered

    acts = _stream(spark, replay, base, "user_actions")
    rows = _memory_rows(spark, _to_memory(ordered.product_hourly_range_sum(acts, delay="7 hours"),
                                          "append"))
    expected = batch_actions.product_hourly_range_sum(spark, base).collect()
    last = max(r.event_time for r in spark.read.parquet(f"{base}/user_actions.parquet")
               .select("event_time").collect())
    _released_subset(rows, expected, lambda r: r.event_time, last - dt.timedelta(hours=8))


def test_repeat_search_pairs_stream(spark, replay, base):
    import datetime as dt

    from rillet.streaming import ordered

    acts = _stream(spark, replay, base, "user_actions")
    rows = _memory_rows(spark, _to_memory(ordered.repeat_search_pairs(acts, delay="1 minute"),
                                          "append"))
    expected = batch_actions.repeat_search_pairs(spark, base).collect()
    t = {r.action_id: r.ingest_time for r in spark.read.parquet(
        f"{base}/user_actions.parquet").select("action_id", "ingest_time").collect()}
    last = max(t.values())
    _released_subset(rows, expected, lambda r: t[r.second_action_id],
                     last - dt.timedelta(minutes=2))


def test_minute_top_skus_stream(spark, replay, base):
    out = tempfile.mkdtemp(prefix="rillet-out-")
    acts = _stream(spark, replay, base, "user_actions")
    _run(jobs.minute_top_skus(acts, out, tempfile.mkdtemp(prefix="rillet-ck-"), n=3,
                              lateness="7 hours"))
    got = spark.read.parquet(f"{out}/top").drop("batch_id").collect()
    exact = {}
    for r in (batch_actions.distinct_actions(spark, base, "action", "sku_id", "event_time",
                                             where=F.col("sku_id").isNotNull())
              .groupBy(F.date_trunc("minute", "event_time").alias("w"), "action", "sku_id")
              .count().collect()):
        exact[(r.w, r.action, r.sku_id)] = r["count"]
    assert got
    per_group = {}
    for r in got:
        assert exact[(r.window_start, r.action, r.sku_id)] == r.cnt
        per_group.setdefault((r.window_start, r.action), []).append(r.cnt)
    for (w, a), kept in per_group.items():
        counts = sorted((c for (w2, a2, s), c in exact.items() if w2 == w and a2 == a), reverse=True)
        assert len(kept) == min(3, len(counts)) and min(kept) >= counts[len(kept) - 1]


@pytest.mark.parametrize("name,last_id", [("search_runs", "last_action_id"),
                                          ("running_amount_sum", "action_id"),
                                          ("running_max_by_amount", "action_id"),
                                          ("pairwise_amount_average_ttl", "second_action_id")])
def test_arrival_ordered_streams(spark, replay, base, name, last_id):
    import datetime as dt

    from rillet.streaming import ordered

    acts = _stream(spark, replay, base, "user_actions")
    rows = _memory_rows(spark, _to_memory(getattr(ordered, name)(acts), "append"))
    expected = getattr(batch_actions, name)(spark, base).collect()
    table = spark.read.parquet(f"{base}/user_actions.parquet").select(
        "action_id", "user_id", "ingest_time").distinct().collect()
    t = {r.action_id: r.ingest_time for r in table}
    last = max(t.values())
    if name == "search_runs":
        # a run is known once the user's next action is released; a run at the
        # end of a user's actions is never closed
        later = {}
        for r in sorted(table, key=lambda r: r.action_id):
            later.setdefault(r.user_id, []).append(r.action_id)
        far = last + dt.timedelta(days=1)

        def time_of(r):
            ids = later[r.user_id]
            nxt = [i for i in ids if i > r.last_action_id]
            return t[nxt[0]] if nxt else far
    else:
        def time_of(r):
            return t[r[last_id]]
    _released_subset(rows, expected, time_of, last - dt.timedelta(minutes=5))


def test_daily_cumulative_spend_stream(spark, replay, base):
    import datetime as dt

    from rillet.streaming import ordered

    out = tempfile.mkdtemp(prefix="rillet-out-")
    acts = _stream(spark, replay, base, "user_actions")
    _run(ordered.daily_cumulative_spend(acts, out, tempfile.mkdtemp(prefix="rillet-ck-"),
                                        delay="7 hours", shards=4))
    got = spark.read.parquet(f"{out}/windows").drop("batch_id").collect()
    expected = batch_actions.daily_cumulative_spend(spark, base).collect()
    # the watermark follows the purchases the job reads
    last = max(r.event_time for r in spark.read.parquet(f"{base}/user_actions.parquet")
               .where("action = 'purchase'").select("event_time").collect())
    mark_ms = int((last - dt.timedelta(hours=7)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    _released_subset(got, expected, lambda r: r.window_end_ms, mark_ms - 10_000)
    alerts = spark.read.parquet(f"{out}/alerts").drop("batch_id").collect()
    assert {tuple(r) for r in alerts} == {tuple(r) for r in got if r.sum_amount is not None
                                          and r.sum_amount > 10000}


def test_cumulative_window_whose_end_the_watermark_touches(spark):
    """Made-up purchases put the watermark exactly on a window end: the window
    still comes out once, with the buyers of all shards."""
    import datetime as dt

    from rillet.streaming import ordered

    day = dt.datetime(2025, 3, 4)
    batches = [[(i, i, 10, 2) for i in range(1, 9)], [(9, 1, 1, 10)], [(10, 2, 5, 12)], [(11, 3, 7, 61)]]
    src, out = tempfile.mkdtemp(prefix="rillet-src-"), tempfile.mkdtemp(prefix="rillet-out-")
    for rows in batches:
        df = spark.createDataFrame(
            [(i, user, "purchase", amount, day + dt.timedelta(seconds=s)) for i, user, amount, s in rows],
            "action_id long, user_id long, action string, amount long, event_time timestamp")
        df.coalesce(1).write.mode("append").parquet(src)
    _run(ordered.daily_cumulative_spend(table_stream(spark, src, df.schema), out,
                                        tempfile.mkdtemp(prefix="rillet-ck-"), shards=4))
    got = [(r.window_end_ms // 1000 % 86400, r.sum_amount, r.distinct_users)
           for r in spark.read.parquet(f"{out}/windows").collect()]
    # a purchase at second 10 belongs to the window that ends at 15
    assert sorted(got) == [(5, 80, 8), (10, 80, 8)] + [(end, 86, 8) for end in range(15, 60, 5)]


def test_impression_click_join_stream(spark, replay, base):
    rows = _memory_rows(spark, _to_memory(jobs.impression_click_join(
        _stream(spark, replay, base, "ad_impressions"), _stream(spark, replay, base, "ad_clicks")), "append"))
    assert diff(rows, batch_ads.impression_click_join(spark, base).collect()) == ""


def test_message_event_type_minutes_stream(spark, replay, base):
    rows = _memory_rows(spark, _to_memory(jobs.message_event_type_minutes(
        _stream(spark, replay, base, "action_messages"), lateness="1 day"), "append"))
    expected = {tuple(r) for r in batch_messages.message_event_type_minutes(spark, base).collect()}
    assert rows and len(rows) == len(set(rows)) and {tuple(r) for r in rows} <= expected


def test_orders_are_converted_once_the_rates_have_passed_them(spark):
    """Made-up orders and rates, in two runs from one checkpoint."""
    import datetime as dt
    from decimal import Decimal

    from rillet.streaming import ordered

    def at(seconds):
        return dt.datetime(2025, 3, 4) + dt.timedelta(seconds=seconds)

    rates = [[(1, 1, "+I", "CHF", "1.10", 10), (2, 1, "+I", "SEK", "0.09", 10), (3, 1, "-U", "CHF", "1.10", 40),
              (3, 2, "+U", "CHF", "1.20", 40)], [(4, 1, "-D", "SEK", "0.09", 70), (5, 1, "+I", "NOK", "0.08", 500)]]
    orders = [[("007", "CHF", 5), ("a", "CHF", 39), ("b", "CHF", 40), ("b", "CHF", 40), ("c", "SEK", 60)],
              [("d", "SEK", 70), ("e", "CHF", 90), ("late", "CHF", 500)]]
    expected = {"007": None, "a": "1.10", "b": "1.20", "c": "0.09", "d": None, "e": "1.20"}
    folders = [tempfile.mkdtemp(prefix="rillet-src-") for _ in range(4)]
    for new_rates, new_orders in zip(rates, orders):
        changes = spark.createDataFrame(
            [(*r[:4], Decimal(r[4]), at(r[5])) for r in new_rates],
            "feed_offset long, change_seq int, change_kind string, currency string, "
            "conversion_rate decimal(32,2), source_time timestamp")
        asked = spark.createDataFrame([(i, Decimal("3.50"), c, at(t)) for i, c, t in new_orders],
                                      "order_id string, price decimal(32,2), currency string, order_time timestamp")
        changes.coalesce(1).write.mode("append").parquet(folders[0])
        asked.coalesce(1).write.mode("append").parquet(folders[1])
        found = ordered.order_currency_conversion(table_stream(spark, folders[1], asked.schema),
                                                  table_stream(spark, folders[0], changes.schema), shards=2)
        _run(found.writeStream.format("parquet").option("path", folders[2])
             .option("checkpointLocation", folders[3]))
    rows = spark.read.parquet(folders[2]).collect()
    assert len(rows) == len(expected)
    assert {r.order_id: r.conversion_rate and str(r.conversion_rate) for r in rows} == expected


def test_user_sessions(spark):
    """Made-up actions: exactly 30 minutes apart, a late one that joins two visits, a copy."""
    out = tempfile.mkdtemp(prefix="rillet-sessions-")
    schema = ("action_id long, user_id long, action string, amount long, event_time timestamp, "
              "ingest_time timestamp")

    def at(minute):
        return dt.datetime(2025, 6, 1) + dt.timedelta(minutes=minute)

    batches = [[(1, 7, "view", None, 0), (2, 7, "purchase", 5, 30), (3, 7, "cart", 9, 85), (3, 7, "cart", 9, 85)],
               [(4, 7, "purchase", None, 58), (5, 7, "view", None, 116), (6, 8, "view", None, 3000)],
               [(7, 8, "view", None, 6000)], [(8, 8, "view", None, 6001)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame([(*r[:4], at(r[4]), at(i)) for r in rows], schema).coalesce(1).write.mode(
            "append").parquet(out)
    got = _memory_rows(spark, _to_memory(jobs.user_sessions(table_stream(spark, out, spark.read.parquet(out).schema)),
                                         "append"))
    rows = {(r.user_id, r.session_start, r.session_end, r.actions, r.purchases, r.spent) for r in got}
    assert rows == {(7, at(0), at(85), 4, 2, 5), (7, at(116), at(116), 1, 0, 0),
                    (8, at(3000), at(3000), 1, 0, 0)}


def test_city_audience_withdraws_profiles(spark, replay, base):
    out = tempfile.mkdtemp(prefix="rillet-out-")
    changes = _stream(spark, replay, base, "profile_changes")
    _run(jobs.city_ages(changes, out, tempfile.mkdtemp(prefix="rillet-ck-")))
    got = jobs.city_audience(read_merged(spark, out)).collect()
    want = batch_profiles.city_audience(spark, base).drop("city_name").collect()
    assert diff(got, want) == ""


def test_minutes_by_event_watermark_survive_a_restart(spark, base):
    """Any split into micro-batches gives the batch result, also when the stream starts again."""
    source, out, ck = (tempfile.mkdtemp(prefix="rillet-min-") for _ in range(3))
    table = spark.read.parquet(f"{base}/action_messages.parquet")
    at = F.unix_micros("msg_time")
    low, high = table.select(at.alias("t")).approxQuantile("t", [0.2, 0.7], 0.0)
    for part in (at <= low, (at > low) & (at <= high), at > high):
        table.where(part).coalesce(1).write.mode("append").parquet(source)
        _run(closing.message_event_type_minutes(table_stream(spark, source, table.schema), out, ck))
    closed = spark.read.parquet(f"{out}/minutes").drop("batch_id")
    assert closed.groupBy("window_start", "event_type").count().where("count > 1").isEmpty()
    got = closed.union(closing.open_minutes(spark, out)).collect()
    assert diff(got, batch_messages.message_event_type_minutes_stream(spark, base).collect()) == ""
    bad = spark.read.parquet(f"{out}/bad").drop("batch_id").collect()
    assert diff(bad, batch_messages.bad_action_messages(spark, base).collect()) == ""
