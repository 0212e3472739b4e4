"""Jobs built on bucketed scans and as-of joins must give the same answer
whatever the bucket size; tiny buckets force every carry across buckets."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import data_dir, diff, duckdb_rows
from rillet.plans import actions, ads, rates

SCANS = [
    "running_max_amount", "running_max_by_amount", "running_amount_sum",
    "pairwise_amount_average", "pairwise_amount_average_ttl", "latest_action_changelog",
    "net_latest_action_counts", "repeat_search_pairs", "global_adjacent_search_pairs",
    "search_runs", "watermark_lateness_audit",
]


@pytest.mark.parametrize("name", SCANS)
def test_scan_with_tiny_buckets(spark, name):
    base = data_dir("odd")
    job = getattr(actions, name)
    got = job(spark, base, ids_per_bucket=97).collect()
    assert diff(got, duckdb_rows(base, getattr(actions, f"{name.upper()}_SQL"))) == ""


def test_asof_with_tiny_buckets(spark):
    base = data_dir("odd")
    got = rates.order_currency_conversion(spark, base, bucket_seconds=7).collect()
    assert diff(got, duckdb_rows(base, rates.ORDER_CURRENCY_CONVERSION_SQL)) == ""


def test_time_sorted_positions_with_tiny_buckets(spark):
    base = data_dir("sf0.01")
    small = {r.action_id: r.pos for r in
             actions.actions_time_sorted(spark, base, seconds_per_bucket=13).collect()}
    rows = duckdb_rows(base, """
        SELECT action_id, row_number() OVER (ORDER BY event_time, user_id DESC, action_id) AS pos
        FROM (SELECT DISTINCT action_id, event_time, user_id FROM user_actions)""")
    assert small == {a: p for a, p in rows}


def test_impression_features_with_tiny_slices(spark):
    base = data_dir("odd")
    got = ads.impression_user_features(spark, base, slice_seconds=600).collect()
    assert diff(got, duckdb_rows(base, ads.IMPRESSION_USER_FEATURES_SQL)) == ""


def test_campaign_report_with_tiny_slices(spark, tmp_path):
    rng, start = random.Random(4), dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)

    def times(n):
        return [start + dt.timedelta(minutes=rng.randrange(36 * 60)) for _ in range(n)]

    shown = times(300)
    tables = {
        "ad_impressions": {"log_id": range(300), "user_id": [rng.choice([1, 1, 1, 2, None]) for _ in shown],
                           "row_time": shown, "show_params": [rng.choice(["camp=A", "pos=1&camp=B", None]) for _ in shown]},
        "ad_clicks": {"click_id": range(400), "log_id": [i % 310 for i in range(400)],
                      "row_time": [shown[i % 310 % 300] + dt.timedelta(minutes=rng.randrange(-9, 300)) for i in range(400)]},
        "user_actions": {"action_id": [i // 2 for i in range(800)], "user_id": [1 + i // 2 % 3 for i in range(800)],
                         "action": ["purchase" if i // 2 % 5 else "view" for i in range(800)],
                         "event_time": [t for t in times(400) for _ in range(2)],
                         "amount": [i // 2 if i // 2 % 7 else None for i in range(800)]}}
    for name, columns in tables.items():
        pq.write_table(pa.table({c: list(v) for c, v in columns.items()}), tmp_path / f"{name}.parquet")
    got = ads.campaign_daily_report(spark, str(tmp_path), slice_seconds=60).collect()
    assert sum(r.purchases for r in got) > 50
    assert diff(got, duckdb_rows(str(tmp_path), ads.CAMPAIGN_DAILY_REPORT_SQL)) == ""


def test_tasks_grow_in_number_with_the_table(spark, tmp_path):
    spark.range(50_000).selectExpr("id as action_id", "hash(id) as user_id").write.parquet(
        str(tmp_path / "user_actions.parquet"))
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    rows = actions.distinct_actions(session, str(tmp_path), "user_id")
    assert rows.rdd.getNumPartitions() > 10
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "20k"
