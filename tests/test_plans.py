"""The physical plans keep the properties that make the jobs scale.

Plans are read with adaptive execution off, so reuse and joins show in the
static plan.
"""

import contextlib
import io
import re

import pytest

from compare import data_dir
from rillet.plans import actions, messages, profiles, rates


@pytest.fixture()
def static_plans(spark):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", before)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue().split("\n\n(1)")[0]


def count(node: str, text: str) -> int:
    return len(re.findall(rf"\b{node}\b", text))


def test_ordered_scan_reads_and_shuffles_input_once(spark, static_plans):
    text = plan_text(actions.running_max_amount(spark, data_dir("sf0.01")))
    assert count("Scan parquet", text) == 1
    assert count("ReusedExchange", text) == 1


def test_range_sum_one_scan_one_shuffle(spark, static_plans):
    text = plan_text(actions.product_hourly_range_sum(spark, data_dir("sf0.01")))
    assert count("Scan parquet", text) == 1
    assert count("Exchange", text) == 1


def test_top_n_limits_before_the_shuffle(spark, static_plans):
    text = plan_text(actions.top_skus_per_action(spark, data_dir("sf0.01")))
    assert count("WindowGroupLimit", text) == 2


def test_snapshot_enrichment_does_not_shuffle_messages(spark, static_plans):
    df = messages.message_snapshot_enrich(spark, data_dir("sf0.01"))
    full = io.StringIO()
    with contextlib.redirect_stdout(full):
        df.explain("formatted")
    detail = full.getvalue().split("===== Subqueries")[0]
    # the topic is scanned once (besides the one-column scan for its latest
    # time) and only ever meets broadcast sides
    assert detail.count("action_messages.parquet") == 1
    tree = detail.split("\n\n(1)")[0]
    assert count("BroadcastHashJoin", tree) >= 2
    assert count("SortMergeJoin", tree) == 0


def test_asof_joins_read_facts_once_and_keep_no_key_whole(spark, static_plans):
    for job, table in ((rates.order_currency_conversion, "currency_orders"),
                       (profiles.action_current_profile, "user_actions")):
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            job(spark, data_dir("sf0.01")).explain("formatted")
        detail = out.getvalue().split("===== Subqueries")[0]
        assert detail.count(f"{table}.parquet") == 1
        # facts move once, to drop copies, and then meet a broadcast history
        assert count("BroadcastHashJoin", detail.split("\n\n(1)")[0]) == 1
