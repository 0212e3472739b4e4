"""Jobs whose result is not unique (ties, estimates, samples) checked by the
properties their result must have, against exact values from DuckDB or Python."""

import re
from collections import defaultdict

import pytest

from compare import data_dir, duckdb_rows
from rillet.plans import actions


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def test_actions_time_sorted(spark, base):
    rows = actions.actions_time_sorted(spark, base).collect()
    n = duckdb_rows(base, "SELECT count(DISTINCT action_id) FROM user_actions")[0][0]
    assert sorted(r.pos for r in rows) == list(range(1, n + 1))
    ordered = sorted(rows, key=lambda r: r.pos)
    keys = [(r.event_time, -r.user_id) for r in ordered]
    assert all(a <= b for a, b in zip(keys, keys[1:]))


def _check_top(rows, group, exact, n):
    kept = defaultdict(list)
    for r in rows:
        g = group(r)
        assert exact[(g, r.sku_id)] == r.cnt
        kept[g].append(r)
    all_groups = defaultdict(list)
    for (g, sku), c in exact.items():
        all_groups[g].append((sku, c))
    for g, members in all_groups.items():
        k = kept.get(g, [])
        assert len(k) == min(n, len(members))
        kept_skus = {r.sku_id for r in k}
        floor = min(r.cnt for r in k)
        assert all(c <= floor for sku, c in members if sku not in kept_skus)
    return kept


def test_top_skus_per_action(spark, base):
    rows = actions.top_skus_per_action(spark, base).collect()
    exact = {((a,), s): c for a, s, c in duckdb_rows(base, """
        SELECT action, sku_id, count(*) FROM (SELECT DISTINCT action_id, action, sku_id
        FROM user_actions WHERE sku_id IS NOT NULL) GROUP BY ALL""")}
    kept = _check_top(rows, lambda r: (r.action,), exact, 100)
    for members in kept.values():
        by_rank = sorted(members, key=lambda r: r.rownum)
        assert [r.rownum for r in by_rank] == list(range(1, len(by_rank) + 1))
        assert all(a.cnt >= b.cnt for a, b in zip(by_rank, by_rank[1:]))


def test_minute_top_skus(spark, base):
    rows = actions.minute_top_skus(spark, base, n=3).collect()
    exact = {((w.replace(tzinfo=None), a), s): c for w, a, s, c in duckdb_rows(base, """
        SELECT date_trunc('minute', event_time), action, sku_id, count(*)
        FROM (SELECT DISTINCT action_id, action, sku_id, event_time FROM user_actions
              WHERE sku_id IS NOT NULL) GROUP BY ALL""")}
    _check_top(rows, lambda r: (r.window_start.replace(tzinfo=None), r.action), exact, 3)


def test_daily_distinct_buyers_within_five_percent(spark, base):
    got = {r.day: r.buyers_est for r in actions.daily_distinct_buyers_approx(spark, base).collect()}
    exact = dict(duckdb_rows(base, """SELECT CAST(event_time AS DATE), count(DISTINCT user_id)
        FROM user_actions WHERE action = 'purchase' GROUP BY 1"""))
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert got[day] >= 1 and abs(got[day] - n) <= 0.05 * n


def test_sample_three_actions(spark, base):
    rows = actions.sample_three_actions(spark, base).collect()
    assert len(rows) == 3
    ids = [r.action_id for r in rows]
    found = duckdb_rows(base, f"SELECT count(*) FROM user_actions WHERE action_id IN {tuple(ids)}")
    assert found[0][0] >= 3


def _java_split(s, pattern):
    """Expected split: keep leading and inner empty tokens, drop trailing ones."""
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts
