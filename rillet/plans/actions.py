"""Jobs over the shop click stream (``user_actions``).

Re-delivered actions are exact copies sharing an ``action_id``; jobs whose
result would change with copies (counts, sums, sequences) drop them first,
on the fewest columns the job needs.  Order-sensitive jobs scan in arrival
order (``action_id``) with ``ordered_scan``, bucketed by ranges of the id so
that a user holding a large share of the stream is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import scalar
from rillet.functions.text import json_text
from rillet.operators.aggregates import (approx_distinct, count_distinct, global_max,
                                         group_stats)
from rillet.operators.changelog import aggregate_changelog, to_changelog
from rillet.operators.dedup import drop_redelivered, first_by, last_by
from rillet.operators.patterns import adjacent_pairs, runs
from rillet.operators.ranking import top_n
from rillet.operators.scan import (Running, id_bucket, ordered_scan, position,
                                   time_bucket)
from rillet.operators.windows import (count_window_average, count_window_average_ttl,
                                      cumulate, range_sum, tumble)
from rillet.session import use_small_tasks
from rillet.sources.tables import read_table

# Arrival ids per scan bucket.  Per-user scans: a bucket bounds the rows of
# one user in one task.  Whole-stream scans: a bucket is one task's share.
USER_SCAN_IDS = 1 << 18
STREAM_SCAN_IDS = 1 << 16


def actions(spark: SparkSession, base_dir: str) -> DataFrame:
    use_small_tasks(spark)
    return read_table(spark, base_dir, "user_actions")


def distinct_actions(spark: SparkSession, base_dir: str, *cols: str,
                     where=None) -> DataFrame:
    """``user_actions`` with copies dropped, projected to ``cols`` (plus
    ``action_id``) after an optional filter."""
    df = actions(spark, base_dir)
    if where is not None:
        df = df.where(where)
    wanted = list(dict.fromkeys(["action_id", *cols]))
    return drop_redelivered(df.select(*wanted), ["action_id"])


def action_rows(spark: SparkSession, base_dir: str, *cols: str, where=None) -> DataFrame:
    """``user_actions`` projected to ``cols`` (plus ``action_id``), copies kept,
    for jobs that drop copies inside a shuffle they need anyway."""
    df = actions(spark, base_dir)
    if where is not None:
        df = df.where(where)
    return df.select(*dict.fromkeys(["action_id", *cols]))


def is_purchase():
    return F.col("action") == "purchase"


def is_priced():
    return F.col("amount").isNotNull()


def is_search():
    return F.col("action") == "search"


# -- keyed aggregates -------------------------------------------------------

def product_price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product: purchase count, sum, integer average, min and max price."""
    p = distinct_actions(spark, base_dir, "sku_id", "amount", where=is_purchase())
    return group_stats(p, ["sku_id"], "amount")


PRODUCT_PRICE_STATS_SQL = """
WITH p AS (SELECT DISTINCT action_id, sku_id, amount FROM user_actions WHERE action = 'purchase')
SELECT sku_id, count(*) AS cnt, CAST(sum(amount) AS BIGINT) AS total,
       CAST(trunc(sum(amount) / count(amount)) AS BIGINT) AS avg_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM p GROUP BY sku_id
"""


#: Fields of a price message, in order, and the columns they come from.
PRICE_FIELDS = {"sku_id": "sku_id", "count_result": "cnt", "sum_result": "total",
                "avg_result": "avg_amount", "min_result": "min_amount", "max_result": "max_amount"}


def product_price_stats_upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price statistics as JSON key/value messages, the last one per product."""
    stats = product_price_stats(spark, base_dir).select(
        *(F.col(column).alias(field) for field, column in PRICE_FIELDS.items()))
    return stats.select(json_text("sku_id").alias("msg_key"), json_text(*PRICE_FIELDS).alias("msg_value"))


PRODUCT_PRICE_STATS_UPSERTS_SQL = """
WITH s AS (""" + PRODUCT_PRICE_STATS_SQL + """)
SELECT CAST(json_object('sku_id', sku_id) AS VARCHAR) AS msg_key,
       CAST(json_object('sku_id', sku_id, 'count_result', cnt, 'sum_result', total,
                        'avg_result', avg_amount, 'min_result', min_amount,
                        'max_result', max_amount) AS VARCHAR) AS msg_value FROM s
"""


def first_action_user_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users per kind of first action, with the latest first-action time."""
    a = actions(spark, base_dir).select("user_id", "action_id", "action", "event_time")
    firsts = first_by(a, ["user_id"], [F.col("event_time"), F.col("action_id")])
    return firsts.groupBy("action").agg(F.count(F.lit(1)).alias("users"),
                                        F.max("event_time").alias("last_time"))


FIRST_ACTION_USER_COUNTS_SQL = """
WITH r AS (SELECT action, event_time,
                  row_number() OVER (PARTITION BY user_id ORDER BY event_time, action_id) AS rn
           FROM user_actions)
SELECT action, count(*) AS users, max(event_time) AS last_time FROM r WHERE rn = 1 GROUP BY action
"""


def actions_per_user_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, the number of actions carrying a product code."""
    a = distinct_actions(spark, base_dir, "user_id", "sku_id")
    return a.groupBy("user_id").agg(F.count("sku_id").alias("with_sku"))


ACTIONS_PER_USER_COUNT_SQL = """
SELECT user_id, count(DISTINCT CASE WHEN sku_id IS NOT NULL THEN action_id END) AS with_sku
FROM user_actions GROUP BY user_id
"""


def max_purchase_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest purchase amount in the table, 0 when there is none."""
    return global_max(actions(spark, base_dir).where(is_purchase()), "amount")


MAX_PURCHASE_AMOUNT_SQL = """
SELECT coalesce(max(amount), 0) AS max_amount FROM user_actions WHERE action = 'purchase'
"""


def distinct_buyers_per_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of distinct buyers per product."""
    p = actions(spark, base_dir).where(is_purchase() & F.col("sku_id").isNotNull())
    return count_distinct(p, ["sku_id"], "user_id", "buyers")


DISTINCT_BUYERS_PER_SKU_SQL = """
SELECT sku_id, count(DISTINCT user_id) AS buyers FROM user_actions
WHERE action = 'purchase' AND sku_id IS NOT NULL GROUP BY sku_id
"""


def daily_distinct_buyers_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buyers per UTC day, from a fixed-size sketch per day."""
    p = actions(spark, base_dir).where(is_purchase()).select(
        F.to_date("event_time").alias("day"), "user_id")
    return approx_distinct(p, ["day"], "user_id", "buyers_est")


# -- first, latest, and first to arrive --------------------------------------

ROW_COLUMNS = ["user_id", "action_id", "sku_id", "action", "amount", "event_time"]


def first_action_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's earliest action by event time (ties by arrival id)."""
    a = actions(spark, base_dir).select(*ROW_COLUMNS)
    return first_by(a, ["user_id"], [F.col("event_time"), F.col("action_id")])


FIRST_ACTION_PER_USER_SQL = """
SELECT user_id, action_id, sku_id, action, amount, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time, action_id) AS rn
  FROM user_actions) WHERE rn = 1
"""


def latest_action_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's latest action by event time (ties by arrival id)."""
    a = actions(spark, base_dir).select(*ROW_COLUMNS)
    return last_by(a, ["user_id"], [F.col("event_time"), F.col("action_id")])


LATEST_ACTION_PER_USER_SQL = """
SELECT user_id, action_id, sku_id, action, amount, event_time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, action_id DESC) AS rn
  FROM user_actions) WHERE rn = 1
"""


def first_arrival_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's first action to arrive (smallest arrival id)."""
    a = actions(spark, base_dir).select("user_id", "action_id", "sku_id", "action",
                                        "event_time", "ingest_time")
    return first_by(a, ["user_id"], [F.col("action_id")])


FIRST_ARRIVAL_PER_USER_SQL = """
SELECT user_id, action_id, sku_id, action, event_time, ingest_time FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY action_id) AS rn
  FROM user_actions) WHERE rn = 1
"""


# -- running aggregates in arrival order -------------------------------------

def _priced(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    return action_rows(spark, base_dir, "user_id", "amount", *cols, where=is_priced())


def running_max_amount(spark: SparkSession, base_dir: str,
                       ids_per_bucket: int = USER_SCAN_IDS) -> DataFrame:
    """Per priced action, the user's maximum amount so far, with the product
    and kind of the user's first priced action."""
    a = _priced(spark, base_dir, "sku_id", "action")
    s = ordered_scan(a, ["user_id"], [F.col("action_id")], id_bucket("action_id", ids_per_bucket),
                     running=[Running("max_amount", "max", F.col("amount")),
                              Running("_first", "first", F.struct("sku_id", "action"))],
                     drop_copies=True)
    return s.select("action_id", "user_id", "max_amount",
                    F.col("_first.sku_id").alias("first_sku_id"),
                    F.col("_first.action").alias("first_action"))


RUNNING_MAX_AMOUNT_SQL = """
WITH a AS (SELECT DISTINCT action_id, user_id, sku_id, action, amount FROM user_actions
           WHERE amount IS NOT NULL)
SELECT action_id, user_id,
       max(amount) OVER (PARTITION BY user_id ORDER BY action_id ROWS UNBOUNDED PRECEDING) AS max_amount,
       first_value(sku_id) OVER (PARTITION BY user_id ORDER BY action_id ROWS UNBOUNDED PRECEDING) AS first_sku_id,
       first_value(action) OVER (PARTITION BY user_id ORDER BY action_id ROWS UNBOUNDED PRECEDING) AS first_action
FROM a
"""


def running_max_by_amount(spark: SparkSession, base_dir: str,
                          ids_per_bucket: int = USER_SCAN_IDS) -> DataFrame:
    """Per priced action, the user's action holding the maximum amount so far;
    the earliest wins ties."""
    a = _priced(spark, base_dir, "sku_id", "action")
    holder = F.struct(F.col("amount"), (-F.col("action_id")).alias("_neg_id"),
                      F.col("action_id"), F.col("sku_id"), F.col("action"))
    s = ordered_scan(a, ["user_id"], [F.col("action_id")], id_bucket("action_id", ids_per_bucket),
                     running=[Running("_h", "max", holder)], drop_copies=True)
    return s.select("action_id", "user_id",
                    F.col("_h.action_id").alias("holder_action_id"),
                    F.col("_h.amount").alias("holder_amount"),
                    F.col("_h.sku_id").alias("holder_sku_id"),
                    F.col("_h.action").alias("holder_action"))


RUNNING_MAX_BY_AMOUNT_SQL = """
WITH a AS (SELECT DISTINCT action_id, user_id, sku_id, action, amount FROM user_actions
           WHERE amount IS NOT NULL),
h AS (SELECT action_id, user_id,
             max({'a': amount, 'n': -action_id}) OVER (PARTITION BY user_id ORDER BY action_id
                                                      ROWS UNBOUNDED PRECEDING) AS m
      FROM a)
SELECT h.action_id, h.user_id, y.action_id AS holder_action_id, y.amount AS holder_amount,
       y.sku_id AS holder_sku_id, y.action AS holder_action
FROM h JOIN a y ON y.action_id = -h.m.n
"""


def running_amount_sum(spark: SparkSession, base_dir: str,
                       ids_per_bucket: int = USER_SCAN_IDS) -> DataFrame:
    """Per priced action, the user's running sum of amounts."""
    a = _priced(spark, base_dir)
    s = ordered_scan(a, ["user_id"], [F.col("action_id")], id_bucket("action_id", ids_per_bucket),
                     running=[Running("running_total", "sum", F.col("amount"))],
                     drop_copies=True)
    return s.select("action_id", "user_id", "amount", "running_total")


RUNNING_AMOUNT_SUM_SQL = """
WITH a AS (SELECT DISTINCT action_id, user_id, amount FROM user_actions WHERE amount IS NOT NULL)
SELECT action_id, user_id, amount,
       CAST(sum(amount) OVER (PARTITION BY user_id ORDER BY action_id ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS running_total
FROM a
"""


def pairwise_amount_average(spark: SparkSession, base_dir: str,
                            ids_per_bucket: int = USER_SCAN_IDS) -> DataFrame:
    """Integer average of each user's priced actions taken two at a time."""
    a = _priced(spark, base_dir)
    return count_window_average(a, ["user_id"], "action_id", "amount", 2,
                                id_bucket("action_id", ids_per_bucket), drop_copies=True)


PAIRWISE_AMOUNT_AVERAGE_SQL = """
WITH a AS (SELECT DISTINCT action_id, user_id, amount FROM user_actions WHERE amount IS NOT NULL),
r AS (SELECT user_id, action_id, amount,
             row_number() OVER (PARTITION BY user_id ORDER BY action_id) AS rn,
             lag(amount) OVER (PARTITION BY user_id ORDER BY action_id) AS prev
      FROM a)
SELECT user_id, action_id AS second_action_id,
       CAST(trunc((prev + amount) / 2) AS BIGINT) AS avg_amount
FROM r WHERE rn % 2 = 0
"""


def pairwise_amount_average_ttl(spark: SparkSession, base_dir: str,
                                ids_per_bucket: int = USER_SCAN_IDS) -> DataFrame:
    """Pairwise average where a pending first value expires 10 s (ingest
    time) after it arrived."""
    a = _priced(spark, base_dir, "ingest_time")
    return count_window_average_ttl(a, ["user_id"], "action_id", "amount", "ingest_time", 10,
                                    id_bucket("action_id", ids_per_bucket), drop_copies=True)


PAIRWISE_AMOUNT_AVERAGE_TTL_SQL = """
WITH RECURSIVE a AS (
  SELECT DISTINCT action_id, user_id, amount, ingest_time FROM user_actions WHERE amount IS NOT NULL),
r AS (SELECT *, lag(ingest_time) OVER (PARTITION BY user_id ORDER BY action_id) AS prev_t,
             lag(amount) OVER (PARTITION BY user_id ORDER BY action_id) AS prev_amount
      FROM a),
s AS (SELECT *, sum(CASE WHEN prev_t IS NULL OR epoch_us(ingest_time) - epoch_us(prev_t) >= 10000000
                         THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY action_id ROWS UNBOUNDED PRECEDING) AS seg
      FROM r),
p AS (SELECT *, row_number() OVER (PARTITION BY user_id, seg ORDER BY action_id) AS k FROM s)
SELECT user_id, action_id AS second_action_id,
       CAST(trunc((prev_amount + amount) / 2) AS BIGINT) AS avg_amount
FROM p WHERE k % 2 = 0
"""


# -- changelogs ---------------------------------------------------------------

def latest_action_changelog(spark: SparkSession, base_dir: str,
                            ids_per_bucket: int = USER_SCAN_IDS) -> DataFrame:
    """Each user's successive latest action as ``+I``/``-U``/``+U`` rows."""
    a = action_rows(spark, base_dir, "user_id", "action")
    return to_changelog(a, ["user_id"], "action_id", ["action_id", "action"],
                        id_bucket("action_id", ids_per_bucket), drop_copies=True)


LATEST_ACTION_CHANGELOG_SQL = """
WITH a AS (SELECT DISTINCT action_id, user_id, action FROM user_actions),
r AS (SELECT user_id, action_id, action,
             row_number() OVER (PARTITION BY user_id ORDER BY action_id) AS pos,
             lag(action_id) OVER (PARTITION BY user_id ORDER BY action_id) AS prev_id,
             lag(action) OVER (PARTITION BY user_id ORDER BY action_id) AS prev_action
      FROM a)
SELECT user_id, CAST(1 AS BIGINT) AS _seq, '+I' AS _op, action_id, action FROM r WHERE pos = 1
UNION ALL
SELECT user_id, CAST(2 * pos - 2 AS BIGINT), '-U', prev_id, prev_action FROM r WHERE pos > 1
UNION ALL
SELECT user_id, CAST(2 * pos - 1 AS BIGINT), '+U', action_id, action FROM r WHERE pos > 1
"""


def net_latest_action_counts(spark: SparkSession, base_dir: str,
                             ids_per_bucket: int = USER_SCAN_IDS) -> DataFrame:
    """Users per kind of latest action, by aggregating the changelog with
    its withdrawals."""
    changes = latest_action_changelog(spark, base_dir, ids_per_bucket)
    return aggregate_changelog(changes, ["action"], "users")


NET_LATEST_ACTION_COUNTS_SQL = """
WITH l AS (SELECT user_id, arg_max(action, action_id) AS action FROM user_actions GROUP BY user_id)
SELECT action, count(*) AS users FROM l GROUP BY action
"""


# -- patterns -------------------------------------------------------------------


def repeat_search_pairs(spark: SparkSession, base_dir: str,
                        ids_per_bucket: int = USER_SCAN_IDS) -> DataFrame:
    """Two consecutive searches of a user (matches overlap)."""
    a = action_rows(spark, base_dir, "user_id", "action", "sku_id")
    pairs = adjacent_pairs(a, ["user_id"], "action_id", is_search(), ["action_id", "sku_id"],
                           id_bucket("action_id", ids_per_bucket), drop_copies=True)
    return pairs.select("user_id", "first_action_id", "second_action_id", "first_sku_id",
                        "second_sku_id")


REPEAT_SEARCH_PAIRS_SQL = """
WITH a AS (SELECT DISTINCT action_id, user_id, action, sku_id FROM user_actions),
r AS (SELECT *, lag(action_id) OVER w AS p_id, lag(action) OVER w AS p_action,
             lag(sku_id) OVER w AS p_sku
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY action_id))
SELECT user_id, p_id AS first_action_id, action_id AS second_action_id,
       p_sku AS first_sku_id, sku_id AS second_sku_id
FROM r WHERE action = 'search' AND p_action = 'search'
"""


def global_adjacent_search_pairs(spark: SparkSession, base_dir: str,
                                 ids_per_bucket: int = STREAM_SCAN_IDS) -> DataFrame:
    """Two searches of one user that are adjacent in the whole stream."""
    a = action_rows(spark, base_dir, "user_id", "action")
    return adjacent_pairs(a, [], "action_id", is_search(), ["action_id"],
                          id_bucket("action_id", ids_per_bucket), same=["user_id"],
                          drop_copies=True)


GLOBAL_ADJACENT_SEARCH_PAIRS_SQL = """
WITH a AS (SELECT DISTINCT action_id, user_id, action FROM user_actions),
r AS (SELECT *, lag(action_id) OVER w AS p_id, lag(action) OVER w AS p_action,
             lag(user_id) OVER w AS p_user
      FROM a WINDOW w AS (ORDER BY action_id))
SELECT user_id, p_id AS first_action_id, action_id AS second_action_id
FROM r WHERE action = 'search' AND p_action = 'search' AND p_user = user_id
"""


def search_runs(spark: SparkSession, base_dir: str,
                ids_per_bucket: int = USER_SCAN_IDS) -> DataFrame:
    """Each user's maximal runs of three or more consecutive searches."""
    a = action_rows(spark, base_dir, "user_id", "action")
    return runs(a, ["user_id"], "action_id", is_search(), 3,
                id_bucket("action_id", ids_per_bucket), drop_copies=True)


SEARCH_RUNS_SQL = """
WITH a AS (SELECT DISTINCT action_id, user_id, action FROM user_actions),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY action_id)
              - row_number() OVER (PARTITION BY user_id, action = 'search' ORDER BY action_id) AS grp
      FROM a)
SELECT user_id, min(action_id) AS first_action_id, max(action_id) AS last_action_id,
       count(*) AS run_length
FROM r WHERE action = 'search' GROUP BY user_id, grp HAVING count(*) >= 3
"""


# -- whole-stream order -------------------------------------------------------------

def watermark_lateness_audit(spark: SparkSession, base_dir: str,
                             ids_per_bucket: int = STREAM_SCAN_IDS,
                             delay_seconds: int = 5) -> DataFrame:
    """Each action beside the watermark in force when it arrived (largest event
    time seen before it minus the tolerated delay), and whether it is late."""
    a = action_rows(spark, base_dir, "event_time")
    s = ordered_scan(a, [], [F.col("action_id")], id_bucket("action_id", ids_per_bucket),
                     running=[Running("_seen", "max", F.col("event_time"), inclusive=False)],
                     drop_copies=True)
    wm = F.col("_seen") - F.make_dt_interval(secs=F.lit(float(delay_seconds)))
    return s.select("action_id", "event_time", wm.alias("watermark"),
                    F.coalesce(F.col("event_time") < wm, F.lit(False)).alias("is_late"))


WATERMARK_LATENESS_AUDIT_SQL = """
WITH a AS (SELECT DISTINCT action_id, event_time FROM user_actions),
r AS (SELECT action_id, event_time,
             max(event_time) OVER (ORDER BY action_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - INTERVAL 5 SECOND AS watermark
      FROM a)
SELECT action_id, event_time, watermark, coalesce(event_time < watermark, false) AS is_late FROM r
"""


def actions_time_sorted(spark: SparkSession, base_dir: str,
                        seconds_per_bucket: int = 300) -> DataFrame:
    """All actions with their 1-based position in the order of event time,
    then user id descending.

    Positions come from a running count over event-time buckets, so the sort
    is spread over one task per bucket instead of one task overall.
    """
    a = action_rows(spark, base_dir, "event_time", "user_id")
    s = ordered_scan(a, [], [F.col("event_time"), -F.col("user_id"), F.col("action_id")],
                     time_bucket("event_time", seconds_per_bucket),
                     running=[position("pos")], drop_copies=True)
    return s.select("pos", "action_id", "event_time", "user_id")


def sample_three_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Any three actions, in no particular order."""
    return actions(spark, base_dir).select(
        "action_id", "user_id", "sku_id", "action", "amount", "qty", "event_time",
        "ingest_time").limit(3)


# -- routing ----------------------------------------------------------------------

def action_routes():
    """Routes in priority order: large amounts, then purchases, then refunds."""
    return [
        ("large", F.col("amount") >= 100000),
        ("purchase", is_purchase()),
        ("refund", F.col("action") == "refund"),
    ]


def route_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag each action with its first matching route; drop unrouted actions."""
    from rillet.operators.routing import route

    a = distinct_actions(spark, base_dir, "user_id", "action", "amount", "event_time")
    return route(a, action_routes(), "route").select("action_id", "route", "user_id", "action",
                                            "amount", "event_time")


ROUTE_ACTIONS_SQL = """
WITH a AS (SELECT DISTINCT action_id, user_id, action, amount, event_time FROM user_actions)
SELECT action_id,
       CASE WHEN amount >= 100000 THEN 'large' WHEN action = 'purchase' THEN 'purchase'
            WHEN action = 'refund' THEN 'refund' END AS route,
       user_id, action, amount, event_time
FROM a WHERE amount >= 100000 OR action IN ('purchase', 'refund')
"""


def split_even_odd(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tag each action as an even or odd arrival id."""
    from rillet.operators.routing import even_odd

    a = distinct_actions(spark, base_dir, "user_id", "action")
    return a.select("action_id", even_odd(F.col("action_id")).alias("branch"),
                    "user_id", "action")


SPLIT_EVEN_ODD_SQL = """
SELECT DISTINCT action_id, CASE WHEN action_id % 2 = 0 THEN 'even' ELSE 'odd' END AS branch,
       user_id, action FROM user_actions
"""


# -- scalar columns ---------------------------------------------------------------

def sku_substring(spark: SparkSession, base_dir: str, begin: int = 4, end: int = 9) -> DataFrame:
    """Zero-based slices of each distinct product code, inclusive and exclusive end."""
    s = actions(spark, base_dir).where(F.col("sku_id").isNotNull()).select("sku_id").distinct()
    return s.select("sku_id",
                    scalar.substring_range(F.col("sku_id"), begin, end, True).alias("incl"),
                    scalar.substring_range(F.col("sku_id"), begin, end, False).alias("excl"))


SKU_SUBSTRING_SQL = """
SELECT DISTINCT sku_id, substring(sku_id, 5, 6) AS incl, substring(sku_id, 5, 5) AS excl
FROM user_actions WHERE sku_id IS NOT NULL
"""


def action_time_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Millisecond timestamp, epoch milliseconds and epoch seconds in ms."""
    a = distinct_actions(spark, base_dir, "event_time")
    t = F.col("event_time")
    return a.select("action_id", scalar.millisecond_time(t).alias("event_time_ms"),
                    scalar.epoch_millis(t).alias("event_epoch_ms"),
                    scalar.epoch_second_millis(t).alias("event_second_ms"))


ACTION_TIME_COLUMNS_SQL = """
SELECT DISTINCT action_id, date_trunc('millisecond', event_time) AS event_time_ms,
       epoch_ms(event_time) AS event_epoch_ms,
       CAST(floor(epoch_ms(event_time) / 1000) AS BIGINT) * 1000 AS event_second_ms
FROM user_actions
"""


# -- event-time windows ---------------------------------------------------------------

def minute_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per one-minute window and action kind: rows and amount sum."""
    a = distinct_actions(spark, base_dir, "action", "amount", "event_time")
    return tumble(a, "event_time", "1 minute", ["action"],
                  [F.count(F.lit(1)).alias("cnt"), F.sum("amount").alias("sum_amount")])


MINUTE_ACTION_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT action_id, action, amount, event_time FROM user_actions)
SELECT date_trunc('minute', event_time) AS window_start,
       date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
       action, count(*) AS cnt, CAST(sum(amount) AS BIGINT) AS sum_amount
FROM a GROUP BY ALL
"""


def minute_top_skus(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Per minute and action kind, the ``n`` products with the most actions."""
    a = distinct_actions(spark, base_dir, "action", "sku_id", "event_time",
                         where=F.col("sku_id").isNotNull())
    counts = tumble(a, "event_time", "1 minute", ["action", "sku_id"],
                    [F.count(F.lit(1)).alias("cnt")])
    return top_n(counts, ["window_start", "action"], [F.col("cnt").desc(), F.col("sku_id")], n) \
        .select("window_start", "window_end", "action", "sku_id", "cnt")


def top_skus_per_action(spark: SparkSession, base_dir: str, n: int = 100) -> DataFrame:
    """Per action kind, the ``n`` products with the most actions over all time."""
    a = distinct_actions(spark, base_dir, "action", "sku_id",
                         where=F.col("sku_id").isNotNull())
    counts = a.groupBy("action", "sku_id").agg(F.count(F.lit(1)).alias("cnt"))
    return top_n(counts, ["action"], [F.col("cnt").desc(), F.col("sku_id")], n,
                 rank_name="rownum").select("action", "sku_id", "cnt", "rownum")


def daily_cumulative_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day, windows growing in 5-second steps: purchase sum and
    distinct buyers so far."""
    p = distinct_actions(spark, base_dir, "user_id", "amount", "event_time", where=is_purchase())
    return cumulate(p, "event_time", 5, 86400, "amount", "user_id")


DAILY_CUMULATIVE_SPEND_SQL = """
WITH p AS (SELECT DISTINCT action_id, user_id, amount, event_time FROM user_actions
           WHERE action = 'purchase'),
s AS (SELECT date_trunc('day', event_time) AS d,
             CAST(floor((epoch_us(event_time) - epoch_us(date_trunc('day', event_time))) / 5000000) AS BIGINT) + 1 AS k,
             user_id, amount FROM p),
days AS (SELECT d, min(k) AS k0 FROM s GROUP BY d),
grid AS (SELECT d, unnest(range(k0, 17281)) AS k FROM days)
SELECT g.d AS window_start, epoch_ms(g.d) + g.k * 5000 AS window_end_ms,
       (SELECT CAST(sum(amount) AS BIGINT) FROM s WHERE s.d = g.d AND s.k <= g.k) AS sum_amount,
       (SELECT count(DISTINCT user_id) FROM s WHERE s.d = g.d AND s.k <= g.k) AS distinct_users
FROM grid g
"""


def spend_threshold_alerts(spark: SparkSession, base_dir: str, limit: int = 10000) -> DataFrame:
    """Daily cumulative windows whose purchase sum is strictly above ``limit``."""
    return daily_cumulative_spend(spark, base_dir).where(F.col("sum_amount") > limit)


SPEND_THRESHOLD_ALERTS_SQL = ("SELECT * FROM (" + DAILY_CUMULATIVE_SPEND_SQL
                              + ") WHERE sum_amount > 10000")


def product_hourly_range_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per purchase, the product's purchase amount over the hour up to it."""
    p = action_rows(spark, base_dir, "sku_id", "event_time", "amount",
                    where=is_purchase() & F.col("sku_id").isNotNull())
    return range_sum(p, ["sku_id"], "event_time", 3600, "amount", "hour_sum",
                     drop_copies=True) \
        .select("action_id", "sku_id", "event_time", "amount", "hour_sum")


PRODUCT_HOURLY_RANGE_SUM_SQL = """
WITH p AS (SELECT DISTINCT action_id, sku_id, event_time, amount FROM user_actions
           WHERE action = 'purchase' AND sku_id IS NOT NULL)
SELECT action_id, sku_id, event_time, amount,
       CAST(sum(amount) OVER (PARTITION BY sku_id ORDER BY event_time
            RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW) AS BIGINT) AS hour_sum
FROM p
"""
