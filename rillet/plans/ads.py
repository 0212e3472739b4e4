"""Jobs over ad impressions and clicks.

Impressions may be re-delivered as exact copies sharing a ``log_id``; every
job keeps one row per ``log_id``.  Dropping the copies hash-partitions the
impressions by ``log_id``, which is also the join key with the clicks, so the
joins below reuse that partitioning instead of shuffling impressions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.scalar import param_pairs
from rillet.operators.dedup import drop_redelivered
from rillet.operators.joins import asof_join, interval_join
from rillet.operators.scan import Running, ordered_scan, time_bucket
from rillet.plans.actions import action_rows, is_purchase
from rillet.sources.tables import read_table


def impressions(spark: SparkSession, base_dir: str, *cols: str) -> DataFrame:
    df = read_table(spark, base_dir, "ad_impressions")
    return drop_redelivered(df.select(*dict.fromkeys(["log_id", *cols])), ["log_id"])


def clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_clicks")


def _shows(spark: SparkSession, base_dir: str) -> DataFrame:
    return impressions(spark, base_dir, "show_params", "row_time").select(
        F.col("log_id").alias("show_log_id"), "show_params",
        F.col("row_time").alias("show_time"))


def _clicks(spark: SparkSession, base_dir: str) -> DataFrame:
    return clicks(spark, base_dir).select(
        F.col("log_id").alias("click_log_id"), "click_id", "click_params",
        F.col("row_time").alias("click_time"))


PAIR_COLUMNS = ["log_id", "click_id", "show_params", "click_params", "show_time", "click_time"]
LEFT_COLUMNS = ["log_id", "show_params", "show_time", "click_id", "click_params", "click_time"]
FULL_COLUMNS = ["show_log_id", "show_params", "show_time", "click_log_id", "click_id",
                "click_params", "click_time"]


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.col("show_log_id").alias("log_id"), *PAIR_COLUMNS[1:])


def _left(joined: DataFrame) -> DataFrame:
    return joined.select(F.col("show_log_id").alias("log_id"), *LEFT_COLUMNS[1:])


# -- regular joins --------------------------------------------------------------

def impression_click_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click with its impression, by log id, with no time bound."""
    s, c = _shows(spark, base_dir), _clicks(spark, base_dir)
    return _pairs(s.join(c, s.show_log_id == c.click_log_id, "inner"))


IMPRESSION_CLICK_JOIN_SQL = """
WITH s AS (SELECT DISTINCT log_id, show_params, row_time FROM ad_impressions)
SELECT s.log_id, c.click_id, s.show_params, c.click_params, s.row_time AS show_time,
       c.row_time AS click_time
FROM s JOIN ad_clicks c ON s.log_id = c.log_id
"""


def impression_click_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every impression with its clicks, or alone with null click fields."""
    s, c = _shows(spark, base_dir), _clicks(spark, base_dir)
    return _left(s.join(c, s.show_log_id == c.click_log_id, "left"))


IMPRESSION_CLICK_LEFT_JOIN_SQL = """
WITH s AS (SELECT DISTINCT log_id, show_params, row_time FROM ad_impressions)
SELECT s.log_id, s.show_params, s.row_time AS show_time, c.click_id, c.click_params,
       c.row_time AS click_time
FROM s LEFT JOIN ad_clicks c ON s.log_id = c.log_id
"""


def impression_click_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions and clicks by log id, keeping the unmatched rows of both."""
    s, c = _shows(spark, base_dir), _clicks(spark, base_dir)
    return s.join(c, s.show_log_id == c.click_log_id, "full").select(*FULL_COLUMNS)


IMPRESSION_CLICK_FULL_JOIN_SQL = """
WITH s AS (SELECT DISTINCT log_id, show_params, row_time FROM ad_impressions)
SELECT s.log_id AS show_log_id, s.show_params, s.row_time AS show_time,
       c.log_id AS click_log_id, c.click_id, c.click_params, c.row_time AS click_time
FROM s FULL JOIN ad_clicks c ON s.log_id = c.log_id
"""


THETA_WINDOW_SECONDS = 600


def impression_click_theta_join(spark: SparkSession, base_dir: str,
                                seconds: int = THETA_WINDOW_SECONDS) -> DataFrame:
    """Each click with the latest other impression that its user saw in the
    ``seconds`` before it: a join on a condition other than log id equality
    (``i.user_id = c.user_id AND i.log_id <> c.log_id AND i.row_time <=
    c.row_time <= i.row_time + seconds``).  Clicks without one are dropped.

    A click gives at most one row, and no pairs are formed on the way:
    impressions and clicks are put in time order once, and each click takes one
    of the last two impressions before it.  Rows are dealt by user and a time
    bucket ``seconds`` wide, and impressions also go to the next bucket, so no
    task holds all rows of a busy user.
    """
    bucket = F.floor(F.unix_micros("_t") / F.lit(seconds * 1_000_000)).cast("long")
    shows = drop_redelivered(read_table(spark, base_dir, "ad_impressions")
                             .select("log_id", "user_id", F.col("row_time").alias("_t")), ["log_id"])
    shows = (shows.where("user_id is not null and log_id is not null and _t is not null")
             .select("user_id", "_t", F.explode(F.array(bucket, bucket + 1)).alias("_b"),
                     F.lit(False).alias("_is_click"),
                     F.struct(F.col("log_id").alias("show_log_id"), F.col("_t").alias("show_time"))
                     .alias("_show")))
    clicked = (clicks(spark, base_dir)
               .where("user_id is not null and log_id is not null and row_time is not null")
               .select("user_id", F.col("row_time").alias("_t"), F.col("log_id").alias("click_log_id"),
                       "click_id", F.lit(True).alias("_is_click")).withColumn("_b", bucket))
    earlier = (Window.partitionBy("user_id", "_b").orderBy("_t", "_is_click", "_show")
               .rowsBetween(Window.unboundedPreceding, -1))
    before = F.last("_show", ignorenulls=True).over(earlier)
    last_two = F.last(F.when(~F.col("_is_click"), F.struct("_show", "_before")),
                      ignorenulls=True).over(earlier)
    own = F.col("_two._show.show_log_id") == F.col("click_log_id")
    return (shows.unionByName(clicked, allowMissingColumns=True)
            .withColumn("_before", before).withColumn("_two", last_two).where("_is_click")
            .withColumn("_show", F.when(own, F.col("_two._before")).otherwise(F.col("_two._show")))
            .select("user_id", "_show.*", "click_log_id", "click_id", F.col("_t").alias("click_time"))
            .where(F.col("click_time") <= F.col("show_time")
                   + F.make_dt_interval(secs=F.lit(float(seconds)))))


IMPRESSION_CLICK_THETA_JOIN_SQL = """
WITH s AS (SELECT DISTINCT log_id, user_id, row_time FROM ad_impressions),
c AS (SELECT row_number() OVER () AS n, * FROM ad_clicks)
SELECT s.user_id, s.log_id AS show_log_id, s.row_time AS show_time, c.log_id AS click_log_id,
       c.click_id, c.row_time AS click_time
FROM s JOIN c ON s.user_id = c.user_id AND s.log_id <> c.log_id
  AND c.row_time >= s.row_time AND c.row_time <= s.row_time + INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY c.n ORDER BY s.row_time DESC, s.log_id DESC) = 1
"""


# -- interval joins -------------------------------------------------------------

def click_within_4h_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks with their impression when it happened at most 4 h before."""
    s, c = _shows(spark, base_dir), _clicks(spark, base_dir)
    j = interval_join(s, c, [("show_log_id", "click_log_id")], "show_time", "click_time",
                      0, 4 * 3600)
    return _pairs(j)


CLICK_WITHIN_4H_JOIN_SQL = """
WITH s AS (SELECT DISTINCT log_id, show_params, row_time FROM ad_impressions)
SELECT s.log_id, c.click_id, s.show_params, c.click_params, s.row_time AS show_time,
       c.row_time AS click_time
FROM s JOIN ad_clicks c ON s.log_id = c.log_id
  AND c.row_time - INTERVAL 4 HOUR <= s.row_time AND s.row_time <= c.row_time
"""


def click_within_5s_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions with the clicks within 5 s either way, or alone."""
    s, c = _shows(spark, base_dir), _clicks(spark, base_dir)
    j = interval_join(s, c, [("show_log_id", "click_log_id")], "show_time", "click_time",
                      -5, 5, how="left")
    return _left(j)


CLICK_WITHIN_5S_LEFT_JOIN_SQL = """
WITH s AS (SELECT DISTINCT log_id, show_params, row_time FROM ad_impressions)
SELECT s.log_id, s.show_params, s.row_time AS show_time, c.click_id, c.click_params,
       c.row_time AS click_time
FROM s LEFT JOIN ad_clicks c ON s.log_id = c.log_id
  AND c.row_time BETWEEN s.row_time - INTERVAL 5 SECOND AND s.row_time + INTERVAL 5 SECOND
"""


def click_within_5s_full_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions and clicks within 5 s either way, keeping unmatched rows."""
    s, c = _shows(spark, base_dir), _clicks(spark, base_dir)
    j = interval_join(s, c, [("show_log_id", "click_log_id")], "show_time", "click_time",
                      -5, 5, how="full")
    return j.select(*FULL_COLUMNS)


CLICK_WITHIN_5S_FULL_JOIN_SQL = """
WITH s AS (SELECT DISTINCT log_id, show_params, row_time FROM ad_impressions)
SELECT s.log_id AS show_log_id, s.show_params, s.row_time AS show_time,
       c.log_id AS click_log_id, c.click_id, c.click_params, c.row_time AS click_time
FROM s FULL JOIN ad_clicks c ON s.log_id = c.log_id
  AND c.row_time BETWEEN s.row_time - INTERVAL 5 SECOND AND s.row_time + INTERVAL 5 SECOND
"""


def impression_click_through_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per impression hour: impressions, those clicked within 4 h, and the rate."""
    s, c = _shows(spark, base_dir), _clicks(spark, base_dir)
    j = interval_join(s, c, [("show_log_id", "click_log_id")], "show_time", "click_time",
                      0, 4 * 3600, how="left")
    # one row per impression; the join output is still partitioned by log id
    per_imp = (j.groupBy("show_log_id", "show_time")
               .agg(F.max(F.col("click_id").isNotNull().cast("int")).alias("_clicked")))
    return (per_imp.groupBy(F.date_trunc("hour", "show_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("impressions"),
                 F.sum("_clicked").cast("long").alias("clicked"))
            .withColumn("ctr", F.col("clicked") / F.col("impressions")))


IMPRESSION_CLICK_THROUGH_RATE_SQL = """
WITH s AS (SELECT DISTINCT log_id, row_time FROM ad_impressions),
f AS (SELECT s.log_id, s.row_time,
             EXISTS (SELECT 1 FROM ad_clicks c WHERE c.log_id = s.log_id AND c.row_time >= s.row_time
                     AND c.row_time <= s.row_time + INTERVAL 4 HOUR) AS clicked
      FROM s)
SELECT date_trunc('hour', row_time) AS hour_start, count(*) AS impressions,
       CAST(sum(CASE WHEN clicked THEN 1 ELSE 0 END) AS BIGINT) AS clicked,
       sum(CASE WHEN clicked THEN 1 ELSE 0 END) / count(*) AS ctr
FROM f GROUP BY 1
"""


# -- arrays and lateral joins ------------------------------------------------------

def impression_tags_unnest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per element of each impression's tag list, with its position."""
    i = impressions(spark, base_dir, "show_tags")
    return i.select("log_id", F.posexplode("show_tags").alias("_pos", "tag")) \
        .select("log_id", (F.col("_pos") + 1).alias("pos"), "tag")


IMPRESSION_TAGS_UNNEST_SQL = """
WITH s AS (SELECT DISTINCT log_id, show_tags FROM ad_impressions)
SELECT log_id, CAST(generate_subscripts(show_tags, 1) AS INTEGER) AS pos, unnest(show_tags) AS tag
FROM s
"""


def impression_param_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lateral join of impressions to the key=value pairs of their parameters;
    impressions without pairs are dropped."""
    i = impressions(spark, base_dir, "show_params")
    return (i.select("log_id", F.posexplode(param_pairs(F.col("show_params"))).alias("_pos", "_p"))
            .select("log_id", (F.col("_pos") + 1).alias("pos"), "_p.param_key", "_p.param_value"))


_PAIRS_SQL_BODY = """
WITH s AS (SELECT DISTINCT log_id, show_params FROM ad_impressions),
pieces AS (SELECT log_id, list_filter(string_split(show_params, '&'), lambda x: x <> '') AS ps FROM s),
p AS (SELECT log_id, CAST(generate_subscripts(ps, 1) AS INTEGER) AS pos, unnest(ps) AS piece
      FROM pieces),
kv AS (SELECT log_id, pos,
              CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, 1, strpos(piece, '=') - 1)
                   ELSE piece END AS param_key,
              CASE WHEN strpos(piece, '=') > 0 THEN substr(piece, strpos(piece, '=') + 1) END
                AS param_value
       FROM p)
"""

IMPRESSION_PARAM_PAIRS_SQL = _PAIRS_SQL_BODY + "SELECT * FROM kv"


def impression_param_pairs_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``impression_param_pairs``, keeping impressions without pairs once
    with null pair columns."""
    i = impressions(spark, base_dir, "show_params")
    return (i.select("log_id",
                     F.posexplode_outer(param_pairs(F.col("show_params"))).alias("_pos", "_p"))
            .select("log_id", (F.col("_pos") + 1).cast("int").alias("pos"),
                    "_p.param_key", "_p.param_value"))


IMPRESSION_PARAM_PAIRS_LEFT_SQL = _PAIRS_SQL_BODY + """
SELECT * FROM kv
UNION ALL
SELECT log_id, NULL, NULL, NULL FROM s WHERE log_id NOT IN (SELECT log_id FROM kv)
"""


def campaign_daily_report(spark: SparkSession, base_dir: str, slice_seconds: int = 3600) -> DataFrame:
    """Per day and ad campaign: impressions, those clicked within four hours, and the
    purchases and revenue credited to their clicks.

    A purchase is credited to its user's latest such click, at most four hours old.
    If that one is older, so are all others.  The latest click comes from one ordered pass
    over each user's clicks and purchases, in slices of time, so a user with many of both
    costs no more than their sum and is spread over tasks."""
    span = F.expr("interval 4 hours")
    first_campaign = F.filter(param_pairs(F.col("show_params")), lambda p: p["param_key"] == "camp")
    shows = impressions(spark, base_dir, "user_id", "row_time", "show_params").select(
        "log_id", "user_id", "row_time", F.to_date("row_time").alias("day"),
        F.get(first_campaign, F.lit(0))["param_value"].alias("campaign"))
    made = clicks(spark, base_dir).select("log_id", "click_id", F.col("row_time").alias("clicked_at"))
    counting = (shows.join(made, "log_id")
                .where(F.col("clicked_at").between(F.col("row_time"), F.col("row_time") + span)))
    click = F.struct("clicked_at", "click_id", "day", "campaign")
    bought = action_rows(spark, base_dir, "user_id", "event_time", "amount",
                         where=is_purchase() & F.col("event_time").isNotNull())
    events = counting.select("user_id", F.col("clicked_at").alias("t"), F.col("click_id").alias("id"),
                             F.lit(None).cast("long").alias("amount"), click.alias("click")).unionByName(
        bought.select("user_id", F.col("event_time").alias("t"), F.col("action_id").alias("id"), "amount"),
        allowMissingColumns=True)
    # At equal times clicks come first: a purchase counts to a click of the same moment.
    is_bought = F.col("click").isNull()
    credited = ordered_scan(
        events, ["user_id"], [F.col("t"), is_bought, F.col("id")], time_bucket("t", slice_seconds),
        [Running("latest", "max", F.col("click"))], drop_copies=True).where(
        is_bought & (F.col("t") <= F.col("latest.clicked_at") + span)).select("latest.day", "latest.campaign", "amount")
    clicked = counting.select("log_id", "day", "campaign").distinct()

    def counts(rows: DataFrame, column: str, amount=F.lit(0)) -> DataFrame:
        return rows.select("day", "campaign", *(F.lit(int(c == column)).alias(c) for c in (
            "impressions", "clicked", "purchases")), F.coalesce(amount, F.lit(0)).cast("long").alias("revenue"))

    rows = counts(shows, "impressions").union(counts(clicked, "clicked")).union(
        counts(credited, "purchases", F.col("amount")))
    return rows.groupBy("day", "campaign").agg(
        *(F.sum(c).alias(c) for c in ("impressions", "clicked", "purchases", "revenue")))


CAMPAIGN_DAILY_REPORT_SQL = _PAIRS_SQL_BODY + """,
camp AS (SELECT log_id, arg_min(param_value, pos) FILTER (param_value IS NOT NULL) AS named,
                min(pos) AS first, min(pos) FILTER (param_value IS NOT NULL) AS first_named
         FROM kv WHERE param_key = 'camp' GROUP BY log_id),
i AS (SELECT DISTINCT a.log_id, a.user_id, a.row_time, CAST(a.row_time AS DATE) AS day,
             CASE WHEN first = first_named THEN named END AS campaign
      FROM ad_impressions a LEFT JOIN camp USING (log_id)),
k AS (SELECT i.*, c.click_id, c.row_time AS clicked_at FROM i JOIN ad_clicks c ON c.log_id = i.log_id
      AND c.row_time BETWEEN i.row_time AND i.row_time + INTERVAL 4 HOUR),
buy AS (SELECT DISTINCT action_id, user_id, event_time, amount FROM user_actions WHERE action = 'purchase'),
b AS (SELECT buy.action_id, buy.amount, k.day, k.campaign,
             row_number() OVER (PARTITION BY buy.action_id ORDER BY k.clicked_at DESC, k.click_id DESC) AS rn
      FROM buy JOIN k ON k.user_id = buy.user_id
       AND buy.event_time BETWEEN k.clicked_at AND k.clicked_at + INTERVAL 4 HOUR),
u AS (SELECT day, campaign, 1 AS impressions, 0 AS clicked, 0 AS purchases, 0 AS revenue FROM i
      UNION ALL SELECT day, campaign, 0, 1, 0, 0 FROM (SELECT DISTINCT log_id, day, campaign FROM k)
      UNION ALL SELECT day, campaign, 0, 0, 1, coalesce(amount, 0) FROM b WHERE rn = 1)
SELECT day, campaign, CAST(sum(impressions) AS BIGINT) AS impressions, CAST(sum(clicked) AS BIGINT) AS clicked,
       CAST(sum(purchases) AS BIGINT) AS purchases, CAST(sum(revenue) AS BIGINT) AS revenue
FROM u GROUP BY ALL
"""


def impression_user_features(spark: SparkSession, base_dir: str,
                             slice_seconds: int = 3600) -> DataFrame:
    """What was known about the user when an impression was shown: profile, and number
    of actions and purchases and the last action of the 24 hours before.

    Actions are counted from the beginning to the impression and to 24 hours before it;
    the difference is what lies between.  Both counts come from one ordered pass over
    each user's actions, in slices of time, so no action is copied and a busy user is
    spread over tasks."""
    span = 24 * 3600 * 1_000_000
    shows = impressions(spark, base_dir, "user_id", "row_time").withColumn(
        "at", F.unix_micros("row_time"))
    asked = shows.select("user_id", F.explode(F.array("at", F.col("at") - span)).alias("t"),
                         F.col("log_id").alias("id"), "row_time", F.lit(None).cast("string").alias("action"))
    done = action_rows(spark, base_dir, "user_id", "ingest_time", "action").select(
        "user_id", F.unix_micros("ingest_time").alias("t"), F.col("action_id").alias("id"),
        F.lit(None).cast("timestamp").alias("row_time"), "action")
    is_question = F.col("row_time").isNotNull()
    # At equal times actions come first: they count at the impression, not 24 hours later.
    counted = ordered_scan(
        done.union(asked), ["user_id"], [F.col("t"), is_question, F.col("id")],
        F.floor(F.col("t") / (slice_seconds * 1_000_000)),
        [Running("n", "count", F.when(~is_question, 1)), Running("bought", "count", F.when(is_purchase(), 1)),
         Running("last", "max", F.when(~is_question, F.struct("t", "id", "action")))], drop_copies=True)
    now = F.col("t") == F.unix_micros("row_time")
    sign = F.when(now, 1).otherwise(-1)
    known = (counted.where(is_question).groupBy(F.col("id").alias("log_id"), "user_id", "row_time")
             .agg(F.sum(F.col("n") * sign).alias("actions_24h"),
                  F.sum(F.col("bought") * sign).alias("purchases_24h"), F.max(F.when(now, F.col("last"))).alias("last")))
    changes = read_table(spark, base_dir, "profile_changes").select(
        "user_id", "change_id", "op", "age", "sex", "city_id", "changed_at")
    return asof_join(known, changes, ["user_id"], "row_time", "changed_at", "change_id",
                     ["age", "sex", "city_id"], ends_version=F.col("op") == "d").select(
        "log_id", "user_id", "age", "sex", "city_id", "actions_24h", "purchases_24h",
        F.when(F.col("actions_24h") > 0, F.col("last.action")).alias("last_action"))


IMPRESSION_USER_FEATURES_SQL = """
WITH i AS (SELECT DISTINCT log_id, user_id, row_time FROM ad_impressions),
a AS (SELECT DISTINCT action_id, user_id, action, ingest_time FROM user_actions),
n AS (SELECT i.log_id, count(*) AS actions, count(*) FILTER (action = 'purchase') AS purchases,
             arg_max(action, (ingest_time, action_id)) AS last_action
      FROM i JOIN a ON a.user_id = i.user_id AND a.ingest_time <= i.row_time
       AND a.ingest_time > i.row_time - INTERVAL 24 HOUR GROUP BY i.log_id),
p AS (SELECT i.log_id, arg_max({'age': c.age, 'sex': c.sex, 'city_id': c.city_id}, (changed_at, change_id)) AS v
      FROM i JOIN profile_changes c ON c.user_id = i.user_id AND c.changed_at <= i.row_time GROUP BY i.log_id)
SELECT i.log_id, i.user_id, v.age, v.sex, v.city_id, coalesce(actions, 0) AS actions_24h,
       coalesce(purchases, 0) AS purchases_24h, last_action
FROM i LEFT JOIN n USING (log_id) LEFT JOIN p USING (log_id)
"""
