"""Jobs on the way users take through the shop: visits, purchase funnel, left carts,
return on later days, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.baskets import bought_with
from rillet.operators.patterns import funnel
from rillet.operators.sessions import SLICE_SECONDS, sessions
from rillet.plans.actions import action_rows, is_purchase

VISIT_GAP_SECONDS = 30 * 60


def user_sessions(spark: SparkSession, base_dir: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Visits of each user: start, end, actions, purchases and money spent.

    More than 30 minutes without an action end a visit."""
    a = action_rows(spark, base_dir, "user_id", "event_time", "action", "amount")
    spent = F.coalesce(F.when(is_purchase(), F.col("amount")), F.lit(0))
    return sessions(a, ["user_id"], "event_time", VISIT_GAP_SECONDS,
                    {"actions": F.lit(1), "purchases": is_purchase().cast("int"), "spent": spent},
                    slice_seconds, drop_copies=True)


USER_SESSIONS_SQL = """
WITH a AS (SELECT DISTINCT action_id, user_id, event_time, action, amount FROM user_actions),
s AS (SELECT *, coalesce(event_time - lag(event_time) OVER w > INTERVAL 30 MINUTE, false) AS new
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY event_time, action_id)),
n AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY event_time, action_id) AS no FROM s)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS actions, count(*) FILTER (action = 'purchase') AS purchases,
       CAST(coalesce(sum(amount) FILTER (action = 'purchase'), 0) AS BIGINT) AS spent
FROM n GROUP BY user_id, no
"""


def product_purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per product, the users who viewed it, then put it in the cart, then bought it."""
    a = action_rows(spark, base_dir, "user_id", "sku_id", "event_time", "action",
                    where=F.col("sku_id").isNotNull())
    users = funnel(a, ["sku_id", "user_id"], "event_time",
                   *(F.col("action") == step for step in ("view", "cart", "purchase")))
    return users.groupBy("sku_id").agg(
        F.count("*").alias("viewers"), F.count_if(F.col("steps") >= 2).alias("carters"),
        F.count_if(F.col("steps") == 3).alias("buyers"))


PRODUCT_PURCHASE_FUNNEL_SQL = """
WITH v AS (SELECT sku_id, user_id, min(event_time) AS t FROM user_actions
           WHERE action = 'view' AND sku_id IS NOT NULL GROUP BY ALL),
c AS (SELECT v.sku_id, v.user_id, min(a.event_time) AS t FROM v JOIN user_actions a
      ON a.sku_id = v.sku_id AND a.user_id = v.user_id AND a.action = 'cart' AND a.event_time >= v.t
      GROUP BY ALL),
b AS (SELECT DISTINCT c.sku_id, c.user_id FROM c JOIN user_actions a
      ON a.sku_id = c.sku_id AND a.user_id = c.user_id AND a.action = 'purchase' AND a.event_time >= c.t)
SELECT v.sku_id, count(*) AS viewers, count(c.user_id) AS carters, count(b.user_id) AS buyers
FROM v LEFT JOIN c ON c.sku_id = v.sku_id AND c.user_id = v.user_id
LEFT JOIN b ON b.sku_id = v.sku_id AND b.user_id = v.user_id GROUP BY v.sku_id
"""


def abandoned_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products put in the cart and not bought within 24 hours.

    Carts younger than that, counted from the latest action, aren't judged yet.  Each
    cart looks for the first purchase at or after it in one pass over the user's actions
    on the product, split by day so that no task holds all of them."""
    day = 24 * 3600 * 1_000_000
    a = action_rows(spark, base_dir, "user_id", "sku_id", "event_time", "action", "amount")
    now = a.agg(F.max(F.unix_micros("event_time")).alias("t"))
    a = a.where(F.col("sku_id").isNotNull()).withColumn("at", F.unix_micros("event_time"))
    carts = (a.where("action = 'cart'").distinct().where(F.col("at") < now.scalar() - day)
             .withColumn("day", F.expr(f"at div {day}")))
    # A purchase settles carts of its own day and of the day before it.  Per day the
    # earliest matters to the day before, so that one travels alone.
    bought = a.where(is_purchase()).withColumn("day", F.expr(f"at div {day}"))
    keys = ["user_id", "sku_id", "day"]
    next_day = (bought.groupBy(*keys).agg(F.min("at").alias("next_at"))
                .withColumn("day", F.col("day") - 1))
    last = bought.groupBy(*keys).agg(F.max("at").alias("last_at"))
    return (carts.join(last, keys, "left").join(next_day, keys, "left")
            .where("coalesce(last_at < at, true)").where(f"coalesce(next_at > at + {day}, true)")
            .select("action_id", "user_id", "sku_id", F.col("event_time").alias("cart_time"), "amount"))


ABANDONED_CARTS_SQL = """
SELECT DISTINCT c.action_id, c.user_id, c.sku_id, c.event_time AS cart_time, c.amount FROM user_actions c
ANTI JOIN (SELECT * FROM user_actions WHERE action = 'purchase') p
  ON p.user_id = c.user_id AND p.sku_id = c.sku_id
     AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 24 HOUR
WHERE c.action = 'cart' AND c.sku_id IS NOT NULL
  AND c.event_time < (SELECT max(event_time) FROM user_actions) - INTERVAL 24 HOUR
"""


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users who first came on a day, how many were active each number of days later.

    A user's days are collected before the shuffle, so a busy user is no larger than others."""
    a = action_rows(spark, base_dir, "user_id", "event_time")
    last_day = F.to_date(a.agg(F.max("event_time")).scalar())
    days = a.groupBy("user_id").agg(F.to_date(F.min("event_time")).alias("first_day"),
                                    F.collect_set(F.to_date("event_time")).alias("days"))
    active = (days.select("first_day", F.explode("days").alias("day"))
              .groupBy("first_day", F.date_diff("day", "first_day").alias("later"))
              .agg(F.count("*").alias("n")))
    cohorts = active.groupBy("first_day").agg(
        F.map_from_entries(F.collect_list(F.struct("later", "n"))).alias("active"))
    return cohorts.select(
        "first_day", F.explode(F.sequence(F.lit(0), F.date_diff(last_day, "first_day"))).alias("days_later"),
        F.try_element_at("active", F.lit(0)).alias("users"), "active").withColumn(
        "active", F.coalesce(F.try_element_at("active", "days_later"), F.lit(0)))


USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM user_actions),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id),
c AS (SELECT first_day, count(*) AS users FROM f GROUP BY first_day),
n AS (SELECT first_day, users, unnest(range(0, (SELECT max(day) FROM d) - first_day + 1)) AS later FROM c)
SELECT n.first_day, CAST(later AS INTEGER) AS days_later, users,
       (SELECT count(*) FROM f JOIN d USING (user_id)
        WHERE f.first_day = n.first_day AND d.day = n.first_day + CAST(later AS INTEGER)) AS active
FROM n
"""


def products_bought_together(spark: SparkSession, base_dir: str, most: int = 10) -> DataFrame:
    """For each product the ten others that most baskets hold as well.

    A basket is what a user bought on one day."""
    bought = action_rows(spark, base_dir, "user_id", "sku_id", "event_time",
                         where=is_purchase() & F.col("sku_id").isNotNull())
    items = bought.select("user_id", F.to_date("event_time").alias("day"), "sku_id").distinct()
    return bought_with(items, ["user_id", "day"], "sku_id", most)


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day, sku_id FROM user_actions
           WHERE action = 'purchase' AND sku_id IS NOT NULL),
p AS (SELECT x.sku_id, y.sku_id AS other_sku_id, count(*) AS baskets
      FROM b x JOIN b y ON x.user_id = y.user_id AND x.day = y.day AND x.sku_id <> y.sku_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY baskets DESC, other_sku_id) AS rank FROM p)
SELECT sku_id, CAST(rank AS INTEGER) AS rank, other_sku_id, baskets FROM r WHERE rank <= 10
"""
