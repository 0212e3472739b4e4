"""Jobs over the currency-rate change feed and multi-currency orders.

The rate table reaches us as change-data-capture messages.  They are decoded
into row changes, turned into a version history per currency, and orders are
converted at the rate that was valid at their time with an as-of join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillet.operators.dedup import last_by
from rillet.operators.joins import asof_join, version_intervals
from rillet.sources.tables import read_table
from rillet.sources.topics import RATE_IMAGE, read_cdc, rejected_cdc


def read_rate_changes(spark: SparkSession, base_dir: str,
                      counted: Observation | None = None) -> DataFrame:
    """Row changes (``+I``, ``-U``, ``+U``, ``-D``) of the rate table; the number of
    messages that don't parse goes to ``counted``."""
    feed = read_table(spark, base_dir, "rate_feed")
    return read_cdc(feed, "message", RATE_IMAGE, ["feed_offset"], counted).select(
        "feed_offset", F.col("change_seq").cast("int").alias("change_seq"), "change_kind",
        "currency", "conversion_rate", "source_time")


_CHANGES_SQL = """
WITH m AS (SELECT feed_offset, message::JSON AS j FROM rate_feed WHERE json_valid(message)),
e AS (SELECT feed_offset, j->>'$.op' AS op, j->'$.before' AS b, j->'$.after' AS a,
             to_timestamp(0) + to_milliseconds(CAST(j->>'$.source.ts_ms' AS BIGINT)) AS source_time FROM m),
img AS (
  SELECT feed_offset, 1 AS change_seq, '+I' AS change_kind, a AS im, source_time FROM e
    WHERE op IN ('r', 'c') AND a IS NOT NULL AND json_type(a) = 'OBJECT'
  UNION ALL
  SELECT feed_offset, 1, '-U', b, source_time FROM e
    WHERE op = 'u' AND json_type(b) = 'OBJECT' AND json_type(a) = 'OBJECT'
  UNION ALL
  SELECT feed_offset, 2, '+U', a, source_time FROM e
    WHERE op = 'u' AND json_type(b) = 'OBJECT' AND json_type(a) = 'OBJECT'
  UNION ALL
  SELECT feed_offset, 1, '-D', b, source_time FROM e
    WHERE op = 'd' AND json_type(b) = 'OBJECT'),
changes AS (
  SELECT feed_offset, CAST(change_seq AS INTEGER) AS change_seq, change_kind,
         im->>'$.currency' AS currency,
         CAST(im->>'$.conversion_rate' AS DECIMAL(32,2)) AS conversion_rate, source_time
  FROM img)
"""

READ_RATE_CHANGES_SQL = _CHANGES_SQL + "SELECT * FROM changes"


def bad_rate_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed messages that are not JSON objects, with their offset, for
    counting and quarantine."""
    return rejected_cdc(read_table(spark, base_dir, "rate_feed"), "message", ["feed_offset"])


BAD_RATE_MESSAGES_SQL = """
SELECT feed_offset, message FROM rate_feed
WHERE NOT json_valid(message) OR json_type(message::JSON) <> 'OBJECT'
"""


def current_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rate table as it stands after the whole feed: the last change per
    currency by (source time, offset); a currency whose last change is a
    delete has no row."""
    ch = _rate_changes_for_versions(spark, base_dir)
    last = last_by(ch, ["currency"], [F.col("source_time"), F.col("feed_offset")])
    return last.where(F.col("change_kind") != "-D").select(
        "currency", "conversion_rate", F.col("source_time").alias("updated_at"))


def _rate_changes_for_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_rate_changes(spark, base_dir).where(F.col("change_kind") != "-U")


def rate_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version history per currency: ``valid_from``, ``valid_to`` (null while
    open) and the rate; a delete ends a version without starting one."""
    ch = _rate_changes_for_versions(spark, base_dir)
    v = version_intervals(ch, ["currency"], "source_time", "feed_offset",
                          F.col("change_kind") == "-D", ["conversion_rate"])
    return v.select("currency", "valid_from", "valid_to", "conversion_rate")


_VERSIONS_SQL = """,
last_per_time AS (
  SELECT * FROM (
    SELECT currency, source_time, change_kind AS kind, conversion_rate AS rate,
           row_number() OVER (PARTITION BY currency, source_time ORDER BY feed_offset DESC) AS rn
    FROM changes WHERE change_kind <> '-U') WHERE rn = 1),
seq AS (SELECT *, lead(source_time) OVER (PARTITION BY currency ORDER BY source_time) AS nxt
        FROM last_per_time),
versions AS (SELECT currency, source_time AS valid_from, nxt AS valid_to, rate AS conversion_rate
             FROM seq WHERE kind <> '-D')
"""

RATE_HISTORY_SQL = _CHANGES_SQL + _VERSIONS_SQL + "SELECT * FROM versions"

CURRENT_RATES_SQL = _CHANGES_SQL + _VERSIONS_SQL + """
SELECT currency, conversion_rate, valid_from AS updated_at FROM versions WHERE valid_to IS NULL
"""


def order_currency_conversion(spark: SparkSession, base_dir: str,
                              bucket_seconds: int = 3600) -> DataFrame:
    """Each order with the rate of its currency valid at the order's time, or null."""
    orders = read_table(spark, base_dir, "currency_orders").select(
        "order_id", "price", "currency", "order_time")
    ch = _rate_changes_for_versions(spark, base_dir)
    return asof_join(orders, ch, ["currency"], "order_time", "source_time", "feed_offset",
                     ["conversion_rate"], ends_version=F.col("change_kind") == "-D",
                     how="left", bucket_seconds=bucket_seconds, drop_copies=True)


_CONVERSION_SQL = """,
o AS (SELECT DISTINCT order_id, price, currency, order_time FROM currency_orders),
conv AS (SELECT o.order_id, o.price, o.currency, o.order_time, v.conversion_rate
         FROM o LEFT JOIN versions v ON v.currency = o.currency AND v.valid_from <= o.order_time
           AND (v.valid_to IS NULL OR o.order_time < v.valid_to))
"""

ORDER_CURRENCY_CONVERSION_SQL = _CHANGES_SQL + _VERSIONS_SQL + _CONVERSION_SQL + "SELECT * FROM conv"


def orders_with_rate_inner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with the rate in force at their time; orders without one are dropped.
    A rate in force may be null, and such orders stay."""
    orders = read_table(spark, base_dir, "currency_orders").select(
        "order_id", "price", "currency", "order_time")
    return asof_join(orders, _rate_changes_for_versions(spark, base_dir), ["currency"], "order_time",
                     "source_time", "feed_offset", ["conversion_rate"],
                     ends_version=F.col("change_kind") == "-D", how="inner",
                     bucket_seconds=3600, drop_copies=True).select("order_id", "price", "currency", "conversion_rate", "order_time")


ORDERS_WITH_RATE_INNER_SQL = _CHANGES_SQL + _VERSIONS_SQL + """
SELECT DISTINCT o.order_id, o.price, o.currency, v.conversion_rate, o.order_time
FROM currency_orders o JOIN versions v ON v.currency = o.currency AND v.valid_from <= o.order_time
  AND (v.valid_to IS NULL OR o.order_time < v.valid_to)
"""


def converted_order_totals_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day and currency: orders, converted orders, and the converted total."""
    conv = order_currency_conversion(spark, base_dir)
    ok = F.col("price").isNotNull() & F.col("conversion_rate").isNotNull()
    return (conv.groupBy(F.to_date("order_time").alias("day"), "currency")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count(F.when(ok, F.lit(1))).alias("converted_orders"),
                 F.sum(F.when(ok, F.col("price") * F.col("conversion_rate")))
                 .cast("decimal(38,4)").alias("converted_total")))


CONVERTED_ORDER_TOTALS_PER_DAY_SQL = _CHANGES_SQL + _VERSIONS_SQL + _CONVERSION_SQL + """
SELECT CAST(order_time AS DATE) AS day, currency, count(*) AS orders,
       count(CASE WHEN price IS NOT NULL AND conversion_rate IS NOT NULL THEN 1 END) AS converted_orders,
       CAST(sum(price * conversion_rate) AS DECIMAL(38,4)) AS converted_total
FROM conv GROUP BY ALL
"""


def daily_average_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per currency and day: the mean rate weighted by time, and the opening, closing,
    lowest and highest rate.

    Time without a rate doesn't count.  Rates still in force last until the end of the
    day on which the latest rate of any currency came into force."""
    day = F.expr("interval 1 day")
    v = rate_history(spark, base_dir)
    end = F.date_trunc("day", v.agg(F.max("valid_from")).scalar()) + day
    v = v.where("conversion_rate is not null").withColumn("valid_to", F.coalesce("valid_to", end))
    last = F.timestamp_micros(F.unix_micros("valid_to") - 1)
    v = v.withColumn("day", F.explode(F.sequence(F.to_date("valid_from"), F.to_date(last))))
    start = F.col("day").cast("timestamp")
    since = F.greatest("valid_from", start)
    held = F.unix_micros(F.least("valid_to", start + day)) - F.unix_micros(since)
    v = v.withColumn("since", since).withColumn("held", held)
    rate = F.col("conversion_rate")
    return v.groupBy("currency", "day").agg(
        (F.sum(rate.cast("double") * F.col("held")) / F.sum("held")).alias("mean_rate"),
        F.min_by(rate, "since").alias("open_rate"), F.max_by(rate, "since").alias("close_rate"),
        F.min(rate).alias("low_rate"), F.max(rate).alias("high_rate"))


DAILY_AVERAGE_RATES_SQL = _CHANGES_SQL + _VERSIONS_SQL + """,
closing AS (SELECT date_trunc('day', max(valid_from)) + INTERVAL 1 DAY AS t FROM versions),
s AS (SELECT currency, conversion_rate AS rate, valid_from, coalesce(valid_to, closing.t) AS valid_to
      FROM versions, closing WHERE conversion_rate IS NOT NULL),
d AS (SELECT unnest(generate_series((SELECT date_trunc('day', min(valid_from)) FROM versions),
                                    (SELECT t FROM closing), INTERVAL 1 DAY)) AS day),
p AS (SELECT currency, day, rate, greatest(valid_from, day) AS since,
             epoch_us(least(valid_to, day + INTERVAL 1 DAY)) - epoch_us(greatest(valid_from, day)) AS held
      FROM s JOIN d ON valid_from < day + INTERVAL 1 DAY AND valid_to > day)
SELECT currency, CAST(day AS DATE) AS day, sum(CAST(rate AS DOUBLE) * held) / sum(held) AS mean_rate,
       arg_min(rate, since) AS open_rate, arg_max(rate, since) AS close_rate,
       min(rate) AS low_rate, max(rate) AS high_rate
FROM p GROUP BY ALL
"""
