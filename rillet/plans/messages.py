"""Jobs over the JSON event topic (``action_messages``) and profile snapshots."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rillet.operators.enrich import enrich
from rillet.operators.joins import interval_lookup
from rillet.operators.lookup import Store, lookup_enrich
from rillet.operators.scan import Running, ordered_scan, time_bucket
from rillet.operators.windows import tumble
from rillet.plans.profiles import latest_snapshot, snapshots
from rillet.sources.tables import read_table
from rillet.sources.topics import parse_json_events, rejected_json_events

MESSAGE_KEYS = ["msg_partition", "msg_offset"]
#: The order in which messages arrive.
ARRIVAL = ["msg_time", *MESSAGE_KEYS]
#: How far the watermark stays behind the latest event.
LATENESS = datetime.timedelta(seconds=5)


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "action_messages")


def parse_action_messages(spark: SparkSession, base_dir: str,
                          counted: Observation | None = None) -> DataFrame:
    """Typed events from the topic; bad messages dropped (their number goes to
    ``counted``), a missing product id is 0."""
    return parse_json_events(messages(spark, base_dir), "msg_value", MESSAGE_KEYS, counted=counted)


def parse_action_messages_strict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed events from the topic; messages without a usable product id dropped."""
    return parse_json_events(messages(spark, base_dir), "msg_value", MESSAGE_KEYS,
                             product_required=True)


def bad_action_messages(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """The messages the parsers drop, with partition, offset, text and reason."""
    return rejected_json_events(messages(spark, base_dir), "msg_value", MESSAGE_KEYS,
                                product_required=strict)


_PARSE_SQL = """
WITH m AS (SELECT msg_partition, msg_offset, msg_value::JSON AS j FROM action_messages
           WHERE json_valid(msg_value) AND json_type(msg_value::JSON) = 'OBJECT'),
f AS (SELECT msg_partition, msg_offset, j->>'$.userID' AS user_id,
             j->>'$.eventTime' AS event_time_text, j->>'$.eventType' AS event_type,
             j->>'$.productID' AS pid, json_type(j, '$.productID') AS ptype
      FROM m),
g AS (SELECT *, try_cast(pid AS INTEGER) AS pint,
             ptype IS NULL OR ptype = 'NULL'
               OR (ptype IN ('UBIGINT', 'BIGINT', 'VARCHAR') AND regexp_full_match(pid, '[+-]?[0-9]+')
                   AND try_cast(pid AS INTEGER) IS NOT NULL) AS ok
      FROM f)
SELECT msg_partition, msg_offset, user_id, event_time_text,
       CAST(try_strptime(event_time_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMPTZ) AS event_time,
       event_type, coalesce(pint, 0) AS product_id
FROM g WHERE ok
"""

PARSE_ACTION_MESSAGES_SQL = _PARSE_SQL
BAD_ACTION_MESSAGES_SQL = """
SELECT m.msg_partition, m.msg_offset, m.msg_value,
       CASE WHEN json_valid(m.msg_value) AND json_type(m.msg_value::JSON) = 'OBJECT'
            THEN 'productID is not an integer' ELSE 'not a JSON object' END AS reason
FROM action_messages m
ANTI JOIN (""" + _PARSE_SQL + """) p USING (msg_partition, msg_offset)
"""
PARSE_ACTION_MESSAGES_STRICT_SQL = _PARSE_SQL.replace(
    "FROM g WHERE ok", "FROM g WHERE ok AND pint IS NOT NULL")


def message_event_type_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per one-minute event-time window and event type: events and distinct users."""
    ev = parse_action_messages(spark, base_dir).where(F.col("event_time").isNotNull())
    return tumble(ev, "event_time", "1 minute", ["event_type"],
                  [F.count(F.lit(1)).alias("events"),
                   F.count_distinct("user_id").alias("users")]).drop("window_end")


MESSAGE_EVENT_TYPE_MINUTES_SQL = """
WITH p AS (""" + _PARSE_SQL + """)
SELECT date_trunc('minute', event_time) AS window_start, event_type, count(*) AS events,
       count(DISTINCT user_id) AS users
FROM p WHERE event_time IS NOT NULL GROUP BY ALL
"""


def counted_in_time(events: DataFrame, seen: Column | None = None,
                    seconds_per_task: int = 600) -> DataFrame:
    """Events whose one-minute window was still open when they arrived, with ``_minute``.

    The watermark at an event is the latest event time among those that arrived before
    it, less five seconds, so it doesn't depend on how events are grouped into batches.
    ``seen`` is the latest event time before all of ``events``."""
    scan = ordered_scan(events, [], [F.col(c) for c in ARRIVAL], time_bucket("msg_time", seconds_per_task),
                        running=[Running("_seen", "max", F.col("event_time"), inclusive=False)])
    latest = F.col("_seen") if seen is None else F.greatest("_seen", seen)
    minute = F.date_trunc("minute", "event_time")
    closed = minute + F.expr("interval 1 minute") <= latest - F.lit(LATENESS)
    return scan.withColumn("_minute", minute).where(~F.coalesce(closed, F.lit(False)))


def message_event_type_minutes_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-minute events and users by type as a stream emits them: an event that comes
    after the watermark closed its minute is left out."""
    ev = parse_json_events(messages(spark, base_dir), "msg_value", ARRIVAL).where(
        F.col("event_time").isNotNull())
    return counted_in_time(ev).groupBy(F.col("_minute").alias("window_start"), "event_type").agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users"))


MESSAGE_EVENT_TYPE_MINUTES_STREAM_SQL = """
WITH p AS (""" + _PARSE_SQL + """),
e AS (SELECT p.*, m.msg_time FROM p JOIN action_messages m USING (msg_partition, msg_offset)
      WHERE event_time IS NOT NULL),
w AS (SELECT *, date_trunc('minute', event_time) AS window_start,
             max(event_time) OVER (ORDER BY msg_time, msg_partition, msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM e)
SELECT window_start, event_type, count(*) AS events, count(DISTINCT user_id) AS users FROM w
WHERE seen IS NULL OR window_start + INTERVAL 1 MINUTE > seen - INTERVAL 5 SECOND GROUP BY ALL
"""


def message_snapshot_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed events with name and age from the snapshot in force at the
    message time; events of users that snapshot lacks are dropped.

    Each snapshot replaces the whole dimension, so this is not a per-user
    as-of join: the snapshot in force is chosen per event from the list of
    snapshot times (an empty snapshot still counts), then the user is looked
    up in that snapshot only.
    """
    ev = parse_json_events(messages(spark, base_dir), "msg_value", [*MESSAGE_KEYS, "msg_time"])
    snaps = snapshots(spark, base_dir)
    # each snapshot is in force from its time until the next snapshot's
    periods = (snaps.select("snapshot_id", "taken_at").distinct()
               .withColumn("_until", F.lead("taken_at").over(
                   Window.orderBy("taken_at", "snapshot_id")))
               .withColumn("_in_force", F.col("snapshot_id")))
    in_force = interval_lookup(ev, "msg_time", periods, "taken_at", "_until", ["_in_force"])
    dim = snaps.select(F.col("snapshot_id").alias("_sid"), F.col("user_key").alias("_key"),
                       "user_name", "user_age")
    out = enrich(in_force, dim, [("_in_force", "_sid"), ("user_id", "_key")],
                 ["user_name", "user_age"], how="inner")
    return out.select(*MESSAGE_KEYS, "user_id", "event_time_text", "event_type", "product_id",
                      "user_name", "user_age")


MESSAGE_SNAPSHOT_ENRICH_SQL = """
WITH p AS (""" + _PARSE_SQL + """),
e AS (SELECT p.*, m.msg_time FROM p JOIN action_messages m USING (msg_partition, msg_offset)),
s AS (SELECT DISTINCT snapshot_id, user_key, user_name, user_age, taken_at FROM profile_snapshots),
t AS (SELECT snapshot_id, taken_at, lead(taken_at) OVER (ORDER BY taken_at, snapshot_id) AS until
      FROM (SELECT DISTINCT snapshot_id, taken_at FROM s))
SELECT e.msg_partition, e.msg_offset, e.user_id, e.event_time_text, e.event_type, e.product_id,
       s.user_name, s.user_age
FROM e JOIN t ON e.msg_time >= t.taken_at AND (t.until IS NULL OR e.msg_time < t.until)
JOIN s ON s.snapshot_id = t.snapshot_id AND s.user_key = e.user_id
"""


def messages_from_age_store(events: DataFrame, open_store: Callable[[], Store],
                            capacity: int = 10, timeout: float = 0.5) -> DataFrame:
    """Add ``age`` by point lookups of ``user_id`` in a document service.  A
    lookup without an answer after ``timeout`` seconds is sent once more and
    then gives null, as a miss does.  Events keep their order per partition."""
    return lookup_enrich(events, "user_id", open_store, "age int", capacity=capacity,
                         timeout=timeout, retries=1, on_timeout={})


def message_age_lookup_retry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Strictly parsed events with the user's age from the latest snapshot
    store, looked up by user id; misses give null.  The snapshot is a table, so
    one join answers all lookups (``messages_from_age_store`` asks a service)."""
    ev = parse_action_messages_strict(spark, base_dir)
    store = latest_snapshot(spark, base_dir).select(F.col("user_key").alias("_key"),
                                                    F.col("user_age").alias("age"))
    return enrich(ev, store, [("user_id", "_key")], ["age"], how="left") \
        .select(*MESSAGE_KEYS, "user_id", "event_type", "product_id", "age")


MESSAGE_AGE_LOOKUP_RETRY_SQL = """
WITH p AS (""" + PARSE_ACTION_MESSAGES_STRICT_SQL + """),
s AS (SELECT DISTINCT user_key, user_age FROM profile_snapshots
      WHERE snapshot_id = (SELECT max(snapshot_id) FROM profile_snapshots))
SELECT p.msg_partition, p.msg_offset, p.user_id, p.event_type, p.product_id, s.user_age AS age
FROM p LEFT JOIN s ON s.user_key = p.user_id
"""
