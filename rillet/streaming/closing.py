"""Windows closed by a watermark that moves with every event.

Spark moves its watermark between micro-batches, so which late events count depends on
how a stream was cut into batches.  Here lateness is judged event by event in order of
arrival: the result is the same for any batches, and after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rillet.plans.messages import ARRIVAL, LATENESS, MESSAGE_KEYS, counted_in_time
from rillet.sources.topics import parse_json_events, rejected_json_events
from rillet.streaming.sinks import latest_version_before, read_merged

OPEN = "window_start timestamp, event_type string, user_id string, n long, seen timestamp"


def minutes(counts: DataFrame) -> DataFrame:
    """Events and users per minute and type, from counts per user."""
    return counts.where("n > 0").groupBy("window_start", "event_type").agg(
        F.sum("n").alias("events"), F.count("user_id").alias("users"))


def message_event_type_minutes(messages: DataFrame, out_path: str,
                               checkpoint: str) -> DataStreamWriter:
    """One-minute counts of topic events by type, each minute written once to
    ``out_path/minutes`` when an event shows that it is over; malformed messages go to
    ``out_path/bad``.

    Micro-batches must follow the order of arrival.  Between them only the counts of
    open minutes and the latest event time are kept (``out_path/open``), as version ``n``
    for batch ``n``, so a batch that is run again writes the same."""
    root = out_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = parse_json_events(batch, "msg_value", ARRIVAL).where("event_time is not null")
        kept = latest_version_before(spark, f"{root}/open", batch_id)
        kept = spark.createDataFrame([], OPEN) if kept is None else kept
        before = kept.agg(F.max("seen")).first()[0]
        latest = events.agg(F.max("event_time")).first()[0]
        latest = max((t for t in (before, latest) if t is not None), default=None)
        new = counted_in_time(events, F.lit(before).cast("timestamp")).select(
            F.col("_minute").alias("window_start"), "event_type", "user_id", F.lit(1).alias("n"))
        counts = (kept.where("n > 0").drop("seen").union(new)
                  .groupBy("window_start", "event_type", "user_id").agg(F.sum("n").alias("n")))
        over = F.lit(False) if latest is None else (
            F.col("window_start") + F.expr("interval 1 minute") <= F.lit(latest - LATENESS))
        # A row without events carries the latest event time on.
        mark = spark.range(1).select(*(F.lit(None).cast(c.split()[1]).alias(c.split()[0])
                                       for c in OPEN.split(", ")[:3]), F.lit(0).cast("long").alias("n"))
        (counts.where(~over).union(mark).withColumn("seen", F.lit(latest).cast("timestamp"))
         .write.mode("overwrite").parquet(f"{root}/open/version={batch_id}"))
        minutes(counts.where(over)).write.mode("overwrite").parquet(f"{root}/minutes/batch_id={batch_id}")
        rejected_json_events(batch, "msg_value", MESSAGE_KEYS).write.mode("overwrite").parquet(
            f"{root}/bad/batch_id={batch_id}")

    return (messages.writeStream.outputMode("append").foreachBatch(write)
            .option("checkpointLocation", checkpoint))


def open_minutes(spark: SparkSession, out_path: str) -> DataFrame:
    """The minutes that are not over yet, as they stand; at the end of a stream, the rest."""
    return minutes(read_merged(spark, f"{out_path.rstrip('/')}/open"))
