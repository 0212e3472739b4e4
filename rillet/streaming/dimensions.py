"""Dimensions for stream enrichment that are re-read on a fixed period.

A stream-static join reads its static side once.  When the dimension changes
(a user table, a snapshot that replaces the previous one), micro-batches must
see a copy that is at most ``period`` old.  ``RefreshingDimension`` keeps one
cached copy, loads a new one when the old has expired, and releases the old
copy; jobs call ``get`` at the start of each micro-batch in ``foreachBatch``.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rillet.operators.enrich import enrich
from rillet.sources.topics import parse_json_events, rejected_json_events
from rillet.streaming.jobs import without_copies
from rillet.streaming.sinks import branch_writer


class RefreshingDimension:
    """A dimension loaded by ``load(spark)`` and re-read once it is older
    than ``period_seconds`` on ``clock``."""

    def __init__(self, load: Callable[[SparkSession], DataFrame], period_seconds: float,
                 clock: Callable[[], float] = time.monotonic) -> None:
        self._load, self._period, self._clock = load, period_seconds, clock
        self._df: DataFrame | None = None
        self._loaded_at = 0.0
        self.loads = 0

    def get(self, spark: SparkSession) -> DataFrame:
        now = self._clock()
        if self._df is None or now - self._loaded_at >= self._period:
            fresh = self._load(spark).persist()
            fresh.count()  # materialize before the old copy is dropped
            if self._df is not None:
                self._df.unpersist()
            self._df, self._loaded_at = fresh, now
            self.loads += 1
        return self._df


def cached_profile_names(actions: DataFrame, profiles: RefreshingDimension, out_path: str,
                         checkpoint: str) -> DataStreamWriter:
    """Actions with the user's name from a profile table re-read every period;
    a user missing from the table gives ``''``.  ``profiles`` yields
    ``user_id, user_name``.  Output under ``out_path/actions``."""

    def named(batch: DataFrame) -> DataFrame:
        dim = profiles.get(batch.sparkSession).select(F.col("user_id").alias("_uid"),
                                                      "user_name")
        return enrich(batch.select("action_id", "user_id"), dim, [("user_id", "_uid")], ["user_name"], how="left",
                      default=F.lit(""))

    once = without_copies(actions.select("action_id", "user_id", "ingest_time"))
    return branch_writer(once, {"actions": named}, out_path, checkpoint)


def snapshot_enrich(messages: DataFrame, snapshot: RefreshingDimension, out_path: str,
                    checkpoint: str) -> DataStreamWriter:
    """Parsed topic events with name and age from the latest full snapshot of
    the user table, re-read every period; events of users the snapshot lacks
    are dropped.  Dropped messages go to ``out_path/bad``, enriched events to
    ``out_path/events``.  ``snapshot`` yields ``user_key, user_name,
    user_age``."""
    keys = ["msg_partition", "msg_offset"]

    def events(batch: DataFrame) -> DataFrame:
        dim = snapshot.get(batch.sparkSession).select(F.col("user_key").alias("_key"),
                                                      "user_name", "user_age")
        ev = parse_json_events(batch, "msg_value", keys)
        return enrich(ev, dim, [("user_id", "_key")], ["user_name", "user_age"],
                      how="inner").drop("event_time")

    return branch_writer(messages, {
        "events": events,
        "bad": lambda b: rejected_json_events(b, "msg_value", keys),
    }, out_path, checkpoint)
