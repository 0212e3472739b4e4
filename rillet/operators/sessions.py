"""Visits: a key's events cut wherever the gap to the one before is too long."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.scan import time_bucket

#: Width of the time slices that one task handles per key.
SLICE_SECONDS = 6 * 3600


def sessions(df: DataFrame, keys: Sequence[str], time: str, gap_seconds: int,
             sums: Mapping[str, Column], slice_seconds: int = SLICE_SECONDS,
             drop_copies: bool = False) -> DataFrame:
    """One row per session: keys, ``session_start``, ``session_end`` and ``sums``.

    A session starts where more than ``gap_seconds`` lie between an event and the
    key's event before it; it ends with its last event and may last for days.  ``sums``
    maps column names to what each event adds.

    Events are first cut into pieces within time slices, so a very active key is
    spread over tasks.  Pieces of one key lie a gap or a slice apart, so their
    number depends on the time covered, not on the number of events, and merging
    them moves little.  ``drop_copies`` removes rows that are exact copies."""
    keys = list(keys)
    rows = df.withColumn("_slice", time_bucket(time, slice_seconds))
    # One shuffle serves the removal of copies, the window and the pieces.
    rows = rows.repartition(*keys, "_slice")
    if drop_copies:
        rows = rows.distinct()

    def numbered(rows: DataFrame, by: list[str], start: str, end: str) -> DataFrame:
        """Number the sessions of each group in ``_no``."""
        order = Window.partitionBy(*by).orderBy(start, end)
        wait = F.unix_micros(start) - F.unix_micros(F.lag(end).over(order))
        return rows.withColumn("_new", (wait > gap_seconds * 1_000_000).cast("int")).withColumn(
            "_no", F.coalesce(F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)),
                              F.lit(0)))

    pieces = numbered(rows, [*keys, "_slice"], time, time).groupBy(*keys, "_slice", "_no").agg(
        F.min(time).alias("session_start"), F.max(time).alias("session_end"),
        *(F.sum(value).alias(name) for name, value in sums.items()))
    return (numbered(pieces.drop("_no"), keys, "session_start", "session_end").groupBy(*keys, "_no")
            .agg(F.min("session_start").alias("session_start"),
                 F.max("session_end").alias("session_end"),
                 *(F.sum(name).alias(name) for name in sums)).drop("_no"))
