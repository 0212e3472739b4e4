"""Stream-style joins on tables: regular, interval, as-of and lateral.

Regular and interval joins are Spark equi-joins with a residual time range,
so they shuffle both sides once on the key; interval bounds are inclusive.

The as-of join gives each fact the version of its key that was current at the
fact's time.  The versions become intervals, and facts join the interval of
their key that holds their time.  Facts are read once and no step needs all
facts of a key, or of a key and hour, in one task: a small history is
broadcast, and with a large one adaptive execution splits a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[tuple[str, str]],
    left_time: str,
    right_time: str,
    lower_seconds: float,
    upper_seconds: float,
    how: str = "inner",
) -> DataFrame:
    """Join rows with equal keys where
    ``left_time + lower <= right_time <= left_time + upper`` (inclusive).

    ``on`` pairs a left column with a right column; the two sides should
    carry distinct column names.  ``how`` is any Spark join type; outer joins
    pad the rows of a side that found no partner in its range.
    """
    cond = None
    for lc, rc in on:
        c = left[lc] == right[rc]
        cond = c if cond is None else cond & c
    lo = left[left_time] + F.make_dt_interval(secs=F.lit(float(lower_seconds)))
    hi = left[left_time] + F.make_dt_interval(secs=F.lit(float(upper_seconds)))
    cond = cond & (right[right_time] >= lo) & (right[right_time] <= hi)
    return left.join(right, cond, how)


def asof_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    fact_time: str,
    version_time: str,
    version_order: str,
    values: Sequence[str],
    ends_version: Column | None = None,
    how: str = "left",
    bucket_seconds: int | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Attach to each fact the ``values`` of the latest version of its key with
    ``version_time <= fact_time``.

    Versions with equal times are ordered by ``version_order``; the largest
    wins, and a version at exactly the fact's time applies.  Rows for which
    ``ends_version`` is true are tombstones: they end the current version
    without starting one, so facts in the gap find no version.  A version
    whose value is null yields null, never an older value.

    ``how='left'`` keeps every fact (values null when there is no version);
    ``how='inner'`` drops facts without one.  Facts with a null key never
    match.  ``keys`` must have the same names on both sides.

    ``drop_copies=True`` removes facts that are exact copies of another.  For
    keys with many versions, ``bucket_seconds`` makes a fact meet only the
    versions in force within its time bucket.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    known = versions.where(F.col(version_time).isNotNull())
    history = version_intervals(known, keys, version_time, version_order,
                                F.lit(False) if ends_version is None else ends_version, values)
    return interval_lookup(facts.distinct() if drop_copies else facts, fact_time, history,
                           "valid_from", "valid_to", values, bucket_seconds, keys, how)


def version_intervals(
    changes: DataFrame,
    keys: Sequence[str],
    time: str,
    order: str,
    ends_version: Column,
    values: Sequence[str],
) -> DataFrame:
    """Version history of a keyed change stream.

    Changes are ordered per key by ``(time, order)``; when several share a
    time only the last counts.  Every change that is not a tombstone starts a
    version at its time, valid until the next change of the key (version or
    tombstone); ``valid_to`` is null for the open version.  The change feed
    of a slowly changing dimension is small per key, so a window per key is
    bounded.
    """
    keys = list(keys)
    last_per_time = (changes
                     .withColumn("_dead", ends_version)
                     .groupBy(*keys, time)
                     .agg(F.max_by(F.struct(*[F.col(c) for c in values], "_dead"),
                                   F.struct(order)).alias("_c")))
    w = Window.partitionBy(*keys).orderBy(time)
    return (last_per_time
            .withColumn("valid_to", F.lead(time).over(w))
            .where(~F.col("_c._dead"))
            .select(*keys, F.col(time).alias("valid_from"), "valid_to",
                    *[F.col("_c")[c].alias(c) for c in values]))


def interval_lookup(
    facts: DataFrame,
    fact_time: str,
    intervals: DataFrame,
    start: str,
    end: str,
    values: Sequence[str],
    bucket_seconds: int | None = 86400,
    keys: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Attach to each fact the ``values`` of the interval ``[start, end)`` with
    equal ``keys`` that holds its time; a null ``end`` is open.

    The intervals of a key must not overlap.  Facts in no interval are dropped,
    or get nulls with ``how='left'``.  With ``bucket_seconds`` each interval is
    copied into the time buckets it covers and facts join on their own bucket,
    with the range test as a residual.  Facts later than the start of the last
    interval count to its bucket, so open intervals need no end.
    """
    iv = intervals.select(F.col(start).alias("_start"), F.col(end).alias("_end"),
                          *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                          *[F.col(v).alias(f"_value{i}") for i, v in enumerate(values)])
    f = facts
    same = [F.col(k) == F.col(f"_key{i}") for i, k in enumerate(keys)]
    if bucket_seconds is not None:
        def bucket(time: str) -> Column:
            return F.floor(F.unix_micros(time) / F.lit(bucket_seconds * 1_000_000)).cast("long")

        last = iv.agg(F.max(bucket("_start"))).scalar()
        iv = iv.withColumn("_bucket", F.explode(F.sequence(
            bucket("_start"), F.least(bucket("_end"), last))))
        f = f.withColumn("_at", F.least(bucket(fact_time), last))
        same.append(F.col("_at") == F.col("_bucket"))
    held = ((F.col(fact_time) >= F.col("_start"))
            & (F.col("_end").isNull() | (F.col(fact_time) < F.col("_end"))))
    return f.join(iv, reduce(and_, same, held), how).select(
        *facts.columns, *[F.col(f"_value{i}").alias(v) for i, v in enumerate(values)])
