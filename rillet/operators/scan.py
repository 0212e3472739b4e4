"""Ordered scans per key that stay parallel when one key is huge.

Running aggregates, "previous row" lookups and row positions are usually
written as a window partitioned by the key.  That puts every row of a key in
one task, so a key holding a third of the data holds a third of the job.

``ordered_scan`` splits each key's sequence into buckets of the order (for
example ranges of an arrival id, or hours of event time) and works in three
steps:

1. a per-``(key, bucket)`` summary (sum, max, first row, last row, ...);
2. a prefix over the summaries of each key, ordered by bucket; this window
   holds one row per bucket, not one per event;
3. a window partitioned by ``(key, bucket)`` over the rows themselves, seeded
   with the prefix of the earlier buckets.

The rows are shuffled once, by ``(key, bucket)``, so the largest task holds
one bucket of one key.  The result equals a plain window over the whole key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KINDS = ("sum", "max", "min", "count", "first")


@dataclass(frozen=True)
class Running:
    """A running aggregate ``kind`` of ``expr`` up to each row.

    ``inclusive=False`` aggregates over the rows strictly before the row.
    ``first`` gives the value at the key's first row; ``max``/``min`` accept
    any orderable type, structs included (so an arg-max is a ``max`` over
    ``struct(value, tiebreak, payload...)``).
    """

    name: str
    kind: str
    expr: Column
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.kind not in _KINDS:
            raise ValueError(f"kind must be one of {_KINDS}, got {self.kind!r}")


@dataclass(frozen=True)
class Previous:
    """The value of ``expr`` at the previous row of the key (null on the first)."""

    name: str
    expr: Column


def position(name: str) -> Running:
    """1-based position of the row within its key."""
    return Running(name, "count", F.lit(1))


def _bucket_summary(kind: str, c: Column, order: Column) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "max":
        return F.max(c)
    if kind == "min":
        return F.min(c)
    if kind == "count":
        return F.count(c)
    return F.min_by(F.struct(c.alias("v")), order)


def _prefix(kind: str, s: Column, frame: Window) -> Column:
    if kind in ("sum", "count"):
        return F.sum(s).over(frame)
    if kind == "max":
        return F.max(s).over(frame)
    if kind == "min":
        return F.min(s).over(frame)
    return F.first(s).over(frame)


def _combine(kind: str, before: Column, c: Column, frame: Window) -> Column:
    if kind == "sum":
        local = F.sum(c).over(frame)
        return (F.when(before.isNull(), local)
                .when(local.isNull(), before)
                .otherwise(before + local))
    if kind == "count":
        return F.coalesce(before, F.lit(0)) + F.count(c).over(frame)
    if kind == "max":
        return F.greatest(before, F.max(c).over(frame))
    if kind == "min":
        return F.least(before, F.min(c).over(frame))
    return F.coalesce(before, F.first(F.struct(c.alias("v"))).over(frame))["v"]


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    running: Sequence[Running] = (),
    previous: Sequence[Previous] = (),
    drop_copies: bool = False,
) -> DataFrame:
    """Add running aggregates and previous-row values per key, in ``order``.

    ``keys`` are non-null column names (an empty list scans the whole table
    as one sequence).  ``order`` lists ascending expressions ending in one that
    is unique within a key.  ``bucket`` must never decrease along ``order``
    within a key; it bounds the size of the largest task.

    ``drop_copies=True`` removes rows that are exact copies of another.  The
    copies of a row share its key and bucket, so they are dropped inside the
    one shuffle by ``(key, bucket)`` the scan needs anyway, instead of in a
    shuffle of their own.
    """
    keys = list(keys)
    # ``base`` feeds both the bucket summaries and the rows.  Keys are filtered
    # and the bucket made non-null up front, so Spark infers no extra null
    # filter on one side only; the two uses stay identical and share one scan
    # and one shuffle.
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    base = df.withColumn("_bkt", F.coalesce(bucket.cast("long"), F.lit(0).cast("long")))
    if drop_copies:
        base = base.repartition(*keys, "_bkt").distinct()
    order_cols = []
    for j, o in enumerate(order):
        base = base.withColumn(f"_o{j}", o)
        order_cols.append(f"_o{j}")
    for i, r in enumerate(running):
        base = base.withColumn(f"_r{i}", r.expr)
    for i, p in enumerate(previous):
        base = base.withColumn(f"_p{i}", F.struct(p.expr.alias("v")))
    order_struct = F.struct(*[F.col(c) for c in order_cols])

    # 1. one summary row per (key, bucket)
    summary_aggs = [
        _bucket_summary(r.kind, F.col(f"_r{i}"), order_struct).alias(f"_s{i}")
        for i, r in enumerate(running)
    ] + [
        F.max_by(F.col(f"_p{i}"), order_struct).alias(f"_l{i}")
        for i, _ in enumerate(previous)
    ]
    summary = base.groupBy(*keys, "_bkt").agg(*summary_aggs)

    # 2. prefix over the earlier buckets of the key
    by_bucket = (Window.partitionBy(*keys) if keys else Window).orderBy("_bkt")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    prefix_cols = [
        _prefix(r.kind, F.col(f"_s{i}"), earlier).alias(f"_q{i}")
        for i, r in enumerate(running)
    ] + [
        F.lag(f"_l{i}").over(by_bucket).alias(f"_m{i}")
        for i, _ in enumerate(previous)
    ]
    prefix = summary.select(*keys, "_bkt", *prefix_cols)

    # 3. the rows, per (key, bucket), seeded with the prefix
    rows = base.join(prefix, on=[*keys, "_bkt"], how="left")
    in_bucket = Window.partitionBy(*keys, "_bkt").orderBy(*order_cols)
    upto = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    before = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    out = [
        _combine(r.kind, F.col(f"_q{i}"), F.col(f"_r{i}"),
                 upto if r.inclusive else before).alias(r.name)
        for i, r in enumerate(running)
    ] + [
        F.coalesce(F.lag(f"_p{i}").over(in_bucket), F.col(f"_m{i}"))["v"].alias(p.name)
        for i, p in enumerate(previous)
    ]
    return rows.select(*[F.col(c) for c in df.columns], *out)


def id_bucket(col: str, width: int) -> Column:
    """Bucket of an integer order column: ``floor(col / width)``."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def time_bucket(col: str, seconds: int) -> Column:
    """Bucket of a timestamp column in whole ``seconds`` since the epoch."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(seconds * 1_000_000)).cast("long")
