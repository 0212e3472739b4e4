"""Consecutive-event patterns over ordered sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.scan import Previous, Running, ordered_scan


def adjacent_pairs(df: DataFrame, keys: Sequence[str], order: str, predicate: Column,
                   carry: Sequence[str], bucket: Column, same: Sequence[str] = (),
                   drop_copies: bool = False) -> DataFrame:
    """Every two rows adjacent in ``order`` (per key; the whole table when
    ``keys`` is empty) that both satisfy ``predicate``.  Matches overlap:
    three matching rows in a row give two pairs.

    ``same`` lists columns that must also be equal on both rows (for example
    the user, when adjacency is over the whole stream).  Output: keys, then
    ``first_<c>``/``second_<c>`` for each ``carry`` column, plus the ``same``
    columns.
    """
    keys = list(keys)
    cols = list(dict.fromkeys([*carry, *same]))
    here = F.struct(predicate.alias("_hit"), *[F.col(c) for c in cols])
    s = ordered_scan(df.withColumn("_here", here), keys, [F.col(order)], bucket,
                     previous=[Previous("_prev", F.col("_here"))], drop_copies=drop_copies)
    cond = F.col("_here._hit") & F.coalesce(F.col("_prev._hit"), F.lit(False))
    for c in same:
        cond = cond & (F.col(f"_prev.{c}") == F.col(f"_here.{c}"))
    return s.where(cond).select(
        *keys, *[F.col(c) for c in same if c not in keys],
        *[F.col(f"_prev.{c}").alias(f"first_{c}") for c in carry],
        *[F.col(f"_here.{c}").alias(f"second_{c}") for c in carry])


def runs(df: DataFrame, keys: Sequence[str], order: str, predicate: Column, min_length: int,
         bucket: Column, drop_copies: bool = False) -> DataFrame:
    """Maximal runs of consecutive rows (per key, in ``order``) satisfying
    ``predicate``, of at least ``min_length`` rows.

    Gaps and islands: a run is identified by the number of non-matching rows
    before it, a running count.  Output: keys, ``first_<order>``,
    ``last_<order>``, ``run_length``.
    """
    keys = list(keys)
    s = ordered_scan(df.withColumn("_hit", predicate), keys, [F.col(order)], bucket,
                     running=[Running("_island", "count",
                                      F.when(~F.col("_hit"), F.lit(1)))],
                     drop_copies=drop_copies)
    return (s.where("_hit").groupBy(*keys, "_island")
            .agg(F.min(order).alias(f"first_{order}"), F.max(order).alias(f"last_{order}"),
                 F.count(F.lit(1)).alias("run_length"))
            .where(F.col("run_length") >= min_length)
            .drop("_island"))


def funnel(df: DataFrame, keys: Sequence[str], time: str, first: Column, then: Column,
           last: Column) -> DataFrame:
    """How far each key got through three steps in order, other events in between allowed.

    Returns one row per key with a ``first`` event: the keys and ``steps``, 2 if a ``then``
    event came at or after it, 3 if a ``last`` event came at or after such a ``then``
    event.  The three conditions must exclude each other.

    Only the earliest ``first`` and the latest ``last`` event matter, so events are reduced
    before the shuffle and no key gathers its events in one task.  Where the earliest and
    latest ``then`` events leave open whether one lies in between, those of that
    key are looked at again."""
    keys = list(keys)
    steps = df.where(first | then | last).select(
        *keys, F.when(first, F.col(time)).alias("_first"), F.when(then, F.col(time)).alias("_then"),
        F.when(last, F.col(time)).alias("_last"))
    ends = steps.groupBy(*keys).agg(
        F.min("_first").alias("_from"), F.max("_last").alias("_to"),
        F.min("_then").alias("_low"), F.max("_then").alias("_high")).where("_from is not null")
    done = F.expr("_low between _from and _to or _high between _from and _to")
    # The earliest is too early and the latest too late: any other may fit.
    ends = ends.withColumn("_open", F.expr("coalesce(_low < _from and _high > _to and _from <= _to, false)"))
    fits = (steps.where("_then is not null").join(ends.where("_open"), keys)
            .where("_then between _from and _to").select(*keys).distinct().withColumn("_fits", F.lit(True)))
    return ends.join(fits, keys, "left").select(
        *keys, F.when(F.coalesce(done, F.lit(False)) | F.col("_fits").isNotNull(), 3)
        .when(F.col("_high") >= F.col("_from"), 2).otherwise(1).alias("steps"))
