"""Keyed aggregates.

All of these are hash aggregates that Spark splits into a partial (map-side)
and a final step, so a hot key costs one row per task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def int_div(total: Column, count: Column) -> Column:
    """Integer division truncated toward zero (``-7 div 2`` is ``-3``), exact
    for any ``bigint``; null when ``count`` is zero or either side is null."""
    exact = (total - total % count).cast("decimal(38,0)") / count
    return F.when(count != 0, exact.cast("long"))


def group_stats(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per key: ``cnt`` rows, ``total`` sum, ``avg_amount`` integer average of
    the non-null values (truncated toward zero), ``min_amount``,
    ``max_amount``.  The value statistics are null when a key has no non-null
    value.  Null keys form their own group."""
    v = F.col(value)
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("cnt"), F.sum(v).alias("total"),
                 F.count(v).alias("_n"), F.min(v).alias("min_amount"),
                 F.max(v).alias("max_amount"))
            .select(*keys, "cnt", "total",
                    int_div(F.col("total"), F.col("_n")).alias("avg_amount"),
                    "min_amount", "max_amount"))


def global_max(df: DataFrame, value: str, default: int = 0, name: str = "max_amount") -> DataFrame:
    """One row: the largest non-null ``value``, or ``default`` when there is none."""
    return df.agg(F.coalesce(F.max(value), F.lit(default)).cast("long").alias(name))


def count_distinct(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Exact number of distinct non-null ``value`` per key."""
    return df.groupBy(*keys).agg(F.count_distinct(value).alias(name))


def approx_distinct(df: DataFrame, keys: Sequence[str], value: str, name: str,
                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the distinct count per key.

    State is a fixed-size sketch per key whatever the cardinality; ``rsd`` is
    the relative standard deviation (0.01 keeps errors well under 5 %).
    """
    return df.groupBy(*keys).agg(
        F.greatest(F.approx_count_distinct(value, rsd), F.lit(1)).cast("long").alias(name))


def word_count(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Occurrences per word: ``word``, ``cnt``."""
    return words.groupBy(word_col).agg(F.count(F.lit(1)).alias("cnt"))
