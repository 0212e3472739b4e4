"""Deduplication and latest/earliest row per key.

All of these aggregate by key with ``min_by``/``max_by`` instead of ranking
rows in a window: the aggregate combines partially on the map side, so a key
holding a large share of rows is reduced to one row per task before the
shuffle, and a window over a hot key is never needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_redelivered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for inputs whose re-deliveries are exact copies.

    Because copies are identical, dropping equal rows keeps exactly one row
    per key.  Rows are hash-partitioned by the key and the distinct runs as a
    hash aggregate inside those partitions (no sort-based ``first()``), and
    the output stays partitioned by the key for a following join or
    aggregate on it.
    """
    return df.repartition(*keys).distinct()


def _row_struct(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in df.columns])


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple.

    ``order`` must end in a column unique within a key so the choice is
    deterministic.  A row that arrives late but sorts earlier replaces an
    earlier choice, since the result depends only on the set of rows.
    """
    picked = df.groupBy(*keys).agg(
        F.min_by(_row_struct(df), F.struct(*order)).alias("_row"))
    return picked.select("_row.*")


def last_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple."""
    picked = df.groupBy(*keys).agg(
        F.max_by(_row_struct(df), F.struct(*order)).alias("_row"))
    return picked.select("_row.*")
