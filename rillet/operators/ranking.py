"""Top-N per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
          rank_name: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (``row_number <= n``).

    Spark plans ``row_number`` with a limit as a window group limit that is
    also applied before the shuffle, so each task sends at most ``n`` rows per
    group.  ``rank_name`` keeps the 1-based rank as a column.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = rank_name or "_rn"
    out = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= n)
    return out if rank_name else out.drop(rn)
