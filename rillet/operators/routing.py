"""Routing rows to outputs in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, routes: Sequence[tuple[str, Column]], name: str = "route") -> DataFrame:
    """Tag each row with the first route whose predicate is true (a null
    predicate counts as false) and drop rows matching no route."""
    tag = None
    for label, pred in routes:
        tag = F.when(pred, F.lit(label)) if tag is None else tag.when(pred, F.lit(label))
    return df.withColumn(name, tag).where(F.col(name).isNotNull())


def even_odd(col: Column) -> Column:
    """``'even'`` when divisible by two, else ``'odd'`` (negative odd ids have
    remainder -1, so the test is on equality with zero)."""
    return F.when(col % 2 == 0, F.lit("even")).otherwise(F.lit("odd"))


def write_by_tag(df: DataFrame, tag: str, path: str, mode: str = "overwrite") -> None:
    """Write each tag's rows to its own folder ``path/<tag>=<value>``, in one pass."""
    df.write.mode(mode).partitionBy(tag).parquet(path)
