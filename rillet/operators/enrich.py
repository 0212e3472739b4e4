"""Dimension enrichment: attach attributes of a dimension to each fact.

Dimensions differ in how big they may grow, so no join is forced: Spark
broadcasts a dimension whose measured size is under
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both sides and
splits a hot fact key across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich(facts: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]],
           values: Sequence[str], how: str = "left", default: Column | None = None) -> DataFrame:
    """Join each fact to the dimension row with equal keys.

    ``on`` pairs fact columns with dimension columns; the dimension must have
    at most one row per key.  ``how='left'`` keeps every fact, and a miss gives
    ``default`` (null when not given) for each value; ``how='inner'`` drops
    facts without a dimension row.
    """
    d = dim.select(*[F.col(dc).alias(f"_dk{i}") for i, (_, dc) in enumerate(on)],
                   *[F.col(v).alias(f"_dv{i}") for i, v in enumerate(values)],
                   F.lit(True).alias("_hit"))
    cond = None
    for i, (fc, _) in enumerate(on):
        c = facts[fc] == d[f"_dk{i}"]
        cond = c if cond is None else cond & c
    joined = facts.join(d, cond, how)
    out = []
    for i, v in enumerate(values):
        val = F.col(f"_dv{i}")
        if default is not None:
            val = F.when(F.col("_hit").isNull(), default).otherwise(val)
        out.append(val.alias(v))
    return joined.select(*[facts[c] for c in facts.columns], *out)
