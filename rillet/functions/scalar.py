"""Scalar column functions: slices, time columns, profile rules, key=value pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def substring_range(text: Column, begin: int, end: int, inclusive: bool) -> Column:
    """Characters at zero-based positions ``begin .. end`` (``end`` excluded
    unless ``inclusive``).  Positions are Unicode code points; positions past
    the end are simply absent, so short strings give short or empty results.
    """
    length = end - begin + (1 if inclusive else 0)
    return F.substring(text, begin + 1, max(length, 0))


def millisecond_time(ts: Column) -> Column:
    """Timestamp truncated to the millisecond."""
    return F.date_trunc("millisecond", ts)


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds, truncated."""
    return F.unix_millis(ts)


def epoch_second_millis(ts: Column) -> Column:
    """Whole epoch seconds times 1000."""
    return F.unix_seconds(ts) * F.lit(1000)


# The fixed profile rule: ages one to five map to ("name1", 1.10), all other
# ages to ("name2", 2.20).
YOUNG_AGE_MIN = 1
YOUNG_AGE_MAX = 5
YOUNG_PROFILE = ("name1", "1.10")
OTHER_PROFILE = ("name2", "2.20")


def _is_young(age: Column) -> Column:
    return age.between(YOUNG_AGE_MIN, YOUNG_AGE_MAX)


def profile_struct(age: Column) -> Column:
    """``struct<age:int, name:string, totalBalance:decimal(10,2)>`` from an age;
    null for a null age."""
    name = F.when(_is_young(age), F.lit(YOUNG_PROFILE[0])).otherwise(F.lit(OTHER_PROFILE[0]))
    balance = (F.when(_is_young(age), F.lit(YOUNG_PROFILE[1]))
               .otherwise(F.lit(OTHER_PROFILE[1])).cast("decimal(10,2)"))
    return F.when(age.isNotNull(), F.struct(age.cast("int").alias("age"),
                                            name.alias("name"),
                                            balance.alias("totalBalance")))


def profile_name(profile: Column) -> Column:
    """Name a profile struct by its ``age`` field alone; the struct's own name
    is ignored.  Null when the age is null."""
    age = profile["age"]
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when(_is_young(age), F.lit(YOUNG_PROFILE[0]))
            .otherwise(F.lit(OTHER_PROFILE[0])))


def age_series(age: Column) -> Column:
    """The table function of an age: ``[1]`` for ages up to five, else
    ``[1, 2, 3]``; null (no rows once exploded) for a null age."""
    return (F.when(age.isNull(), F.lit(None).cast("array<int>"))
            .when(age <= 5, F.array(F.lit(1)))
            .otherwise(F.array(F.lit(1), F.lit(2), F.lit(3))))


def param_pairs(params: Column) -> Column:
    """``array<struct<param_key, param_value>>`` from a ``k=v&k=v`` string.

    Split at every ``&``; empty pieces are skipped.  The key is the text before
    the first ``=`` (the whole piece when there is none), the value the text
    after it (null when there is no ``=``).  No trimming or decoding.
    """
    pieces = F.filter(F.split(params, "&", -1), lambda p: p != F.lit(""))

    def pair(p: Column) -> Column:
        cut = F.instr(p, "=")
        key = F.when(cut > 0, F.substring(p, F.lit(1), cut - 1)).otherwise(p)
        value = F.when(cut > 0, F.substring(p, cut + 1, F.length(p)))
        return F.struct(key.alias("param_key"), value.alias("param_value"))

    return F.transform(pieces, pair)
