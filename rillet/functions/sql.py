"""The column functions as named SQL functions, and SQL over named inputs.

``register_sql_functions`` defines SQL-bodied temporary functions, so the
rules are callable from SQL text (and other sessions' views) while staying
inside Spark's expression engine: the bodies are inlined and optimized like
any other expression, with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from rillet.functions.scalar import (OTHER_PROFILE, YOUNG_AGE_MAX, YOUNG_AGE_MIN,
                                     YOUNG_PROFILE)

_YOUNG = f"age BETWEEN {YOUNG_AGE_MIN} AND {YOUNG_AGE_MAX}"

SQL_FUNCTIONS = {
    # zero-based slice with an optionally inclusive end, in code points
    "substring_range": f"""
        (s STRING, b INT, e INT, inclusive BOOLEAN) RETURNS STRING
        RETURN substring(s, b + 1, greatest(e - b + CASE WHEN inclusive THEN 1 ELSE 0 END, 0))""",
    "profile_struct": f"""
        (age INT) RETURNS STRUCT<age: INT, name: STRING, totalBalance: DECIMAL(10,2)>
        RETURN CASE WHEN age IS NULL THEN NULL
                    WHEN {_YOUNG} THEN named_struct('age', age, 'name', '{YOUNG_PROFILE[0]}',
                         'totalBalance', CAST({YOUNG_PROFILE[1]} AS DECIMAL(10,2)))
                    ELSE named_struct('age', age, 'name', '{OTHER_PROFILE[0]}',
                         'totalBalance', CAST({OTHER_PROFILE[1]} AS DECIMAL(10,2))) END""",
    "profile_name": f"""
        (profile STRUCT<age: INT, name: STRING>) RETURNS STRING
        RETURN CASE WHEN profile.age IS NULL THEN NULL
                    WHEN profile.{_YOUNG} THEN '{YOUNG_PROFILE[0]}'
                    ELSE '{OTHER_PROFILE[0]}' END""",
    "age_series": """
        (age INT) RETURNS TABLE (n INT)
        RETURN SELECT explode(CASE WHEN age IS NULL THEN CAST(NULL AS ARRAY<INT>)
                                   WHEN age <= 5 THEN array(1) ELSE array(1, 2, 3) END)""",
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Define the functions above as temporary SQL functions; returns their names."""
    for name, body in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{body}")
    return list(SQL_FUNCTIONS)


def sql_over(spark: SparkSession, inputs: Mapping[str, DataFrame], query: str) -> DataFrame:
    """Run SQL text over DataFrames registered under the given view names."""
    for name, df in inputs.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
