"""Jobs over ``user_name,city_id`` check-in lines and the cities dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rillet.operators.enrich import enrich
from rillet.sources.lines import read_name_and_id, rejected_lines
from rillet.sources.tables import read_table


def checkin_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "checkin_lines")


def parse_checkin_lines(spark: SparkSession, base_dir: str,
                        counted: Observation | None = None) -> DataFrame:
    """Good check-in lines split into user name and city id; the number of others
    goes to ``counted``."""
    return read_name_and_id(checkin_lines(spark, base_dir), "line", ["line_no"], counted=counted)


def bad_checkin_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check-in lines that do not parse, with their number and text."""
    return rejected_lines(checkin_lines(spark, base_dir), "line", ["line_no"])


PARSE_CHECKIN_LINES_SQL = """
WITH s AS (SELECT line_no, string_split(line, ',') AS f FROM checkin_lines WHERE line IS NOT NULL)
SELECT line_no, f[1] AS user_name, CAST(f[2] AS INTEGER) AS city_id FROM s
WHERE len(f) >= 2 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND try_cast(f[2] AS INTEGER) IS NOT NULL
"""


BAD_CHECKIN_LINES_SQL = """
SELECT c.line_no, c.line FROM checkin_lines c
ANTI JOIN (""" + PARSE_CHECKIN_LINES_SQL + """) p USING (line_no)
"""


def checkin_city_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed check-ins with the city name from a dimension loaded once; a miss
    gives an empty string."""
    good = parse_checkin_lines(spark, base_dir)
    cities = read_table(spark, base_dir, "cities").select(
        F.col("city_id").alias("_cid"), "city_name")
    return enrich(good, cities, [("city_id", "_cid")], ["city_name"], how="left",
                  default=F.lit("")).select("line_no", "user_name", "city_id", "city_name")


CHECKIN_CITY_ENRICH_SQL = """
WITH p AS (""" + PARSE_CHECKIN_LINES_SQL + """)
SELECT p.line_no, p.user_name, p.city_id, coalesce(c.city_name, '') AS city_name
FROM p LEFT JOIN cities c ON c.city_id = p.city_id
"""


def checkin_with_city_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every check-in line with the full list of city names (by city id).

    The list is one aggregate over the cities table, attached to each line as
    a scalar subquery: computed once, no join over the lines.
    """
    cities = read_table(spark, base_dir, "cities")
    names = cities.agg(F.transform(
        F.array_sort(F.collect_list(F.struct("city_id", "city_name"))),
        lambda c: c["city_name"]).alias("city_names"))
    return checkin_lines(spark, base_dir).select("line_no", "line",
                                                 names.scalar().alias("city_names"))


CHECKIN_WITH_CITY_LIST_SQL = """
SELECT line_no, line, (SELECT list(city_name ORDER BY city_id) FROM cities) AS city_names
FROM checkin_lines
"""
