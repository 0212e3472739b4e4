"""Jobs over the user-profile change log, profile snapshots and cities.

``profile_changes`` is the change log of a user table (``c`` create, ``u``
update with the full new image, ``d`` delete).  Versions of a user start at
``changed_at``; a delete ends the current version.  Enriching actions with a
profile "as of" some instant is an as-of join on the user id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions import scalar
from rillet.operators.changelog import version_changes
from rillet.operators.dedup import drop_redelivered, last_by
from rillet.operators.enrich import enrich
from rillet.operators.joins import asof_join
from rillet.operators.lookup import Store, lookup_enrich
from rillet.plans.actions import action_rows, distinct_actions
from rillet.sources.tables import read_table

PROFILE_VALUES = ["user_name", "age", "sex", "city_id"]
CACHE_SECONDS = 600


def profile_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "profile_changes")


def _profile_asof(facts: DataFrame, changes: DataFrame, fact_time: str, values: list[str],
                  how: str) -> DataFrame:
    return asof_join(facts, changes, ["user_id"], fact_time, "changed_at", "change_id",
                     values, ends_version=F.col("op") == "d", how=how, drop_copies=True)


# -- current state of the user table -----------------------------------------

def current_profiles_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's current profile after applying the change log in
    ``change_id`` order; deleted users have no row."""
    ch = profile_changes(spark, base_dir).select(
        "user_id", "change_id", "op", *PROFILE_VALUES, "changed_at")
    latest = last_by(ch, ["user_id"], [F.col("change_id")])
    return latest.where(F.col("op") != "d").select("user_id", *PROFILE_VALUES, "changed_at")


CURRENT_PROFILES_UPSERT_SQL = """
SELECT user_id, user_name, age, sex, city_id, changed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC) AS rn
  FROM profile_changes) WHERE rn = 1 AND op <> 'd'
"""


def city_audience(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, its current users and their youngest, oldest and mean age."""
    users = current_profiles_upsert(spark, base_dir).groupBy("city_id").agg(
        F.count("*").alias("users"), F.min("age").alias("youngest"), F.max("age").alias("oldest"),
        F.avg("age").alias("mean_age"))
    cities = read_table(spark, base_dir, "cities").select(F.col("city_id").alias("_cid"), "city_name")
    return enrich(users, cities, [("city_id", "_cid")], ["city_name"], how="left").select(
        "city_id", "city_name", "users", "youngest", "oldest", "mean_age")


CITY_AUDIENCE_SQL = """
WITH p AS (SELECT * FROM (""" + CURRENT_PROFILES_UPSERT_SQL + """))
SELECT p.city_id, c.city_name, count(*) AS users, min(age) AS youngest, max(age) AS oldest,
       avg(age) AS mean_age
FROM p LEFT JOIN cities c ON c.city_id = p.city_id GROUP BY ALL
"""


def snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile snapshots with copies of a ``(snapshot_id, user_key)`` dropped."""
    return drop_redelivered(read_table(spark, base_dir, "profile_snapshots"),
                            ["snapshot_id", "user_key"])


def profile_snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users created, updated and deleted from each snapshot to the next."""
    return version_changes(read_table(spark, base_dir, "profile_snapshots"), "snapshot_id",
                           ["user_key"], ["user_name", "user_age"]).select(
        "snapshot_id", "user_key", "op", "user_name", "user_age")


PROFILE_SNAPSHOT_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT snapshot_id, user_key, user_name, user_age FROM profile_snapshots),
n AS (SELECT snapshot_id, lead(snapshot_id) OVER (ORDER BY snapshot_id) AS later
      FROM (SELECT DISTINCT snapshot_id FROM s)),
o AS (SELECT n.later AS snapshot_id, user_key, user_name, user_age FROM s JOIN n USING (snapshot_id)
      WHERE n.later IS NOT NULL)
SELECT coalesce(s.snapshot_id, o.snapshot_id) AS snapshot_id, coalesce(s.user_key, o.user_key) AS user_key,
       CASE WHEN o.user_key IS NULL THEN 'c' WHEN s.user_key IS NULL THEN 'd' ELSE 'u' END AS op,
       s.user_name, s.user_age
FROM s FULL JOIN o ON s.snapshot_id = o.snapshot_id AND s.user_key = o.user_key
WHERE o.user_key IS NULL OR s.user_key IS NULL OR s.user_name IS DISTINCT FROM o.user_name
   OR s.user_age IS DISTINCT FROM o.user_age
"""


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot with the largest ``snapshot_id``, as a dimension table."""
    snaps = read_table(spark, base_dir, "profile_snapshots")
    newest = snaps.agg(F.max("snapshot_id"))
    latest = snaps.where(F.col("snapshot_id") == newest.scalar())
    return drop_redelivered(latest, ["user_key"])


def current_snapshot_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users of the latest full snapshot of the user table."""
    return latest_snapshot(spark, base_dir).select("user_key", "user_name", "user_age",
                                                   "taken_at")


CURRENT_SNAPSHOT_DIMENSION_SQL = """
SELECT DISTINCT user_key, user_name, user_age, taken_at FROM profile_snapshots
WHERE snapshot_id = (SELECT max(snapshot_id) FROM profile_snapshots)
"""


def scan_profile_index(spark: SparkSession, base_dir: str, query: Column | None = None,
                       first_hits: int | None = None) -> DataFrame:
    """The user documents of the snapshots as a table: one document per
    ``(snapshot_id, user_key)``.

    ``query`` filters the documents (pushed down to the scan); ``first_hits``
    keeps only that many hits, by ``user_key`` then ``snapshot_id``, as a
    search index returning its first page would.
    """
    docs = snapshots(spark, base_dir).select("snapshot_id", "user_key", "user_name",
                                             "user_age", "taken_at")
    if query is not None:
        docs = docs.where(query)
    if first_hits is not None:
        docs = docs.orderBy("user_key", "snapshot_id").limit(first_hits)
    return docs


SCAN_PROFILE_INDEX_SQL = """
SELECT DISTINCT snapshot_id, user_key, user_name, user_age, taken_at FROM profile_snapshots
"""


# -- as-of enrichment of actions ------------------------------------------------

def action_city_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action with the city its user had at the action's event time;
    actions with no profile version then are dropped."""
    a = action_rows(spark, base_dir, "user_id", "event_time")
    ch = profile_changes(spark, base_dir).select("user_id", "change_id", "op", "city_id",
                                                 "changed_at")
    return _profile_asof(a, ch, "event_time", ["city_id"], "inner") \
        .select("action_id", "user_id", "event_time", "city_id")


_VERSIONS_SQL = """
WITH v AS (SELECT user_id, change_id, op, user_name, age, sex, city_id, changed_at,
                  lead(changed_at) OVER (PARTITION BY user_id ORDER BY changed_at, change_id) AS nxt
           FROM profile_changes),
versions AS (SELECT * FROM v WHERE op <> 'd'
             -- of several changes at one instant only the last is ever in force
             AND (nxt IS NULL OR nxt > changed_at))
"""


def _asof_sql(time_col: str, cols: str, join: str = "JOIN") -> str:
    return _VERSIONS_SQL + f""",
a AS (SELECT DISTINCT action_id, user_id, event_time, ingest_time FROM user_actions)
SELECT a.action_id, a.user_id, {cols}
FROM a {join} versions v ON v.user_id = a.user_id AND v.changed_at <= a.{time_col}
  AND (v.nxt IS NULL OR a.{time_col} < v.nxt)
"""


ACTION_CITY_ASOF_SQL = _asof_sql("event_time", "a.event_time, v.city_id")


def city_hourly_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly actions per city, using each user's city at the action's time."""
    per_action = action_city_asof(spark, base_dir)
    counts = (per_action.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"),
                                 "city_id")
              .agg(F.count(F.lit(1)).alias("actions")))
    cities = read_table(spark, base_dir, "cities").select("city_id", "city_name")
    named = enrich(counts, cities.withColumnRenamed("city_id", "_cid"),
                   [("city_id", "_cid")], ["city_name"])
    return named.select("hour_start", "city_id", "city_name", "actions")


CITY_HOURLY_ACTIONS_SQL = """
WITH per_action AS (""" + ACTION_CITY_ASOF_SQL + """)
SELECT date_trunc('hour', p.event_time) AS hour_start, p.city_id, c.city_name, count(*) AS actions
FROM per_action p LEFT JOIN cities c ON c.city_id = p.city_id
GROUP BY ALL
"""


def action_current_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action with its user's profile as current when the action arrived;
    actions of unknown or deleted users are dropped."""
    a = action_rows(spark, base_dir, "user_id", "ingest_time")
    ch = profile_changes(spark, base_dir).select("user_id", "change_id", "op",
                                                 *PROFILE_VALUES, "changed_at")
    return _profile_asof(a, ch, "ingest_time", PROFILE_VALUES, "inner") \
        .select("action_id", "user_id", "ingest_time", *PROFILE_VALUES)


ACTION_CURRENT_PROFILE_SQL = _asof_sql(
    "ingest_time", "a.ingest_time, v.user_name, v.age, v.sex, v.city_id")


def action_profile_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action left-joined to the profile store as it is when the action is
    processed (its ingest time); a miss gives null age and sex."""
    a = action_rows(spark, base_dir, "user_id", "ingest_time")
    ch = profile_changes(spark, base_dir).select("user_id", "change_id", "op", "age", "sex",
                                                 "changed_at")
    return _profile_asof(a, ch, "ingest_time", ["age", "sex"], "left") \
        .select("action_id", "user_id", "ingest_time", "age", "sex")


ACTION_PROFILE_LOOKUP_SQL = _asof_sql("ingest_time", "a.ingest_time, v.age, v.sex", "LEFT JOIN")


def action_profile_broadcast_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action with the user name from a dimension kept current by a stream
    of single-entry upserts and deletes; a miss gives an empty string."""
    a = action_rows(spark, base_dir, "user_id", "ingest_time")
    ch = profile_changes(spark, base_dir).select("user_id", "change_id", "op", "user_name",
                                                 "changed_at")
    j = _profile_asof(a, ch, "ingest_time", ["user_name", "op"], "left")
    return j.select("action_id", "user_id",
                    F.when(F.col("op").isNull(), F.lit("")).otherwise(F.col("user_name"))
                    .alias("user_name"))


ACTION_PROFILE_BROADCAST_UPDATES_SQL = _VERSIONS_SQL + """,
a AS (SELECT DISTINCT action_id, user_id, ingest_time FROM user_actions)
SELECT a.action_id, a.user_id, CASE WHEN v.op IS NULL THEN '' ELSE v.user_name END AS user_name
FROM a LEFT JOIN versions v ON v.user_id = a.user_id AND v.changed_at <= a.ingest_time
  AND (v.nxt IS NULL OR a.ingest_time < v.nxt)
"""


def action_profile_cached(spark: SparkSession, base_dir: str,
                          cache_seconds: int = CACHE_SECONDS) -> DataFrame:
    """Each action with the user name from a cache that reloads every
    ``cache_seconds``: the store as it was at the start of the cache period
    holding the action's ingest time; a miss gives an empty string."""
    a = action_rows(spark, base_dir, "user_id", "ingest_time").withColumn(
        "_loaded_at", F.timestamp_seconds(
            F.floor(F.unix_seconds("ingest_time") / cache_seconds) * cache_seconds))
    ch = profile_changes(spark, base_dir).select("user_id", "change_id", "op", "user_name",
                                                 "changed_at")
    j = _profile_asof(a, ch, "_loaded_at", ["user_name", "op"], "left")
    return j.select("action_id", "user_id",
                    F.when(F.col("op").isNull(), F.lit("")).otherwise(F.col("user_name"))
                    .alias("user_name"))


ACTION_PROFILE_CACHED_SQL = _VERSIONS_SQL + """,
a AS (SELECT DISTINCT action_id, user_id,
             to_timestamp(0) + to_seconds(CAST(floor(epoch(ingest_time) / 600) AS BIGINT) * 600)
               AS loaded_at
      FROM user_actions)
SELECT a.action_id, a.user_id, CASE WHEN v.op IS NULL THEN '' ELSE v.user_name END AS user_name
FROM a LEFT JOIN versions v ON v.user_id = a.user_id AND v.changed_at <= a.loaded_at
  AND (v.nxt IS NULL OR a.loaded_at < v.nxt)
"""


def action_age_from_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions with the user's age from a side dimension where the last
    duplicate wins; actions of users not in it are dropped."""
    ch = profile_changes(spark, base_dir).where(F.col("op").isin("c", "u")).select(
        "user_id", "change_id", "age")
    dim = last_by(ch, ["user_id"], [F.col("change_id")]).select(
        F.col("user_id").alias("_uid"), "age")
    a = distinct_actions(spark, base_dir, "user_id", "action")
    return enrich(a, dim, [("user_id", "_uid")], ["age"], how="inner") \
        .select("action_id", "user_id", "action", "age")


ACTION_AGE_FROM_FILE_SQL = """
WITH d AS (SELECT user_id, age FROM (
             SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC) AS rn
             FROM profile_changes WHERE op IN ('c', 'u')) WHERE rn = 1),
a AS (SELECT DISTINCT action_id, user_id, action FROM user_actions)
SELECT a.action_id, a.user_id, a.action, d.age FROM a JOIN d ON d.user_id = a.user_id
"""


def actions_from_profile_store(actions: DataFrame, open_store: Callable[[], Store],
                               capacity: int = 2, timeout: float = 1.0) -> DataFrame:
    """Add ``user_name`` and ``age`` by point lookups of ``user_id`` in a profile
    service, for profiles that no table holds.  A miss gives nulls, a lookup
    that times out an empty name."""
    return lookup_enrich(actions, "user_id", open_store, "user_name string, age int",
                         capacity=capacity, timeout=timeout, on_timeout={"user_name": ""})


def action_profile_async(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each action with its user's current name and age; unknown and deleted
    users give nulls.  The profiles are a table here, so one join answers all
    lookups (``actions_from_profile_store`` asks a service)."""
    profiles = current_profiles_upsert(spark, base_dir).select(
        F.col("user_id").alias("_uid"), "user_name", "age")
    actions = distinct_actions(spark, base_dir, "user_id", "ingest_time")
    return actions.join(profiles, F.col("user_id") == F.col("_uid"), "left").select(
        "action_id", "user_id", "ingest_time", "user_name", "age")


ACTION_PROFILE_ASYNC_SQL = """
WITH cur AS (SELECT user_id, user_name, age FROM (
               SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY change_id DESC) AS rn
               FROM profile_changes) WHERE rn = 1 AND op <> 'd'),
a AS (SELECT DISTINCT action_id, user_id, ingest_time FROM user_actions)
SELECT a.action_id, a.user_id, a.ingest_time, cur.user_name, cur.age
FROM a LEFT JOIN cur ON cur.user_id = a.user_id
"""


# -- profile rules -------------------------------------------------------------------

def age_profile_struct(spark: SparkSession, base_dir: str) -> DataFrame:
    """A profile struct from each change's age by the fixed age rule."""
    return profile_changes(spark, base_dir).select(
        "change_id", scalar.profile_struct(F.col("age")).alias("profile"))


AGE_PROFILE_STRUCT_SQL = """
SELECT change_id,
       CASE WHEN age IS NULL THEN NULL
            WHEN age BETWEEN 1 AND 5 THEN {'age': age, 'name': 'name1', 'totalBalance': 1.10::DECIMAL(10,2)}
            ELSE {'age': age, 'name': 'name2', 'totalBalance': 2.20::DECIMAL(10,2)} END AS profile
FROM profile_changes
"""


def age_profile_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile name of ``struct(age, user_name)`` by its age alone."""
    ch = profile_changes(spark, base_dir)
    profile = F.struct(F.col("age").alias("age"), F.col("user_name").alias("name"))
    return ch.select("change_id", scalar.profile_name(profile).alias("profile_name"))


AGE_PROFILE_NAME_SQL = """
SELECT change_id, CASE WHEN age IS NULL THEN NULL WHEN age BETWEEN 1 AND 5 THEN 'name1'
                       ELSE 'name2' END AS profile_name
FROM profile_changes
"""


def age_table_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lateral join of changes to the age table function (1, or 1, 2, 3)."""
    ch = profile_changes(spark, base_dir).where(F.col("age").isNotNull())
    return ch.select("change_id", "age", F.explode(scalar.age_series(F.col("age"))).alias("n"))


AGE_TABLE_FUNCTION_SQL = """
SELECT change_id, age, CAST(unnest(CASE WHEN age <= 5 THEN [1] ELSE [1, 2, 3] END) AS INTEGER) AS n
FROM profile_changes WHERE age IS NOT NULL
"""

