"""Stream forms of the jobs.

Each function takes streaming DataFrames (see ``rillet.streaming.sources``)
and returns either a streaming DataFrame to start with a sink of the
caller's choice, or a ready ``DataStreamWriter`` when the job defines its
own sink (upserts, quarantine, merge).  Given all the input,
each reaches the same table as its batch form in ``rillet.plans``.

Re-delivered copies of an action share its arrival time, so dropping them
"within the watermark" on ``ingest_time`` removes every copy while keeping
the dedup state bounded: a copy arriving after the watermark has passed its
time is late and dropped anyway.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rillet.functions import text
from rillet.operators.aggregates import group_stats
from rillet.operators.changelog import stats_of_counts
from rillet.operators.enrich import enrich
from rillet.operators.windows import tumble
from rillet.plans.actions import PRICE_FIELDS
from rillet.sources.lines import read_name_and_id, rejected_lines
from rillet.sources.topics import parse_json_events, rejected_json_events
from rillet.streaming.sinks import branch_writer, merge_writer, upsert_messages

# Ship the state functions' helpers with the tasks instead of importing this
# package on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COPY_HORIZON = "10 minutes"
#: A visit ends when nothing happens for longer than this.  Spark's session windows end
#: exactly one gap after the last event, which then is outside.
VISIT_GAP = "30 minutes 1 microsecond"


def without_copies(actions: DataFrame, horizon: str = COPY_HORIZON) -> DataFrame:
    """Drop re-delivered actions; state is kept for ``horizon`` of arrival time."""
    return (actions.withWatermark("ingest_time", horizon)
            .dropDuplicatesWithinWatermark(["action_id"]))


# -- updating aggregates -------------------------------------------------------

def product_price_stats(actions: DataFrame, out_path: str, checkpoint: str) -> DataStreamWriter:
    """Per-product purchase statistics, published as JSON key/value upserts
    keyed by ``sku_id`` each time a product's statistics change."""
    p = without_copies(actions.where(F.col("action") == "purchase")
                       .select("action_id", "sku_id", "amount", "ingest_time"))
    stats = group_stats(p, ["sku_id"], "amount").select(
        *(F.col(column).alias(field) for field, column in PRICE_FIELDS.items()))
    return upsert_messages(stats, ["sku_id"], out_path, checkpoint)


def word_counts(lines: DataFrame) -> DataFrame:
    """Updating count per lower-cased word; start in ``update`` mode."""
    words = lines.select(F.explode(text.lower_words(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def minute_action_counts(actions: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """One-minute counts and amount sums per action kind, each window emitted
    once (``append`` mode) when the event-time watermark passes its end.
    Rows later than ``lateness`` are dropped; the batch form counts them."""
    a = (actions.withWatermark("event_time", lateness)
         .dropDuplicatesWithinWatermark(["action_id"]))
    return tumble(a, "event_time", "1 minute", ["action"],
                  [F.count(F.lit(1)).alias("cnt"), F.sum("amount").alias("sum_amount")])


def message_event_type_minutes(messages: DataFrame, lateness: str = "10 minutes") -> DataFrame:
    """Per-minute event-type counts and distinct users of parsed topic events,
    each window emitted once when the watermark passes its end.

    Events are counted per user first, so state holds one small row per user
    and window and no list of users."""
    ev = (parse_json_events(messages, "msg_value", ["msg_partition", "msg_offset"])
          .where(F.col("event_time").isNotNull())
          .withWatermark("event_time", lateness))
    per_user = (ev.groupBy(F.window("event_time", "1 minute"), "event_type", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return tumble(per_user, "window", "1 minute", ["event_type"],
                  [F.sum("n").alias("events"), F.count("user_id").alias("users")]) \
        .drop("window_end")


# -- parsing with quarantine ------------------------------------------------------

def parse_action_messages(messages: DataFrame, out_path: str, checkpoint: str,
                          strict: bool = False) -> DataStreamWriter:
    """Parsed events to ``out_path/events`` and every dropped message (with
    partition, offset and reason) to ``out_path/bad``, from one pass."""
    keys = ["msg_partition", "msg_offset"]
    return branch_writer(messages, {
        "events": lambda b: parse_json_events(b, "msg_value", keys, product_required=strict),
        "bad": lambda b: rejected_json_events(b, "msg_value", keys, product_required=strict),
    }, out_path, checkpoint)


def checkin_city_enrich(lines: DataFrame, cities: DataFrame, out_path: str,
                        checkpoint: str) -> DataStreamWriter:
    """Parsed check-ins with the city name from a dimension loaded once at
    start (``''`` on a miss) to ``out_path/checkins``; bad lines to
    ``out_path/quarantine``."""
    dim = cities.select(F.col("city_id").alias("_cid"), "city_name").cache()

    def good(b: DataFrame) -> DataFrame:
        parsed = read_name_and_id(b, "line", ["line_no"])
        return enrich(parsed, dim, [("city_id", "_cid")], ["city_name"], how="left",
                      default=F.lit(""))

    return branch_writer(lines, {
        "checkins": good,
        "quarantine": lambda b: rejected_lines(b, "line", ["line_no"]),
    }, out_path, checkpoint)


def route_actions(actions: DataFrame, routes, out_path: str, checkpoint: str) -> DataStreamWriter:
    """Each route's actions to its own folder ``out_path/<route>``."""
    from rillet.operators.routing import route

    tagged = route(without_copies(actions), routes, "route")
    return branch_writer(tagged, {
        name: (lambda b, n=name: b.where(F.col("route") == n)) for name, _ in routes
    }, out_path, checkpoint)


# -- keyed state ----------------------------------------------------------------------

def current_profiles(changes: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """Merge the profile change log into the keyed current-profile table."""
    cols = ["user_id", "change_id", "user_name", "age", "sex", "city_id", "changed_at"]
    return merge_writer(changes.select(*cols, "op"), ["user_id"], "change_id", table_path,
                        checkpoint, is_delete=lambda b: F.col("op") == "d")


FIRST_ARRIVAL_SCHEMA = ("user_id long, action_id long, sku_id string, action string, "
                        "event_time timestamp, ingest_time timestamp")


def first_arrival_per_user(actions: DataFrame) -> DataFrame:
    """Each user's first action to arrive, appended once; the set of users
    already seen is kept in state across restarts.  Start in ``append``
    mode."""

    def first(key: tuple, batches: Iterator[pd.DataFrame],
              state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches))
        if state.exists:
            return
        state.update((True,))
        yield rows.nsmallest(1, "action_id")[
            ["user_id", "action_id", "sku_id", "action", "event_time", "ingest_time"]]

    return (actions.select("user_id", "action_id", "sku_id", "action", "event_time",
                           "ingest_time")
            .groupBy("user_id")
            .applyInPandasWithState(first, FIRST_ARRIVAL_SCHEMA, "seen boolean", "append",
                                    GroupStateTimeout.NoTimeout))


RUNNING_MAX_SCHEMA = ("action_id long, user_id long, max_amount long, first_sku_id string, "
                      "first_action string")


def running_max_amount(actions: DataFrame) -> DataFrame:
    """Per priced action, the user's maximum amount so far and the product and
    kind of the user's first priced action; the running state per user
    survives restarts.  Start in ``append`` mode."""

    def step(key: tuple, batches: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
        rows = (pd.concat(list(batches)).drop_duplicates("action_id")
                .sort_values("action_id"))
        if state.exists:
            best, sku, kind = state.get
        else:
            best, sku, kind = None, rows["sku_id"].iloc[0], rows["action"].iloc[0]
        running = rows["amount"].cummax()
        if best is not None:
            running = running.clip(lower=best)
        state.update((int(running.iloc[-1]), sku, kind))
        yield pd.DataFrame({"action_id": rows["action_id"], "user_id": rows["user_id"],
                            "max_amount": running.astype("int64"),
                            "first_sku_id": sku, "first_action": kind})

    priced = without_copies(actions.where(F.col("amount").isNotNull())
                            .select("action_id", "user_id", "sku_id", "action", "amount",
                                    "ingest_time"))
    return (priced.groupBy("user_id")
            .applyInPandasWithState(step, RUNNING_MAX_SCHEMA,
                                    "best long, sku string, kind string", "append",
                                    GroupStateTimeout.NoTimeout))


PAIR_SCHEMA = "user_id long, second_action_id long, avg_amount long"


def pairwise_amount_average(actions: DataFrame) -> DataFrame:
    """Integer average of each user's priced actions two at a time, in arrival
    order; a pending first value is kept in state across batches and
    restarts.  Start in ``append`` mode."""

    def step(key: tuple, batches: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
        rows = (pd.concat(list(batches)).drop_duplicates("action_id")
                .sort_values("action_id"))
        pending = state.get if state.exists else None
        ids = rows["action_id"].to_numpy(dtype="int64")
        amounts = rows["amount"].to_numpy(dtype="int64")
        if pending is not None:
            ids = np.concatenate([[pending[0]], ids])
            amounts = np.concatenate([[pending[1]], amounts])
        m = len(amounts) // 2
        total = amounts[0:2 * m:2] + amounts[1:2 * m:2]
        avg = np.where(total >= 0, total // 2, -((-total) // 2))
        if len(amounts) % 2:
            state.update((int(ids[-1]), int(amounts[-1])))
        elif state.exists:
            state.remove()
        yield pd.DataFrame({"user_id": int(key[0]), "second_action_id": ids[1:2 * m:2],
                            "avg_amount": avg})

    priced = without_copies(actions.where(F.col("amount").isNotNull())
                            .select("action_id", "user_id", "amount", "ingest_time"))
    return (priced.groupBy("user_id")
            .applyInPandasWithState(step, PAIR_SCHEMA, "pending_id long, pending_amount long",
                                    "append",
                                    GroupStateTimeout.NoTimeout))


# -- stream-stream joins ------------------------------------------------------------------

def impression_click_join(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every click with its impression, by log id, in ``append`` mode.  Either
    may arrive at any time after the other, so both stay in state for good."""
    s = (impressions.select(F.col("log_id").alias("show_log_id"), "show_params",
                            F.col("row_time").alias("show_time"))
         .dropDuplicates(["show_log_id"]))
    c = clicks.select(F.col("log_id").alias("click_log_id"), "click_id", "click_params",
                      F.col("row_time").alias("click_time"))
    return s.join(c, s.show_log_id == c.click_log_id, "inner").select(
        F.col("show_log_id").alias("log_id"), "click_id", "show_params", "click_params",
        "show_time", "click_time")


def click_within_4h_join(impressions: DataFrame, clicks: DataFrame,
                         lateness: str = "1 hour") -> DataFrame:
    """Clicks paired with their impression when it happened at most 4 h
    before; append-only.  Watermarks on both sides let Spark drop join state
    once an impression can no longer be matched."""
    s = (impressions.select(F.col("log_id").alias("show_log_id"), "show_params",
                            F.col("row_time").alias("show_time"))
         .withWatermark("show_time", lateness)
         .dropDuplicatesWithinWatermark(["show_log_id"]))
    c = (clicks.select(F.col("log_id").alias("click_log_id"), "click_id", "click_params",
                       F.col("row_time").alias("click_time"))
         .withWatermark("click_time", lateness))
    cond = ((s.show_log_id == c.click_log_id) & (c.click_time >= s.show_time)
            & (c.click_time <= s.show_time + F.expr("INTERVAL 4 HOURS")))
    return s.join(c, cond, "inner").select(
        F.col("show_log_id").alias("log_id"), "click_id", "show_params", "click_params",
        "show_time", "click_time")


def _shows_and_clicks(impressions: DataFrame, clicks: DataFrame,
                      lateness: str) -> tuple[DataFrame, DataFrame]:
    s = (impressions.select(F.col("log_id").alias("show_log_id"), "show_params",
                            F.col("row_time").alias("show_time"))
         .withWatermark("show_time", lateness)
         .dropDuplicatesWithinWatermark(["show_log_id"]))
    c = (clicks.select(F.col("log_id").alias("click_log_id"), "click_id", "click_params",
                       F.col("row_time").alias("click_time"))
         .withWatermark("click_time", lateness))
    return s, c


def _within_5s(s: DataFrame, c: DataFrame):
    return ((s.show_log_id == c.click_log_id)
            & (c.click_time >= s.show_time - F.expr("INTERVAL 5 SECONDS"))
            & (c.click_time <= s.show_time + F.expr("INTERVAL 5 SECONDS")))


def click_within_5s_left_join(impressions: DataFrame, clicks: DataFrame,
                              lateness: str = "1 minute") -> DataFrame:
    """Impressions with the clicks within 5 s either way; an impression without
    one is emitted once, padded with nulls, when the watermark passes its
    range, and never withdrawn.  Append mode."""
    s, c = _shows_and_clicks(impressions, clicks, lateness)
    return s.join(c, _within_5s(s, c), "left").select(
        F.col("show_log_id").alias("log_id"), "show_params", "show_time", "click_id",
        "click_params", "click_time")


def click_within_5s_full_join(impressions: DataFrame, clicks: DataFrame,
                              lateness: str = "1 minute") -> DataFrame:
    """As the left join, also emitting clicks without an impression in range,
    padded with nulls, once the watermark passes them.  Append mode."""
    s, c = _shows_and_clicks(impressions, clicks, lateness)
    return s.join(c, _within_5s(s, c), "full").select(
        "show_log_id", "show_params", "show_time", "click_log_id", "click_id",
        "click_params", "click_time")


def _row(df: DataFrame):
    return F.struct(*[F.col(c) for c in df.columns])


def first_action_per_user(actions: DataFrame) -> DataFrame:
    """Each user's earliest action by event time as a keyed result table in
    ``update`` mode: a later-arriving earlier action replaces the row."""
    a = actions.select("user_id", "action_id", "sku_id", "action", "amount", "event_time")
    return (a.groupBy("user_id")
            .agg(F.min_by(_row(a), F.struct("event_time", "action_id")).alias("_r"))
            .select("_r.*"))


def latest_action_per_user(actions: DataFrame) -> DataFrame:
    """Each user's latest action by event time as a keyed result table in
    ``update`` mode."""
    a = actions.select("user_id", "action_id", "sku_id", "action", "amount", "event_time")
    return (a.groupBy("user_id")
            .agg(F.max_by(_row(a), F.struct("event_time", "action_id")).alias("_r"))
            .select("_r.*"))


def word_counts_by_arrival(lines: DataFrame, size: str = "5 seconds",
                           every: str | None = None, lateness: str = "0 seconds") -> DataFrame:
    """Word counts per window of arrival time ``received_at``: tumbling
    windows split at single spaces, or, with ``every``, sliding windows split
    at single whitespace characters.  Each window is emitted once its end
    passes the arrival watermark (``append`` mode)."""
    from rillet.operators.windows import slide

    timed = lines.withWatermark("received_at", lateness)
    if every is None:
        words = timed.select("received_at",
                             F.explode(text.space_tokens(F.col("line"))).alias("word"))
        return tumble(words, "received_at", size, ["word"], [F.count(F.lit(1)).alias("cnt")])
    words = timed.select("received_at",
                         F.explode(text.whitespace_tokens(F.col("line"))).alias("word"))
    return slide(words, "received_at", size, every, ["word"], [F.count(F.lit(1)).alias("cnt")])


CHANGELOG_SCHEMA = "user_id long, _seq long, _op string, action_id long, action string"


def latest_action_changelog(actions: DataFrame) -> DataFrame:
    """Each user's latest action (by arrival) as a changelog in ``append``
    mode: ``+I`` for a user's first action, then ``-U`` of the previous and
    ``+U`` of the new latest action.  Changes within one micro-batch are
    merged into one withdrawal and one replacement, so intermediate rows may
    differ from the batch form while the net table is the same."""

    def step(key: tuple, batches: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches))
        newest = rows.loc[rows["action_id"].idxmax()]
        if state.exists:
            seq, last_id, last_action = state.get
            if int(newest["action_id"]) <= last_id:
                return
            out = [(key[0], seq + 1, "-U", last_id, last_action),
                   (key[0], seq + 2, "+U", int(newest["action_id"]), newest["action"])]
        else:
            out = [(key[0], 1, "+I", int(newest["action_id"]), newest["action"])]
        state.update((out[-1][1], out[-1][3], out[-1][4]))
        yield pd.DataFrame(out, columns=["user_id", "_seq", "_op", "action_id", "action"])

    return (without_copies(actions.select("user_id", "action_id", "action", "ingest_time"))
            .groupBy("user_id")
            .applyInPandasWithState(step, CHANGELOG_SCHEMA,
                                    "seq long, action_id long, action string", "append",
                                    GroupStateTimeout.NoTimeout))


def net_latest_action_counts(actions: DataFrame, table_path: str,
                             checkpoint: str) -> DataStreamWriter:
    """Users per kind of latest action, kept by adding each micro-batch's
    signed changelog counts to a stored table (withdrawals subtract)."""
    from rillet.operators.changelog import op_sign
    from rillet.streaming.sinks import sum_merge_writer

    changes = latest_action_changelog(actions).select(
        "action", op_sign(F.col("_op")).cast("long").alias("users"))
    return sum_merge_writer(changes, ["action"], "users", table_path, checkpoint)


def first_action_user_counts(actions: DataFrame, out_path: str,
                             checkpoint: str) -> DataStreamWriter:
    """Users per kind of first action (by event time) with the latest
    first-action time per kind, kept current as actions arrive.

    Each micro-batch brings the changed per-user first actions (an update-mode
    aggregate); they replace the users' rows in a stored per-user table, and
    the counts are recomputed from that table, so a late action with an
    earlier event time moves its user to another kind and counts can go down.
    Both tables are written as version ``n`` for batch ``n`` (replay-safe);
    ``out_path/users`` and ``out_path/counts``.
    """
    from rillet.streaming.sinks import latest_version_before

    firsts = first_action_per_user(actions).select("user_id", "action_id", "action",
                                                   "event_time")
    root = out_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        users = batch
        previous = latest_version_before(spark, f"{root}/users", batch_id)
        if previous is not None:
            users = previous.unionByName(batch)
        users = (users.groupBy("user_id")
                 .agg(F.min_by(F.struct("action_id", "action", "event_time"),
                               F.struct("event_time", "action_id")).alias("_r"))
                 .select("user_id", "_r.*"))
        users.write.mode("overwrite").parquet(f"{root}/users/version={batch_id}")
        stored = spark.read.parquet(f"{root}/users/version={batch_id}")
        (stored.groupBy("action").agg(F.count(F.lit(1)).alias("users"),
                                      F.max("event_time").alias("last_time"))
         .write.mode("overwrite").parquet(f"{root}/counts/version={batch_id}"))

    return (firsts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint))


def user_sessions(actions: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Visits of each user, each emitted once (``append`` mode) when the watermark is
    more than 30 minutes past its end.  A late action can join two open visits."""
    a = (actions.withWatermark("event_time", lateness)
         .dropDuplicatesWithinWatermark(["action_id"]))
    bought = F.col("action") == "purchase"
    visits = a.groupBy(F.session_window("event_time", VISIT_GAP), "user_id").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("actions"), F.count_if(bought).alias("purchases"),
        F.coalesce(F.sum(F.when(bought, F.col("amount"))), F.lit(0)).alias("spent"))
    return visits.drop("session_window")


PROFILE_CHANGELOG_SCHEMA = "_op string, user_id long, city_id int, age int"


def profile_changelog(changes: DataFrame) -> DataFrame:
    """City and age of current users as a changelog in ``append`` mode: ``+I``, ``-U`` and
    ``+U``, ``-D``.  Changes of a user within one micro-batch are merged into one; a change
    older than one already seen is ignored."""

    def step(key: tuple, batches: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches))
        newest = rows.loc[rows["change_id"].idxmax()]
        last, city, age, present = state.get if state.exists else (-1, None, None, False)
        if int(newest["change_id"]) <= last:
            return
        now = [None if pd.isna(newest[c]) else int(newest[c]) for c in ("city_id", "age")]
        stays = newest["op"] != "d"
        out = []
        if present:
            out.append(("-U" if stays else "-D", key[0], city, age))
        if stays:
            out.append(("+U" if present else "+I", key[0], *now))
        state.update((int(newest["change_id"]), *now, bool(stays)))
        frame = pd.DataFrame(out, columns=["_op", "user_id", "city_id", "age"])
        yield frame.astype({"city_id": "Int32", "age": "Int32"})

    return (changes.select("user_id", "change_id", "op", "city_id", "age").groupBy("user_id")
            .applyInPandasWithState(step, PROFILE_CHANGELOG_SCHEMA,
                                    "change_id long, city_id int, age int, present boolean",
                                    "append", GroupStateTimeout.NoTimeout))


def city_ages(changes: DataFrame, table_path: str, checkpoint: str) -> DataStreamWriter:
    """Number of current users per city and age, kept as profiles change.

    ``city_audience`` reads it.  A count per age is what lets the oldest user's
    withdrawal bring back the next one; the table grows with cities and ages only."""
    from rillet.operators.changelog import op_sign
    from rillet.streaming.sinks import sum_merge_writer

    signed = profile_changelog(changes).select(
        "city_id", "age", op_sign(F.col("_op")).cast("long").alias("_n"))
    return sum_merge_writer(signed, ["city_id", "age"], "_n", table_path, checkpoint)


def city_audience(ages: DataFrame) -> DataFrame:
    """Users and their youngest, oldest and mean age per city, from ``city_ages``."""
    return stats_of_counts(ages, ["city_id"], "age").select(
        "city_id", F.col("rows").alias("users"), F.col("least").alias("youngest"),
        F.col("greatest").alias("oldest"), F.col("mean").alias("mean_age"))


def split_even_odd(actions: DataFrame, out_path: str, checkpoint: str) -> DataStreamWriter:
    """Even and odd arrival ids to ``out_path/even`` and ``out_path/odd``."""
    from rillet.operators.routing import even_odd

    tagged = without_copies(actions).select(
        "action_id", even_odd(F.col("action_id")).alias("branch"), "user_id", "action")
    return branch_writer(tagged, {
        b: (lambda d, b=b: d.where(F.col("branch") == b)) for b in ("even", "odd")
    }, out_path, checkpoint)


def top_skus_per_action(actions: DataFrame, out_path: str, checkpoint: str,
                        n: int = 100) -> DataStreamWriter:
    """The top ``n`` products per action kind by number of actions, kept
    current, with a changelog of its changes.

    Counts per ``(action, sku_id)`` are a streaming aggregate; each
    micro-batch's changed counts replace theirs in a stored count table, the
    top ``n`` per kind is recomputed from it (a window group limit, cut
    before its shuffle), and the difference to the previous top table is
    written as ``-D`` (displaced or changed) and ``+I`` (new or changed) rows
    to ``out_path/changes``.  ``out_path/top`` holds the current table.
    Everything is written as version ``n`` for batch ``n`` (replay-safe).
    """
    from rillet.operators.ranking import top_n
    from rillet.streaming.sinks import latest_version_before

    counts = (without_copies(actions.where(F.col("sku_id").isNotNull())
                             .select("action_id", "action", "sku_id", "ingest_time"))
              .groupBy("action", "sku_id").agg(F.count(F.lit(1)).alias("cnt")))
    root = out_path.rstrip("/")
    cols = ["action", "sku_id", "cnt", "rownum"]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = batch
        old_counts = latest_version_before(spark, f"{root}/counts", batch_id)
        if old_counts is not None:
            table = old_counts.join(batch.select("action", "sku_id"),
                                    ["action", "sku_id"], "left_anti").unionByName(batch)
        table.write.mode("overwrite").parquet(f"{root}/counts/version={batch_id}")
        stored = spark.read.parquet(f"{root}/counts/version={batch_id}")
        top = top_n(stored, ["action"], [F.col("cnt").desc(), F.col("sku_id")], n,
                    rank_name="rownum").select(*cols)
        top.write.mode("overwrite").parquet(f"{root}/top/version={batch_id}")
        new_top = spark.read.parquet(f"{root}/top/version={batch_id}")
        old_top = latest_version_before(spark, f"{root}/top", batch_id)
        if old_top is None:
            old_top = new_top.limit(0)
        changes = (old_top.exceptAll(new_top).withColumn("_op", F.lit("-D"))
                   .unionByName(new_top.exceptAll(old_top).withColumn("_op", F.lit("+I"))))
        changes.write.mode("overwrite").parquet(f"{root}/changes/version={batch_id}")

    return (counts.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint))


def _clicks_from_state(text: str | None) -> pd.DataFrame:
    import io

    if not text:
        return pd.DataFrame(columns=["click_id", "click_params", "click_time"])
    seen = pd.read_json(io.StringIO(text), orient="records", convert_dates=False,
                        dtype=False)
    seen["click_time"] = pd.to_datetime(seen["click_time"], utc=True).dt.tz_localize(None)
    return seen


JOIN_CHANGELOG_SCHEMA = ("_op string, show_log_id long, show_params string, show_time timestamp, "
                         "click_log_id long, click_id long, click_params string, "
                         "click_time timestamp")


def impression_click_changelog(impressions: DataFrame, clicks: DataFrame,
                               full: bool = False) -> DataFrame:
    """Regular left (or, with ``full``, full) join of impressions and clicks on
    log id as a changelog in ``append`` mode.

    An impression without clicks is emitted at once padded with nulls (``+I``)
    and withdrawn (``-D``) when its first click arrives; each pair is an
    ``+I``.  In the full form a click without an impression is likewise
    emitted padded and withdrawn when the impression arrives.  Join state is
    kept without expiry: a partner may arrive at any time.
    """
    s = impressions.select(F.lit("s").alias("_side"), "log_id", "show_params",
                           F.col("row_time").alias("show_time"),
                           F.lit(None).cast("long").alias("click_id"),
                           F.lit(None).cast("string").alias("click_params"),
                           F.lit(None).cast("timestamp").alias("click_time"))
    c = clicks.select(F.lit("c").alias("_side"), "log_id",
                      F.lit(None).cast("string").alias("show_params"),
                      F.lit(None).cast("timestamp").alias("show_time"),
                      "click_id", "click_params", F.col("row_time").alias("click_time"))
    cols = ["_op", "show_log_id", "show_params", "show_time", "click_log_id", "click_id",
            "click_params", "click_time"]

    def step(key: tuple, batches: Iterator[pd.DataFrame],
             state: GroupState) -> Iterator[pd.DataFrame]:
        log_id = int(key[0])
        rows = pd.concat(list(batches))
        if state.exists:
            has_imp, params, shown, clicks_json = state.get
            seen = _clicks_from_state(clicks_json)
        else:
            has_imp, params, shown = False, None, None
            seen = pd.DataFrame(columns=["click_id", "click_params", "click_time"])
        new_imps = rows[rows["_side"] == "s"]
        new_clicks = rows[rows["_side"] == "c"].drop_duplicates("click_id")
        new_clicks = new_clicks[~new_clicks["click_id"].isin(seen["click_id"])]
        out = []

        def pair(op, cid, cparams, ctime):
            out.append((op, log_id, params, shown, log_id, cid, cparams, ctime))

        def padded_click(op, cid, cparams, ctime):
            out.append((op, None, None, None, log_id, cid, cparams, ctime))

        if not has_imp and len(new_imps):
            first = new_imps.iloc[0]
            has_imp, params, shown = True, first["show_params"], first["show_time"]
            if full:
                for r in seen.itertuples():
                    padded_click("-D", r.click_id, r.click_params, r.click_time)
            if len(seen) == 0 and len(new_clicks) == 0:
                out.append(("+I", log_id, params, shown, None, None, None, None))
            for r in seen.itertuples():
                pair("+I", r.click_id, r.click_params, r.click_time)
        elif has_imp and len(seen) == 0 and len(new_clicks):
            out.append(("-D", log_id, params, shown, None, None, None, None))
        for r in new_clicks.itertuples():
            if has_imp:
                pair("+I", r.click_id, r.click_params, r.click_time)
            elif full:
                padded_click("+I", r.click_id, r.click_params, r.click_time)
        seen = pd.concat([seen, new_clicks[["click_id", "click_params", "click_time"]]])
        state.update((has_imp, params, shown,
                      seen.to_json(orient="records", date_format="iso", date_unit="us")
                      if len(seen) else None))
        yield pd.DataFrame(out, columns=cols)

    return (s.unionByName(c).groupBy("log_id")
            .applyInPandasWithState(step, JOIN_CHANGELOG_SCHEMA,
                                    "has_imp boolean, show_params string, show_time timestamp, "
                                    "clicks string", "append", GroupStateTimeout.NoTimeout))


def minute_top_skus(actions: DataFrame, out_path: str, checkpoint: str, n: int = 100,
                    lateness: str = "6 hours") -> DataStreamWriter:
    """Per one-minute window and action kind, the ``n`` products with the most
    actions, written once per window when the watermark closes it.

    Counts per ``(window, action, sku_id)`` are emitted in ``append`` mode only
    for closed windows, so every micro-batch holds whole windows and is ranked
    on its own, with no ranking state across batches.
    """
    from rillet.operators.ranking import top_n

    a = (actions.where(F.col("sku_id").isNotNull())
         .select("action_id", "action", "sku_id", "event_time")
         .withWatermark("event_time", lateness)
         .dropDuplicatesWithinWatermark(["action_id"]))
    counts = tumble(a, "event_time", "1 minute", ["action", "sku_id"],
                    [F.count(F.lit(1)).alias("cnt")])

    def ranked(batch: DataFrame) -> DataFrame:
        return top_n(batch, ["window_start", "action"], [F.col("cnt").desc(), F.col("sku_id")],
                     n).select("window_start", "window_end", "action", "sku_id", "cnt")

    return branch_writer(counts, {"top": ranked}, out_path, checkpoint)
