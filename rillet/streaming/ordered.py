"""Order-sensitive stream jobs: rows released per key in event-time order.

A stream delivers rows out of order, but some results depend on the order
(range sums over the preceding hour, consecutive pairs).  ``ordered_release``
buffers each key's rows in state and, whenever the event-time watermark
passes them, hands them in order to a step function together with a small
context carried from the key's earlier rows.  Rows are emitted once and never
revised; rows older than the watermark when they arrive are dropped by Spark.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Ship the step functions and helpers with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Step = Callable[[tuple, pd.DataFrame, object], tuple[pd.DataFrame, object]]


def ordered_release(df: DataFrame, keys: Sequence[str], time_col: str, order: str,
                    columns: Sequence[str], step: Step, out_schema: str,
                    delay: str | None, unique: str | list[str] | None = None) -> DataFrame:
    """Apply ``step(key, rows, context) -> (output, context)`` to each key's
    rows in ``order`` once the watermark (``time_col`` minus ``delay``) has
    passed them.  ``columns`` are the row fields kept in state; ``_t`` (epoch
    microseconds of ``time_col``) is added.  ``delay=None`` keeps a watermark
    the input already declares on ``time_col``.  ``unique`` names the column or
    columns whose repeated values are exact copies to drop: copies share their time,
    so they are buffered together or arrive late and are dropped.  Start in
    ``append`` mode."""
    cols = [c for c in dict.fromkeys([*columns, order]) if c != "_t"]

    def run(key: tuple, batches: Iterator[pd.DataFrame],
            state: GroupState) -> Iterator[pd.DataFrame]:
        if state.exists:
            buffered, ctx_text = state.get
            held = pd.read_json(_io(buffered), orient="split", dtype=False, convert_dates=False) if buffered else None
            context = json.loads(ctx_text) if ctx_text else None
        else:
            held, context = None, None
        parts = [] if state.hasTimedOut else [b[[*cols, "_t"]] for b in batches if len(b)]
        if held is not None and len(held):
            parts.append(held)
        rows = pd.concat(parts) if parts else pd.DataFrame(columns=[*cols, "_t"])
        if unique is not None:
            rows = rows.drop_duplicates(unique)
        mark = state.getCurrentWatermarkMs() * 1000
        ready = rows[rows["_t"] <= mark].sort_values([order])
        rest = rows[rows["_t"] > mark]
        if len(ready):
            out, context = step(key, ready, context)
            yield out
        if len(rest) == 0 and context is None:
            state.remove()
            return
        state.update((rest.to_json(orient="split", index=False) if len(rest) else None,
                      json.dumps(context)))
        if len(rest):
            state.setTimeoutTimestamp(max(int(rest["_t"].min()) // 1000 + 1, mark // 1000 + 1))

    timed = df.withColumn("_t", F.unix_micros(F.col(time_col)))
    if delay is not None:
        timed = timed.withWatermark(time_col, delay)
    return (timed.groupBy(*keys)
            .applyInPandasWithState(run, out_schema, "rows string, context string", "append",
                                    GroupStateTimeout.EventTimeTimeout))


def _io(text: str):
    import io

    return io.StringIO(text)


RANGE_SUM_SCHEMA = ("action_id long, sku_id string, event_time timestamp, amount long, "
                    "hour_sum long")


def product_hourly_range_sum(actions: DataFrame, delay: str = "6 hours",
                             seconds: int = 3600) -> DataFrame:
    """Per purchase, the product's purchase amount over the hour up to and
    including its event time, emitted once the watermark passes it; the last
    hour of each product's purchases is carried in state."""
    span = seconds * 1_000_000

    def step(key: tuple, ready: pd.DataFrame, context):
        hist = pd.DataFrame(context or [], columns=["_t", "amount"])
        ready = ready.sort_values(["_t", "action_id"])
        times = np.concatenate([hist["_t"].to_numpy(dtype="int64"),
                                ready["_t"].to_numpy(dtype="int64")])
        amounts = pd.concat([hist["amount"], ready["amount"]]).astype("float64").to_numpy()
        order = np.argsort(times, kind="stable")
        times, amounts = times[order], amounts[order]
        known = ~np.isnan(amounts)
        csum = np.concatenate([[0.0], np.cumsum(np.where(known, amounts, 0.0))])
        ccnt = np.concatenate([[0], np.cumsum(known)])
        t = ready["_t"].to_numpy(dtype="int64")
        hi = np.searchsorted(times, t, side="right")
        lo = np.searchsorted(times, t - span, side="left")
        sums = csum[hi] - csum[lo]
        counts = ccnt[hi] - ccnt[lo]
        out = pd.DataFrame({
            "action_id": ready["action_id"].to_numpy(), "sku_id": key[0],
            "event_time": pd.to_datetime(t, unit="us"),
            "amount": ready["amount"].astype("Int64").to_numpy(),
            "hour_sum": pd.array(np.where(counts > 0, sums, np.nan)).astype("Int64")})
        keep = times > times.max() - span
        history = [[int(a), None if np.isnan(b) else int(b)]
                   for a, b in zip(times[keep], amounts[keep])]
        return out, history

    purchases = (actions.where((F.col("action") == "purchase") & F.col("sku_id").isNotNull())
                 .select("action_id", "sku_id", "amount", "event_time"))
    return ordered_release(purchases, ["sku_id"], "event_time", "_t",
                           ["action_id", "amount"], step, RANGE_SUM_SCHEMA, delay,
                           unique="action_id")


PAIRS_SCHEMA = ("user_id long, first_action_id long, second_action_id long, "
                "first_sku_id string, second_sku_id string")


def repeat_search_pairs(actions: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Two consecutive searches of a user in arrival order; rows are released
    by arrival time, so a row that arrives out of order within ``delay``
    still lands in its place, and the user's last action is carried in state
    across batches and restarts."""

    def step(key: tuple, ready: pd.DataFrame, context):
        ready = ready.sort_values("action_id")
        ids = ready["action_id"].tolist()
        kinds = ready["action"].tolist()
        skus = [None if pd.isna(s) else s for s in ready["sku_id"].tolist()]
        if context is not None:
            ids, kinds, skus = [context[0], *ids], [context[1], *kinds], [context[2], *skus]
        rows = [(int(key[0]), int(ids[i - 1]), int(ids[i]), skus[i - 1], skus[i])
                for i in range(1, len(ids)) if kinds[i] == "search" and kinds[i - 1] == "search"]
        out = pd.DataFrame(rows, columns=["user_id", "first_action_id", "second_action_id",
                                          "first_sku_id", "second_sku_id"])
        return out, [int(ids[-1]), kinds[-1], skus[-1]]

    from rillet.streaming.jobs import without_copies

    a = without_copies(actions.select("action_id", "user_id", "action", "sku_id", "ingest_time"),
                       horizon=delay)
    return ordered_release(a, ["user_id"], "ingest_time", "action_id",
                           ["action_id", "action", "sku_id"], step, PAIRS_SCHEMA, None)


RUNS_SCHEMA = "user_id long, first_action_id long, last_action_id long, run_length long"


def search_runs(actions: DataFrame, delay: str = "1 minute", min_length: int = 3) -> DataFrame:
    """Each user's maximal runs of at least ``min_length`` consecutive
    searches, emitted when a non-search ends the run; the open run is carried
    in state."""

    def step(key: tuple, ready: pd.DataFrame, context):
        first, last, length = context if context else (None, None, 0)
        out = []
        for aid, kind in zip(ready["action_id"].tolist(), ready["action"].tolist()):
            if kind == "search":
                first = int(aid) if length == 0 else first
                last, length = int(aid), length + 1
            else:
                if length >= min_length:
                    out.append((int(key[0]), first, last, length))
                first, last, length = None, None, 0
        return (pd.DataFrame(out, columns=["user_id", "first_action_id", "last_action_id",
                                           "run_length"]),
                [first, last, length])

    from rillet.streaming.jobs import without_copies

    a = without_copies(actions.select("action_id", "user_id", "action", "ingest_time"),
                       horizon=delay)
    return ordered_release(a, ["user_id"], "ingest_time", "action_id", ["action_id", "action"],
                           step, RUNS_SCHEMA, None)


RUNNING_SUM_SCHEMA = "action_id long, user_id long, amount long, running_total long"


def running_amount_sum(actions: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Per priced action, the user's running sum of amounts in arrival order."""

    def step(key: tuple, ready: pd.DataFrame, context):
        amounts = ready["amount"].to_numpy(dtype="int64")
        totals = np.cumsum(amounts) + (context or 0)
        out = pd.DataFrame({"action_id": ready["action_id"].to_numpy(dtype="int64"),
                            "user_id": int(key[0]), "amount": amounts,
                            "running_total": totals})
        return out, int(totals[-1])

    from rillet.streaming.jobs import without_copies

    a = without_copies(actions.where(F.col("amount").isNotNull())
                       .select("action_id", "user_id", "amount", "ingest_time"), horizon=delay)
    return ordered_release(a, ["user_id"], "ingest_time", "action_id", ["action_id", "amount"],
                           step, RUNNING_SUM_SCHEMA, None)


PAIR_SCHEMA = "user_id long, second_action_id long, avg_amount long"


def pairwise_amount_average_ttl(actions: DataFrame, ttl_seconds: int = 10,
                                delay: str = "1 minute") -> DataFrame:
    """Pairs of a user's priced actions in arrival order, where a pending first
    value is forgotten ``ttl_seconds`` of arrival time after it arrived."""
    ttl = ttl_seconds * 1_000_000

    def step(key: tuple, ready: pd.DataFrame, context):
        pending = context
        out = []
        for aid, amount, t in zip(ready["action_id"].tolist(), ready["amount"].tolist(),
                                  ready["_t"].tolist()):
            if pending is not None and t - pending[1] < ttl:
                total = pending[0] + int(amount)
                out.append((int(key[0]), int(aid), total // 2 if total >= 0 else -((-total) // 2)))
                pending = None
            else:
                pending = [int(amount), int(t)]
        return pd.DataFrame(out, columns=["user_id", "second_action_id", "avg_amount"]), pending

    from rillet.streaming.jobs import without_copies

    a = without_copies(actions.where(F.col("amount").isNotNull())
                       .select("action_id", "user_id", "amount", "ingest_time"), horizon=delay)
    return ordered_release(a, ["user_id"], "ingest_time", "action_id", ["action_id", "amount"],
                           step, PAIR_SCHEMA, None)


SHARD_WINDOW_SCHEMA = ("window_start timestamp, window_end_ms long, sum_part long, "
                       "has_value boolean, users_part long")


def daily_cumulative_spend(actions: DataFrame, out_path: str, checkpoint: str,
                           delay: str = "5 seconds", step_seconds: int = 5,
                           shards: int = 64, alert_above: int = 10000):
    """Daily cumulative purchase windows ``[D, D + k * step)``, each written
    once when the event-time watermark passes its end.

    Buyers are split into ``shards`` by a hash of the user id, so the set of a
    day's buyers never sits in one task: state is keyed by ``(day, shard)``,
    and each shard keeps its running sum, the buyers it has seen that day, and
    rows not yet inside a closed window.  When the watermark passes window
    ends, every shard holding the day emits its partial values for those
    windows in the same micro-batch; the micro-batch writer adds the shards
    up.  Rows later than ``delay`` are dropped.  Windows go to
    ``out_path/windows`` and those whose sum is strictly above
    ``alert_above`` also to ``out_path/alerts``.
    """
    from rillet.streaming.sinks import branch_writer

    step_us = step_seconds * 1_000_000
    day_us = 86_400_000_000
    steps = day_us // step_us

    def run(key: tuple, batches: Iterator[pd.DataFrame],
            state: GroupState) -> Iterator[pd.DataFrame]:
        day = int(key[0])
        if state.exists:
            held_text, seen_text, done, cum_sum, has_value, started = state.get
            held = pd.read_json(_io(held_text), orient="split", dtype=False, convert_dates=False) if held_text else None
            seen = set(json.loads(seen_text))
        else:
            held, seen, done, cum_sum, has_value, started = None, set(), 0, 0, False, None
        parts = [] if state.hasTimedOut else [b[["action_id", "user_id", "amount", "_t"]]
                                              for b in batches if len(b)]
        if held is not None and len(held):
            parts.append(held)
        rows = (pd.concat(parts).drop_duplicates("action_id") if parts
                else pd.DataFrame(columns=["action_id", "user_id", "amount", "_t"]))
        start = day * day_us
        # A timer fires only once the watermark is past it, so a window whose end
        # the watermark just touches stays open until then, in every shard.
        mark = state.getCurrentWatermarkMs() * 1000 - 1000
        closed = int(min(steps, max(0, (mark - start) // step_us)))
        k = ((rows["_t"].astype("int64") - start) // step_us + 1) if len(rows) else pd.Series([], dtype="int64")
        now = rows[k <= closed]
        rest = rows[k > closed]
        out = []
        if closed > done:
            slices = {}
            for kk, g in now.assign(_k=k[k <= closed]).groupby("_k"):
                slices[int(kk)] = g
            if slices and started is None:
                started = min(slices)
            for w in range(max(done + 1, started or steps + 1), closed + 1):
                g = slices.get(w)
                if g is not None:
                    vals = g["amount"].dropna()
                    if len(vals):
                        cum_sum, has_value = cum_sum + int(vals.astype("int64").sum()), True
                    seen.update(int(u) for u in g["user_id"])
                out.append((w, cum_sum, has_value, len(seen)))
            done = closed
        if out:
            ks = np.array([o[0] for o in out], dtype="int64")
            yield pd.DataFrame({
                "window_start": pd.to_datetime(start, unit="us"),
                "window_end_ms": start // 1000 + ks * (step_us // 1000),
                "sum_part": [o[1] for o in out], "has_value": [o[2] for o in out],
                "users_part": [o[3] for o in out]})
        if done >= steps:
            state.remove()
            return
        state.update((rest.to_json(orient="split", index=False) if len(rest) else None,
                      json.dumps(sorted(seen)), done, cum_sum, has_value, started))
        state.setTimeoutTimestamp(max((start + (done + 1) * step_us) // 1000, mark // 1000 + 1))

    purchases = (actions.where(F.col("action") == "purchase")
                 .select("action_id", "user_id", "amount", "event_time")
                 .withColumn("_t", F.unix_micros("event_time"))
                 .withColumn("_day", F.floor(F.col("_t") / F.lit(day_us)).cast("long"))
                 .withColumn("_shard", F.pmod(F.xxhash64("user_id"), F.lit(shards)))
                 .withWatermark("event_time", delay))
    partial = (purchases.groupBy("_day", "_shard")
               .applyInPandasWithState(run, SHARD_WINDOW_SCHEMA,
                                       "held string, seen string, done long, cum_sum long, "
                                       "has_value boolean, started long", "append",
                                       GroupStateTimeout.EventTimeTimeout))

    def windows(batch: DataFrame) -> DataFrame:
        return (batch.groupBy("window_start", "window_end_ms")
                .agg(F.when(F.max("has_value"), F.sum("sum_part")).cast("long").alias("sum_amount"),
                     F.sum("users_part").cast("long").alias("distinct_users")))

    return branch_writer(partial, {
        "windows": windows,
        "alerts": lambda b: windows(b).where(F.col("sum_amount") > alert_above),
    }, out_path, checkpoint)


CONVERSION_SCHEMA = ("order_id string, price string, currency string, order_time timestamp, "
                     "conversion_rate string")


def order_currency_conversion(orders: DataFrame, changes: DataFrame, delay: str = "5 seconds",
                              shards: int = 16) -> DataFrame:
    """Each order with the rate of its currency in force at its time, or null,
    emitted once the watermarks of both streams have passed that time.

    ``changes`` are the rate table's row changes (``read_cdc``); those that come
    more than ``delay`` late are dropped.  One currency may hold a large share
    of the orders, so each currency is split into ``shards`` groups and every
    group gets the few changes.  An order without a time never comes due.
    Start in ``append`` mode."""
    last = 1 << 62  # places orders after all changes of the same instant

    def step(key: tuple, ready: pd.DataFrame, rate):
        out = []
        ready = ready.sort_values(["_t", "place"])
        for t, place, order_id, price, new_rate in zip(
                *(ready[c].tolist() for c in ["_t", "place", "order_id", "price", "rate"])):
            if place < last:
                rate = new_rate if isinstance(new_rate, str) else None
            else:
                out.append((order_id, price, key[0], t, rate))
        found = pd.DataFrame(out, columns=["order_id", "price", "currency", "order_time",
                                           "conversion_rate"])
        found["order_time"] = pd.to_datetime(found["order_time"].astype("int64"), unit="us")
        return found, rate

    text = F.lit(None).cast("string")
    new = (changes.where("change_kind <> '-U' and currency is not null")
           .select("currency", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                   F.col("source_time").alias("at"),
                   (F.col("feed_offset") * 2 + F.col("change_seq")).cast("long").alias("place"),
                   text.alias("order_id"), text.alias("price"),
                   F.when(F.col("change_kind") != "-D", F.col("conversion_rate").cast("string"))
                   .alias("rate")))
    asked = orders.select("currency", F.pmod(F.hash("order_id"), F.lit(shards)).alias("shard"),
                          F.col("order_time").alias("at"), F.lit(last).alias("place"), "order_id",
                          F.col("price").cast("string").alias("price"), text.alias("rate"))
    rows = asked.withWatermark("at", delay).unionByName(new.withWatermark("at", delay))
    found = ordered_release(rows, ["currency", "shard"], "at", "place",
                            ["place", "order_id", "price", "rate"], step, CONVERSION_SCHEMA, None,
                            unique=["_t", "place", "order_id", "price"])
    return found.select("order_id", F.col("price").cast(orders.schema["price"].dataType),
                        "currency", "order_time",
                        F.col("conversion_rate").cast(changes.schema["conversion_rate"].dataType))


HOLDER_SCHEMA = ("action_id long, user_id long, holder_action_id long, holder_amount long, "
                 "holder_sku_id string, holder_action string")


def running_max_by_amount(actions: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Per priced action, the user's action holding the largest amount so far
    in arrival order (the earliest wins ties); the holder is carried in
    state."""

    def step(key: tuple, ready: pd.DataFrame, context):
        holder = context
        out = []
        for r in ready.itertuples(index=False):
            amount = int(r.amount)
            if holder is None or amount > holder[1]:
                sku = None if pd.isna(r.sku_id) else r.sku_id
                holder = [int(r.action_id), amount, sku, r.action]
            out.append((int(r.action_id), int(key[0]), *holder))
        return pd.DataFrame(out, columns=["action_id", "user_id", "holder_action_id",
                                          "holder_amount", "holder_sku_id", "holder_action"]), holder

    from rillet.streaming.jobs import without_copies

    a = without_copies(actions.where(F.col("amount").isNotNull())
                       .select("action_id", "user_id", "amount", "sku_id", "action", "ingest_time"),
                       horizon=delay)
    return ordered_release(a, ["user_id"], "ingest_time", "action_id",
                           ["action_id", "amount", "sku_id", "action"], step, HOLDER_SCHEMA, None)
