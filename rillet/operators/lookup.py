"""Enrichment by point lookups to an external store.

When a dimension lives in a service (a database, a key-value store, a
search index) rather than in a table Spark can join, each task looks its
keys up itself.  ``lookup_enrich`` runs inside ``mapInPandas``: one client
per task (opened by ``open_store``), the distinct keys of each Arrow batch
sent in chunks with at most ``capacity`` requests in flight, each request
given ``timeout`` seconds from its own start and re-sent up to ``retries``
times.  An abandoned request holds up no other.  Rows keep their input order
within the partition.
"""

from __future__ import annotations

import sys
import time
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from queue import Empty, SimpleQueue
from threading import Thread

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's code with the task instead of importing it on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A store maps a list of keys to {key: {column: value}}; absent keys are misses.
Store = Callable[[list], dict]


def lookup_enrich(df: DataFrame, key: str, open_store: Callable[[], Store],
                  values: T.StructType | str, capacity: int = 2, timeout: float = 1.0,
                  retries: int = 0, chunk: int = 1,
                  on_timeout: dict | None = None) -> DataFrame:
    """Add the ``values`` columns looked up by ``key``.

    A miss gives nulls.  A request that still times out after ``retries``
    re-sends fails the task, unless ``on_timeout`` (column -> value, else null)
    says what its keys get.  ``chunk`` keys share a request and its fate.
    ``open_store`` must be picklable; it runs once per task.
    """
    if isinstance(values, str):
        values = T.StructType.fromDDL(values)
    out_schema = T.StructType(list(df.schema.fields) + list(values.fields))
    names = [f.name for f in values.fields]
    fallback = on_timeout or {}
    # an integer column holding nulls reaches pandas as floats; look up ints
    integral = isinstance(df.schema[key].dataType, T.IntegralType)

    def plain_keys(col: pd.Series) -> list:
        if integral:
            return [None if pd.isna(k) else int(k) for k in col]
        return [None if k is None or (isinstance(k, float) and pd.isna(k)) else k for k in col]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store = open_store()
        for pdf in batches:
            ks = plain_keys(pdf[key])
            distinct = list(dict.fromkeys(k for k in ks if k is not None))
            found, timed_out = _fetch_all(store, distinct, chunk, capacity, timeout, retries)
            if timed_out and on_timeout is None:
                raise TimeoutError(f"no answer for {len(timed_out)} keys after {retries} re-sends")
            cols = {}
            for name in names:
                cols[name] = [found[k].get(name) if k in found
                              else fallback.get(name) if k in timed_out else None
                              for k in ks]
            yield pdf.assign(**{n: pd.Series(v, index=pdf.index, dtype="object")
                                for n, v in cols.items()})

    return df.mapInPandas(run, out_schema)


def _fetch_all(store: Store, keys: Sequence, chunk: int, capacity: int,
               timeout: float, retries: int) -> tuple[dict, set]:
    """Look up ``keys`` in chunks; returns (found rows by key, keys timed out)."""
    waiting = deque((keys[i:i + chunk], 0) for i in range(0, len(keys), chunk))
    answers: SimpleQueue = SimpleQueue()
    running: dict[int, tuple[Sequence, int, float]] = {}
    found: dict = {}
    timed_out: set = set()
    sent = 0

    def ask(number: int, part: Sequence) -> None:
        try:
            answers.put((number, store(list(part)), None))
        except Exception as error:
            answers.put((number, {}, error))

    while waiting or running:
        while waiting and len(running) < capacity:
            part, attempt = waiting.popleft()
            sent += 1
            running[sent] = part, attempt, time.monotonic() + timeout
            Thread(target=ask, args=(sent, part), daemon=True).start()
        first_end = min(end for _, _, end in running.values())
        try:
            number, rows, error = answers.get(timeout=max(0.0, first_end - time.monotonic()))
        except Empty:
            late = [n for n, (_, _, end) in running.items() if end <= time.monotonic()]
            for part, attempt, _ in map(running.pop, late):
                if attempt < retries:
                    waiting.append((part, attempt + 1))
                else:
                    timed_out.update(part)
        else:
            if running.pop(number, None):  # else it came too late
                if error:
                    raise error
                found.update(rows)
    return found, timed_out
