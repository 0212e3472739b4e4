"""Greedy string tiling against its plain definition, and odd inputs."""

import random

import numpy as np

from rillet.llm import decontaminate
from rillet.llm.decontaminate import contaminated

DOCS = "doc_id long, text string, item_id string"


def plain_coverage(passage, words, width=5):
    used, taken = [False] * len(passage), [False] * len(words)
    while True:
        best = (0, 0, 0)
        for i in range(len(passage)):
            for j in range(len(words)):
                n = 0
                while (i + n < len(passage) and j + n < len(words) and passage[i + n] == words[j + n]
                       and not used[i + n] and not taken[j + n]):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < width:
            return sum(used) / len(passage)
        used[i:i + n] = taken[j:j + n] = [True] * n


def test_equals_plain_tiling(spark):
    rng = random.Random(9)
    passages = {i: rng.choices("abcdefgh", k=rng.choice([4, 5, 12, 40])) for i in range(12)}
    docs = {}
    for d in range(60):
        words = rng.choices("abcdefghxyz", k=rng.randint(0, 40))
        source = passages[rng.randrange(12)]
        at = rng.randint(0, len(source))
        docs[d] = words + (source[at:] + source[:at] if rng.random() < 0.7 else source[:at]) + words
    want = {(d, i): plain_coverage(p, w) for d, w in docs.items() for i, p in passages.items()}
    frame = spark.createDataFrame([(d, " ".join(w), "own") for d, w in docs.items()], DOCS)
    bench = spark.createDataFrame([(i, ", ".join(p).upper()) for i, p in passages.items()],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.coverage for r in contaminated(frame, bench).collect()}
    assert got.keys() == {k for k, v in want.items() if v >= 0.8}
    assert len(got) > 15
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)


def test_blocks_of_passages_give_the_same(spark, monkeypatch):
    bench = spark.createDataFrame(
        [(str(i), f"passage {i} has its own words number{i} and more") for i in range(9)] + [("n", None)],
        "item_id string, text string")
    frame = spark.createDataFrame(
        [(i, f"x y passage {i} has its own words number{i} and more z", None) for i in range(12)]
        + [(20, None, None), (21, "", None)], DOCS)
    whole = sorted((r.doc_id, r.item_id) for r in contaminated(frame, bench).collect())
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 100)
    assert sorted((r.doc_id, r.item_id) for r in contaminated(frame, bench).collect()) == whole
    assert whole == [(i, str(i)) for i in range(9)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", None)], DOCS)
    none = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(docs, none).collect() == []
    assert contaminated(docs.where("false"), docs.withColumn("item_id", docs.doc_id)).collect() == []
