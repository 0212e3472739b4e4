"""Removal of repeated strings against a dictionary of all strings."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from compare import data_dir
from rillet.llm import repeats
from rillet.llm.repeats import Shard, documents_without_repeats, suffix_array, without_repeats


def plain_result(docs, length):
    seen = Counter(hashlib.md5(t[i:i + length]).digest() for t in docs.values()
                   for i in range(len(t) - length + 1))
    out = {}
    for doc, text in docs.items():
        gone, spans = bytearray(len(text)), []
        for i in range(len(text) - length + 1):
            if seen[hashlib.md5(text[i:i + length]).digest()] > 1:
                if spans and i <= spans[-1][1]:
                    spans[-1][1] = i + length
                else:
                    spans.append([i, i + length])
        for a, b in spans:
            gone[a:b] = b"\1" * (b - a)
        out[doc] = ([tuple(s) for s in spans], bytes(c for c, g in zip(text, gone) if not g))
    return out


@pytest.mark.parametrize("shard_bytes", [2_000_000, 150])
def test_equals_brute_force(spark, monkeypatch, shard_bytes):
    rng = random.Random(6)
    monkeypatch.setattr(repeats, "PIECE_BYTES", 700)
    pool = ["".join(rng.choices("abé \n", k=rng.randint(10, 90))) for _ in range(12)]
    docs = {i: "".join(rng.choice(pool) if rng.random() < 0.5 else
                       "".join(rng.choices("abcdefgh", k=rng.randint(1, 60)))
                       for _ in range(rng.randint(0, 9))) for i in range(70)}
    docs |= {100: None, 101: "", 102: "a" * 90, 103: "xyz" * 500, 104: docs[3], 105: docs[3]}
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "key long, text string, start int")
    got = without_repeats(frame, "key", length=40, anchor=12, shard_bytes=shard_bytes).collect()
    want = plain_result({i: (t or "").encode() for i, t in docs.items()}, 40)
    assert len(got) == len(docs)
    assert {r.key: ([tuple(s) for s in r.spans], bytes(r.kept)) for r in got} == want


def test_whole_table(spark):
    base = data_dir("odd")
    docs = {r.doc_id: (r.text or "").encode()
            for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    want = plain_result(docs, 200)
    got = documents_without_repeats(spark, base).collect()
    assert {tuple(r) for r in got} == {
        (i, len(docs[i]), len(docs[i]) - len(kept), len(spans), hashlib.sha256(kept).hexdigest())
        for i, (spans, kept) in want.items()}


def test_suffix_array():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 600, dtype=np.uint8)
    text = data.tobytes()
    assert suffix_array(data, 600).tolist() == sorted(range(600), key=lambda i: text[i:])


def test_copies_that_agree_for_long():
    rng, length = random.Random(1), 12
    for _ in range(400):
        shared = bytes(rng.choices(b"ab", k=rng.randint(16, 40)))
        parts = [bytes(rng.choices(b"ab\0", k=rng.randint(0, 14))) + shared
                 + bytes(rng.choices(b"ab\0", k=rng.randint(0, 14))) for _ in range(2)]
        parts.append(bytes(rng.choices(b"ab", k=40)))
        seen = Counter(p[i:i + length] for p in parts for i in range(len(p) - length + 1))
        want = {(n, i) for n, p in enumerate(parts) for i in range(len(p) - length + 1)
                if seen[p[i:i + length]] > 1}
        shard = Shard(parts, np.array([len(p) - length + 1 for p in parts]), length)
        assert {(n, first + i) for n, first, count in zip(*shard.runs()) for i in range(count)} == want


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
