"""Packed rows give every document back, and rows are well filled."""

from collections import defaultdict

import numpy as np

from compare import data_dir
from rillet.llm import packing
from rillet.llm.packing import best_fit, pack_tokens, packed_documents
from rillet.llm.tokens import Vocabulary


def unpack(rows, vocabulary, row_tokens):
    parts = defaultdict(dict)
    for r in rows:
        ids, positions = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u4")
        assert len(ids) == len(positions) == row_tokens
        for doc, offset, a, b in zip(r.documents, r.offsets, [0, *r.segment_ends], r.segment_ends):
            assert (positions[a:b] == np.arange(b - a)).all()
            parts[doc][offset] = ids[a:b]
        assert (ids[r.segment_ends[-1]:] == len(vocabulary.pieces)).all()
    texts = {}
    for doc, pieces in parts.items():
        tokens = np.concatenate([pieces[k] for k in sorted(pieces)])
        assert tokens[-1] == len(vocabulary.pieces)
        texts[doc] = b"".join(vocabulary.pieces[t] for t in tokens[:-1]).decode()
    return texts


def test_round_trip_of_whole_table(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()
    rows = packed_documents(spark, data_dir("odd")).collect()
    assert unpack(rows, Vocabulary.read(), 2048) == {r.doc_id: r.text or "" for r in docs}
    filled = sum(r.segment_ends[-1] for r in rows)
    assert filled > 0.97 * 2048 * len(rows)


def test_small_rows_and_early_packing(spark, monkeypatch):
    monkeypatch.setattr(packing, "HELD_TOKENS", 40)
    texts = {1: None, 2: "", 3: "word " * 50, 4: "a b c", 5: "Übergröße"}
    frame = spark.createDataFrame(list(texts.items()), "row int, text string")
    got = pack_tokens(frame, Vocabulary.read(), "row", row_tokens=8).collect()
    assert unpack(got, Vocabulary.read(), 8) == {i: t or "" for i, t in texts.items()}


def test_best_fit_equals_plain_search():
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 65, 500)
    room = []
    for need in -np.sort(-lengths):
        fitting = [i for i, r in enumerate(room) if r >= need]
        if fitting:
            room[min(fitting, key=lambda i: room[i])] -= need
        else:
            room.append(64 - need)
    got = [64 - lengths[row].sum() for row in best_fit(lengths, 64)]
    assert sorted(got) == sorted(room)
