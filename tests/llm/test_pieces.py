"""Piece encoding: round trips, best scores, and cut texts against whole ones."""

import os
import random

import pytest
import sentencepiece

from compare import data_dir
from rillet.llm.pieces import (MODEL, PieceModel, Segmenter, boundary_states, decode, encode,
                               encoded_documents)


@pytest.fixture(scope="module")
def model():
    return PieceModel.read()


def total(model, ids):
    by_id = {i: s for s, i in model.scores.values()}
    return sum(by_id.get(i, model.byte_score) for i in ids)


def made_up_text(rng, size):
    parts = ["the ", "of", "  ", "\n", " a", "haha", "é", "漢", "▁", "🙂", "\t", "ing", "x" * 40, " "]
    return "".join(rng.choices(parts, k=size))


def test_round_trip_of_whole_table(spark):
    base = data_dir("odd")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    got = encoded_documents(spark, base).collect()
    assert {r.doc_id: r.text for r in got} == docs and len(got) == len(docs)
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    assert all(model.decode(r.pieces) == docs[r.doc_id] for r in got if r.pieces is not None)


def test_cut_texts_score_as_whole_ones(spark, model):
    rng = random.Random(4)
    texts = {i: made_up_text(rng, rng.choice([0, 3, 60, 400])) for i in range(40)}
    texts |= {90: None, 91: "", 92: "y" * 700, 93: " " * 300, 94: "the end " * 90}
    frame = spark.createDataFrame(list(texts.items()), "pieces long, text string")
    segment = Segmenter(model)
    for chunk in (50, 10_000):
        coded = encode(frame, model, "pieces", chunk_chars=chunk)
        coded = coded.toDF("n", "pieces")
        got = decode(coded, model, "n").collect()
        assert {r.n: r.text for r in got} == texts
        for r in got:
            if r.text:
                assert total(model, r.pieces) == segment.scores(" " + r.text)[0][-1]


def test_long_texts_with_null_and_repeated_ids(spark, model):
    rows = [(None, "the end " * 30), (None, "of all " * 40), (7, "a b c " * 50), (7, "a b c " * 50),
            (7, "the other " * 20), (8, "short")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = decode(encode(frame, model, chunk_chars=50), model).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((i or 0, t) for i, t in rows)


def test_best_score_by_trying_all(model):
    segment, rng = Segmenter(model), random.Random(8)

    def best(text):
        if not text:
            return 0
        return max([model.byte_score * len(text[0].encode()) + best(text[1:])]
                   + [model.scores[text[:n]][0] + best(text[n:])
                      for n in range(1, len(text) + 1) if text[:n] in model.scores])

    for _ in range(60):
        text = "".join(rng.choices(" aehntisré", k=9))
        assert total(model, segment.ids([text])[0].tolist()) == best(text)


def test_many_words_at_once_as_one_by_one(model):
    segment, rng = Segmenter(model), random.Random(2)
    words = {made_up_text(rng, n) for n in range(1, 12) for _ in range(20)} | {"\0", "y" * 41, "é🙂"}
    found = list(segment.segmented(words))
    assert {word for word, _, _ in found} == words and len(found) == len(words)
    for word, score, last in found:
        best, lengths = segment.scores(word)
        assert (score, last[:len(word) + 1]) == (best[-1], lengths)


def test_chunks_without_spaces(model):
    segment, text = Segmenter(model), "antidisestablishmentarianism" * 12
    size, reach = 60, model.longest - 1
    starts = range(0, len(text) - size + 1, size)
    ends = [*starts[1:], len(text)]
    matrices = [segment.transfer(text[a:b + reach], b - a) for a, b in zip(starts, ends)]
    ids = [i for (a, b), (enter, leave) in zip(zip(starts, ends), boundary_states(matrices))
           for i in segment.ids([text[a + enter:b + leave]])[0]]
    assert total(model, ids) == segment.scores(text)[0][-1]
    assert b"".join(model.pieces[i] for i in ids).decode() == text


def test_empty_table(spark, model):
    assert encode(spark.createDataFrame([], "doc_id long, text string"), model).collect() == []
