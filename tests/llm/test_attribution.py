"""Token attribution against a plain loop over tokens and characters."""

import pytest

from compare import data_dir
from rillet.llm.attribution import document_section_tokens, section_token_counts
from rillet.llm.tokens import Vocabulary

TEXTS = ["a\n\n\nb", "one two\nthree\n", "\n", "x", "", None, "Ünï\ncödé 🙂\n🙂", "  \n  \n\n  y"]


def plain_counts(text, rule, vocabulary):
    text = text or ""
    starts = [0] + [i + 1 for i, c in enumerate(text[:-1]) if c == "\n"]
    section = [sum(s <= i for s in starts) - 1 for i in range(len(text))]
    char_of = [i for i, c in enumerate(text) for _ in c.encode()]
    counts, at = [0] * len(starts), 0
    for token in vocabulary.encoding().encode_ordinary(text):
        size = len(vocabulary.pieces[token])
        held = [section[c] for c in sorted(set(char_of[at:at + size]))]
        at += size
        counts[{"first": held[0], "last": held[-1],
                "most": max(sorted(set(held)), key=held.count)}[rule]] += 1
    return counts


@pytest.mark.parametrize("rule", ["first", "last", "most"])
def test_equals_plain_loop(spark, rule):
    vocabulary = Vocabulary.read()
    frame = spark.createDataFrame(list(enumerate(TEXTS)), "section int, text string")
    frame = frame.withColumnRenamed("section", "n")
    rows = section_token_counts(frame, vocabulary, "n", rule=rule).orderBy("n", "section").collect()
    for n, text in enumerate(TEXTS):
        own = [r for r in rows if r.n == n]
        assert [r.tokens for r in own] == plain_counts(text, rule, vocabulary)
        assert sum(r.chars for r in own) == len(text or "")


def test_counts_add_up(spark):
    base = data_dir("odd")
    encoding = Vocabulary.read().encoding()
    docs = spark.read.parquet(f"{base}/documents.parquet").collect()
    got = document_section_tokens(spark, base).groupBy("doc_id").sum("tokens").collect()
    assert dict(map(tuple, got)) == {r.doc_id: len(encoding.encode_ordinary(r.text or ""))
                                     for r in docs}
