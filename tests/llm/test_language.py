"""Language identification: held-out accuracy, codes and odd texts."""

import numpy as np
import pytest

from compare import data_dir
from rillet.llm.language import (codewords, document_languages, identify, trigram_counts,
                                 trigram_model)

SCHEMA = "doc_id long, text string, lang string, score string"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, scale):
    found = document_languages(spark, data_dir(scale)).toPandas()
    docs = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").toPandas()
    both = found.merge(docs, on="doc_id")
    assert len(found) == len(docs) == len(both)
    tested = both[both.held_out & both.lang.notna() & (both.lang_pred != "und")]
    assert len(tested) > 150
    assert (tested.lang == tested.lang_pred).mean() > 0.97
    assert found.score.between(0, 1).all()


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 12, 40])
def test_codewords_differ(languages):
    code = codewords(languages)
    assert set(np.unique(code)) == {-1.0, 1.0}
    apart = (code[:, None] != code[None]).sum(axis=2) + 99 * np.eye(languages)
    assert apart.min() >= max(1, code.shape[1] // 5)
    assert (abs(code.sum(axis=0)) < languages).all()


def test_counts_do_not_depend_on_pieces(monkeypatch):
    text = ("Straße und Öl, " * 50).encode()
    whole = trigram_counts(text)
    monkeypatch.setattr("rillet.llm.language.PIECE_BYTES", 17)
    assert (trigram_counts(text) == whole).all()
    assert whole.sum() == len(text) - 2


def test_odd_texts_and_empty_tables(spark):
    rows = [(1, "the cat and the dog " * 5, "en", "x"), (2, "le chat et le chien " * 5, "fr", "x"),
            (3, None, "en", None), (4, "", None, None), (5, "12 34 !!", None, None),
            (6, "the dog and the cat", None, None), (7, "a", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = trigram_model(docs)
    got = {r.doc_id: r for r in identify(docs, *model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["en", "fr", "und", "und", "und", "en"]
    assert got[3].score == 0 and not got[3].ambiguous and got[7].ambiguous
    empty = spark.createDataFrame([], SCHEMA)
    assert identify(empty, *model).collect() == []
    assert {r.lang_pred for r in identify(docs, *trigram_model(empty)).collect()} == {"und"}
