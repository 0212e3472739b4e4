"""Groups of alike documents against a brute-force version over all pairs."""

import random

import pytest

from rillet.llm import jaccard
from rillet.llm.jaccard import similar_documents

SCHEMA = "doc_id long, text string, node string, gram int, n int"


def plain_set(text, width=3):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_groups(docs, similarity=90):
    sets = {i: plain_set(text) for i, text in docs}
    group = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i]
             and 100 * len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(group[i], group[j])
            changed |= (group[i], group[j]) != (low, low)
            group[i] = group[j] = low
    return {i: (len(sets[i]), group[i]) for i in sets}


def made_up_docs(seed, families, copies):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(400)]
    shared = " ".join(rng.choices(vocabulary, k=30))
    docs = [(9000, None), (9001, ""), (9002, " \n "), (9003, "one"), (9004, "ONE "), (9005, "one two"),
            (9006, "two one"), (9007, "a " * 500), (9008, "a " * 900), (9009, "é x É x")]
    for family in range(families):
        words = rng.choices(vocabulary, k=rng.choice([9, 25, 70, 300]))
        for copy in range(rng.randint(1, copies)):
            text = list(words)
            for _ in range(rng.choice([0, 1, 1, 2, 4])):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            docs.append((len(docs) * 7 % 1009, " ".join(text) + (" " + shared) * rng.choice([0, 0, 1])))
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("cell_rows", [4096, 8])
def test_equals_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(jaccard, "CELL_ROWS", cell_rows)
    docs = made_up_docs(cell_rows, 40, 12)
    frame = spark.createDataFrame([(i, text, "own", 1, 2) for i, text in docs], SCHEMA)
    got = similar_documents(frame)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    rows = got.collect()
    assert len(rows) == len(docs)
    want = plain_groups(docs)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == want
    assert len({c for _, c in want.values()}) < len(docs) - 50


def test_null_and_repeated_ids(spark):
    long = " ".join(f"w{i}" for i in range(60))
    docs = [(None, long), (4, long + " end"), (4, long + " end"), (3, "other words here now"), (None, None)]
    got = similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, 58, 4), (4, 59, 4), (4, 59, 4), (3, 2, 3), (None, 0, None)], key=str)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
