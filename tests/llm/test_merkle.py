"""Merkle fingerprints: equality, likeness and located edits."""

import hashlib

from pyspark.sql import functions as F

from rillet.llm.merkle import edited_paragraphs, fingerprint, likeness, root

TEXTS = [
    ("One. Two! Three?\nFour.\n\nFive. Six.\nSeven.", "One. Two! Three?\nFour.\n\nFive. 6.\nSeven."),
    ("One. Two.", "One. Two."), (None, ""), ("", "x"), ("a\n\n\nb", "a\n\nb"),
    ("A. B. C. D.\n" * 3000, "A. B. C. D.\n" * 2999 + "A. B. C. E.\n"),
]


def plain_root(text):
    def sha(x):
        return hashlib.sha256(x.encode()).hexdigest()
    sections = text.replace("\n\n", "\n\n\0").split("\0")
    out = ""
    for section in sections:
        out += sha("".join(sha(",".join(sha(s)[:16] for s in p.replace(". ", ". \0").split("\0")))
                           for p in section.replace("\n", "\n\0").split("\0")))
    return sha(out)


def test_likeness_without_sentence_ends(spark):
    words = [f"{a}{b}" for a in ("ba", "cor", "dim", "fu") for b in ("nd", "rly", "to", "sek", "mal")]
    texts = [" ".join(words), " | ".join(words), ";".join(words), "、".join(words)]
    frame = spark.createDataFrame([(t, t[:len(t) * 2 // 3] + "X" * 9, t.upper()) for t in texts],
                                  "a string, edited string, other string")
    a, edited, other = (fingerprint(F.col(c)) for c in frame.columns)
    for row in frame.select(likeness(a, edited), likeness(a, other)).collect():
        assert row[0] > 0.5 and row[1] < 0.2


def test_fingerprints(spark):
    frame = spark.createDataFrame([(i, *t) for i, t in enumerate(TEXTS)], "i int, a string, b string")
    prints = frame.select("i", fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    got = prints.select("i", root(F.col("a")) == root(F.col("b")), likeness(F.col("a"), F.col("b")),
                        edited_paragraphs(F.col("a"), F.col("b")), root(F.col("a"))
                        ).orderBy("i").collect()
    assert [r[1] for r in got] == [a == b or (a or "") == (b or "") for a, b in TEXTS]
    assert all(r[2] == 1 for r in got if r[1])
    assert 0.5 < got[0][2] < 1 and got[3][2] == 0
    assert [tuple(x) for x in got[0][3]] == [(1, 0)]
    assert got[1][3] == got[2][3] == []
    assert [tuple(x) for x in got[5][3]] == [(0, 2999)]
    assert got[1][4] == plain_root(TEXTS[1][0])
