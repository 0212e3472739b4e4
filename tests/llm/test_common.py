"""Splitting a table by ids keeps its columns, whatever their names; finished steps of the
grouping leave no shuffle files."""

import time

import pytest

from rillet.llm.common import without_ids
from rillet.llm.jaccard import similar_documents


def test_columns_with_the_names_of_helpers(spark):
    rows = [(i, 77, "x", i * 2, None) for i in range(50)]
    frame = spark.createDataFrame(rows, "doc_id long, _at int, _bit string, _may long, _word string")
    ids = spark.createDataFrame([(i,) for i in range(0, 50, 3)], "doc_id long")
    got = without_ids(frame, "doc_id", ids)
    assert got.columns == frame.columns
    assert sorted(map(tuple, got.collect())) == [r for r in rows if r[0] % 3]


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


@pytest.mark.parametrize("operator", [similar_documents])
def test_finished_steps_leave_no_shuffle_files(spark, operator):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"{text} end{i % 3}") for i in range(12)], "doc_id long, text string")
    before = shuffle_files(spark)
    operator(docs)
    for _ in range(50):  # Spark removes them in the background
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
