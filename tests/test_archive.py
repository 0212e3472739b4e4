"""An archive holds every action once, however often and in what parts it is appended."""

import uuid

import pytest
from pyspark.sql import functions as F

from compare import diff
from rillet.sources.archive import append_once
from rillet.streaming.sinks import archive_writer
from rillet.streaming.sources import table_stream


@pytest.fixture()
def table(spark):
    name = f"archive_{uuid.uuid4().hex}"
    yield name
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_written_files_stay_and_a_half_written_batch_is_completed(spark, table):
    batch = spark.range(1000).select("id", F.expr("date_add(DATE'2025-06-01', cast(id % 3 as int))").alias("day"))
    # Stopped halfway: some files of the batch are in the table, others never came.
    append_once(batch.where("id % 7 < 3"), table, "id", "day")
    before = set(spark.table(table).inputFiles())
    append_once(batch, table, "id", "day")
    append_once(batch.limit(0), table, "id", "day")
    assert before < set(spark.table(table).inputFiles())
    assert sorted(r.id for r in spark.table(table).collect()) == list(range(1000))


def test_rows_without_key_are_refused(spark, table):
    batch = spark.sql("SELECT cast(null AS bigint) AS id, DATE'2025-06-01' AS day")
    with pytest.raises(ValueError):
        append_once(batch, table, "id", "day")


def test_stream_resumes_and_survives_a_lost_checkpoint(spark, table, tmp_path):
    source = str(tmp_path / "in")

    def arrive(low, high):
        (spark.range(low, high, numPartitions=2).withColumn("day", F.lit("2025-06-01").cast("date"))
         .write.mode("append").parquet(source))

    def run(checkpoint):
        stream = table_stream(spark, source, "id long, day date")
        archive_writer(stream, table, "id", "day", str(tmp_path / checkpoint)).trigger(
            availableNow=True).start().awaitTermination()

    arrive(0, 50)
    run("one")
    arrive(40, 90)
    run("one")
    # A new checkpoint reads all files again.
    run("two")
    assert sorted(r.id for r in spark.table(table).collect()) == list(range(90))
