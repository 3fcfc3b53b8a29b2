"""Withdrawal lists as a stream: keep, for every withdrawn id, the first list that carried it.

Lists arrive as files in a folder. A Structured Streaming query reads new files, keeps per id the
earliest (issue time, list name) in its state store, and hands each micro-batch's changed ids to
``foreachBatch``, which writes them under the batch id. The checkpoint makes a restart resume where the
last committed batch ended. A batch replayed after a failure is written again, beside what the failed attempt
left. Because the kept value is a minimum, neither repeats nor the order of arrival change the answer.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources.store import list_folders

LIST_SCHEMA = "eid bigint, list_name string, line_no bigint, issued_at timestamp_ntz, withdrawn_at timestamp_ntz"


def _write_batch(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each attempt reads the whole batch, so that its state is complete, and writes a folder of its own.
        target = os.path.join(out_dir, f"batch={batch_id}", f"attempt={uuid.uuid4().hex}")
        batch.select("eid", "first.issued_at", "first.list_name").write.parquet(target)

    return write


def run_first_seen_stream(spark: SparkSession, source_dir: str, checkpoint: str, out_dir: str, files_per_batch: int = 1) -> None:
    """Process every list file now in ``source_dir`` (Parquet, :data:`LIST_SCHEMA`) and stop."""
    lists = spark.readStream.schema(LIST_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(source_dir)
    first = lists.groupBy("eid").agg(F.min(F.struct("issued_at", "list_name")).alias("first"))
    query = (
        first.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_batch(out_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def first_seen(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current result: per id the earliest list carrying it (ties to the smaller list name)."""
    if not list_folders(spark, out_dir):
        return spark.createDataFrame([], "eid bigint, first_list string, first_issued timestamp_ntz")
    rows = spark.read.parquet(out_dir)
    best = rows.groupBy("eid").agg(F.min(F.struct("issued_at", "list_name")).alias("b"))
    return best.select("eid", F.col("b.list_name").alias("first_list"), F.col("b.issued_at").alias("first_issued"))
