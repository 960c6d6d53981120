"""Exactly-once micro-batch sinks and readers of their results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "batch_id"


def batch_folder_writer(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function writing each micro-batch to ``path/batch_id=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def run_to_completion(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def read_batches(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All rows written by :func:`batch_folder_writer` (with their ``batch_id``)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
