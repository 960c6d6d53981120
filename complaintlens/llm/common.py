"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from complaintlens.session import new_work_dir

#: Rows handed to a batch function at once; bounds the worker's memory.
ROWS_PER_BATCH = 500
#: Largest table, in bytes as counted, that is sent whole to every executor.
BROADCAST_BYTES = 64 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The input table ``name`` of a table folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_batches(df: DataFrame, schema: str, function: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Rows made by ``function`` from Arrow batches of at most ``ROWS_PER_BATCH`` rows.

    ``function`` returns a dict of equally long columns in the order of ``schema``.
    """
    return map_partitions(df, schema, lambda batches: map(function, batches))


def map_partitions(df: DataFrame, schema: str, function: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]) -> DataFrame:
    """Like :func:`map_batches` for functions that carry something from batch to batch."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def small(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                yield batch.slice(at, ROWS_PER_BATCH)

    def run(batches):
        for columns in function(small(batches)):
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_key(df: DataFrame, name: str) -> DataFrame:
    """``df`` and a column that tells its rows apart: the file and place each is read from.

    Unlike a generated number it is the same in every later read, also after executors were
    lost.  Rows that don't come straight from files are stored first.
    """
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        df = stored(df, "keyed-rows")
    return df.withColumn(name, F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at")))


def new_column(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, bytes_per_row: int) -> DataFrame:
    """``df`` marked for broadcast if its counted rows fit ``BROADCAST_BYTES``, else as it is.

    Beyond the bound Spark joins by shuffling; the rows of the result are the same.
    """
    return F.broadcast(df) if df.count() * bytes_per_row <= BROADCAST_BYTES else df


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
