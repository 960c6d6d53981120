"""Stored tables: where jobs keep their results.

Writes never delete a folder they did not create: replacing earlier output is
opt-in (``overwrite=True``) and done by Spark's own overwrite mode.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.session import new_work_dir


def write_report(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    overwrite: bool = False,
    partition_by: Sequence[str] | None = None,
    **options: str,
) -> str:
    """Store a report at ``path``.

    With ``overwrite=False`` an existing folder is an error, so earlier output
    is replaced only when asked.  Spark writes through a commit protocol, so a
    rerun after a stopped run gives the same output.
    """
    writer = df.write.format(format).mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if options:
        writer = writer.options(**options)
    writer.save(path)
    return path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder of the session's shared storage and read back.

    What follows starts from the stored rows, also after an executor was lost.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stored(spark: SparkSession, path: str, format: str = "parquet", schema=None, **options: str) -> DataFrame:
    """Read a stored report back, with the same format options it was written with."""
    reader = spark.read.format(format).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def _published(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema("version long, folder string").parquet(f"{root}/published")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":  # nothing published yet
            return None
        raise


def publish(spark: SparkSession, root: str, write: Callable[[str], None]) -> str:
    """Replace what is published under ``root`` by the tables that ``write(folder)`` stores.

    They go to a new folder, and a line in ``root/published`` makes it the current one.  So readers
    never see half of a run, a run that stops changes nothing, and earlier versions stay.
    """
    folder = f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    write(folder)
    earlier = _published(spark, root)
    last = earlier.agg(F.max("version")).first()[0] if earlier is not None else 0
    spark.range(1).select(F.lit((last or 0) + 1).cast("bigint").alias("version"), F.lit(folder).alias("folder")).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return folder


def current_folder(spark: SparkSession, root: str) -> str:
    """The folder that was published last under ``root``."""
    return _published(spark, root).agg(F.max_by("folder", "version")).first()[0]
