"""Streaming jobs over the complaint feed.

Each job takes the stream of raw complaint rows, a sink folder and a
checkpoint folder, runs until the available input is consumed, and returns
the final result read back from the sink.  Stopping a job and starting it
again with the same folders continues where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StructField, StructType

from complaintlens.functions import month_end_plus, present_text, unix_day
from complaintlens.operators.bursts import complaint_bursts, merged_bursts
from complaintlens.operators.features import REPORT_COLUMNS, feature_report_from_averages
from complaintlens.operators.ingest import feature_complaints, reject_reason, typed_complaints, with_parsed_month
from complaintlens.sources.tables import RAW_COMPLAINTS
from complaintlens.streaming.sinks import (
    batch_folder_writer,
    read_batches,
    run_to_completion,
)

_MICROS_PER_DAY = 86_400_000_000
RAW_COLUMNS = tuple(f.name for f in RAW_COMPLAINTS.fields)
_STORED = StructType([*RAW_COMPLAINTS.fields, StructField("batch_id", LongType())])


# -- exact duplicates ----------------------------------------------------------


def dedup_stream(spark: SparkSession, feed: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Drop rows equal in all columns to an earlier row, however late they come.

    The seen-row state lives in the checkpointed state store, hash-partitioned
    on the whole row, so it spreads evenly over tasks.
    """
    run_to_completion(
        feed.dropDuplicates(list(RAW_COLUMNS))
        .writeStream.foreachBatch(batch_folder_writer(sink)),
        checkpoint,
    )
    return read_batches(spark, sink, RAW_COMPLAINTS).select(*RAW_COLUMNS)


# -- windowed intake counts ---------------------------------------------------------


def _utc_midnight(day: Column) -> Column:
    return F.timestamp_micros(day * F.lit(_MICROS_PER_DAY))


def daily_intake_stream(spark: SparkSession, feed: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Rows, distinct files and stability rejects per UTC day of receipt.

    Each micro-batch stores its counts per day and file; the result adds them up.
    """

    def counts(batch: DataFrame) -> DataFrame:
        return batch.groupBy("day", "source_file").agg(
            F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejects")
        )

    rows = with_parsed_month(feed.where("received_at is not null"))
    _run(rows.select(unix_day("received_at").alias("day"), "source_file", reject_reason("stability").alias("reason")), sink, checkpoint, counts)
    files = read_batches(spark, sink, "day bigint, source_file string, n bigint, rejects bigint").groupBy("day", "source_file")
    return files.agg(F.sum("n").alias("n"), F.sum("rejects").alias("rejects")).groupBy(F.date_from_unix_date(F.col("day").cast("int")).alias("day")).agg(
        F.sum("n").alias("row_count"), F.count("source_file").alias("files"), F.sum("rejects").alias("stability_rejects")
    )


def weekly_sliding_stream(spark: SparkSession, feed: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Complaints per product over 7-day windows sliding by one day (UTC days).

    Each micro-batch stores its counts per product and day.  Only these few counts, and not
    the rows, are added to the seven windows they belong to.
    """
    rows = feed.select(present_text("product").alias("product"), unix_day("received_at").alias("day")).dropna()
    _run(rows, sink, checkpoint, lambda batch: batch.groupBy("product", "day").agg(F.count(F.lit(1)).alias("n")))
    days = read_batches(spark, sink, "product string, day bigint, n bigint").groupBy("product", "day").agg(F.sum("n").alias("n"))
    windows = days.select("product", "n", F.explode(F.sequence(F.col("day") - 6, F.col("day"))).alias("first"))
    return windows.groupBy("product", "first").agg(F.sum("n").alias("complaints")).select(
        "product", _utc_midnight(F.col("first")).alias("window_start"), _utc_midnight(F.col("first") + 7).alias("window_end"), "complaints"
    )


# -- incremental upsert ------------------------------------------------------------

_VERSION_ORDER = ("received_at", "complaint_id", "date_text", "mode", "product", "feature", "response_time", "rating")


def latest_version(rows: DataFrame, last_field: str = "rating") -> DataFrame:
    """Per (source_file, line_no), the row with the latest received_at.

    Ties go to the row greater in the remaining columns in table order (text
    by byte order, NULL lowest): the maximum of a struct compares exactly so.
    Fields after ``last_field`` are left out.  They come last in the comparison, so the
    others are the same without them, and less is moved.

    Most lines have one version, so nothing is combined before the rows of a line are together:
    that would sort all rows that a task reads, and save none.
    """
    order = _VERSION_ORDER[: _VERSION_ORDER.index(last_field) + 1]
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("v")
    return rows.repartition("source_file", "line_no").groupBy("source_file", "line_no").agg(best).select(
        *[F.col(f"v.{c}").alias(c) for c in order[1:]],
        "source_file",
        "line_no",
        F.col("v.received_at").alias("received_at"),
    )


def incremental_load_stream(
    spark: SparkSession, feed: DataFrame, store: str, checkpoint: str, after: Callable[[int], None] | None = None
) -> DataFrame:
    """Merge deliveries batch by batch into a table with one row per (source_file, line_no).

    A micro-batch adds the latest versions among its own rows, and the names of their files.
    It reads and rewrites nothing else, so it costs what it brings, and one that is run again
    replaces its own part.  ``after`` is called with the batch's number once that is stored.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        latest_version(batch).write.mode("overwrite").parquet(f"{store}/lines/batch_id={batch_id}")
        lines = spark.read.schema(RAW_COMPLAINTS).parquet(f"{store}/lines/batch_id={batch_id}")
        lines.select("source_file").distinct().write.mode("overwrite").parquet(f"{store}/files/batch_id={batch_id}")
        if after is not None:
            after(batch_id)

    run_to_completion(feed.writeStream.foreachBatch(add), checkpoint)
    return stored_latest(spark, store)


def _stored_lines(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(_STORED).parquet(f"{store}/lines")


def _stored_files(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema("source_file string, batch_id bigint").parquet(f"{store}/files")


def stored_latest(spark: SparkSession, store: str) -> DataFrame:
    """The stored table: one row per (source_file, line_no).

    Only lines of files that came in more than one batch can have several versions.
    """
    lines = _stored_lines(spark, store).select(*RAW_COLUMNS)
    again = _stored_files(spark, store).groupBy("source_file").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return lines.join(again, "source_file", "left_anti").select(*RAW_COLUMNS).union(
        latest_version(lines.join(again, "source_file", "left_semi")).select(*RAW_COLUMNS)
    )


# -- a report kept current ----------------------------------------------------------

LIVE_COLUMNS = (*REPORT_COLUMNS[:3], "complaints", *REPORT_COLUMNS[3:])
_GROUP, _SUMS = ("product_key", "month", "feature"), ("n", "rating", "response_time")
_FEATURE_SUMS = "product_key string, month date, feature string, n bigint, rating bigint, response_time bigint"


def _feature_sums(lines: DataFrame, sign: int) -> DataFrame:
    rows = feature_complaints(typed_complaints(lines)).withColumn("n", F.lit(1))
    return rows.groupBy(*_GROUP).agg(*[(sign * F.sum(c)).cast("bigint").alias(c) for c in _SUMS])


def live_feature_report_stream(
    spark: SparkSession, feed: DataFrame, costs: DataFrame, work: str, checkpoint: str, default_cost: int = 10
) -> DataFrame:
    """The feature report over each line's latest version, stored anew after every micro-batch.

    A batch takes what its files counted for before off the sums and adds what they count for
    now.  So it reads only the files it brings, a corrected line leaves the row it was
    counted in, and a batch that is run again replaces its own sums and report.
    """
    lines, sums, reports = (f"{work}/{name}" for name in ("lines", "sums", "report"))

    def refresh(batch_id: int) -> None:
        files = _stored_files(spark, lines).where(F.col("batch_id") <= batch_id)
        now = files.where(F.col("batch_id") == batch_id).select("source_file")
        earlier = files.where(F.col("batch_id") < batch_id).join(now, "source_file").select("batch_id").distinct()
        batches = [r["batch_id"] for r in earlier.collect()]  # those in which these files came before
        stored = _stored_lines(spark, lines)
        before = stored.where(F.col("batch_id").isin(batches)).join(now, "source_file", "left_semi").select(*RAW_COLUMNS)
        new = stored.where(F.col("batch_id") == batch_id).select(*RAW_COLUMNS)
        if batches:
            # Only lines of files that came before can have another version.
            known = files.where(F.col("batch_id") < batch_id).select("source_file").distinct()
            again = latest_version(before.union(new.join(known, "source_file", "left_semi").select(*RAW_COLUMNS)))
            new = new.join(known, "source_file", "left_anti").select(*RAW_COLUMNS).union(again.select(*RAW_COLUMNS))
        changed = _feature_sums(new, 1)
        if batches:
            changed = changed.union(_feature_sums(latest_version(before), -1))
        if batch_id > 0:
            changed = changed.union(spark.read.schema(_FEATURE_SUMS).parquet(f"{sums}/batch_id={batch_id - 1}"))
        current = changed.groupBy(*_GROUP).agg(*[F.sum(c).alias(c) for c in _SUMS]).where("n > 0")
        current.write.mode("overwrite").parquet(f"{sums}/batch_id={batch_id}")
        current = spark.read.schema(_FEATURE_SUMS).parquet(f"{sums}/batch_id={batch_id}")
        averages = current.select(
            *_GROUP, F.col("n").alias("complaints"), (F.col("rating") / F.col("n")).alias("avg_rating"), (F.col("response_time") / F.col("n")).alias("avg_response_time")
        )
        report = feature_report_from_averages(averages, costs, default_cost, LIVE_COLUMNS)
        report.write.mode("overwrite").parquet(f"{reports}/batch_id={batch_id}")

    incremental_load_stream(spark, feed, lines, checkpoint, after=refresh)
    return stored_live_report(spark, reports)


def stored_live_report(spark: SparkSession, reports: str) -> DataFrame:
    """The report as of the last finished micro-batch."""
    stored = spark.read.parquet(reports)
    last = stored.agg(F.max("batch_id").alias("batch_id"))
    return stored.join(F.broadcast(last), "batch_id").select(*LIVE_COLUMNS)


# -- partial results per micro-batch, combined on read ---------------------------


def _product_months(feed: DataFrame) -> DataFrame:
    """product, month and received_at of the rows that have a product and a month."""
    rows = with_parsed_month(feed).select(present_text("product").alias("product"), "month", "received_at")
    return rows.where(F.col("product").isNotNull() & F.col("month").isNotNull())


def _run(feed: DataFrame, sink: str, checkpoint: str, partial) -> None:
    run_to_completion(feed.writeStream.foreachBatch(batch_folder_writer(sink, partial)), checkpoint)


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's rows added up per product and month, and the latest time among them.

    The time has a row of its own.  Counts carry none, so that none is too late for the state.
    """
    keys, sums = ["product", "month", "due_ms"], ["on_time", "late"]
    held = latest = None
    for batch in batches:
        newest = pc.max(batch.column("received_at"))
        latest = newest if latest is None else max(latest, newest, key=lambda t: t.value or 0)
        table = pa.Table.from_batches([batch]).select(keys + sums)
        table = table if held is None else pa.concat_tables([held, table])
        held = table.group_by(keys).aggregate([(c, "sum") for c in sums]).select(keys + [f"{c}_sum" for c in sums]).rename_columns(keys + sums)
    if held is not None:
        held = held.append_column("received_at", pa.nulls(len(held), latest.type))
        clock = pa.table([pa.array([v], t) for v, t in zip([None, None, None, 0, 0, latest.as_py()], held.schema.types)], schema=held.schema)
        yield from pa.concat_tables([held, clock]).to_batches()


def _emit_when_due(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keeps a product-month's counts until it is due, emits them once, then what comes later."""
    product, month, due_ms = key
    if month is None:
        return  # the clock
    on_time, late, emitted = state.get if state.exists else (0, 0, False)
    if emitted:
        on_time = late = 0
    for part in parts:
        on_time, late = on_time + int(part["on_time"].sum()), late + int(part["late"].sum())
    due = state.hasTimedOut or due_ms <= state.getCurrentWatermarkMs()
    if emitted or due:
        state.update((0, 0, True))
        yield pd.DataFrame({"product": [product], "month": [month], "on_time": [on_time], "late": [late], "first": [not emitted]})
    else:
        state.update((on_time, late, False))
        state.setTimeoutTimestamp(int(due_ms))


_EMITTED = "product string, month date, on_time bigint, late bigint, first boolean"


def complaint_counts_stream(
    spark: SparkSession, feed: DataFrame, sink: str, checkpoint: str, late_after_days: int = 30
) -> DataFrame:
    """Complaints per (product, month), on-time rows apart from late rows.

    A row is late if received ``late_after_days`` or more days after its month ended.  That is
    also when the month is due: once a later row has been received, the state's timer emits the
    product-month, once (``first``).  What comes afterwards is emitted as an addition.  The result adds these up with
    the counts of months that aren't due yet, which stay in the checkpointed state.
    """
    due = month_end_plus(F.col("month"), late_after_days)
    is_late = (F.col("received_at") >= due).cast("bigint")
    rows = _product_months(feed).select(
        "product", "month", F.unix_millis(due).alias("due_ms"), (1 - is_late).alias("on_time"), is_late.alias("late"), "received_at"
    )
    counts = rows.mapInArrow(_partial_counts, rows.schema).withWatermark("received_at", "0 seconds")
    emitted = counts.groupBy("product", "month", "due_ms").applyInPandasWithState(
        _emit_when_due, _EMITTED, "on_time bigint, late bigint, emitted boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    run_to_completion(emitted.writeStream.outputMode("append").foreachBatch(batch_folder_writer(sink)), checkpoint)
    held = spark.read.format("statestore").load(checkpoint).select("key.product", "key.month", "value.groupState.*")
    everything = read_batches(spark, sink, _EMITTED).select("product", "month", "on_time", "late").union(held.drop("emitted"))
    return everything.groupBy("product", "month").agg(F.sum("on_time").alias("on_time"), F.sum("late").alias("late"))


def standard_breaches_stream(
    spark: SparkSession, feed: DataFrame, expected: DataFrame, sink: str, checkpoint: str
) -> DataFrame:
    """One alert per product-month whose complaints exceed the tolerated number.

    Every micro-batch stores its counts per receipt time and the new total of each
    product-month.  A total passes ``expected`` in exactly one batch, and this batch writes
    the alert; one that is run again writes the same.  Should earlier rows arrive after an alert, the result still
    has the time at which the number was passed in order of receipt.
    """
    tolerated = expected.where(F.col("expected").isNotNull())

    def watch(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy("product", "month", "received_at").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{sink}/counts/batch_id={batch_id}")
        new = spark.read.schema(_TIMES).parquet(f"{sink}/counts/batch_id={batch_id}")
        totals = new.groupBy("product", "month").agg(F.sum("n").alias("added")).withColumn("before", F.lit(0).cast("bigint"))
        if batch_id > 0:
            known = spark.read.schema(_TOTALS).parquet(f"{sink}/totals/batch_id={batch_id - 1}")
            totals = totals.unionByName(known.select("product", "month", F.lit(0).cast("bigint").alias("added"), F.col("total").alias("before")))
            totals = totals.groupBy("product", "month").agg(F.sum("added").alias("added"), F.sum("before").alias("before"))
        totals.withColumn("total", F.col("before") + F.col("added")).write.mode("overwrite").parquet(f"{sink}/totals/batch_id={batch_id}")
        now = spark.read.schema(_TOTALS).parquet(f"{sink}/totals/batch_id={batch_id}").join(tolerated, ["product", "month"])
        passed = now.where("before <= expected and total > expected")
        alerts = _breaches(new.join(passed, ["product", "month"]), F.col("before")).select("product", "month", "expected", "breach_at")
        alerts.write.mode("overwrite").parquet(f"{sink}/alerts/batch_id={batch_id}")

    run_to_completion(_product_months(feed).writeStream.foreachBatch(watch), checkpoint)
    times = spark.read.schema(_TIMES).parquet(f"{sink}/counts").groupBy("product", "month", "received_at").agg(F.sum("n").alias("n"))
    alerted = stored_alerts(spark, sink).select("product", "month", "expected")
    return _breaches(times.join(alerted, ["product", "month"]), F.lit(0))


_TIMES = "product string, month date, received_at timestamp, n bigint"
_TOTALS = "product string, month date, before bigint, added bigint, total bigint"


def stored_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts as they were written: product, month, expected, breach_at and the batch's number."""
    return spark.read.schema("product string, month date, expected bigint, breach_at timestamp, batch_id bigint").parquet(f"{sink}/alerts")


def _breaches(times: DataFrame, before: Column) -> DataFrame:
    """When the counts per receipt time, on top of those ``before``, pass the expected number."""
    so_far = before + F.sum("n").over(Window.partitionBy("product", "month").orderBy("received_at"))
    return times.withColumn("so_far", so_far).groupBy("product", "month").agg(
        F.max("expected").alias("expected"),
        F.min(F.when(F.col("so_far") > F.col("expected"), F.col("received_at"))).alias("breach_at"),
        F.sum("n").alias("final_actual"),
    )


def bursts_stream(
    spark: SparkSession, feed: DataFrame, sink: str, checkpoint: str, gap_minutes: int = 30, min_rows: int = 5
) -> DataFrame:
    """Bursts of complaints about one product, from the feed as it arrives.

    Each micro-batch stores the runs among its own rows; runs of all batches that overlap
    or lie close enough together are one burst.
    """
    _run(feed.select("product", "received_at"), sink, checkpoint, lambda batch: complaint_bursts(batch, gap_minutes, 1))
    runs = read_batches(spark, sink, "product string, burst_start timestamp, burst_end timestamp, complaints bigint")
    return merged_bursts(runs, gap_minutes).where(F.col("complaints") >= min_rows)
