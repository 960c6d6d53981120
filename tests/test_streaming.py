"""Streaming jobs: final results against SQL, across batch splits and restarts."""

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from complaintlens.plans import streams
from complaintlens.plans.inputs import active_customers, service_costs
from complaintlens.plans.result_sql import result_sql, with_common
from complaintlens.sources import tables
from complaintlens.sources.tables import RAW_COMPLAINTS
from complaintlens.streaming import feeds
from tests.compare import assert_same_rows, duckdb_result, spark_rows

JOBS = [
    "streaming_dedup",
    "daily_intake_counts",
    "weekly_sliding_intake",
    "incremental_complaint_load",
    "streaming_complaint_counts",
    "streaming_standard_breaches",
    "complaint_bursts",
]


def _work():
    return tempfile.mkdtemp(prefix="run-")


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, odd_dir, name):
    job = getattr(streams, name)
    df = job(spark, odd_dir, _work())
    expected = duckdb_result(odd_dir, result_sql(name))
    assert_same_rows(spark_rows(df), expected, df.columns)


@pytest.fixture(scope="module")
def split_feed(spark, small_dir):
    """The small complaint table cut into five files at random, so none is in order of receipt."""
    root = os.path.join(_work(), "feed")
    raw = spark.read.schema(RAW_COMPLAINTS).parquet(os.path.join(small_dir, "complaint_records.parquet"))
    part = F.pmod(F.xxhash64("received_at", "line_no", "rating"), F.lit(5))
    for i in range(5):
        raw.where(part == i).coalesce(1).write.parquet(f"{root}/part={i:03d}")
    return root


def _stream(spark, root):
    return spark.readStream.schema(RAW_COMPLAINTS).option("maxFilesPerTrigger", 1).parquet(f"{root}/*")


def test_counts_over_many_batches(spark, small_dir, split_feed):
    work = _work()
    got = feeds.complaint_counts_stream(spark, _stream(spark, split_feed), f"{work}/out", f"{work}/ck")
    expected = duckdb_result(small_dir, result_sql("streaming_complaint_counts"))
    assert_same_rows(spark_rows(got), expected, got.columns)


def test_breaches_over_many_batches(spark, small_dir, split_feed):
    from complaintlens.operators import stability

    work = _work()
    expected_tbl = stability.with_stability(active_customers(spark, small_dir).withColumn("actual", F.lit(0)), 10).select(
        "product", "month", "expected")
    got = feeds.standard_breaches_stream(spark, _stream(spark, split_feed), expected_tbl, f"{work}/out", f"{work}/ck")
    expected = duckdb_result(small_dir, result_sql("streaming_standard_breaches"))
    assert_same_rows(spark_rows(got), expected, got.columns)


def test_incremental_load_is_independent_of_batches_and_restarts(spark, small_dir, split_feed):
    work = _work()
    first = feeds.incremental_load_stream(spark, _stream(spark, split_feed), f"{work}/out", f"{work}/ck")
    rows1 = spark_rows(first)
    again = feeds.incremental_load_stream(spark, _stream(spark, split_feed), f"{work}/out", f"{work}/ck")
    expected = duckdb_result(small_dir, result_sql("incremental_complaint_load"))
    assert_same_rows(rows1, expected, first.columns)
    assert_same_rows(spark_rows(again), expected, again.columns)


def test_dedup_restart_adds_nothing(spark, small_dir, split_feed):
    work = _work()
    first = feeds.dedup_stream(spark, _stream(spark, split_feed), f"{work}/out", f"{work}/ck").count()
    second = feeds.dedup_stream(spark, _stream(spark, split_feed), f"{work}/out", f"{work}/ck").count()
    assert first == second == len(duckdb_result(small_dir, result_sql("streaming_dedup")))


def test_counts_restart_neither_loses_nor_double_counts(spark, small_dir, split_feed):
    work = _work()

    def final():
        return spark_rows(feeds.complaint_counts_stream(spark, _stream(spark, split_feed), f"{work}/out", f"{work}/ck"))

    first = final()
    second = final()
    expected = duckdb_result(small_dir, result_sql("streaming_complaint_counts"))
    assert_same_rows(first, expected, ["product", "month", "on_time", "late"])
    assert_same_rows(second, expected, ["product", "month", "on_time", "late"])


def test_bursts_join_runs_of_different_batches(spark):
    # Made-up receipt times: minutes of one day, in files that interleave.
    work, rows = _work(), {0: [0, 40, 200, 700], 1: [20, 60, 80, 230, 701], 2: [10, 215, 702, 703, 704]}
    for i, minutes in rows.items():
        times = spark.createDataFrame([("Card", 60 * m) for m in minutes], "product string, s long")
        times.select("product", F.timestamp_seconds("s").alias("received_at")).coalesce(1).write.parquet(f"{work}/feed/part={i}")
    feed = spark.readStream.schema("product string, received_at timestamp").option("maxFilesPerTrigger", 1).parquet(f"{work}/feed/*")
    got = feeds.bursts_stream(spark, feed, f"{work}/out", f"{work}/ck")
    found = got.selectExpr("unix_seconds(burst_start) / 60", "unix_seconds(burst_end) / 60", "complaints").collect()
    assert sorted(map(tuple, found)) == [(0, 80, 6), (700, 704, 5)]


def test_bursts_stream_single_batch(spark, odd_dir):
    work = _work()
    feed = spark.readStream.schema(RAW_COMPLAINTS).parquet(os.path.join(odd_dir, "complaint_records.parquet*"))
    got = feeds.bursts_stream(spark, feed, f"{work}/out", f"{work}/ck")
    expected = duckdb_result(odd_dir, result_sql("complaint_bursts"))
    assert_same_rows(spark_rows(got), expected, got.columns)


def test_batch_bursts_match_sql(spark, odd_dir):
    df = streams.complaint_bursts_batch(spark, odd_dir)
    assert_same_rows(spark_rows(df), duckdb_result(odd_dir, result_sql("complaint_bursts")), df.columns)


def test_live_report_covers_the_latest_lines(spark, small_dir, split_feed):
    """Equal to the feature report's SQL over a table of each line's latest version."""
    work = _work()
    os.mkdir(f"{work}/tables")
    source = os.path.join(small_dir, "complaint_records.parquet")
    with duckdb.connect() as con:
        con.execute(f"CREATE VIEW complaint_records AS SELECT * FROM read_parquet('{source}')")
        con.execute(f"COPY ({result_sql('incremental_complaint_load')}) TO '{work}/tables/complaint_records.parquet'")
    for table in ("service_cost_rates", "active_customer_counts", "report_requests"):
        os.symlink(os.path.join(small_dir, f"{table}.parquet"), f"{work}/tables/{table}.parquet")
    expected = duckdb_result(f"{work}/tables", with_common(f"SELECT {', '.join(feeds.LIVE_COLUMNS)} FROM feat"))
    for _ in range(2):  # the second run finds nothing new
        got = feeds.live_feature_report_stream(
            spark, _stream(spark, split_feed), service_costs(spark, small_dir), f"{work}/out", f"{work}/ck"
        )
        assert_same_rows(spark_rows(got), expected, got.columns)


def _stopped_then_finished(monkeypatch, name, stop_at, run):
    """Runs a stream that is stopped in a batch, after its part was written, and runs it again."""
    calls, original = [], getattr(feeds, name)

    def stopping(*args):
        done = original(*args)
        if name == "batch_folder_writer":
            def write(batch, batch_id):
                done(batch, batch_id)
                if batch_id == stop_at and not calls:
                    calls.append(batch_id)
                    raise RuntimeError("stopped between write and commit")
            return write
        calls.append(1)
        if len(calls) == stop_at:
            done.write.format("noop").mode("overwrite").save()
            raise RuntimeError("stopped between write and commit")
        return done

    monkeypatch.setattr(feeds, name, stopping)
    with pytest.raises(Exception, match="stopped between write and commit"):
        run()
    return run()


def test_due_months_are_emitted_once_also_after_a_stop(spark, small_dir, split_feed, monkeypatch):
    work = _work()
    run = lambda: feeds.complaint_counts_stream(spark, _stream(spark, split_feed), f"{work}/out", f"{work}/ck")
    got = _stopped_then_finished(monkeypatch, "batch_folder_writer", 2, run)
    assert_same_rows(spark_rows(got), duckdb_result(small_dir, result_sql("streaming_complaint_counts")), got.columns)
    first = spark.read.parquet(f"{work}/out").where("first")
    emitted = first.groupBy("product", "month").count()
    assert emitted.count() > 0 and emitted.where("count > 1").count() == 0
    latest = spark.read.schema(RAW_COMPLAINTS).parquet(f"{split_feed}/*").agg(F.max("received_at").alias("latest"))
    due = got.crossJoin(latest).where("latest >= date_add(add_months(month, 1), 30)")
    assert emitted.count() == due.count()


def test_each_breach_is_alerted_once_also_after_a_stop(spark, small_dir, split_feed, monkeypatch):
    work = _work()
    tolerated = active_customers(spark, small_dir).select("product", "month", F.floor(F.col("active_customers") / 10).alias("expected"))
    run = lambda: feeds.standard_breaches_stream(spark, _stream(spark, split_feed), tolerated, f"{work}/out", f"{work}/ck")
    got = _stopped_then_finished(monkeypatch, "_breaches", 3, run)
    assert_same_rows(spark_rows(got), duckdb_result(small_dir, result_sql("streaming_standard_breaches")), got.columns)
    alerts = feeds.stored_alerts(spark, f"{work}/out")
    assert alerts.count() == got.count() == alerts.select("product", "month").distinct().count()
    assert alerts.select("batch_id").distinct().count() > 1


def test_a_batch_leaves_other_files_alone(spark, small_dir):
    work = _work()
    rows = spark.read.schema(RAW_COMPLAINTS).parquet(os.path.join(small_dir, "complaint_records.parquet"))

    def deliver(part, df):
        df.coalesce(1).write.parquet(f"{work}/feed/part={part}")
        got = feeds.incremental_load_stream(spark, _stream(spark, f"{work}/feed"), f"{work}/out", f"{work}/ck")
        return got, {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, files in os.walk(f"{work}/out") for f in files}

    first, before = deliver(0, rows)
    n = first.count()
    second, after = deliver(1, rows.limit(1).withColumn("source_file", F.lit("new.csv")))
    assert second.count() == n + 1
    assert before.items() <= after.items()


def test_live_report_compares_versions_only_for_files_that_came_before(spark, small_dir, monkeypatch):
    compared = []
    latest = feeds.latest_version
    monkeypatch.setattr(feeds, "latest_version", lambda rows, *more: compared.append(rows) or latest(rows, *more))
    streams.live_feature_report(spark, small_dir).count()
    assert len(compared) == 2  # those of the batch, and the stored table's


def test_latest_version_of_the_first_fields(spark, small_dir):
    raw = tables.complaint_records(spark, small_dir)
    short = feeds.latest_version(raw, "product")
    assert short.columns == ["complaint_id", "date_text", "mode", "product", "source_file", "line_no", "received_at"]
    assert feeds.latest_version(raw).select(*short.columns).exceptAll(short).isEmpty()
