"""Report requests typed into the analysis console, replayed as data.

A console session is a sequence of menu choices: 1 stability report, 2 feature
report, 3 channel report, 4 change output folders, 5 change the tolerated rate;
anything else ends the session.  The replay decides every request's outcome
with aggregates and window functions over (session, hour) buckets in request
order, so sessions are replayed in parallel, a long session is spread over
many tasks, and no state crosses sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.functions import strict_whole_number, with_month

DEFAULT_RATE_PCT = 10

SERVED = "served"
FOLDERS_CHANGED = "folders_changed"
RATE_CHANGED = "rate_changed"
ENDED = "ended"
AFTER_EXIT = "after_exit"


_MICROS_PER_HOUR = 3_600_000_000


def session_replay(requests: DataFrame, default_rate: int = DEFAULT_RATE_PCT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Outcome of every request: served, folders_changed, rate_changed, ended, after_exit.

    ``rate_pct`` is the rate in effect for served stability requests and the
    new rate for rate changes.  Columns kept for serving: product_text,
    month_text and those named in ``keep``.

    A session is walked without sorting it in one task, so that even a session
    holding a large share of all requests spreads over the cluster:

    * the first request that ends the session is a per-session minimum of
      (requested_at, request_id), an ordinary mergeable aggregate;
    * requests are cut into (session, hour) buckets; a request's sequence
      number is the number of requests in earlier buckets (a running sum over
      the small bucket table) plus its rank within its bucket;
    * the rate in effect is the last rate change before the request in its own
      bucket, else the last change of an earlier bucket (again carried over
      the bucket table), else the default.
    """
    order_key = F.struct("requested_at", "request_id")
    rows = (
        requests.withColumn("option", strict_whole_number("menu_option"))
        .withColumn("new_rate", F.when(F.col("option") == 5, strict_whole_number("rate_text")))
        .withColumn(
            "ends",
            ~F.coalesce(F.col("option").isin(1, 2, 3, 4) | F.col("new_rate").isNotNull(), F.lit(False)),
        )
        .withColumn("bucket", F.floor(F.unix_micros("requested_at") / F.lit(_MICROS_PER_HOUR)).cast("bigint"))
        .withColumn("order_key", order_key)
    )

    first_end = rows.where(F.col("ends")).groupBy("session_id").agg(F.min("order_key").alias("first_end"))

    by_bucket = Window.partitionBy("session_id").orderBy("bucket")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        rows.groupBy("session_id", "bucket")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max_by("new_rate", F.when(F.col("new_rate").isNotNull(), F.col("order_key"))).alias("last_rate"),
        )
        .withColumn("rows_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .withColumn("rate_before", F.last("last_rate", ignorenulls=True).over(earlier))
        .select("session_id", "bucket", "rows_before", "rate_before")
    )

    in_bucket = Window.partitionBy("session_id", "bucket").orderBy("requested_at", "request_id")
    before_in_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    status = (
        F.when(F.col("order_key") > F.col("first_end"), AFTER_EXIT)
        .when(F.col("ends"), ENDED)
        .when(F.col("option").isin(1, 2, 3), SERVED)
        .when(F.col("option") == 4, FOLDERS_CHANGED)
        .otherwise(RATE_CHANGED)
    )
    rate_in_effect = F.coalesce(
        F.last("new_rate", ignorenulls=True).over(before_in_bucket), F.col("rate_before"), F.lit(default_rate)
    )
    rate_pct = (
        F.when((F.col("status") == SERVED) & (F.col("option") == 1), F.col("rate_in_effect"))
        .when(F.col("status") == RATE_CHANGED, F.col("new_rate"))
    )
    return (
        rows.join(buckets, ["session_id", "bucket"])
        .join(first_end, "session_id", "left")
        .withColumn("seq", F.col("rows_before") + F.row_number().over(in_bucket))
        .withColumn("rate_in_effect", rate_in_effect)
        .withColumn("status", status)
        .withColumn("rate_pct", rate_pct.cast("int"))
        .select(
            "request_id",
            "session_id",
            F.col("seq").cast("int").alias("seq"),
            F.col("option").cast("int").alias("option"),
            "status",
            "rate_pct",
            "product_text",
            "month_text",
            *keep,
        )
    )


def served(replay: DataFrame, option: int) -> DataFrame:
    """Served requests of one menu option, with their typed arguments.

    ``product_arg`` is the trimmed, lower-cased product; ``month_arg`` the
    trimmed ``M/yy`` month (NULL if unreadable).
    """
    chosen = replay.where((F.col("status") == SERVED) & (F.col("option") == option)).withColumn(
        "__month_text", F.trim("month_text")
    )
    return with_month(chosen, "__month_text", "month_arg", 2, 0, 1).select(
        "request_id",
        "option",
        "rate_pct",
        F.lower(F.trim("product_text")).alias("product_arg"),
        "month_arg",
    )
