"""Events around a row's time: the last one before, the next one after, and how many there were.

Rows and events of a key are walked together in order of time, bucket by bucket.  What a bucket
needs from the others is carried over a small table with one row per key and bucket.  So a key
that holds a large share of the rows spreads over as many tasks as it has buckets, and no row is
paired with more than one event.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def _bucket(width: int) -> Column:
    return F.floor(F.unix_micros("at") / F.lit(width)).cast("bigint").alias("bucket")


def _together(rows: DataFrame, events: DataFrame, keys: list[str], at: str, event_at: str, value: Column) -> DataFrame:
    """Rows and events in one table: key, at, and either ``row`` or ``value``."""
    key = F.struct(*keys) if keys else F.struct(F.lit(0))
    events = events.dropna(subset=[*keys, event_at]).select(key.alias("key"), F.col(event_at).alias("at"), value.alias("value"))
    rows = rows.select(key.alias("key"), F.col(at).alias("at"), F.struct(*rows.columns).alias("row"))
    return events.unionByName(rows, allowMissingColumns=True)


def nearest_events(rows: DataFrame, events: DataFrame, keys: list[str], at: str, event_at: str, event_id: str, width: int = HOUR) -> DataFrame:
    """``row`` (the row as it came) with ``last`` and ``next``: structs of ``at`` and ``id``, or null.

    The last event of the row's keys is at or before the row's time, the next one after it.
    Of events at the same time the one with the largest id is the last, that with the smallest
    id the next.  Rows with a null key or time have neither.  Repeated rows come back as often.
    """
    event = F.struct(F.col(event_at).alias("at"), F.col(event_id).alias("id"))
    both = _together(rows, events, keys, at, event_at, event).select("*", _bucket(width), F.col("value").isNull().alias("is_row"))
    # Of equal times the smallest id comes next, so the later buckets' first event has it too.
    buckets = both.groupBy("key", "bucket").agg(F.min("value").alias("first"), F.max("value").alias("last"))
    up, down = Window.partitionBy("key").orderBy("bucket"), Window.partitionBy("key").orderBy(F.desc("bucket"))
    others = Window.unboundedPreceding, -1
    buckets = buckets.select(
        "key", "bucket", F.last("last", True).over(up.rowsBetween(*others)).alias("earlier"), F.last("first", True).over(down.rowsBetween(*others)).alias("later")
    )
    # Events come before the rows of their time on the way up, and after them on the way down.
    own, until = Window.partitionBy("key", "bucket"), (Window.unboundedPreceding, Window.currentRow)
    before = F.last("value", True).over(own.orderBy("at", "is_row", "value.id").rowsBetween(*until))
    after = F.last("value", True).over(own.orderBy(F.desc("at"), F.desc("is_row"), F.desc("value.id")).rowsBetween(*until))
    walked = both.withColumn("before", before).withColumn("after", after).where("is_row")
    return walked.join(buckets, ["key", "bucket"], "left").select("row", F.coalesce("before", "earlier").alias("last"), F.coalesce("after", "later").alias("next"))


def events_so_far(rows: DataFrame, events: DataFrame, keys: list[str], at: str, event_at: str, width: int = HOUR, sums: tuple[str, ...] = ()) -> DataFrame:
    """``row`` (the row as it came) with ``so_far``: the events of its keys up to and including its time.

    The events between two times are the difference of two such counts, however many there are.
    Without ``keys`` all events count.  Rows with a null key or time have none.  ``sums`` names
    columns of the events that are added up likewise, each as ``<name>_so_far``.
    """
    names = ["so_far", *(f"{c}_so_far" for c in sums)]
    one = F.struct(F.lit(1).alias("so_far"), *(F.col(c).alias(f"{c}_so_far") for c in sums))
    both = _together(rows, events, keys, at, event_at, one).select("key", "at", "row", "value.*")
    # What is in a bucket is brought together once, for its total and for the counts within it.
    both = both.repartition("key", _bucket(width)).select("*", _bucket(width))
    up = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = both.groupBy("key", "bucket").agg(F.count("row").alias("rows"), *(F.sum(n).alias(n) for n in names))
    buckets = buckets.select("key", "bucket", "rows", *(F.sum(n).over(up).alias(f"earlier_{n}") for n in names)).where("rows > 0").drop("rows")
    # The frame goes by time, so it includes all events of the row's own time.
    own = Window.partitionBy("key", "bucket").orderBy("at")
    walked = both.select("key", "bucket", "row", *(F.sum(n).over(own).alias(f"here_{n}") for n in names)).where("row is not null")
    both_parts = [(F.coalesce(f"here_{n}", F.lit(0)) + F.coalesce(f"earlier_{n}", F.lit(0))).alias(n) for n in names]
    return walked.join(buckets, ["key", "bucket"], "left").select("row", *both_parts)


def with_following(rows: DataFrame, keys: list[str], at: str, tie: str, width: int | None = 30 * 24 * HOUR) -> DataFrame:
    """``rows`` with ``following``: the next row of the same keys in order of ``at`` and ``tie``, null for the last.

    A window per key and bucket finds most of them.  Only the first and last rows of buckets
    are then put in order per key.  Without a ``width`` there are no buckets, and every row moves
    only once: better where no key has very many rows.
    """
    if width is None:
        return rows.withColumn("following", F.lead(F.struct(*rows.columns)).over(Window.partitionBy(*keys).orderBy(at, tie)))
    bucket = F.floor(F.unix_micros(at) / F.lit(width)).cast("bigint")
    inside = Window.partitionBy(*keys, "__bucket").orderBy(at, tie)
    whole = F.struct(*rows.columns)
    found = rows.withColumn("__bucket", bucket).withColumn("following", F.lead(whole).over(inside)).withColumn("__first", F.row_number().over(inside) == 1)
    edge = F.col("__first") | F.col("following").isNull()
    across = F.lead(whole).over(Window.partitionBy(*keys).orderBy(at, tie))
    edges = found.where(edge).withColumn("following", F.coalesce("following", across))
    return found.where(~edge).union(edges).drop("__bucket", "__first")
