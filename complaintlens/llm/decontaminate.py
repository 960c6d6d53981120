"""Benchmark passages in documents, found with DataFrame operations only.

A benchmark item is cut into windows of ``WINDOW`` consecutive words; shorter items are one
window.  A document contains a window only if it contains all of its short runs of words, so
it is enough to look where the window's rarest run stands.  Documents are read once for runs
that any item has; their counts give the rarity, the rarest run's place gives the only place
where the window can start, and there its words are compared one by one.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.llm.common import BROADCAST_BYTES, broadcast_if_small, new_column, stored, with_row_key

#: Words of a benchmark item that count as a quotation when they occur in a row.
WINDOW = 13
#: Words in a run; windows of fewer words have runs of their own length.
RUN = 5
#: What separates words once A-Z are in lower case.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of ``text``: digits, letters and all characters beyond ASCII."""
    return F.array_remove(F.split(F.translate(text, ascii_uppercase, ascii_lowercase), SEPARATOR), "")


def _runs(tokens: str, length: int) -> Column:
    """Hashes of all runs of ``length`` words in their order; null if there are fewer words."""
    one = lambda at: F.xxhash64(*(F.get(F.col(tokens), at + k) for k in range(length)))
    return F.when(F.size(tokens) >= length, F.transform(F.sequence(F.lit(0), F.size(tokens) - length), one))


def _windows(items: DataFrame) -> DataFrame:
    """item_id, window (its words) and size of every distinct window."""
    tokens = items.select("item_id", words(F.col("text")).alias("tokens")).where("size(tokens) > 0")
    starts = F.sequence(F.lit(0), F.greatest(F.size("tokens") - WINDOW, F.lit(0)))
    return tokens.select("item_id", F.explode(F.transform(starts, lambda at: F.slice("tokens", at + 1, WINDOW))).alias("window")).distinct()


def _occurrences(docs: DataFrame, windows: DataFrame, length: int) -> DataFrame:
    """row, start and window wherever a window with runs of ``length`` words occurs."""
    own = windows.select("window").distinct().select("window", F.posexplode(_runs("window", length)).alias("place", "run"))
    known = own.select("run").distinct()
    tokens = docs.select("row", words(F.col("text")).alias("tokens"))
    runs = tokens.select("row", "tokens", F.posexplode_outer(_runs("tokens", length)).alias("at", "run"))
    if known.count() * 64 <= BROADCAST_BYTES:
        runs = runs.join(F.broadcast(known), "run")
    else:  # only places are shuffled by run; each text's words meet them once
        runs = runs.drop("tokens").join(known, "run").join(tokens, "row")
    # As many words on either side as a window around the run can reach.
    first = F.greatest(F.col("at") - (WINDOW - length), F.lit(0))
    near = F.slice("tokens", first + 1, F.col("at") - first + WINDOW)
    found = stored(runs.select("row", "at", "run", first.alias("first"), near.alias("near")), "benchmark-runs")

    counts = found.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    rarest = (
        own.join(counts, "run")
        .groupBy("window")
        .agg(F.count(F.lit(1)).alias("present"), F.min(F.struct("n", "place", "run")).alias("rarest"))
        .where(F.col("present") == F.size("window") - length + 1)  # one run missing: the window is nowhere
        .select("window", "rarest.place", "rarest.run")
    )
    start = F.col("at") - F.col("place")
    inside = (start >= F.col("first")) & (F.size("near") >= start - F.col("first") + F.size("window"))
    same = F.slice("near", F.greatest(start - F.col("first"), F.lit(0)) + 1, F.size("window")) == F.col("window")
    return found.join(rarest, "run").where(inside & same).select("row", start.alias("start"), "window")


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """row, n_hit and items of the documents that quote an item; others have no row.

    ``docs`` has ``row`` (tells rows apart) and ``text``, ``items`` has ``item_id`` and
    ``text``.  ``n_hit`` counts the words inside any occurrence of a window and ``items``
    lists the quoted ids as sorted strings.  Texts without words quote nothing and are quoted
    nowhere; an item without an id still counts for ``n_hit``.
    """
    windows = stored(_windows(items), "benchmark-windows")
    run = F.least(F.size("window"), F.lit(RUN))
    lengths = [r[0] for r in windows.select(run.alias("run")).distinct().collect()]  # at most RUN numbers
    found = None
    for length in sorted(lengths):
        part = _occurrences(docs, windows.where(run == length), length)
        found = part if found is None else found.union(part)
    if found is None:
        found = docs.select("row", F.lit(0).alias("start"), F.array(F.lit("")).alias("window")).limit(0)
    found = stored(found, "quotations")

    spans = found.groupBy("row", "start").agg((F.col("start") + F.max(F.size("window"))).alias("end"))
    earlier = Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))), F.lit(0))
    hits = spans.withColumn("fresh", fresh).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    quoted = found.join(windows, "window").groupBy("row").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return hits.join(quoted, "row")


def judge_contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, n_words, n_hit, items and contaminated of every document.

    A document is contaminated if at least a twentieth of its words are quoted.
    """
    sizes = docs.select("row", "doc_id", F.coalesce(F.size(words(F.coalesce("text", F.lit("")))), F.lit(0)).cast("bigint").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("bigint")
    return sizes.join(contamination(docs, items), "row", "left").select(
        "row",
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without those that :func:`judge_contamination` calls contaminated."""
    key = new_column(docs, "row_key")
    keyed = with_row_key(docs, key)
    judged = judge_contamination(keyed.select(F.col(key).alias("row"), "doc_id", "text"), items)
    bad = stored(judged.where("contaminated").select(F.col("row").alias(key)), "contaminated")
    return keyed.join(broadcast_if_small(bad, 200), key, "left_anti").drop(key)
