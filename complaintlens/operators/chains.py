"""What customers do after a complaint: come back, change the channel, or go on to another product.

A chain is one customer's complaints in order of receipt, about one product or about all.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.functions import folded_text, product_key
from complaintlens.operators.asof import HOUR, with_following
from complaintlens.operators.customers import customer_links
from complaintlens.sources.store import stored

DAY = 86_400_000_000  # microseconds
#: Complaints of one customer that are put in order in one task; more are in buckets of time.
CUSTOMER_COMPLAINTS = 500_000
#: A page rank is final once it moves by less than this in total.
SETTLED = 1e-10
#: Steps of a walk between two stored rounds.
STEPS = 12


def linked_complaints(lines: DataFrame, links: DataFrame) -> DataFrame:
    """complaint_id, customer_id, product_key, channel and received_at, a row per complaint and customer.

    ``lines`` are typed complaint lines.  Of lines that share a complaint_id the first received
    counts, then the first by file and line.  Complaints need an id, a product and a channel.
    """
    first = F.min(F.struct("received_at", "source_file", "line_no", "product", "mode")).alias("line")
    complaints = lines.where("complaint_id is not null and product is not null and mode is not null").groupBy("complaint_id").agg(first)
    return complaints.join(customer_links(links), "complaint_id").select(
        "complaint_id", "customer_id", product_key("line.product").alias("product_key"), folded_text("line.mode").alias("channel"), "line.received_at"
    )


def bucket_width(links: DataFrame) -> int | None:
    """Width of the buckets for :func:`with_following`; None where no customer has very many complaints."""
    most = links.where("customer_id is not null").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
    return 30 * 24 * HOUR if (most or 0) > CUSTOMER_COMPLAINTS else None


def time_to_next_complaint(linked: DataFrame, until: DataFrame, width: int | None = 30 * 24 * HOUR) -> DataFrame:
    """Per channel and day, the share of complaints followed by another about the product by then.

    A customer's last complaint about a product stays open until the time in ``until`` (one
    row, ``end``) and counts as at risk up to its age: the estimate is Kaplan and Meier's.
    """
    chained = with_following(linked, ["customer_id", "product_key"], "received_at", "complaint_id", width).crossJoin(F.broadcast(until))
    length = F.unix_micros(F.coalesce("following.received_at", "end")) - F.unix_micros("received_at")
    days = chained.groupBy("channel", F.floor(length / F.lit(DAY)).cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count("following").alias("returned")
    )
    from_day = Window.partitionBy("channel").orderBy(F.desc("day"))
    at_risk = days.withColumn("at_risk", F.sum("n").over(from_day)).where("returned > 0")
    settled = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.partitionBy("channel").orderBy("day"))
    return at_risk.select("channel", "day", "at_risk", "returned", (1 - settled).alias("returned_share"))


def _next_of_each(rows: DataFrame, channels: list[str]) -> DataFrame:
    """chain, place and ``next``: for each channel that comes later in the chain the nearest place."""
    down = Window.partitionBy("chain").orderBy(F.desc("place")).rowsBetween(Window.unboundedPreceding, -1)
    nearest = [F.struct(F.lit(c).alias("channel"), F.last(F.when(F.col("channel") == c, F.col("place")), True).over(down).alias("place")) for c in channels]
    return rows.select("chain", "place", F.filter(F.array(*nearest), lambda n: n["place"].isNotNull()).alias("next"))


def _paths_of_short_chains(linked: DataFrame, least_chains: int, least_share: float) -> DataFrame:
    """:func:`channel_paths` with a chain's channels in one row.

    Chains that go through the same channels in the same order are one row with their number,
    so customers who do the same are looked at once.  After that only counts of paths move.
    """
    step = F.struct("received_at", "complaint_id", "channel")
    chained = linked.groupBy("customer_id", "product_key").agg(F.array_sort(F.collect_list(step))["channel"].alias("channels")).where(F.size("channels") > 1)
    chained = stored(chained.groupBy("channels").agg(F.count(F.lit(1)).alias("chains")), "chains")
    total = chained.agg(F.sum("chains")).first()[0] or 0
    enough = max(least_chains, math.ceil(least_share * total - 1e-9))
    # ``rest`` is what follows the place where a chain first completes the path.
    found, paths = chained.select(F.array().cast("array<string>").alias("path"), F.col("channels").alias("rest"), "chains"), []
    while True:
        steps = found.select("path", "rest", "chains", F.explode(F.array_distinct("rest")).alias("next"))
        after = F.slice("rest", F.array_position("rest", F.col("next")).cast("int") + 1, F.size("rest"))
        found = steps.select(F.concat("path", F.array("next")).alias("path"), after.alias("rest"), "chains")
        listed = stored(found.groupBy("path").agg(F.sum("chains").alias("chains")).where(F.col("chains") >= enough), "paths")
        paths.append(listed)
        known = [F.array(*map(F.lit, r["path"])) for r in listed.select("path").collect()]  # few, however many chains there are
        if not known:
            break
        found = found.where(F.col("path").isin(known))
    return reduce(DataFrame.union, paths).where(F.size("path") > 1).select("path", "chains", (F.col("chains") / total).alias("share"))


def channel_paths(linked: DataFrame, least_chains: int = 10, least_share: float = 0.01, long_chains: bool = True) -> DataFrame:
    """Sequences of two or more channels that enough chains of two or more complaints go through.

    Other complaints may lie between a path's steps.  Paths grow by one channel per round, only
    where the shorter path is frequent itself.  A chain is known by where it first completes a
    path, and each of its complaints knows the nearest later one through every channel.  So a round
    joins one row per chain and path, however long the chain is.  Without ``long_chains`` a
    chain has to fit into a row, which moves much less.
    """
    if not long_chains:
        return _paths_of_short_chains(linked, least_chains, least_share)
    chain = Window.partitionBy("customer_id", "product_key")
    places = F.row_number().over(chain.orderBy("received_at", "complaint_id")).alias("place")  # short, as it moves in every round
    rows = linked.select(F.struct("customer_id", "product_key").alias("chain"), places, "channel", F.count(F.lit(1)).over(chain).alias("n"))
    rows = stored(rows.where("n > 1").drop("n"), "chains")
    total = rows.select("chain").distinct().count()
    if total == 0:
        return rows.select(F.array("channel").alias("path"), F.lit(0).cast("bigint").alias("chains"), F.lit(0.0).alias("share"))
    enough = (F.col("chains") >= least_chains) & (F.col("chains") >= F.lit(least_share) * total - 1e-9)

    def frequent(found: DataFrame) -> DataFrame:
        return found.groupBy("path").agg(F.count(F.lit(1)).alias("chains")).where(enough)

    first = rows.groupBy("chain", "channel").agg(F.min("place").alias("place")).select("chain", F.array("channel").alias("path"), "place")
    listed = stored(frequent(first), "paths")
    channels = sorted(r["path"][0] for r in listed.collect())  # at most 1 / least_share
    onwards = stored(_next_of_each(rows, channels), "next-places")
    found, paths = first.join(F.broadcast(listed), "path"), []
    while channels:
        steps = found.select("chain", "path", "place").join(onwards, ["chain", "place"]).select("chain", "path", F.explode("next").alias("next"))
        longer = stored(steps.select("chain", F.concat("path", F.array("next.channel")).alias("path"), F.col("next.place").alias("place")), "longer-paths")
        listed = stored(frequent(longer), "paths")
        if listed.isEmpty():
            break
        paths.append(listed)
        found = longer.join(listed, "path")
    result = listed
    for more in paths:
        result = result.union(more)
    return result.select("path", "chains", (F.col("chains") / total).alias("share"))


def _step(scores: DataFrame, pointers: DataFrame, products: int, damping: float) -> DataFrame:
    """Where the walk is one step on: ``share`` of each pointer's weight goes along it."""
    along = scores.join(pointers, F.col("product_key") == F.col("source"), "left")
    # A product without pointers keeps its score in hand for all products alike.
    moved = along.select(F.explode(F.array(
        F.struct(F.col("target").alias("product_key"), (F.col("score") * F.coalesce("share", F.lit(0.0))).alias("score")),
        F.struct("product_key", F.lit(0.0).alias("score")),
    )).alias("to")).where("to.product_key is not null")
    arrived = moved.groupBy("to.product_key").agg(F.sum("to.score").alias("score"))
    return arrived.select("product_key", (damping * F.col("score")).alias("score"), (F.lit(1.0) - damping * F.sum("score").over(Window.partitionBy())).alias("rest")).select(
        "product_key", (F.col("score") + F.col("rest") / products).alias("score")
    )


def trouble_sources(linked: DataFrame, damping: float = 0.85, width: int | None = 30 * 24 * HOUR) -> DataFrame:
    """Products that customers' complaints lead back to, by page rank.

    Where a customer's complaint is directly followed by one about another product, the later
    product points to the earlier one, weighted by the customers who did so.  ``score`` is the
    long-run share of steps of a walk along the pointers.
    """
    moves = with_following(linked, ["customer_id"], "received_at", "complaint_id", width).select("customer_id", "product_key", F.col("following.product_key").alias("later"))
    moves = stored(moves.distinct(), "moves")
    on = moves.where("later <> product_key")
    weights = on.groupBy(F.col("later").alias("source"), F.col("product_key").alias("target")).agg(F.count(F.lit(1)).alias("weight"))
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy("source"))
    pointers = stored(weights.select("source", "target", share.alias("share")), "pointers")
    customers = moves.groupBy("product_key").agg(F.count_distinct(F.when(F.col("later") != F.col("product_key"), F.col("customer_id"))).alias("customers_moving_on"))
    customers = stored(customers, "products")
    products = customers.count()
    scores = customers.select("product_key", F.lit(1.0 / max(products, 1)).alias("score"))
    while products:
        earlier = scores.withColumnRenamed("score", "earlier")
        for _ in range(STEPS):
            scores = _step(scores, pointers, products, damping)
        scores = stored(scores, "scores")
        if scores.join(earlier, "product_key").agg(F.sum(F.abs(F.col("score") - F.col("earlier")))).first()[0] < SETTLED:
            break
    return scores.join(customers, "product_key").select("product_key", "score", "customers_moving_on")
