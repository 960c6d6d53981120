"""Connected components of a graph given as a table of edges.

Every round turns neighbourhoods into stars: first each node hands its larger neighbours to
the smallest node it knows, then its smaller ones.  Paths shrink by a constant factor per
pair of rounds, so the number of rounds grows with the logarithm of the longest path.  Each
round is stored with ``checkpoint()`` and works on aggregates, so neither a long chain nor a
node with very many neighbours gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.session import shared_root


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
    return linked.union(smallest.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node on an edge.

    Edges with a null and edges from a node to itself are left out; repeated edges do no harm.
    """
    shared_root(edges.sparkSession)  # checkpoint() writes to the shared folder
    ends = F.col(left), F.col(right)
    current = edges.where(ends[0] != ends[1]).select(F.greatest(*ends).alias("a"), F.least(*ends).alias("b")).distinct().checkpoint()
    before = None
    while True:
        stars = _smaller_to_smallest(_larger_to_smallest(current)).distinct().checkpoint()
        after = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        current, before = stars, after
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
