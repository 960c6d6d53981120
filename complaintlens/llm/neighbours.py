"""Nearest vectors by a neighbour graph: built by NN-descent, searched greedily.

A vector's neighbours' neighbours are likely its own, so every round compares the vectors
around each node with one another and keeps the nearest of each.  The first graph comes from
vectors that lie on the same sides of random planes.  A search walks from a query's own
neighbours to theirs, always on from the nearest, until nothing nearer turns up.

Equal vectors are one node.  The graph is built on vectors rounded to a byte per number;
results have exact distances.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.llm.common import map_partitions, stored

NEIGHBOURS = 20  # kept per node
TOLERANCE = 0.002  # rounds end when all distances together shrink by less
PLANES = 16  # random planes per first graph, and such graphs
FIRST_GRAPHS = 4
TOGETHER = 256  # vectors compared with one another in a first graph
#: A search keeps so many nodes for every doubling of their number: a fixed beam would find less
#: and less as the vectors get more.
BEAM = 26
#: Share of them that it goes on from at once, and nodes it starts from besides the query's own.
STEP, STARTS = 0.25, 16

_GRAPH = "node bigint, ids binary, distances binary"


def _nodes(vectors: DataFrame, most: int) -> DataFrame:
    """Distinct usable vectors: node, x (doubles), small (rounded) and the ``most`` smallest vec_ids."""
    x = F.col("embedding").cast("array<double>")
    usable = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("x", lambda v: v != 0)
    rows = vectors.select("vec_id", x.alias("x")).where("vec_id is not null and x is not null").where(usable)
    rows = rows.withColumn("x", F.transform("x", lambda v: v + 0.0))  # -0.0 and 0.0 are equal
    place = F.row_number().over(Window.partitionBy("x").orderBy("vec_id"))
    groups = rows.withColumn("place", place).where(F.col("place") <= most).groupBy("x").agg(F.sort_array(F.collect_list("vec_id")).alias("vec_ids"))

    def number(batches):
        for batch in batches:
            xs = [np.array(x) for x in batch.column(1).to_pylist()]
            small = [np.rint(x * (127 / np.abs(x).max())).astype(np.int8).tobytes() + np.float32(np.abs(x).max() / 127).tobytes() for x in xs]
            yield {"node": batch.column(0), "x": batch.column(1), "small": small, "vec_ids": batch.column(2)}

    numbered = stored(groups.select(F.monotonically_increasing_id().alias("node"), "x", "vec_ids"), "vectors")
    return stored(map_partitions(numbered, "node bigint, x array<double>, small binary, vec_ids array<bigint>", number), "vector-nodes")


def _floats(small: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(small), dtype=np.uint8).reshape(len(small), -1)
    return data[:, :-4].view(np.int8).astype(np.float32) * np.ascontiguousarray(data[:, -4:]).view(np.float32)


def _nearest(nodes: np.ndarray, small: list[bytes], keep: int) -> Iterator[tuple[int, bytes, bytes]]:
    """For each node the nearest others of the group."""
    x = _floats(small)
    length = (x**2).sum(axis=1)
    distances = np.maximum(length[:, None] + length[None] - 2 * x @ x.T, 0)
    np.fill_diagonal(distances, np.inf)
    keep = min(keep, len(nodes) - 1)
    best = np.argpartition(distances, keep - 1, axis=1)[:, :keep]
    near = np.take_along_axis(distances, best, axis=1).astype(np.float32)
    for node, ids, row in zip(nodes.tolist(), nodes[best], near):
        yield node, ids.tobytes(), row.tobytes()


def _by_node(df: DataFrame, schema: str, most: int, function: Callable[[int, list[tuple]], Iterator[tuple]], fold: bool = False) -> DataFrame:
    """``function(key, rows)`` for the rows of each first column, at most ``most`` of them at once.

    With ``fold`` the rows held are replaced by their result when there are so many; without
    it the next rows make a group of their own.  No row is left out.
    """
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches):
        key, held = None, []
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != key:
                    if held:
                        out += function(key, held)
                    key, held = row[0], []
                if len(held) == most:
                    done = function(key, held)
                    held = [r[1:] for r in done] if fold else []
                    out += [] if fold else done
                held.append(row[1:])
            yield dict(zip(names, zip(*out))) if out else {n: [] for n in names}
        if held and (out := list(function(key, held))):
            yield dict(zip(names, zip(*out)))

    return map_partitions(df, schema, run)


def _kept(found: DataFrame, keep: int) -> DataFrame:
    """Each node's nearest ``keep`` of all that was found for it."""

    def best(node, rows):
        ids = np.frombuffer(b"".join(r[0] for r in rows), dtype=np.int64)
        distances = np.frombuffer(b"".join(r[1] for r in rows), dtype=np.float32)
        ids, first = np.unique(ids, return_index=True)
        order = np.argsort(distances[first], kind="stable")[:keep]
        yield node, ids[order].tobytes(), distances[first][order].tobytes()

    grouped = found.select("node", "ids", "distances").repartition("node").sortWithinPartitions("node")
    return _by_node(grouped, _GRAPH, 1000, best, fold=True)


def _edges(graph: DataFrame) -> DataFrame:
    """a, b for every neighbour b of a, and the other way round."""

    def run(batches):
        for batch in batches:
            ids = [np.frombuffer(x, dtype=np.int64) for x in batch.column(1).to_pylist()]
            b = np.concatenate(ids) if ids else np.zeros(0, np.int64)
            a = np.repeat(np.array(batch.column(0).to_pylist(), dtype=np.int64), [len(x) for x in ids])
            yield {"a": np.concatenate([a, b]), "b": np.concatenate([b, a])}

    return map_partitions(graph, "a bigint, b bigint", run).distinct()


def _total_distance(graph: DataFrame) -> float:
    """Sum over all lists; it falls while lists get better."""

    def run(batches):
        for batch in batches:
            yield {"total": [float(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.float32).sum(dtype=np.float64))]}

    return map_partitions(graph.select("distances"), "total double", run).agg(F.sum("total")).first()[0] or 0.0


def neighbour_graph(nodes: DataFrame, keep: int = NEIGHBOURS, seed: int = 11) -> DataFrame:
    """Stored graph of about the ``keep`` nearest others of each node: node, ids, distances."""
    first = None
    for k in range(FIRST_GRAPHS):

        def sides(batches, k=k):
            for batch in batches:
                x = _floats(batch.column(1).to_pylist())
                planes = np.random.default_rng(seed + k).normal(size=(x.shape[1], PLANES))
                yield {"side": ((x @ planes > 0) @ (1 << np.arange(PLANES)[::-1])).astype(np.int64), "node": batch.column(0), "small": batch.column(1)}

        def compare(batches):
            for batch in batches:
                ids, small = np.array(batch.column(1).to_pylist(), dtype=np.int64), batch.column(2).to_pylist()
                out = []
                for at in range(0, len(ids), TOGETHER):
                    if len(ids) - at > 1:
                        out += _nearest(ids[at : at + TOGETHER], small[at : at + TOGETHER], keep)
                yield dict(zip(("node", "ids", "distances"), zip(*out))) if out else {"node": [], "ids": [], "distances": []}

        sided = map_partitions(nodes.select("node", "small"), "side bigint, node bigint, small binary", sides)
        part = map_partitions(sided.repartitionByRange("side", "node").sortWithinPartitions("side", "node"), _GRAPH, compare)
        first = part if first is None else first.union(part)
    graph = stored(_kept(first, keep), "neighbour-graph")
    small = nodes.select(F.col("node").alias("b"), "small")
    # Lists that aren't full yet make the first sum too low to compare with.
    before, turn = float("inf"), 0
    while turn < 2 or (total := _total_distance(graph)) < (1 - TOLERANCE) * before:
        before = total if turn >= 2 else before
        turn += 1
        # All nodes around one are dealt into groups, anew in every round, and compared within them.
        around = _edges(graph).join(small, "b").select("a", "b", "small").repartition("a").sortWithinPartitions("a", F.xxhash64("b", F.lit(turn)))
        found = _by_node(
            around, _GRAPH, 3 * keep, lambda _, rows: _nearest(np.array([r[0] for r in rows]), [r[1] for r in rows], keep // 2) if len(rows) > 1 else iter(())
        )
        graph = stored(_kept(found.union(graph), keep), "neighbour-graph")
    return graph


def search(nodes: DataFrame, graph: DataFrame, queries: DataFrame, beam: int) -> DataFrame:
    """query, node and exact distance of the ``beam`` nearest nodes found for each node in ``queries``."""
    edges = stored(_edges(graph), "neighbour-edges")
    start = nodes.join(queries, "node", "left_semi").select(F.col("node").alias("query"), F.col("x").alias("at"))
    start = stored(start, "query-vectors")
    others = nodes.select("node", "x")
    square = F.aggregate(F.zip_with("at", "x", lambda p, q: (p - q) * (p - q)), F.lit(0.0), lambda total, v: total + v)
    nearest = Window.partitionBy("query").orderBy("distance", "node")
    known = start.select("query", F.col("query").alias("node"), F.lit(0.0).alias("distance"), F.lit(False).alias("done"))
    # Some more places to start from, the same for all: the graph may have islands.
    anywhere = nodes.orderBy(F.xxhash64("node")).limit(STARTS).select("node", "x")
    elsewhere = start.crossJoin(F.broadcast(anywhere)).where("node <> query").select("query", "node", F.sqrt(square).alias("distance"), F.lit(False).alias("done"))
    known = stored(known.union(elsewhere), "search-found")
    step = math.ceil(STEP * beam)
    while True:
        open_nodes = known.where("not done").withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= step).select("query", "node")
        open_nodes = stored(open_nodes, "search-front")
        if open_nodes.isEmpty():
            return known.select("query", "node", "distance")
        reached = open_nodes.join(edges, F.col("node") == F.col("a")).select("query", F.col("b").alias("node")).distinct()
        new = reached.join(known, ["query", "node"], "left_anti").join(others, "node").join(start, "query")
        new = new.select("query", "node", F.sqrt(square).alias("distance"), F.lit(False).alias("done"))
        seen = known.join(open_nodes.withColumn("now", F.lit(True)), ["query", "node"], "left")
        seen = seen.select("query", "node", "distance", (F.col("done") | F.col("now").isNotNull()).alias("done"))
        known = stored(seen.union(new).withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= beam).drop("place"), "search-found")


def nearest_vectors(vectors: DataFrame, every: int = 100, count: int = 10) -> DataFrame:
    """The ``count`` nearest rows of each row whose vec_id is divisible by ``every``.

    query_id, rank (from 1), vec_id and score, the Euclidean distance; ties go to the smaller
    vec_id.  Rows without id or with a null, zero or non-finite vector take no part.  Of rows
    that share a vec_id and vector each is a candidate; other columns are left out.
    """
    nodes = _nodes(vectors, count + 1)
    ids = vectors.select("vec_id", F.transform(F.col("embedding").cast("array<double>"), lambda v: v + 0.0).alias("x")).where(F.col("vec_id") % every == 0)
    asked = stored(ids.distinct().join(nodes.select("x", "node"), "x").select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")), "queries")
    beam = max(4 * count, math.ceil(BEAM * math.log2(nodes.count() + 1)))
    found = search(nodes, neighbour_graph(nodes), asked.select(F.col("query").alias("node")).distinct(), beam)
    members = found.join(nodes.select("node", F.posexplode("vec_ids").alias("at", "vec_id")), "node").join(asked, "query")
    # The query's own row is no candidate: one member with its id and vector goes.
    own = F.row_number().over(Window.partitionBy("query_id", "query", "node", "vec_id").orderBy("at"))
    members = members.withColumn("own", own).where(~((F.col("node") == F.col("query")) & (F.col("vec_id") == F.col("query_id")) & (F.col("own") == 1)))
    rank = F.row_number().over(Window.partitionBy("query_id", "query").orderBy("distance", "vec_id"))
    return members.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", F.col("distance").alias("score"))
