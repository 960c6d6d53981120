"""Groups of documents whose sets of five-word shingles are nearly the same.

Two documents link when their sets' Jaccard similarity reaches a threshold.  All links are
found without comparing all documents:

* Equal sets are one node, so exact copies are compared once.
* Each node lists its rarest shingles first; nodes that link share one among the first few
  (the prefix), near enough to the front of both (position), and have similar sizes.
* Nodes that share a prefix shingle are first compared with one hub of that shingle only.
  Most near copies are in one group after that.
* What is left are pairs that share a prefix shingle and are still in different groups.
  These pass a bound on the sizes of their sets' parts (suffix) and are compared one by one.

Rarity comes from counts of hashed shingles in a table of fixed size: it only sets the order,
and any order common to all nodes finds all links.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.llm.common import broadcast_if_small, map_partitions, new_column, stored, with_row_key
from complaintlens.llm.shingles import shingles
from complaintlens.operators.components import connected_components

#: Counters of the rarity table, and how many of them a row holds.
COUNTERS = 1 << 21
CHUNK = 1 << 16
#: Parts of a set, by hash, whose sizes bound the overlap of two sets.
PARTS = 64


def _sets(texts: list[str | None]) -> Iterator[tuple[int | None, np.ndarray]]:
    """Node number and sorted distinct shingles of each text; no node for blank texts."""
    for hashes in shingles(texts):
        own = np.unique(hashes)
        yield (int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True) if len(own) else None), own


def _describe(docs: DataFrame) -> DataFrame:
    """A row per document (row, doc_id, n_shingles, node, parts), and rows of shingle counts.

    ``parts`` is given once per node and partition.
    """

    def run(batches):
        counts, seen = np.zeros(COUNTERS, dtype=np.uint32), set()
        for batch in batches:
            rows = {"row": batch.column(0), "doc_id": batch.column(1), "n_shingles": [], "node": [], "parts": []}
            for node, own in _sets(batch.column(2).to_pylist()):
                rows["node"].append(node)
                rows["n_shingles"].append(len(own))
                new = node is not None and node not in seen
                rows["parts"].append(np.bincount((own >> np.uint64(58)).astype(np.int64), minlength=PARTS).tolist() if new else None)
                if new:
                    seen.add(node)
                    np.add.at(counts, (own % np.uint64(COUNTERS)).astype(np.int64), 1)
            yield rows | {"chunk": [None] * batch.num_rows, "counts": [None] * batch.num_rows}
        packed = [zlib.compress(counts[at : at + CHUNK].astype(np.uint64).tobytes(), 1) for at in range(0, COUNTERS, CHUNK)]
        none = [None] * len(packed)
        yield {"row": none, "doc_id": none, "n_shingles": none, "node": none, "parts": none, "chunk": range(len(packed)), "counts": packed}

    types = [docs.schema[c].dataType.simpleString() for c in ("row", "doc_id")]
    schema = f"row {types[0]}, doc_id {types[1]}, n_shingles bigint, node bigint, parts array<int>, chunk int, counts binary"
    return stored(map_partitions(docs.select("row", "doc_id", "text"), schema, run), "shingle-sets")


def _rarity(described: DataFrame) -> np.ndarray:
    """For each counter the frequency class of its shingles, from 0 (rarest) to 255."""

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(zlib.decompress(packed), dtype=np.uint64)
        yield {"chunk": list(sums), "counts": [zlib.compress(x.tobytes(), 1) for x in sums.values()]}

    counts = described.where("chunk is not null").select("chunk", "counts")
    partly = map_partitions(counts, "chunk int, counts binary", add)
    total = np.zeros(COUNTERS)
    for row in map_partitions(partly.repartition("chunk"), "chunk int, counts binary", add).collect():  # of fixed size
        total[row["chunk"] * CHUNK :][:CHUNK] = np.frombuffer(zlib.decompress(row["counts"]), dtype=np.uint64)
    return np.minimum(255, np.log2(total + 1) * 8).astype(np.uint8)


def _prefixes(docs: DataFrame, rarity: np.ndarray, percent: int) -> DataFrame:
    """token, node, place and n: each node's rarest shingles, as many as a link can't do without."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def run(batches):
        seen = set()
        for batch in batches:
            tokens, nodes, places, sizes = [], [], [], []
            for node, own in _sets(batch.column(0).to_pylist()):
                if node is None or node in seen:
                    continue
                seen.add(node)
                n = len(own)
                first = n - -(-percent * n // 100) + 1
                order = np.argsort(shared.value[(own % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")[:first]
                tokens.append(own[order].view(np.int64))
                nodes.append(np.full(first, node))
                places.append(np.arange(first))
                sizes.append(np.full(first, n))
            if nodes:
                yield {"token": np.concatenate(tokens), "node": np.concatenate(nodes), "place": np.concatenate(places), "n": np.concatenate(sizes)}

    return map_partitions(docs.select("text"), "token bigint, node bigint, place int, n int", run)


def _can_link(a: str, b: str, percent: int) -> Column:
    """Length and positional filters for two rows that share a prefix shingle."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(na - F.col(f"{a}.place"), nb - F.col(f"{b}.place"))
    return (100 * F.least(na, nb) >= percent * F.greatest(na, nb)) & ((100 + percent) * rest >= percent * (na + nb))


def _linked(pairs: DataFrame, parts: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) that link, by exact comparison."""
    a, b = (parts.select(F.col("node").alias(x), F.col("parts").alias(f"parts_{x}")) for x in "ab")
    size = lambda x: F.aggregate(x, F.lit(0), lambda total, n: total + n)
    most = size(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)))
    likely = pairs.join(a, "a").join(b, "b").where((100 + percent) * most >= percent * (size(F.col("parts_a")) + size(F.col("parts_b"))))
    a, b = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")

    def compare(batches):
        for batch in batches:
            sets = [[own for _, own in _sets(batch.column(k).to_pylist())] for k in (2, 3)]
            keep = []
            for x, y in zip(*sets):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield {name: np.array(batch.column(k).to_pylist(), dtype=np.int64)[np.array(keep, dtype=bool)] for k, name in enumerate("ab")}

    return map_partitions(likely.select("a", "b").join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b"), "a bigint, b bigint", compare)


def similar_groups(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``row``, ``doc_id``, ``n_shingles``, ``node`` and ``component_id`` of every document.

    ``docs`` has ``row`` (tells rows apart), ``doc_id`` and ``text``; other columns are left
    out.  ``component_id`` is the smallest doc_id reachable over links, its own included; null
    ids are never the smallest.  Documents without words link with nothing: their node is null.
    """
    described = _describe(docs)
    ledger = described.where("chunk is null").drop("chunk", "counts")
    same_token = Window.partitionBy("token")
    prefixes = _prefixes(docs, _rarity(described), percent)
    common = prefixes.withColumn("several", F.min("node").over(same_token) != F.max("node").over(same_token))
    common = stored(common.where("several").drop("several").distinct(), "common-prefixes")

    nodes = common.select("node").distinct()
    parts = stored(ledger.where("parts is not null").join(nodes, "node", "left_semi").select("node", "parts").dropDuplicates(["node"]), "set-parts")
    texts = stored(_texts(docs).join(nodes, "node", "left_semi").dropDuplicates(["node"]), "candidate-texts")

    # The hub of a shingle shares the most shingles with others: edited copies are nearest to it.
    shared = common.groupBy("node").agg(F.count(F.lit(1)).alias("shared"))
    hubs = common.join(shared, "node").groupBy("token").agg(F.max(F.struct("shared", "node", "place", "n")).alias("hub"))
    to_hub = common.alias("x").join(hubs.select("token", "hub.*").alias("hub"), "token").where("x.node <> hub.node").where(_can_link("x", "hub", percent))
    tried = stored(_pairs("x", "hub", to_hub), "hub-pairs")
    links = stored(_linked(tried, parts, texts, percent), "hub-links")

    grouped = common.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    grouped = stored(grouped.join(hubs.select("token", F.col("hub.node").alias("hub_node")), "token"), "grouped-prefixes")
    main = grouped.where("node = hub_node").select("token", F.col("component").alias("main"))
    # Of two nodes in different groups at least one is outside the hub's.
    apart = grouped.join(main, "token").where("component <> main")
    left = apart.alias("x").join(grouped.alias("y"), "token").where("x.component <> y.component").where(_can_link("x", "y", percent))
    rest = _pairs("x", "y", left).join(tried, ["a", "b"], "left_anti")
    links = links.union(stored(_linked(rest, parts, texts, percent), "other-links"))

    components = connected_components(links)
    own = ledger.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    own = own.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = own.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = own.select("node", "component").join(first, "component").select("node", "component", "component_id")
    return ledger.drop("parts").join(named, "node", "left").select(
        "row", "doc_id", "n_shingles", "node", "component", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _pairs(x: str, y: str, rows: DataFrame) -> DataFrame:
    ends = F.col(f"{x}.node"), F.col(f"{y}.node")
    return rows.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()


def _texts(docs: DataFrame) -> DataFrame:
    """One text per node and partition."""

    def run(batches):
        seen = set()
        for batch in batches:
            texts, rows = batch.column(0).to_pylist(), {"node": [], "text": []}
            for text, (node, _) in zip(texts, _sets(texts)):
                if node is not None and node not in seen:
                    seen.add(node)
                    rows["node"].append(node)
                    rows["text"].append(text)
            yield rows

    return map_partitions(docs.select("text"), "node bigint, text string", run)


def one_per_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that with the smallest doc_id.

    Rows and columns are otherwise unchanged; documents without words all stay.
    """
    key = new_column(docs, "row_key")
    keyed = with_row_key(docs, key)
    groups = stored(similar_groups(keyed.select(F.col(key).alias("row"), "doc_id", "text"), percent).where("node is not null"), "similar-groups")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = groups.groupBy("component").agg(F.min(place).alias("kept"))
    crowded = groups.groupBy("component").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    dropped = groups.join(crowded, "component").join(kept, "component").where(F.col("row") != F.col("kept.row")).select(F.col("row").alias(key))
    return keyed.join(broadcast_if_small(stored(dropped, "dropped-copies"), 200), key, "left_anti").drop(key)
