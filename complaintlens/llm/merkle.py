"""Merkle manifest of a dataset: one root digest that vouches for every row.

A row's digest covers its fields.  Rows form a tree per group, in order of their keys, and the
groups' top digests form one more tree.  Every level is a table of nodes that joins itself on
the computed slots of a node's siblings; the node in slot zero of each run then gives the
parent.  Going down again, each level joins its parents once and hands on the siblings met so
far, which are a row's proof.  No level gathers in one task, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.llm.common import stored, with_row_key

_PROOF = "array<struct<before: string, after: string>>"


def _digest(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as ``<bytes>:<value>``, or ``-`` for a null."""

    def framed(field: Column) -> Column:
        value = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return _digest(*map(framed, fields))


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to through its proof."""
    return F.aggregate(proof, digest, lambda node, step: _digest(step["before"], node, step["after"]))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of the proof's digests, level by level from the row to the root, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """``tree``, ``digest`` and ``row`` with the row's ``slot`` in its tree and the tree's ``size``.

    Rows are dealt by ranges of (tree, order) and numbered range by range, so a tree that
    holds most of the rows spreads over many tasks.
    """
    dealt = stored(rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id()), "merkle-rows")
    parts = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    parts = parts.select("tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n")).alias("first"), F.sum("n").over(tree).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    numbered = dealt.withColumn("place", place).join(parts, ["tree", "part"])
    return stored(numbered.select("tree", (F.col("first") + F.col("place")).alias("slot"), "size", "digest", "row"), "merkle-leaves")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Every node with the digests ``before`` and ``after`` it in its run of ``arity`` nodes."""
    place = F.col("slot") % arity
    joined, before, after = nodes, [], []
    for k in range(1, arity):
        at = F.col("slot").bitwiseXOR(1) if arity == 2 else F.col("slot") - place + (place + k) % arity
        others = nodes.select("tree", F.col("slot").alias("at"), F.col("digest").alias(f"near{k}"))
        joined = joined.withColumn("at", at).join(others, ["tree", "at"], "left").drop("at")
        before.append(F.when(place + k >= arity, F.col(f"near{k}")))
        after.append(F.when(place + k < arity, F.col(f"near{k}")))
    return joined.select(*nodes.columns, F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))


def _prove(leaves: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """The leaves with ``proof`` (within their tree), and each tree's ``top`` digest."""
    largest = leaves.agg(F.max("size")).first()[0] or 1
    levels, nodes, tops = [], leaves, []
    while True:
        tops.append(nodes.where("size = 1").select("tree", "slot", F.col("digest").alias("top")))
        if largest == 1:
            break
        level = stored(_with_siblings(nodes.where("size > 1"), arity), "merkle-level")
        levels.append(level)
        nodes = level.where(F.col("slot") % arity == 0).select(
            "tree",
            F.floor(F.col("slot") / arity).alias("slot"),
            F.ceil(F.col("size") / arity).alias("size"),
            _digest(F.col("digest"), F.col("after")).alias("digest"),
        )
        largest = -(-largest // arity)
    nothing = F.array().cast(_PROOF)
    above = tops[-1].select("tree", "slot", nothing.alias("proof"))
    for height in range(len(levels) - 1, -1, -1):
        step = F.array(F.struct("before", "after"))
        parents = above.select("tree", F.col("slot").alias("parent"), F.col("proof").alias("further"))
        down = levels[height].withColumn("parent", F.floor(F.col("slot") / arity)).join(parents, ["tree", "parent"])
        down = down.withColumn("proof", F.concat(step, "further"))
        if height:
            above = down.select("tree", "slot", "proof").union(tops[height].select("tree", "slot", nothing))
    alone = leaves.where("size = 1").select("tree", "digest", "row", nothing.alias("proof"))
    proved = down.select("tree", "digest", "row", "proof").union(alone) if levels else alone
    top = tops[0]
    for more in tops[1:]:
        top = top.union(more)
    return proved, top.select("tree", "top")


def with_proofs(rows: DataFrame, digest: Column, key: str, group: str, arity: int = 2) -> DataFrame:
    """``row`` (the row as it came), its ``digest``, ``proof``, and the ``subroot`` and ``root`` above it.

    ``digest`` is computed from the columns of ``rows``; take only the columns that are wanted
    back.  Rows of a group are in order of ``key``, nulls first, and groups in byte order of
    their text, nulls first.  A run of fewer than ``arity`` nodes at the end of a level gives a
    parent like any other.  Repeated rows are leaves of their own; rows that share a key are in
    order of their digests.  An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    keyed = with_row_key(rows, "__place")
    taken = keyed.select(
        tree.alias("tree"), F.col(key).alias("key"), digest.alias("digest"), F.xxhash64("__place").alias("tie"), F.struct(*rows.columns).alias("row")
    )
    proved, tops = _prove(_leaves(taken, ["key", "digest", "tie"]), arity)
    # The tops are the leaves of the tree above all groups.
    groups = tops.select(F.lit("").alias("tree"), F.col("top").alias("digest"), F.struct("tree").alias("row"), F.col("tree").alias("key"))
    groups, root = _prove(_leaves(groups, ["key"]), arity)
    groups = groups.join(root, "tree").select("row.tree", F.col("digest").alias("subroot"), F.col("proof").alias("further"), F.col("top").alias("root"))
    return proved.join(groups, "tree").select("row", "digest", F.concat("proof", "further").alias("proof"), "subroot", "root")
