"""Hard negatives for contrastive training, found through cover trees.

An anchor's positives are the rows of its label that it agrees with most.  Its hard negatives
have other labels and agree with it nearly as much as a positive does.  Agreement is the inner
product of the vectors as whole numbers, so scores are exact.

Rows are dealt evenly into trees.  One more coordinate gives all vectors of a tree the same
length, so that the largest inner product belongs to the smallest distance.  Each level of a
tree covers its points by balls of a smaller radius, and a ball's centre and radius bound the
scores inside it.  A search opens the most promising ball first, skips balls outside its
window of scores or below what it has, and compares the points of the last balls exactly.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.llm.common import map_partitions, stored

#: Numbers held by one tree: bounds the memory of a task.
TREE_NUMBERS = 1 << 19
#: Anchors that one task looks up in one tree.
ANCHORS = 1 << 12
#: A level's radius is its parent's divided by this.
SHRINK = 1.3
#: Points that are always compared one by one, and the fewest per ball that make balls worthwhile.
LEAF, PER_BALL = 64, 16
#: Scores held at once while points are compared.
SCORES = 1 << 21


def _whole_rows(vectors: DataFrame, scale: int) -> DataFrame:
    """id, label and x (whole numbers) of the usable rows, one per id."""
    x = F.col("embedding").cast("array<double>")
    usable = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col("vec_id").alias("id"), F.col("label").cast("bigint").alias("label"), x.alias("x")).dropna().where(usable)
    rows = rows.select("id", "label", F.transform("x", lambda v: F.floor(v * scale).cast("double")).alias("x"))
    return rows.groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.*")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows as one matrix; shorter ones end in zeros."""
    out = np.zeros((len(column), width))
    for at, row in enumerate(column.to_pylist()):
        out[at, : len(row)] = row
    return out


def cover_tree(x: np.ndarray) -> dict[str, np.ndarray]:
    """The order of the points and the balls over them, level by level.

    A ball covers the points ``start`` to ``stop`` within ``radius`` of the point ``centre``;
    its smaller balls are ``child`` to ``child_stop``, none for the last ones.
    """
    square = (x**2).sum(axis=1)
    lifted = np.column_stack([x, np.sqrt(square.max(initial=0) - square)])
    order = np.arange(len(x))
    balls = [[0, len(x), 0, float(np.sqrt(((lifted - lifted[0]) ** 2).sum(axis=1)).max()), 0, 0]]
    at = 0
    while at < len(balls):
        start, stop, centre, radius = balls[at][:4]
        if stop - start > LEAF and radius > 0:
            members = order[start:stop].copy()
            owner, far, centres = _net(lifted[members], lifted[centre], radius / SHRINK)
            if owner is not None:
                balls[at][4:] = len(balls), len(balls) + len(centres)
                by_owner = np.argsort(owner, kind="stable")
                order[start:stop] = members[by_owner]
                bounds = start + np.searchsorted(owner[by_owner], np.arange(len(centres) + 1))
                for k, c in enumerate(centres):
                    balls.append([int(bounds[k]), int(bounds[k + 1]), centre if c is None else int(members[c]), float(far[owner == k].max(initial=0)), 0, 0])
        at += 1
    names = ("start", "stop", "centre", "radius", "child", "child_stop")
    tree = dict(zip(names, map(np.array, zip(*balls))))
    tree["centre"] = np.argsort(order)[tree["centre"]]  # in the new order
    return tree | {"order": order}


def _net(points: np.ndarray, centre: np.ndarray, radius: float):
    """Each point's ball and distance, for balls of ``radius`` around points further apart than that.

    The first ball has the given centre.  No balls if there would be nearly as many as points.
    """
    far = np.sqrt(((points - centre) ** 2).sum(axis=1))
    owner, centres = np.zeros(len(points), dtype=np.int64), [None]
    while far.max() > radius:
        if len(centres) * PER_BALL > len(points):
            return None, None, None
        new = int(far.argmax())
        distance = np.sqrt(((points - points[new]) ** 2).sum(axis=1))
        nearer = distance < far
        owner[nearer], far[nearer] = len(centres), distance[nearer]
        centres.append(new)
    return owner, far, centres


def _trees(rows: DataFrame, trees: int, width: int) -> DataFrame:
    """One stored row per tree."""

    def build(table: pa.Table) -> pa.Table:
        x = _matrix(table.column("x"), width)
        tree = cover_tree(x)
        order = tree.pop("order")
        packed = io.BytesIO()
        np.savez(packed, x=x[order], ids=table.column("id").to_numpy()[order], labels=table.column("label").to_numpy()[order], **tree)
        return pa.table({"tree": table.column("tree")[:1], "packed": pa.array([packed.getvalue()], pa.binary())})

    dealt = rows.withColumn("tree", F.pmod(F.xxhash64("id"), F.lit(trees)).cast("int"))
    return stored(dealt.groupBy("tree").applyInArrow(build, "tree int, packed binary"), "cover-trees")


def search(tree: dict, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, wants: np.ndarray, same: bool, count: int):
    """For each want its ``count`` best points: want, id and score.

    A want is (anchor, lowest score, highest score).  Points have the anchor's label if
    ``same``, else another one, and never the anchor's id.  Ties go to the smaller id.
    """
    who, low, high = wants[:, 0].astype(np.int64), wants[:, 1], wants[:, 2]
    length = np.sqrt((anchors**2).sum(axis=1))
    slack = 1e-9 * (length * np.sqrt((tree["x"] ** 2).sum(axis=1).max(initial=0)) + 1)  # for rounding
    least = np.full(len(wants), -np.inf)  # the last score that still counts
    found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def bounds(ball: int, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle = (anchors @ tree["x"][tree["centre"][ball]])[who[some]]
        reach = (length * tree["radius"][ball] + slack)[who[some]]
        return middle - reach, middle + reach

    def push(ball: int, some: np.ndarray) -> None:
        bottom, top = bounds(ball, some)
        inside = (top >= np.maximum(low, least)[some]) & (bottom <= high[some])
        if inside.any():
            heapq.heappush(heap, (-top[inside].max(), ball, some[inside], top[inside]))

    heap: list = []
    push(0, np.arange(len(wants)))
    while heap:
        _, ball, some, top = heapq.heappop(heap)
        some = some[top >= least[some]]
        if not len(some):
            continue
        if tree["child"][ball]:
            for child in range(tree["child"][ball], tree["child_stop"][ball]):
                push(child, some)
            continue
        points = slice(tree["start"][ball], tree["stop"][ball])
        x, point_ids, point_labels = tree["x"][points], tree["ids"][points], tree["labels"][points]
        step = max(1, SCORES // len(x))
        for at in range(0, len(some), step):
            part = some[at : at + step]
            asked, place = np.unique(who[part], return_inverse=True)
            scores = anchors[asked] @ x.T
            fits = (labels[asked][:, None] == point_labels) == same
            scores = np.where(fits & (ids[asked][:, None] != point_ids), scores, -np.inf)[place]
            scores[(scores < np.maximum(low, least)[part][:, None]) | (scores > high[part][:, None])] = -np.inf
            if len(x) > count:
                last = np.partition(scores, len(x) - count, axis=1)[:, len(x) - count]
                scores[scores < last[:, None]] = -np.inf
            row, column = np.nonzero(scores > -np.inf)
            new = part[row], point_ids[column], scores[row, column]
            want, point, score = (np.concatenate(pair) for pair in zip(found, new))
            order = np.lexsort((point, -score, want))
            want, point, score = want[order], point[order], score[order]
            rank = np.arange(len(want)) - np.searchsorted(want, want)
            least[want[rank == count - 1]] = score[rank == count - 1]
            found = want[rank < count], point[rank < count], score[rank < count]
    return found


def _best(trees: DataFrame, n_trees: int, asked: DataFrame, n_asked: int, width: int, same: bool, count: int) -> DataFrame:
    """Stored ``count`` best rows for each want of each anchor: anchor_id, want, rank, id, score.

    ``asked`` has anchor_id, label, x and wants (want, low, high).  Every tree meets every
    anchor, in tasks of one tree and a bounded number of anchors each.
    """
    chunks = -(-n_asked // ANCHORS) or 1
    none = F.lit(None)
    anchors = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1))).alias("tree"), F.pmod(F.xxhash64("anchor_id"), F.lit(chunks)).cast("int").alias("chunk"),
        none.cast("binary").alias("packed"), "anchor_id", "label", "x", "wants",
    )
    copies = trees.select("tree", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), "packed")
    for name in ("anchor_id", "label", "x", "wants"):
        copies = copies.withColumn(name, none.cast(asked.schema[name].dataType))

    def look_up(batches) -> Iterator[dict]:
        tree = None
        for batch in batches:
            packed = batch.column("packed")
            starts = [k for k in range(batch.num_rows) if packed[k].is_valid]
            for start, stop in zip([-1, *starts], [*starts, batch.num_rows]):
                if start >= 0:
                    tree = dict(np.load(io.BytesIO(packed[start].as_py())))
                rows = batch.slice(start + 1, stop - start - 1)
                if rows.num_rows:
                    ids, labels = (rows.column(c).to_numpy() for c in ("anchor_id", "label"))
                    wants = [(k, w["low"], w["high"], w["want"]) for k, listed in enumerate(rows.column("wants").to_pylist()) for w in listed]
                    table, names = np.array([w[:3] for w in wants]), np.array([w[3] for w in wants])
                    want, point, score = search(tree, _matrix(rows.column("x"), width), ids, labels, table, same, count)
                    yield {"anchor_id": ids[table[want, 0].astype(np.int64)], "want": names[want], "id": point, "score": score.astype(np.int64)}

    dealt = copies.unionByName(anchors).repartition("tree", "chunk").sortWithinPartitions("tree", "chunk", F.col("packed").isNull())
    found = map_partitions(dealt, "anchor_id bigint, want bigint, id bigint, score bigint", look_up)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "want").orderBy(F.desc("score"), "id"))
    return stored(found.withColumn("rank", rank).where(F.col("rank") <= count), "best-agreeing")


def mine_negatives(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, lowest_pct: int = 80, scale: int = 256
) -> DataFrame:
    """The hardest negatives of every anchor and positive.

    ``vectors`` has vec_id, label (a whole number) and embedding.  Anchors are the rows whose
    vec_id is divisible by ``every``.  Each has up to ``positives`` positives, and each of these
    the ``negatives`` best rows of other labels that score at least ``lowest_pct`` percent of
    the positive and at most as much.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score; ties go to the smaller vec_id.

    Components are multiplied by ``scale`` and rounded down.  Scores are exact up to 2**53.
    Rows with a null id, label, vector or component or a non-finite component take no part.
    Rows that share a vec_id count once, with the smallest label and vector.  Shorter vectors
    end in zeros.  Other columns are left out; an empty table gives no rows.
    """
    rows = stored(_whole_rows(vectors, scale), "whole-vectors")
    anchors = rows.where(F.col("id") % every == 0)
    n, width, n_anchors = rows.agg(F.count(F.lit(1)), F.max(F.size("x")), F.count(F.when(F.col("id") % every == 0, 1))).first()
    n_trees, width = -(-n * max(width or 1, 1) // TREE_NUMBERS) or 1, width or 0
    trees = _trees(rows, n_trees, width)
    anything = F.array(F.struct(F.lit(0).cast("bigint").alias("want"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    asked = anchors.select(F.col("id").alias("anchor_id"), "label", "x", anything.alias("wants"))
    near = _best(trees, n_trees, asked, n_anchors, width, True, positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    score = F.col("positive_score")
    window = F.struct(F.col("positive_id").alias("want"), F.ceil(score * lowest_pct / 100).cast("double").alias("low"), score.cast("double").alias("high"))
    windows = near.groupBy("anchor_id").agg(F.collect_list(window).alias("wants"))  # at most ``positives``
    found = _best(trees, n_trees, asked.drop("wants").join(windows, "anchor_id"), n_anchors, width, False, negatives)
    found = found.select("anchor_id", F.col("want").alias("positive_id"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    return found.join(near, ["anchor_id", "positive_id"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
