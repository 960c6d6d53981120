"""Passages that documents share, exactly or nearly, found by compact windows.

All passages of a text whose smallest shingle hash is the same shingle form a block: any start
left of it up to the next smaller hash, any end right of it likewise.  The blocks are the nodes
of a Cartesian tree over the hashes, and there are few of them for passages of some length.  So
a text is described by some blocks per hash function, and two texts that share a passage have
blocks with the same shingle around it under every function, or most of them if it was edited.

Blocks with the same shingle are compared with one hub text each, so a passage in very many
texts makes one pair per text and not all pairs.  Where enough functions agree on overlapping
blocks, the words themselves are compared.  What has no finding yet is compared with further
hubs, ``HUBS`` in all.

That may leave out texts whose passage the hubs don't have, as with a line that stands in many
texts but only in some of them within the same longer passage.  So every stretch that doesn't lie
in a finding, but whose blocks other texts have under all functions, is looked up word for word
among the stretches of all texts, found or not.  No exact repeat is missed, then, and each is
reported to its ends.

What is still open after that is compared with every text that has blocks with the same shingle
around it under enough functions, however many these are.  Such a text shares one of the rarest
of these blocks too, so only they are looked up.  Of the texts found that way, those are compared
that have the greater part of an open stretch, and not just a line of it.  Edited passages are
found as often as the functions agree, then, and not only where a hub has them.
"""

from __future__ import annotations

import hashlib
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.llm.common import map_partitions, stored
from complaintlens.llm.shingles import SIZE, mix, run_hashes, shingles

#: A passage has at least so many words.
PASSAGE_WORDS = 50
#: Hash functions, and how many have to agree on a passage before it is compared.
FUNCTIONS = 5
ENOUGH = 3
#: Texts that each shingle's blocks are compared with first, one after the other while they have no finding.
HUBS = 3
#: Shingles described at once; bounds memory, except that a text is never cut.
SHINGLES_TOGETHER = 1 << 17
#: Pairs of blocks compared at once; bounds memory too.
BLOCKS_TOGETHER = 1 << 18
#: Texts with a shingle in common whose surroundings are compared at once; bounds memory as well.
TEXTS_TOGETHER = 1024
#: Shingles have codes below this one there, which stands for none; a bit is set where an open stretch begins.
NO_CODE = 1 << 12
OPEN = 1 << 15

_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, FUNCTIONS, dtype=np.uint64)


def _node(hashes: np.ndarray) -> int | None:
    """A number for the text that is equal for equal words in the same order; none for no words."""
    return int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True) if len(hashes) else None


def _smallest(values: np.ndarray, width: int, fits: np.ndarray) -> np.ndarray:
    """Places that hold the smallest of some ``width`` values in a row, from a start that ``fits`` on."""
    place = np.uint64(max(1, (len(values) - 1).bit_length()))
    keyed = (values >> place << place) | np.arange(len(values), dtype=np.uint64)
    padded = np.concatenate([keyed, np.full(-len(keyed) % width, np.uint64(2**64 - 1))]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[: len(fits)], ahead[width - 1 : width - 1 + len(fits)])[fits]
    chosen = np.zeros(len(values), dtype=bool)
    chosen[(least & np.uint64((1 << int(place)) - 1)).astype(np.int64)] = True
    return np.flatnonzero(chosen)


def _bounds(higher, text: np.ndarray, step: int) -> np.ndarray:
    """For each place the next one, going by ``step``, that isn't ``higher`` or is in another text.

    Each round skips what the places reached so far have skipped.
    """
    bound = np.arange(len(text)) + step
    moving = np.arange(len(text))
    while len(moving):
        at = bound[moving]
        inside = (at >= 0) & (at < len(text))
        moving, at = moving[inside], at[inside]
        on = (text[at] == text[moving]) & higher(at, moving)
        moving, at = moving[on], at[on]
        bound[moving] = bound[at]
    return bound


def blocks(hashes: np.ndarray, width: int, lengths: np.ndarray | None = None) -> np.ndarray:
    """Rows of function, first, place, last: every block with passages of at least ``width`` shingles.

    ``place`` has the smallest hash of every passage that starts in ``[first, place]`` and
    ends in ``[place, last]``.  ``hashes`` may hold several texts of the given ``lengths``;
    no block reaches from one into another.
    """
    lengths = np.array([len(hashes)]) if lengths is None else lengths
    ends = np.cumsum(lengths)
    starts = np.arange(max(0, len(hashes) - width + 1))
    fits = starts + width <= np.repeat(ends, lengths)[: len(starts)]
    found = [np.zeros((0, 4), dtype=np.int64)]
    for function, seed in enumerate(_SEEDS if len(starts) else ()):
        values = mix(hashes ^ seed)
        # The neighbours that bound a block hold a smallest value too, so no other place matters.
        places = _smallest(values, width, fits)
        own, text = values[places], np.searchsorted(ends, places, side="right")
        before = _bounds(lambda at, here: own[at] > own[here], text, -1)
        after = _bounds(lambda at, here: own[at] >= own[here], text, 1)
        edge = np.concatenate([places, [-1]])  # for bounds outside; replaced by the text's ends
        first = np.maximum(edge[before] + 1, (ends - lengths)[text])
        last = np.where((after < len(places)) & (edge[after] < ends[text]), edge[after], ends[text]) - 1
        rows = np.column_stack([np.full(len(places), function), first, places, last])
        found.append(rows[last - first + 1 >= width])
    return np.concatenate(found)


def _describe(docs: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """A row per document (doc_id, node, n_words) and the blocks of every text."""

    def ledger(batches):
        for batch in batches:
            found = [(_node(h), len(h)) for h in shingles(batch.column(1).to_pylist())]
            yield {"doc_id": batch.column(0), "node": [n for n, _ in found], "n_shingles": [n for _, n in found]}

    def all_blocks(batches):
        seen, nodes, waiting, size = set(), [], [], 0

        def described():
            hashes, lengths = np.concatenate(waiting), np.array([len(h) for h in waiting])
            ends = np.cumsum(lengths)
            function, first, place, last = blocks(hashes, width, lengths).T
            text = np.searchsorted(ends, place, side="right")
            begin = (ends - lengths)[text]
            token = mix(hashes[place] + function.astype(np.uint64)).view(np.int64)
            return {"token": token, "node": np.array(nodes)[text], "function": function, "first": first - begin, "place": place - begin, "last": last - begin}

        for batch in batches:
            for hashes in shingles(batch.column(0).to_pylist()):
                node = _node(hashes)
                if len(hashes) < width or node in seen:
                    continue
                seen.add(node)
                nodes.append(node)
                waiting.append(hashes)
                size += len(hashes)
                if size >= SHINGLES_TOGETHER:
                    yield described()
                    nodes, waiting, size = [], [], 0
        if waiting:
            yield described()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    listed = stored(map_partitions(texts, f"doc_id {id_type}, node bigint, n_shingles bigint", ledger), "passage-documents")
    schema = "token bigint, node bigint, function int, first int, place int, last int"
    return listed, map_partitions(texts.select("text"), schema, all_blocks)


def shared_spans(a: np.ndarray, b: np.ndarray, width: int, percent: int) -> list[tuple[int, int, int, int]]:
    """(start and end in ``a``, start and end in ``b``) of shingles both have, nearly without gaps.

    Spans have at least ``width`` shingles and a Jaccard similarity of ``percent`` or more.
    """
    order = np.argsort(b, kind="stable")
    at = np.minimum(np.searchsorted(b[order], a), len(b) - 1)
    match = np.where(b[order][at] == a, order[at], -1)
    places = np.flatnonzero(match >= 0)
    if not len(places):
        return []
    found = []
    # An edit of one word costs SIZE shingles; runs further apart are passages of their own.
    for run in np.split(places, np.flatnonzero(np.diff(places) > 2 * SIZE) + 1):
        low, high = int(run[0]), int(run[-1]) + 1
        if high - low < width:
            continue
        shift = int(np.median(match[run] - run))
        near = match[run][np.abs(match[run] - run - shift) <= max(SIZE * 4, (high - low) // 5)]
        if not len(near):
            continue
        start, end = int(near.min()), int(near.max()) + 1
        x, y = np.unique(a[low:high]), np.unique(b[start:end])
        both = len(np.intersect1d(x, y, assume_unique=True))
        if 100 * both >= percent * (len(x) + len(y) - both):
            found.append((low, high, start, end))
            continue
        # Loosely joined runs: what is exact and long enough counts by itself.
        steady = np.split(run, np.flatnonzero((np.diff(run) != 1) | (np.diff(match[run]) != 1)) + 1)
        found += [(int(s[0]), int(s[-1]) + 1, int(match[s[0]]), int(match[s[-1]]) + 1) for s in steady if len(s) >= width]
    return found


def _rows_of(column: pa.ListArray) -> list[np.ndarray]:
    """For each list of structs a matrix with a column per field."""
    values = np.column_stack([f.to_numpy().astype(np.int64) for f in column.values.flatten()])
    offsets = column.offsets.to_pylist()
    return [values[a:b] for a, b in zip(offsets, offsets[1:])]


def _agreeing(blocks: np.ndarray) -> bool:
    """Whether blocks of enough functions overlap in both texts, so one passage can be in all.

    The columns are function, then first, place and last in one text and in the other.
    """
    blocks = blocks[np.argsort(blocks[:, 2], kind="stable")]
    bit, (first_a, place_a, last_a, first_b, place_b, last_b) = 1 << blocks[:, 0], blocks.T[1:]
    reach = np.searchsorted(place_a, last_a, side="right")
    together = max(1, BLOCKS_TOGETHER // len(blocks))
    for at in range(0, len(blocks), together):
        one = np.arange(at, min(at + together, len(blocks)))[:, None]
        other = np.arange(at, reach[one].max())
        later = np.maximum(place_b[one], place_b[other])
        meet = (other >= one) & (first_a[other] <= place_a[one]) & (last_a[one] >= place_a[other])
        meet &= (first_b[other] <= later) & (later <= last_b[one] + 2 * SIZE)
        if np.bitwise_count(np.bitwise_or.reduce(np.where(meet, bit[other], 0), axis=1)).max() >= ENOUGH:
            return True
    return False


def _compared(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """node, start, end, other of both sides of every passage that the pairs of texts share.

    Pairs with ``blocks`` are only compared where these agree.
    """

    def compare(batches):
        for batch in batches:
            rows = {k: [] for k in ("node", "start", "end", "other")}
            agree = [_agreeing(x) for x in _rows_of(batch.column(4))] if batch.num_columns > 4 else [True] * len(batch)
            nodes = [batch.column(k).to_pylist() for k in (0, 1)]
            chosen = pa.array([k for k, yes in enumerate(agree) if yes], pa.int64())
            sides = [list(shingles(batch.column(k).take(chosen).to_pylist())) for k in (2, 3)]
            for k, x, y in zip(chosen.to_pylist(), *sides):
                for low, high, start, end in shared_spans(x, y, width, percent):
                    for values in ((nodes[0][k], low, high, nodes[1][k]), (nodes[1][k], start, end, nodes[0][k])):
                        for name, value in zip(rows, values):
                            rows[name].append(value)
            yield rows

    a, b = (texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    both = pairs.join(b, "b").join(a, "a").select("a", "b", "text_a", "text_b", *(c for c in pairs.columns if c == "blocks"))
    return map_partitions(both, "node bigint, start int, end int, other bigint", compare)


def _windows(blocks: np.ndarray, spans: np.ndarray, n_shingles: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the stretches of ``width`` shingles that may be repeated, and which have no finding.

    A stretch has one if it lies in a found passage as a whole.
    ``blocks`` has the columns first, place and last of all blocks that other texts have too.
    A stretch lies in one block per function, and a repeated one in such blocks only.
    """
    steps = np.zeros(max(0, n_shingles - width + 1) + 1, dtype=np.int64)
    first, place, last = blocks.T
    low, high = np.maximum(first, place - width + 1), np.minimum(place, last - width + 1)
    np.add.at(steps, low, 1)
    np.add.at(steps, high + 1, -1)
    starts = np.flatnonzero(np.cumsum(steps)[:-1] == FUNCTIONS)
    is_open = np.ones(len(steps), dtype=bool)
    for start, end in spans.tolist():
        is_open[start : max(start, end - width + 1)] = False
    return starts, is_open[starts]


def _recurring(keys: tuple[np.ndarray, np.ndarray], starts: np.ndarray, is_open: np.ndarray, width: int):
    """Keys, first and last start, and whether any is open, of equal stretches that overlap in a text.

    A text that says the same few words over and over has few different stretches.  They are
    one row each and not one per word.
    """
    order = np.argsort(keys[0], kind="stable")
    ordered, places = [key[order] for key in keys], starts[order]
    new = np.diff(places) > width
    for key in ordered:
        new |= key[1:] != key[:-1]
    begin = np.concatenate([[0], np.flatnonzero(new) + 1])
    end = np.concatenate([begin[1:], [len(places)]]) - 1
    return [key[begin] for key in ordered], places[begin], places[end], np.logical_or.reduceat(is_open[order], begin)


def _exact_repeats(shared: DataFrame, spans: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Like :func:`_compared`, for word-for-word repeats that no span covers yet.

    The other text may have a finding there already, with a third one.
    """

    def look_up(batches):
        for batch in batches:
            rows = {k: [np.zeros(0, np.int64)] for k in ("key", "check", "node", "start", "end")} | {"open": [np.zeros(0, bool)]}
            texts = shingles(batch.column(1).to_pylist())
            for node, hashes, own, found in zip(batch.column(0).to_pylist(), texts, _rows_of(batch.column(2)), _rows_of(batch.column(3))):
                starts, is_open = _windows(own, found, len(hashes), width)
                if len(starts):
                    keys, first, last, is_open = _recurring(run_hashes(hashes, starts, width), starts, is_open, width)
                    values = (*(key.view(np.int64) for key in keys), np.full(len(first), node), first, last + width, is_open)
                    for name, value in zip(rows, values):
                        rows[name].append(value)
            yield {k: np.concatenate(v) for k, v in rows.items()}

    own = shared.groupBy("node").agg(F.collect_list(F.struct("first", "place", "last")).alias("blocks"))  # few per text
    found = _merged(spans).groupBy("node").agg(F.collect_list(F.struct("start", "end")).alias("found"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    each = texts.join(own, "node").join(found, "node", "left").select("node", "text", "blocks", F.coalesce("found", none))
    windows = stored(map_partitions(each, "key bigint, check bigint, node bigint, start int, end int, open boolean", look_up), "repeated-passages")
    repeated = windows.groupBy("key", "check").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.max("open").alias("open"))
    repeated = repeated.where("low <> high and open").drop("open")
    other = F.when(F.col("node") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    # One row per passage: a text's stretches that overlap are merged before anything meets them.
    return _merged(windows.where("open").join(repeated, ["key", "check"]).select("node", "start", "end", other.alias("other")), "other").select(
        "node", "start", "end", "other"
    )


def _rarest(blocks: np.ndarray, spans: np.ndarray, width: int) -> np.ndarray:
    """Tokens to look up so that no text is missed that has enough blocks around an open stretch.

    ``blocks`` has the columns function, first, place, last, token and how often there is one with
    this token.  ``ENOUGH`` functions can't agree without one of the rarest that are taken here.
    """
    is_open = np.ones(int(blocks[:, 3].max()) + 1, dtype=bool)
    for start, end in spans.tolist():
        is_open[start : max(start, end - width + 1)] = False
    low, high = np.maximum(blocks[:, 1], blocks[:, 2] - width + 1), np.minimum(blocks[:, 2], blocks[:, 3] - width + 1)
    before = np.concatenate([[0], np.cumsum(is_open)])
    needed = before[high + 1] > before[low]
    if not needed.any():
        return np.zeros(0, dtype=np.int64)
    function, _, _, _, token, times = blocks[needed].T
    low, high = low[needed], high[needed]
    often = np.ones((FUNCTIONS, int(high.max()) + 1), dtype=np.int64)  # once: no other text has it
    block = np.full(often.shape, -1)
    for k in range(len(token)):
        often[function[k], low[k] : high[k] + 1] = times[k]
        block[function[k], low[k] : high[k] + 1] = k
    rarest = np.argsort(often, axis=0, kind="stable")[: FUNCTIONS - ENOUGH + 1]
    chosen = np.unique(np.take_along_axis(block, rarest, 0)[:, is_open[: often.shape[1]]])
    return np.unique(token[chosen[chosen >= 0]])


def _surroundings(hashes: np.ndarray, blocks: np.ndarray, spans: np.ndarray, width: int) -> list[tuple[int, bytes]]:
    """Token and surroundings of each block's place: codes of all shingles of the stretches that hold it.

    ``blocks`` has the columns first, place, last, token and whether others with this token are
    looked for.  If so, ``OPEN`` marks where stretches of the block begin that have no finding.
    """
    codes = np.full(len(hashes) + 2 * width - 2, NO_CODE, dtype=np.uint16)
    codes[width - 1 : width - 1 + len(hashes)] = hashes % np.uint64(NO_CODE)
    is_open = np.ones(len(hashes) + width, dtype=bool)
    for start, end in spans.tolist():
        is_open[start : max(start, end - width + 1)] = False
    first, place, last, token, asks = blocks.T[:, :, None]
    around, start = codes[place + np.arange(2 * width - 1)], place - width + 1 + np.arange(width)
    wanted = (asks > 0) & (first <= start) & (start <= last - width + 1) & is_open[start]
    around[:, :width] |= np.where(wanted, OPEN, 0).astype(np.uint16)
    # A text that repeats itself has the same words around many places.
    return list(dict.fromkeys(zip(token[:, 0].tolist(), map(bytes, around))))


def _alike(group: np.ndarray, nodes: np.ndarray, around: np.ndarray, width: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of texts of a group where one has ``least`` shingles or more of an open stretch of the other.

    Rows are in order of group and text.
    """
    is_open, codes = around[:, :width] >= OPEN, around & (OPEN - 1)
    new = np.concatenate([[True], (np.diff(group) != 0) | (np.diff(nodes) != 0)])
    text, texts = np.cumsum(new) - 1, nodes[new]
    has = np.zeros((len(texts), NO_CODE + 1), dtype=bool)
    has[text[:, None], codes] = True
    has[:, NO_CODE] = False
    asking = np.flatnonzero(is_open.any(axis=1))
    first, last = (np.searchsorted(group[new], group[asking], side=side) for side in ("left", "right"))
    ends = np.cumsum(last - first)
    found = [np.zeros((2, 0), dtype=np.int64)]
    together = BLOCKS_TOGETHER // width
    for at in range(0, int(ends[-1]) if len(ends) else 0, together):
        pair = np.arange(at, min(at + together, ends[-1]))
        k = np.searchsorted(ends, pair, side="right")
        one, other = asking[k], last[k] - ends[k] + pair
        common = has[other[:, None], codes[one]]
        near = (nodes[one] != texts[other]) & (np.count_nonzero(common, axis=1) >= least)
        one, other = one[near], other[near]
        total = np.pad(np.cumsum(common[near], axis=1, dtype=np.int32), ((0, 0), (1, 0)))
        enough = ((total[:, width:] - total[:, :width] >= least) & is_open[one]).any(axis=1)
        found.append(np.sort([nodes[one[enough]], texts[other[enough]]], axis=0))
    a, b = np.unique(np.concatenate(found, axis=1), axis=1)
    return a, b


def _open_pairs(shared: DataFrame, spans: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """a and b: all pairs of texts that may share a passage where one has no finding yet.

    Many texts have a line in common and little else.  So the words around a shared shingle are
    compared first, for many texts at once and without moving whole texts for every pair.
    """
    # An edited passage may have more edits in one stretch than in others: the share of functions is enough.
    least = -(-width * min(percent, 100 * ENOUGH // FUNCTIONS) // 100)

    def look_up(batches):
        for batch in batches:
            tokens = [_rarest(own, found, width) for own, found in zip(_rows_of(batch.column(1)), _rows_of(batch.column(2)))]
            nodes = np.repeat(batch.column(0).to_numpy(), [len(t) for t in tokens])
            yield {"token": np.concatenate([np.zeros(0, np.int64), *tokens]), "node": nodes}

    def surroundings(batches):
        for batch in batches:
            texts = shingles(batch.column(1).to_pylist())
            rows = [
                (token, node, around)
                for node, hashes, own, found in zip(batch.column(0).to_pylist(), texts, _rows_of(batch.column(2)), _rows_of(batch.column(3)))
                for token, around in _surroundings(hashes, own, found, width)
            ]
            yield dict(zip(("token", "node", "around"), zip(*rows) if rows else ([],) * 3))

    def compare(batches):
        for batch in batches:
            members = batch.column(0)
            ends = np.array(members.offsets.to_pylist())
            nodes, around = members.flatten().flatten()
            nodes, ends, at = nodes.to_numpy(), ends - ends[0], 0
            while at < len(batch):
                to = max(at + 1, int(np.searchsorted(ends, ends[at] + TEXTS_TOGETHER, side="right")) - 1)
                own = slice(int(ends[at]), int(ends[to]))
                codes = np.frombuffer(b"".join(around[own].to_pylist()), dtype=np.uint16).reshape(-1, 2 * width - 1)
                group = np.repeat(np.arange(at, to), np.diff(ends[at : to + 1]))
                yield dict(zip("ab", _alike(group, nodes[own], codes, width, least)))
                at = to

    times = shared.groupBy("token").agg(F.count(F.lit(1)).alias("times"))
    block = F.struct("function", "first", "place", "last", "token", "times")
    own = shared.join(times, "token").groupBy("node").agg(F.collect_list(block).alias("blocks"))  # few per text
    found = stored(_merged(spans).groupBy("node").agg(F.collect_list(F.struct("start", "end")).alias("found")), "found-passages")
    none = F.coalesce("found", F.array().cast("array<struct<start:int,end:int>>")).alias("found")
    each = own.join(found, "node", "left").select("node", "blocks", none)
    wanted = stored(map_partitions(each, "token bigint, node bigint", look_up), "open-passages")

    asks = wanted.withColumn("asks", F.lit(1))
    met = shared.drop("function").join(wanted.select("token").distinct(), "token", "left_semi").join(asks, ["token", "node"], "left")
    met = met.groupBy("node").agg(F.collect_list(F.struct("first", "place", "last", "token", F.coalesce("asks", F.lit(0)).alias("asks"))).alias("blocks"))
    each = texts.join(met, "node").join(found, "node", "left").select("node", "text", "blocks", none)
    around = stored(map_partitions(each, "token bigint, node bigint, around binary", surroundings), "open-surroundings")

    # Texts with a very frequent token are split into parts, and each two parts are compared.
    parts = around.groupBy("token").agg(F.ceil(F.count(F.lit(1)) / TEXTS_TOGETHER).cast("int").alias("parts"))
    rows = around.join(parts, "token").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    groups = rows.groupBy("token", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    groups = groups.agg(F.sort_array(F.collect_list(F.struct("node", "around"))).alias("members"))
    return map_partitions(groups.select("members"), "a bigint, b bigint", compare).distinct()


def _texts(docs: DataFrame) -> DataFrame:
    def run(batches):
        seen = set()
        for batch in batches:
            texts, rows = batch.column(0).to_pylist(), {"node": [], "text": []}
            for text, hashes in zip(texts, shingles(texts)):
                node = _node(hashes)
                if node is not None and node not in seen:
                    seen.add(node)
                    rows["node"].append(node)
                    rows["text"].append(text)
            yield rows

    return map_partitions(docs.select("text"), "node bigint, text string", run)


def shared_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS, percent: int = 80) -> DataFrame:
    """One row per passage of a document that another document has too.

    doc_id, first_word and n_words (words are what white space separates, counted from 0) and
    copy_of, the smallest doc_id of a document it was found to share the passage with.
    Overlapping passages are one.  Documents with equal words share everything.  Null and short
    texts have no rows; other columns are left out.
    """
    width = passage_words - SIZE + 1
    ledger, found_blocks = _describe(docs, width)
    same = Window.partitionBy("token")
    several = F.min("node").over(same) != F.max("node").over(same)
    shared = waiting = stored(found_blocks.withColumn("several", several).where("several").drop("several").distinct(), "shared-blocks")
    texts = stored(_texts(docs).join(waiting.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "passage-texts")

    spans = tried = None
    for turn in range(HUBS):
        # Another hub in each turn; the order by hash is the same for all shingles of a passage.
        hubs = waiting.groupBy("token").agg(F.min(F.struct(F.xxhash64("node", F.lit(turn)).alias("draw"), "node", "first", "place", "last")).alias("hub"))
        met = waiting.alias("x").join(hubs, "token").where("x.node <> hub.node")
        block = F.struct("function", *(F.col(f"{t}.{n}").alias(f"{n}_{s}") for t, s in (("hub", "a"), ("x", "b")) for n in ("first", "place", "last")))
        pairs = met.select(F.col("hub.node").alias("a"), F.col("x.node").alias("b"), "function", block.alias("block"))
        pairs = pairs.groupBy("a", "b").agg(F.collect_list("block").alias("blocks"), F.count_distinct("function").alias("n")).where(F.col("n") >= ENOUGH)
        pairs = pairs.select("a", "b", "blocks", F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        if tried is not None:  # in small groups another hub often means the same pair
            pairs = pairs.join(tried, ["low", "high"], "left_anti")
        pairs = stored(pairs, "passage-pairs")
        tried = pairs.select("low", "high") if tried is None else tried.union(pairs.select("low", "high"))
        new = stored(_compared(pairs, texts, width, percent), "passages")
        spans = new if spans is None else spans.union(new)
        if turn < HUBS - 1:
            inside = (F.col("w.place") >= F.col("s.start")) & (F.col("w.place") < F.col("s.end"))
            left = waiting.alias("w").join(_merged(new).alias("s"), (F.col("w.node") == F.col("s.node")) & inside, "left_anti")
            waiting = stored(left, "open-blocks")

    spans = spans.union(stored(_exact_repeats(shared, spans, texts, width), "exact-passages"))
    # Also those that met as hubs: there the blocks of one stretch may have stood for another.
    spans = spans.union(_compared(stored(_open_pairs(shared, spans, texts, width, percent), "open-pairs"), texts, width, percent))

    copies = ledger.where(F.col("n_shingles") >= width).groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"), F.max("n_shingles").cast("int").alias("size"))
    names = copies.select(F.col("node").alias("other"), F.col("first_id").alias("copy_of"))
    whole = copies.where("n > 1").select("node", F.lit(0).alias("start"), F.col("size").alias("end"), F.col("first_id").alias("copy_of"))
    passages = _merged(whole.union(spans.join(names, "other").select("node", "start", "end", "copy_of")), "copy_of")
    return ledger.join(passages, "node").select(
        "doc_id", F.col("start").alias("first_word"), (F.col("end") - F.col("start") + SIZE - 1).alias("n_words"), "copy_of"
    )


def _merged(spans: DataFrame, *least: str) -> DataFrame:
    """Spans of each node with overlapping ones made one; of the columns ``least`` the smallest."""
    spans = spans.groupBy("node", "start").agg(F.max("end").alias("end"), *(F.min(c).alias(c) for c in least))
    order = Window.partitionBy("node").orderBy("start")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    begins = F.when(F.col("start") <= F.coalesce(F.max("end").over(earlier), F.lit(-1)), 0).otherwise(1)
    numbered = spans.withColumn("begins", begins).withColumn("number", F.sum("begins").over(order))
    return numbered.groupBy("node", "number").agg(F.min("start").alias("start"), F.max("end").alias("end"), *(F.min(c).alias(c) for c in least)).drop("number")
