"""Token packing: all documents in one row of tokens, cut into fixed sequences.

Pass one encodes each document once and stores its ids with the running total in
its partition.  Pass two turns the partitions' totals into global offsets and cuts
at every multiple of the sequence length, so only the last sequence has padding.
"""

from __future__ import annotations

import functools

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from complaintlens.llm.common import map_partitions, stored

#: Stored ids: little-endian, unsigned, four bytes each.
ID_BYTES = 4
#: Words whose ids a worker remembers; texts repeat most of their words.
REMEMBERED_WORDS = 400_000
#: Byte-level vocabularies spell each byte as a character: visible ones as themselves, the others from 256 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SPELLED = {b: chr(b) for b in _VISIBLE} | {b: chr(256 + k) for k, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class _WordIds(dict):
    """Ids of blank-separated words as bytes, encoded when first met.

    The tokenizers used for packing drop white space and never join tokens across it,
    so a text's ids are its words' ids in a row.  Nor do they join letters and signs.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.model = tokenizer.model

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(".,")
        if letters.isalpha() and letters != word:
            return self[letters] + self[word[len(letters) :]]
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if letters.lower().isalpha() and max(letters) < "\u0250":  # Latin letters need no normalising but lower case
            ids = [t.id for t in self.model.tokenize("".join(map(_SPELLED.__getitem__, letters.lower().encode())))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = np.array(ids, dtype="<u4").tobytes()
        return found


@functools.cache
def _words(tokenizer_path: str) -> _WordIds:
    return _WordIds(Tokenizer.from_file(tokenizer_path))


def encode(text: str, tokenizer_path: str) -> bytes:
    """The ids of ``text`` as little-endian four-byte numbers."""
    return b"".join(map(_words(tokenizer_path).__getitem__, text.replace("\n", " ").split(" ")))


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Stored ids of every document, ``end_id`` last: id, ids, tokens, part, start_in_part.

    The tokenizer has to drop white space.  A null or empty text has ``end_id`` alone.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches):
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [encode(t or "", tokenizer_path) + end for t in batch.column(1).to_pylist()]
            tokens = np.array([len(x) // ID_BYTES for x in ids], dtype=np.int64)
            starts = start + np.cumsum(tokens) - tokens
            start += int(tokens.sum())
            yield {"id": batch.column(0), "ids": ids, "tokens": tokens, "part": [part] * len(ids), "start_in_part": starts}

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return stored(map_partitions(rows, f"id {id_type}, ids binary, tokens bigint, part int, start_in_part bigint", run), "token-ids")


def pack_documents(encoded: DataFrame, length: int = 2048) -> DataFrame:
    """One row per piece of a document in a sequence of ``length`` tokens.

    Columns: id, start (the document's tokens before the piece), length, doc_tokens,
    sequence_id, offset (in the sequence), continues (whether the document goes on in the
    next sequence) and ids (binary).  Sequences have no gaps; repeated documents and ids
    are packed as often as they occur, and an empty table gives no pieces.
    """
    # One small row per partition of the input, never one per document.
    totals = encoded.groupBy("part").agg(F.sum("tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("part_start"))
    placed = encoded.join(F.broadcast(offsets), "part").withColumn("first", F.col("part_start") + F.col("start_in_part"))
    last = F.col("first") + F.col("tokens") - 1
    pieces = placed.withColumn(
        "sequence_id", F.explode(F.sequence(F.floor(F.col("first") / length), F.floor(last / length)))
    )
    begin = F.greatest(F.col("first"), F.col("sequence_id") * length)
    size = F.least(last + 1, (F.col("sequence_id") + 1) * length) - begin
    start = begin - F.col("first")
    return pieces.select(
        "id",
        start.alias("start"),
        size.alias("length"),
        F.col("tokens").alias("doc_tokens"),
        "sequence_id",
        (begin - F.col("sequence_id") * length).alias("offset"),
        (start + size < F.col("tokens")).alias("continues"),
        F.substring(F.col("ids"), (start * ID_BYTES + 1).cast("int"), (size * ID_BYTES).cast("int")).alias("ids"),
    )
