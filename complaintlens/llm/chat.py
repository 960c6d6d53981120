"""Chat formatting at token level, with a mask of the tokens to learn from.

A turn is ``<|im_start|>role\\ntext<|im_end|>\\n``.  Role and text are encoded apart and the
two markers are ids of their own behind the vocabulary, so no text can produce them.
Markers written inside a text are escaped too, so the formatted string is unambiguous.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from complaintlens.llm.common import map_batches, map_partitions, stored

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
#: Characters encoded at once, up to the next break between words.
CHARS_TOGETHER = 50_000
#: What the tokenizer's expression calls white space.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def escape(text: str) -> str:
    """``text`` with a backslash inside every ``<|``; those already there get one more."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


@functools.cache
def _encoding(ranks_path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    size = max(ranks.values()) + 1
    return tiktoken.Encoding("chat", pat_str=pattern, mergeable_ranks=ranks, special_tokens={START: size, END: size + 1})


def _parts(text: str) -> Iterator[str]:
    """``text`` cut where no token can reach across.

    Tokens start anew where white space begins.  Very long white space is a token group of its
    own, but for its last character if a word follows.
    """
    for part in re.split(f"([{SPACE}]{{{CHARS_TOGETHER},}}(?![^{SPACE}]))", text):
        start = 0
        while found := re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])").search(part, start + CHARS_TOGETHER):
            yield part[start : found.start()]
            start = found.start()
        yield part[start:]


def _encode(ranks_path: str, text: str) -> list[int]:
    """Ids of the whole ``text``, however long it is."""
    code = _encoding(ranks_path)
    if len(text) <= CHARS_TOGETHER:
        return code.encode_ordinary(text)
    # The tokenizer's expression fails on very long white space, which needs no splitting.
    unsplit = _encoding(ranks_path, "(?s).+")
    is_space = re.compile(f"[{SPACE}]*").fullmatch
    return [x for part in _parts(text) for x in (unsplit if is_space(part) else code).encode_ordinary(part)]


def format_turns(turns: DataFrame, ranks_path: str) -> DataFrame:
    """One row per turn: conv_id, turn, ids, text_start, text_end, learned and conv_offset.

    ``ids`` are the turn's tokens and ``[text_start, text_end)`` those of its text.
    ``learned`` says whether to learn from them: an assistant's text, nothing else.
    ``conv_offset`` is the conversation's number of tokens before the turn, so a sum of it
    and the bounds places the mask in the whole conversation.  Null roles and texts count
    as empty and null conversation ids form one conversation.  Rows that share a turn have
    a fixed order.  Other columns are left out.
    """

    def run(batch):
        code = _encoding(ranks_path)
        start, end = (code.encode_single_token(x) for x in (START, END))
        rows = {n: [] for n in ("place", "ids", "text_start", "text_end", "learned")}
        for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            role, text = role or "", text or ""
            segments = [[start], _encode(ranks_path, escape(role) + "\n"), _encode(ranks_path, escape(text)), [end], _encode(ranks_path, "\n")]
            bounds = np.cumsum([len(s) for s in segments])
            rows["ids"].append([x for s in segments for x in s])
            rows["text_start"].append(int(bounds[1]))
            rows["text_end"].append(int(bounds[2]))
            rows["learned"].append(role == LEARNED_ROLE)
            rows["place"].append(hashlib.sha256(f"{role}\n{text}".encode()).hexdigest()[:16])
        return rows | {"conv_id": batch.column(0), "turn": batch.column(1)}

    types = {f.name: f.dataType.simpleString() for f in turns.schema}
    schema = (
        f"conv_id {types['conv_id']}, turn {types['turn']}, place string, ids array<int>,"
        " text_start int, text_end int, learned boolean"
    )
    formatted = stored(map_batches(turns.select("conv_id", "turn", "role", "text"), schema, run), "chat-turns")
    earlier = Window.partitionBy("conv_id").orderBy("turn", "place").rowsBetween(Window.unboundedPreceding, -1)
    n_tokens = F.size("ids").cast("bigint")
    return formatted.withColumn("conv_offset", F.coalesce(F.sum(n_tokens).over(earlier), F.lit(0))).drop("place")


def read_conversations(formatted: DataFrame, ranks_path: str) -> DataFrame:
    """What the tokens of formatted turns say, one row per conversation.

    conv_id, n_turns, turns_sha256 (of role, newline, text, newline per turn), loss_chars and
    loss_sha256 (of all text under the mask) and formatted_chars.  Turns are read one after the
    other in their order, so a long conversation needs no more memory than a short one.
    """
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def run(batches):
        code = _encoding(ranks_path)
        current = None

        def closed() -> tuple:
            conv, n, said, chars, learned, length = current
            return conv, n, said.hexdigest(), chars, learned.hexdigest(), length

        for batch in batches:
            done = []
            all_ids, bounds = batch.column(2).values.to_numpy(), batch.column(2).offsets.to_pylist()
            others = (batch.column(k).to_pylist() for k in (0, 3, 4, 5))
            for conv, begin, end, is_learned, low, high in zip(*others, bounds, bounds[1:]):
                if current is None or current[0] != conv:
                    if current is not None:
                        done.append(closed())
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = all_ids[low:high].tolist()
                mark, head, body, tail = (code.decode_bytes(x).decode() for x in (ids[:1], ids[1:begin], ids[begin:end], ids[end:]))
                role, text = unescape(head[:-1]), unescape(body)
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
                if is_learned:
                    current[3] += len(text)
                    current[4].update(text.encode())
                current[5] += len(mark) + len(head) + len(body) + len(tail)
            yield dict(zip(names, zip(*done))) if done else {n: [] for n in names}
        if current is not None:
            yield dict(zip(names, zip(closed())))

    conv_type = formatted.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {conv_type}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    ordered = formatted.select("conv_id", "conv_offset", "ids", "text_start", "text_end", "learned").repartition("conv_id").sortWithinPartitions("conv_id", "conv_offset")
    return map_partitions(ordered, schema, run)
