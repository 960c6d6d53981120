"""Secrets in documents: passwords, access keys and long hexadecimal keys."""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.automaton import Rule, Scanner
from complaintlens.llm.common import map_batches

#: What is always looked for; the order breaks ties between spans that start together.
BASE_RULES = (
    Rule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
        ignore_case=True,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", "[0-9a-f]{24,}"),
)
#: What stands between the lines of a key: line ends, also written as ``\n``, and marks of quotes, lists and strings.
_GAP = r"""(?:[\s"'`,;>|#*+]|\\+[nrt]?)"""
_LINE_END = r"""["',; \t]*(?:\\+r)?(?:\\+n|\r?\n)[ \t"'>|#*]*"""
#: The key behind its first line: up to the END line or, where that is missing, all lines in base64.
_KEY = (
    rf"(?:{_GAP}*+[A-Z][A-Za-z]*-[A-Za-z]+: ?[^\s\\]++){{0,9}}"  # headers of encrypted keys
    r"""(?:(?:[A-Za-z0-9/=\s"'`,;>|#*+\\]|\.{2,}+)*-----END [A-Z ]*PRIVATE KEY-----"""
    rf"|(?:{_GAP}*+[A-Za-z0-9+/=]{{40,}}|{_LINE_END}[A-Za-z0-9+/=]+(?={_LINE_END}|\s*\Z))*"
    # A short last piece in the same line, told from a word by its characters.
    r"(?:(?<=[A-Za-z0-9+/]{40}) (?=[A-Za-z]*[0-9+/=]|[A-Za-z]*[a-z][A-Z])[A-Za-z0-9+/]+={0,2}(?=\s|\Z))?)"
)
#: Further well-known token forms.
MORE_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", rest=_KEY),
)
RULES = BASE_RULES + MORE_RULES


@functools.cache
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(list(rules))


def text_spans(text: str | None, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the secrets in ``text`` in code points, the end exclusive."""
    data = (text or "").encode("utf-8", "surrogatepass")
    spans = _scanner(rules).spans(data)
    if spans and len(data) > len(text):
        # Bytes before each place that go on with a character are no code points of their own.
        inner = np.concatenate([[0], np.cumsum((np.frombuffer(data, dtype=np.uint8) & 0xC0) == 0x80)])
        spans = [(a - int(inner[a]), k, b - int(inner[b])) for a, k, b in spans]
    return [(rules[k].kind, a, b) for a, k, b in spans]


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: its id and ``secrets``, an array of (kind, start, end).

    Whole texts are scanned.  A null or empty text has an empty array; repeated rows and
    null ids stay as they are; other columns are left out.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def scan(batch):
        return {
            "id": batch.column(0),
            "secrets": [[{"kind": k, "start": a, "end": b} for k, a, b in text_spans(t, rules)] for t in batch.column(1).to_pylist()],
        }

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = map_batches(rows, f"id {id_type}, secrets array<struct<kind: string, start: bigint, end: bigint>>", scan)
    return found.withColumnRenamed("id", id_column)


def redact_secrets(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret in the text replaced by ``[kind]``; overlapping ones by the first's.

    All rows and columns stay; texts without secrets are unchanged, null ones too.
    """

    def clean(text: str | None) -> str | None:
        parts, done = [], 0
        for kind, start, end in text_spans(text, rules):
            if start >= done:
                parts += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join(parts) + text[done:] if parts else text

    @F.pandas_udf("string")
    def redacted(texts):
        return texts.map(clean, na_action="ignore")

    return docs.withColumn(text_column, redacted(F.col(text_column)))
