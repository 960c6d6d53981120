"""Language of a text by compression: the language whose words make it smallest.

Every language has a dictionary of passages from texts known to be in it.  A text is encoded
with each of them, and the dictionary that saves most names the language.  Where another one
saves nearly as much, the language stays open.
"""

from __future__ import annotations

import math
import re

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.common import map_partitions

#: A language is learned from at most this many passages of so many characters.
PASSAGES, PASSAGE = 512, 200
LEVEL = 7
#: Bytes encoded at once.  All of a text is encoded; a dictionary helps most at the start.
PIECE = 4096
#: Chance below which a language counts as open.
LEAST_CHANCE = 0.8

_NO_LETTERS = re.compile(r"[\W\d_]+")


def _letters(text: str | None) -> bytes:
    """The words in lower case; signs and digits are the same in all languages."""
    return _NO_LETTERS.sub(" ", text or "").strip().lower().encode()


def learn_languages(known: DataFrame) -> list[tuple[str, bytes]]:
    """Each ``lang`` of ``known`` with its dictionary, the one with most texts first.

    A hash deals each language's texts into ``PASSAGES`` parts, and one text of each part gives
    a passage.  So the sample is bounded, comes from the whole table, and holds copies of a
    text once.  Rows without lang or text are left out.
    """
    place = F.xxhash64("text")
    passage = F.substring("text", (F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - PASSAGE, F.lit(1))) + 1).cast("int"), F.lit(PASSAGE))
    parts = known.select("lang", "text").dropna().groupBy("lang", F.pmod(place, F.lit(PASSAGES)).alias("part"))
    rows = parts.agg(F.count(F.lit(1)).alias("n"), F.min_by(passage, place).alias("passage")).collect()
    texts: dict[str, int] = {}
    dictionaries: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["part"])):
        texts[row["lang"]] = texts.get(row["lang"], 0) + row["n"]
        dictionaries.setdefault(row["lang"], []).append(_letters(row["passage"]))
    return [(lang, b" ".join(dictionaries[lang])) for lang in sorted(texts, key=lambda lang: (-texts[lang], lang))]


def _encoder(dictionary: bytes) -> zstandard.ZstdCompressor:
    prepared = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    prepared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=prepared, write_content_size=False, write_dict_id=False)


def identify_languages(docs: DataFrame, languages: list[tuple[str, bytes]], key: str = "doc_id") -> DataFrame:
    """``key``, ``nearest`` language, its ``score`` (0 to 1) and ``language`` for every row.

    ``score`` is the nearest language's chance if every byte saved makes a language e times as
    likely.  ``language`` is null where that is below ``LEAST_CHANCE``.  Equally small ones go
    to the language with most known texts.  Both are ``und`` with score 0 for a null text, one
    without a letter, and where no language is known.  Repeated rows are judged each by itself.
    """

    def run(batches):
        encoders = [(lang, _encoder(dictionary)) for lang, dictionary in languages if dictionary]
        for batch in batches:
            nearest, scores = [], []
            for text in batch.column(1).to_pylist():
                data = _letters(text)
                pieces = [data[at : at + PIECE] for at in range(0, len(data), PIECE)]
                sizes = [sum(len(e.compress(piece)) for piece in pieces) for _, e in encoders] if pieces else []
                least = min(sizes, default=0)
                nearest.append(encoders[sizes.index(least)][0] if sizes else "und")
                scores.append(1 / sum(math.exp(least - size) for size in sizes) if sizes else 0.0)
            yield {key: batch.column(0), "nearest": nearest, "score": scores}

    schema = f"{key} {docs.schema[key].dataType.simpleString()}, nearest string, score double"
    found = map_partitions(docs.select(key, "text"), schema, run)
    settled = (F.col("score") >= LEAST_CHANCE) | (F.col("nearest") == "und")
    return found.withColumn("language", F.when(settled, F.col("nearest")))
