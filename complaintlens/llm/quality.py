"""Which documents are fit for training: a text classifier tempered by where texts come from.

Two heads, one for poor writing and one for toxic language, are fitted on a bounded sample
of labelled documents.  Every document's evidence is then combined with what all documents
of its site and of its section say: the mean of a small site is drawn toward the global
mean and that of a small section toward its site's, by as much as sites really differ.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complaintlens.llm.common import broadcast_if_small, map_batches, stored

#: Labelled documents that the heads are fitted on at most.
SAMPLE_DOCUMENTS = 16_000
#: Word beginnings looked up besides whole words: inflected forms share them.
STEM_LETTERS = (4, 5, 6)
#: A word or stem tells toxic texts if so many of them have it, and it is so many times as frequent there.
TELLING_DOCUMENTS = 10
TELLING_RATIO = 50
#: Evidence of one telling word, as log odds, at most: one word alone is never certain.
MOST_EVIDENCE = 4.0
HEADS = ("poor", "toxic")

_WORD = re.compile(r"[^\W\d_]+")
_CLASSES = np.full(256, 5, dtype=np.uint8)  # 5: letters beyond ASCII
_CLASSES[:128] = 4  # signs
for _k, _chars in enumerate(("abcdefghijklmnopqrstuvwxyz .,\n", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "|#*%&$!<>{}[]=_~^\\")):
    _CLASSES[[ord(c) for c in _chars]] = _k


def shape(text: str) -> list[float]:
    """Numbers that describe how a text is written, whatever its language."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    shares = np.bincount(_CLASSES[data], minlength=6) / max(1, len(data))
    words = text.split()
    n = max(1, len(words))
    return [
        *shares[1:5].tolist(),
        len(set(words)) / n ** 0.9,
        sum(map(eq, words, words[1:])) / n,
        len(text) / n / 10,
        float(np.log1p(n)) / 10,
        float(shares[3] > 0.02),
        float(shares[1] > 0.2),
    ]


def telling_words(text: str) -> set[str]:
    """Words in lower case, and their stems marked by a hyphen."""
    words = set(_WORD.findall(text.lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) > n} for n in STEM_LETTERS))


@dataclass(frozen=True)
class Model:
    """Weights of the shape numbers (the last is the constant) and evidence of telling words."""

    weights: tuple[float, ...]
    evidence: dict[str, float]
    toxic_odds: float

    def log_odds(self, text: str) -> tuple[float, float]:
        """Log odds that the text is poorly written, and that it is toxic."""
        poor = float(np.dot(self.weights[:-1], shape(text)) + self.weights[-1])
        found = telling_words(text) & self.evidence.keys() if self.evidence else ()
        # A stem and its word are one finding, so the strongest counts in full and others a little.
        strength = sorted((self.evidence[w] for w in found), reverse=True)
        return poor, self.toxic_odds + (strength[0] + 0.25 * sum(strength[1:]) if strength else 0.0)


#: Accepts every document; used where there are no labels of both kinds.
NEUTRAL = Model(weights=(0.0,) * 10 + (-4.0,), evidence={}, toxic_odds=-4.0)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Model:
    """Fits both heads on at most ``sample`` labelled documents, picked by a hash of their id.

    ``labels`` has doc_id, quality (1: good) and toxic (1: toxic).  Rows with a null are left
    out; of repeated ids one label counts.
    """
    known = labels.select("doc_id", "quality", "toxic").dropna().dropDuplicates(["doc_id"])
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)  # bounded by the parameter

    def describe(batch):
        texts = batch.column(0).to_pylist()
        return {"shape": [shape(t) for t in texts], "words": [sorted(telling_words(t)) for t in texts], "quality": batch.column(1), "toxic": batch.column(2)}

    texts = docs.select("doc_id", "text").dropna().join(F.broadcast(picked), "doc_id")
    # Copies of one text would make its chance words look telling.
    texts = texts.dropDuplicates(["text"]).select("text", F.col("quality").cast("int"), F.col("toxic").cast("int"))
    described = stored(map_batches(texts, "shape array<double>, words array<string>, quality int, toxic int", describe), "labelled")
    numbers = described.select("shape", "quality", "toxic").toPandas()  # at most ``sample`` short rows
    poor, toxic = 1 - numbers["quality"].to_numpy(), int(numbers["toxic"].sum())
    weights = NEUTRAL.weights
    if len(set(poor)) == 2:
        weights = tuple(_logistic(np.array(numbers["shape"].tolist()), poor).tolist())
    other = len(numbers) - toxic
    if not toxic or not other:
        return Model(weights, {}, NEUTRAL.toxic_odds)
    seen = described.select(F.explode("words").alias("word"), "toxic").groupBy("word").agg(F.sum("toxic").alias("n"), F.sum(1 - F.col("toxic")).alias("elsewhere"))
    ratio = (F.col("n") / toxic) / ((F.col("elsewhere") + 1) / other)
    telling = seen.where((F.col("n") >= TELLING_DOCUMENTS) & (ratio >= TELLING_RATIO)).select("word", F.least(F.log(ratio), F.lit(MOST_EVIDENCE)))
    return Model(weights, dict(map(tuple, telling.collect())), float(np.log(toxic / other)))


def with_evidence(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` and a struct ``evidence`` with both heads' log odds; null texts count as empty."""

    @F.pandas_udf("poor double, toxic double")
    def evidence(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.log_odds(t or "") for t in texts], columns=list(HEADS), dtype=float)

    # Marked so that a filter on the outcome doesn't read the texts a second time.
    return docs.withColumn("evidence", evidence.asNondeterministic()(F.col("text")))


def _shrunk(total: Column, n: Column, prior: Column, strength: Column) -> Column:
    return (total + strength * prior) / (n + strength)


def site_rates(evidence: DataFrame) -> DataFrame:
    """Expected share of poor and of toxic documents per site and section, shrunk twice.

    ``evidence`` has site, section and evidence of all documents.  How far a level's small
    groups are drawn to the level above follows from the variance between its groups: the
    less they differ beyond chance, the more a group needs to stand for itself.
    """
    chance = {h: 1 / (1 + F.exp(-F.col(f"evidence.{h}"))) for h in HEADS}
    sums = [F.sum(chance[h]).alias(h) for h in HEADS]
    sections = stored(evidence.groupBy("site", "section").agg(F.count(F.lit(1)).alias("n"), *sums), "sections")
    sites = sections.groupBy("site").agg(F.sum("n").alias("site_n"), *(F.sum(h).alias(f"site_{h}") for h in HEADS))
    moments = sites.agg(
        F.sum("site_n").alias("all_n"),
        F.count(F.lit(1)).alias("groups"),
        *(F.sum(f"site_{h}").alias(f"all_{h}") for h in HEADS),
        *(F.sum(F.col(f"site_{h}") ** 2 / F.col("site_n")).alias(f"square_{h}") for h in HEADS),
    )
    rates = sections.join(sites, sections.site.eqNullSafe(sites.site)).drop(sites.site).crossJoin(F.broadcast(moments))  # one row
    for h in HEADS:
        mean = F.greatest(F.col(f"all_{h}") / F.col("all_n"), F.lit(1e-6))
        within = mean * (1 - mean) + 1e-9
        between = F.greatest((F.col(f"square_{h}") - F.col("all_n") * mean**2 - (F.col("groups") - 1) * within) / F.col("all_n"), within / 10_000)
        strength = within / between  # documents that weigh as much as the level above
        site = _shrunk(F.col(f"site_{h}"), F.col("site_n"), mean, strength)
        section = _shrunk(F.col(h), F.col("n"), site, strength)
        odds = lambda p: F.log(p / (1 - p))
        rates = rates.withColumn(f"shift_{h}", odds(F.least(section, F.lit(1 - 1e-6))) - odds(F.least(mean, F.lit(1 - 1e-6))))
    return rates.select("site", "section", *(f"shift_{h}" for h in HEADS))


def judge_documents(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang", sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``docs`` with ``judgement``: the chances that a text is poor and toxic, and ``accepted``.

    All rows and columns stay, also repeated rows and null texts (empty texts count as they
    are written: poor).  Null sites and sections are groups of their own.  An earlier column
    named ``judgement`` is replaced.  Without labels of both kinds every document passes.
    """
    model = fit(docs, labels, sample)
    places = [F.col(site).alias("site"), F.col(section).alias("section")]
    rates = stored(site_rates(with_evidence(docs.select("text", *places), model).drop("text")), "site-rates")
    own = docs.drop("judgement")
    packed = own.select(F.struct(*(F.col(f"`{c}`") for c in own.columns)).alias("doc"), F.col("text"), *places)
    judged = with_evidence(packed, model).join(
        broadcast_if_small(rates, 100).alias("rate"),
        F.col("rate.site").eqNullSafe(packed.site) & F.col("rate.section").eqNullSafe(packed.section),
        "left",
    )
    chance = [1 / (1 + F.exp(-(F.col(f"evidence.{h}") + F.coalesce(f"shift_{h}", F.lit(0.0))))) for h in HEADS]
    judgement = F.struct(*(c.alias(h) for c, h in zip(chance, HEADS)), ((chance[0] < 0.5) & (chance[1] < 0.5)).alias("accepted"))
    return judged.select("doc.*", judgement.alias("judgement"))
