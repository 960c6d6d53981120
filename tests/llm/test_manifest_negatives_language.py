"""The manifest, hard negatives and language of texts, against brute force on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from complaintlens.llm import hard_negatives, jobs, language, merkle


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes, arity):
    """Top digest, and each node's siblings level by level as (before, after)."""
    at, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, k in zip(proofs, at):
            first = k - k % arity
            proof.append(("".join(nodes[first:k]), "".join(nodes[k + 1 : first + arity])))
        at = [k // arity for k in at]
        nodes = [sha(*nodes[k : k + arity]) for k in range(0, len(nodes), arity)]
    return nodes[0], proofs


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_equals_brute_force(spark, arity):
    draw = random.Random(arity)
    rows = [(k, draw.choice(["en", "en", "en", "de", None, "Zürich"]), draw.choice([None, "", "text", "ä" * 3000]), 1) for k in range(45)]
    rows += [(None, "en", "no key", 1), (7, "one", "alone", 1), rows[3], rows[3]]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, slot int")
    got = merkle.with_proofs(docs, merkle.row_digest(F.col("doc_id"), F.col("text")), "doc_id", "lang", arity)
    got = got.withColumn("folded", merkle.folded(F.col("digest"), F.col("proof"))).collect()

    leaf = lambda r: sha(field(r[0]), field(r[2]))
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(r[1], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subs = [tree([leaf(r) for r in groups[g]], arity) for g in names]
    root, further = tree([s[0] for s in subs], arity)
    want = []
    for g, (sub, proofs), more in zip(names, subs, further):
        want += [(r[:3], leaf(r), tuple(p + more), sub, root) for r, p in zip(groups[g], proofs)]
    found = [((*r["row"],)[:3], r["digest"], tuple((s["before"], s["after"]) for s in r["proof"]), r["subroot"], r["root"]) for r in got]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert {r["folded"] for r in got} == {root}
    assert got[0]["row"].__fields__ == docs.columns


def test_altered_copies_do_not_verify(spark):
    rows = [(k, "s", "en", 4, "text", None if k == 2 else (k, "s", "en", 4 + (k == 5), "text")) for k in range(9)]
    fields = "doc_id long, source string, lang string, n_chars long, text string"
    docs = spark.createDataFrame(rows, f"{fields}, copy struct<{fields.replace(' ', ':').replace(',:', ',')}>")
    got = {r["doc_id"]: r["verified"] for r in jobs.checked_manifest(docs).collect()}
    assert got == {k: k not in (2, 5) for k in range(9)}
    assert jobs.checked_manifest(docs.limit(0)).count() == 0
    single = jobs.checked_manifest(docs.where("doc_id = 1")).first()
    assert single["leaf"] == single["subroot"] == single["root"] and single["proof_sha256"] == sha()


def best_negatives(rows, every, count):
    rows = [(i, g, np.floor(np.array(x) * 256)) for i, g, x in rows if g is not None and x is not None and None not in x and np.isfinite(np.array(x, dtype=float)).all()]
    out = []
    for i, g, x in rows:
        if i % every == 0:
            scored = sorted((-int(x @ y), j, h) for j, h, y in rows if j != i)
            for p, j, _ in [s for s in scored if s[2] == g][:count]:
                near = [(s, k) for s, k, h in scored if h != g and 80 * -p <= 100 * -s <= 100 * -p][:count]
                out += [(i, j, rank, k, -p, -s) for rank, (s, k) in enumerate(near, 1)]
    return sorted(out)


def test_hard_negatives_equal_brute_force_over_many_balls(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TREE_NUMBERS", 4000)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 8))
    points = centres[draw.integers(0, 12, 1500)] + draw.normal(scale=0.05, size=(1500, 8))
    points[200:260] = points[200]  # many equal vectors
    rows = [(k, int(draw.integers(0, 3)), p.tolist()) for k, p in enumerate(points)]
    rows += [(1500, None, [1.0] * 8), (1600, 1, None), (1700, 1, [None] * 8), (1800, 1, [float("nan")] * 8), (1900, 2, [0.0] * 8)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, label int, embedding array<double>, score int")
    got = hard_negatives.mine_negatives(table, every=20).collect()
    assert sorted(tuple(r) for r in got) == best_negatives(rows, 20, 5)
    assert hard_negatives.mine_negatives(table.limit(0)).count() == 0


def test_cover_tree_has_levels_and_covers_every_point():
    draw = np.random.default_rng(4)
    x = np.repeat(draw.normal(size=(20, 4)), 100, axis=0) + draw.normal(scale=0.01, size=(2000, 4))
    balls = hard_negatives.cover_tree(x)
    assert sorted(balls["order"]) == list(range(2000)) and len(balls["start"]) > 20
    square = (x**2).sum(axis=1)
    lifted = np.column_stack([x, np.sqrt(square.max() - square)])[balls["order"]]
    for start, stop, centre, radius, child, child_stop in zip(*(balls[n].tolist() for n in ("start", "stop", "centre", "radius", "child", "child_stop"))):
        assert np.sqrt(((lifted[start:stop] - lifted[centre]) ** 2).sum(axis=1)).max() <= radius + 1e-9
        if child:
            assert balls["start"][child] == start and balls["stop"][child_stop - 1] == stop


def test_languages_of_held_out_texts(spark):
    # Made-up languages: words of other syllables.
    draw = random.Random(9)
    syllables = {"aa": ["ka", "to", "mi", "re"], "bb": ["schu", "ver", "ung", "zei"], "cc": ["éa", "oux", "lle", "que"]}
    word = lambda s: "".join(draw.choice(s) for _ in range(draw.randint(2, 4)))
    prose = lambda lang, n: " ".join(word(syllables[lang]) for _ in range(n))
    known = [(lang, prose(lang, 80)) for lang in syllables for _ in range(60)] + [("aa", None), (None, "ka"), ("aa", "")]
    learned = language.learn_languages(spark.createDataFrame(known, "lang string, text string"))
    assert [lang for lang, _ in learned] == ["aa", "bb", "cc"]

    asked = [(k, lang, prose(lang, n)) for k, (lang, n) in enumerate((g, n) for g in syllables for n in (3, 30, 3000))]
    odd = [(100, None, None), (101, None, ""), (102, None, "12 -- 3!"), (None, "aa", prose("aa", 9)), (0, "aa", asked[0][2])]
    docs = spark.createDataFrame([(*r, "x") for r in asked + odd], "doc_id long, lang string, text string, nearest string")
    got = language.identify_languages(docs, learned).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["nearest"]) for r in got) == sorted((k is None, k or 0, lang or "und") for k, lang, _ in asked + odd)
    assert all(0 <= r["score"] <= 1 and (r["language"] in (None, r["nearest"])) for r in got)
    assert {r["nearest"] for r in language.identify_languages(docs, []).collect()} == {"und"}
