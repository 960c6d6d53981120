"""Operators that compare rows with one another, against brute force on small made-up rows."""

import hashlib
import random

import numpy as np
import pytest

from complaintlens.llm import decontaminate, jaccard_join, neighbours, passages, quality, warc

DRAW = random.Random(5)
WORDS = ["".join(DRAW.choice("abcdefgh") for _ in range(DRAW.randint(2, 5))) for _ in range(400)]


def prose(n, draw=DRAW):
    return " ".join(draw.choice(WORDS) for _ in range(n))


def edited(text, n, draw=DRAW):
    words = text.split()
    for _ in range(n):
        words[draw.randrange(len(words))] = draw.choice(WORDS)
    return " ".join(words)


def test_similar_groups_equal_brute_force(spark):
    base = [prose(120) for _ in range(6)]
    texts = [None, "", " \n", "one two", "One TWO", "one"] + base + [edited(b, k % 4) for b in base for k in range(8)] + [prose(60) for _ in range(20)]
    rows = [(k if k % 17 else None, t, 0) for k, t in enumerate(texts)] + [(9, base[3], 0), (9, base[3], 0)]
    docs = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "row long, doc_id long, text string, node int")
    got = {r["row"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_groups(docs).collect()}

    sets = []
    for _, text, _ in rows:
        w = (text or "").lower().split()
        sets.append(frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset())
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    for k, (doc_id, _, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if group[j] == group[k] and rows[j][0] is not None]
        assert got[k] == (len(sets[k]), min(ids, default=None)), k

    kept = jaccard_join.one_per_group(docs)
    assert kept.columns == docs.columns and {r["row"] for r in kept.collect()} <= set(got)
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


@pytest.mark.parametrize("broadcast_bytes", [decontaminate.BROADCAST_BYTES, 0])
def test_contamination_equals_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", broadcast_bytes)
    items = [(1, prose(40)), (2, prose(13)), (3, "short ITEM"), (4, None), (5, "..."), (1, prose(20)), (None, prose(15))]
    part = " ".join(items[0][1].split()[5:30])
    texts = [None, "", f"{prose(30)} {part}, {prose(9)}", items[1][1].upper(), f"a short-item and a short item {prose(80)}", prose(200), " ".join(items[1][1].split()[1:]), items[6][1], part]
    docs = spark.createDataFrame([(k, k % 7, t, 1) for k, t in enumerate(texts)], "row long, doc_id long, text string, n_hit int")
    got = {r["row"]: r for r in decontaminate.judge_contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    split = lambda t: "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()
    for k, text in enumerate(texts):
        words, hit, quoted = split(text), set(), set()
        for item_id, item in items:
            w = split(item)
            for window in {tuple(w[i : i + 13]) for i in range(max(1, len(w) - 12))} if w else ():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit |= set(range(at, at + len(window)))
                        quoted |= {str(item_id)} if item_id is not None else set()
        r = got[k]
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(words), len(hit), sorted(quoted)), k
        assert r["contaminated"] == (bool(hit) and 20 * len(hit) >= len(words))
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.without_contaminated(docs, none).count() == len(texts)
    clean = decontaminate.without_contaminated(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.columns == docs.columns and {r["row"] for r in clean.collect()} == {k for k, r in got.items() if not r["contaminated"]}


def test_archive_is_a_round_trip_and_finds_urls(spark):
    page = "<p>" + "same " * 30
    rows = [(3, "http://www.b.example/x?q=1#top", page), (1, "https://b.example/x?q=1", page), (2, None, None), (None, "not a url", page), (5, "http://a.example", "é"), (6, "http://a.example", "é")]
    archive = warc.write_archive(spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, size int"))
    read = {r["page_id"]: r for r in warc.read_records(warc.read_blocks(archive), with_html=True).collect()}
    assert len(read) == len(rows)
    for page_id, url, html in rows:
        payload, r = (html or "").encode(), read[page_id]
        assert (r["url"], r["payload_bytes"], r["payload_digest"]) == (url, len(payload), hashlib.sha256(payload).hexdigest())
        again = html == page and page_id != 1
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if again else ("response", None))
        assert r["html"] == (None if again else html or "")
    found = warc.look_up(archive, spark.createDataFrame([("http://b.example/x?q=1",), (None,), ("http://c.example/",)], "url string"))
    assert sorted(r["page_id"] for r in found.collect()) == [1, 3]


def test_nearest_vectors_have_high_recall(spark):
    x = np.random.default_rng(3).normal(size=(600, 16))
    x[50] = x[100]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(700, None), (800, [0.0] * 16), (900, [float("nan")] * 16), (None, x[0].tolist())]
    got = neighbours.nearest_vectors(spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, rank int")).collect()
    hits = 0
    for q in range(0, 600, 100):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = [k for k in np.lexsort((np.arange(600), distance)).tolist() if k != q][:10]
        own = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert all(abs(r["score"] - distance[r["vec_id"]]) < 1e-12 for r in own)
        hits += len(set(best) & {r["vec_id"] for r in own})
    assert len(got) == 60 and hits >= 0.9 * 60
    assert [r["vec_id"] for r in got if r["query_id"] == 100 and r["rank"] == 1] == [50]


def test_shared_passages_cover_exact_repeats(spark):
    shared = prose(70)
    texts = [f"{prose(40)} {shared} {prose(10)}", f"{prose(5)} {shared.upper()} {prose(90)}", prose(300), None, "", prose(49), shared, shared]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, node int")
    got = {r["doc_id"]: r for r in passages.shared_passages(docs).collect()}
    assert set(got) == {0, 1, 6, 7}
    for doc_id, first in ((0, 40), (1, 5), (6, 0), (7, 0)):
        r = got[doc_id]
        assert r["first_word"] <= first and r["first_word"] + r["n_words"] >= first + 70 and r["n_words"] < 90


def test_exact_repeats_around_a_common_line_are_complete(spark):
    """A line of 30 words is in all texts; the longer passages around it are in two each."""
    draw = random.Random(12)
    line, texts = prose(30, draw), []
    for _ in range(25):
        before, after = prose(14, draw), prose(14, draw)
        texts += [f"{prose(60, draw)} {before} {line} {after} {prose(60, draw)}" for _ in range(2)]
    assert len(missed_repeats(spark, texts, least=50)) == 0


def missed_repeats(spark, texts, least):
    """(text, first word) of the repeated runs of 50 words that no passage covers; there are ``least`` repeated ones."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    covered = {k: set() for k in range(len(texts))}
    for r in passages.shared_passages(docs).collect():
        covered[r["doc_id"]].update(range(r["first_word"], r["first_word"] + r["n_words"]))
    windows = {}
    for k, text in enumerate(texts):
        words = text.split()
        for i in range(len(words) - 49):
            windows.setdefault(tuple(words[i : i + 50]), []).append((k, i))
    repeated = [place for places in windows.values() if len({k for k, _ in places}) > 1 for place in places]
    assert len(repeated) >= least
    return [(k, i) for k, i in repeated if not covered[k].issuperset(range(i, i + 50))]


def test_quotes_from_one_of_several_near_copies_are_found(spark):
    """A third text quotes words of a near copy that the other copies have with edits."""
    draw = random.Random(3)
    texts = []
    for _ in range(40):
        words = prose(150, draw).split()
        copies = [list(words) for _ in range(3)]
        for copy in copies[1:]:
            for at in (62, 75, 88):
                copy[at] = draw.choice(WORDS) + "x"
        texts += [" ".join(c) for c in copies] + [f"{prose(40, draw)} {' '.join(words[50:100])} {prose(40, draw)}"]
    assert missed_repeats(spark, texts, least=80) == []


def test_exact_repeats_are_covered_to_their_ends(spark):
    """Many texts share 60 words; pairs of them share up to 9 words more on one side."""
    draw = random.Random(6)
    core, texts = prose(60, draw), []
    for k in range(30):
        more = prose(1 + k % 9, draw)
        texts += [f"{prose(50, draw)} {core} {more} {prose(50, draw)}" for _ in range(2)]
    assert missed_repeats(spark, texts, least=600) == []


def test_edited_copies_among_many_looser_ones_are_found(spark):
    """Pairs of texts share 90 words but one; what all texts have in common is too loose to count."""
    draw = random.Random(21)
    core, texts = prose(90, draw).split(), []
    for k in range(40):
        words = list(core)
        for at in (5, 17, 29, 58, 70, 82):
            words[at + draw.randrange(4)] = f"own{k}x{at}"
        for copy in range(2):
            texts.append(" ".join([prose(40, draw), *words[:45], f"copy{k}x{copy}", *words[46:], prose(40, draw)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"] for r in passages.shared_passages(docs).collect()}
    assert set(range(80)) - found == set()


def test_texts_with_only_a_line_in_common_are_not_compared_as_a_whole(spark, monkeypatch):
    """Sixty texts have the same 25 words; two others have 90 words but one in common."""
    draw = random.Random(17)
    line, words = prose(25, draw), prose(90, draw).split()
    texts = [f"{prose(60, draw)} {line} {prose(60, draw)}" for _ in range(60)]
    texts += [" ".join([prose(30, draw), *words[:45], f"copy{k}", *words[46:], prose(30, draw)]) for k in range(2)]
    compared, compare = [], passages._compared
    monkeypatch.setattr(passages, "_compared", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"] for r in passages.shared_passages(docs).collect()} == {60, 61}
    assert compared[-1] <= 1  # after the hubs


def test_few_words_said_over_and_over_are_found(spark):
    """Texts that repeat two words have hundreds of equal stretches; each is covered to its end."""
    draw = random.Random(9)
    texts = [f"{prose(20 + k, draw)} {'aa bb ' * (40 + 9 * k)}{prose(30, draw)}" for k in range(12)]
    assert missed_repeats(spark, texts, least=600) == []


def test_blocks_cover_every_passage_once():
    for n, width in ((3, 3), (40, 7), (90, 20)):
        hashes = np.random.default_rng(n).integers(1, 1 << 63, n, dtype=np.uint64)
        blocks = list(passages.blocks(hashes, width))
        for function in range(passages.FUNCTIONS):
            for i in range(n):
                for j in range(i + width - 1, n):
                    assert sum(f == function and a <= i <= c <= j <= b for f, a, c, b in blocks) == 1


def test_quality_holds_on_unseen_documents(spark):
    draw = random.Random(8)
    rows, labels = [], []
    for k in range(600):
        poor, toxic = k % 5 == 0, k % 7 == 0
        text = prose(80, draw)
        text = " ".join(f"{w}###" for w in text.split()) if poor else text
        text = text + (" zzgrumble zzgrumbling" if toxic else "")  # a made-up insult
        rows.append((k, text, f"site{k % 3}", None if k % 2 else "en", 0))
        if k % 3:
            labels.append((k, int(not poor), int(toxic)))
    rows += [(None, None, None, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, judgement int")
    label_table = spark.createDataFrame(labels + [(1, None, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    judged = quality.judge_documents(docs, label_table)
    assert judged.count() == len(rows)
    unseen = [(r["doc_id"], r["judgement"]["accepted"]) for r in judged.collect() if r["doc_id"] is not None and r["doc_id"] % 3 == 0]
    right = sum(accepted == (k % 5 != 0 and k % 7 != 0) for k, accepted in unseen)
    assert right >= 0.97 * len(unseen)
    assert quality.judge_documents(docs, label_table.limit(0)).where("judgement.accepted").count() == len(rows)
