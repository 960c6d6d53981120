"""What the jobs return, worked out again from the same tables in plain Python."""

import hashlib
import os
import re
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from complaintlens.llm import jobs
from complaintlens.llm.common import tokenizer_file

SECRETS = {
    "assign": (re.compile(r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), lambda m: len(m[2]) >= 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
}


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def shingles_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def contamination(docs, items):
    """Per doc_id the number of words, of hit words, and the items quoted."""
    windows = {}
    for item in items:
        words = words_of(item["text"])
        for at in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[at : at + 13]), set()).add(str(item["item_id"]))
    found = {}
    for doc in docs:
        words, hit, quoted = words_of(doc["text"]), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                own = windows.get(tuple(words[at : at + size]))
                if own:
                    hit |= set(range(at, at + size))
                    quoted |= own
        found[doc["doc_id"]] = (len(words), len(hit), sorted(quoted))
    return found


def test_secrets_and_their_digest(spark, odd_dir):
    got = {r["doc_id"]: r for r in jobs.document_secrets(spark, odd_dir).collect()}
    docs = table(odd_dir, "documents")
    assert len(got) == len({d["doc_id"] for d in docs})
    for doc in docs:
        spans, counts = [], {}
        for order, (kind, (pattern, passes)) in enumerate(SECRETS.items()):
            own = [m for m in pattern.finditer(doc["text"] or "") if passes(m)]
            counts[kind] = len(own)
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in own]
        r, listed = got[doc["doc_id"]], [s for _, _, s in sorted(spans)]
        assert {k: r[f"n_{k}"] for k in SECRETS} == counts
        assert r["base_sha256"] == sha(",".join(listed))
        assert set(listed) <= set(r["spans"].split(",")) | {""}


def test_contaminated_documents_and_their_items(spark, odd_dir):
    expected = contamination(table(odd_dir, "documents"), table(odd_dir, "benchmark"))
    rows = jobs.contaminated_documents(spark, odd_dir).collect()
    assert {r["doc_id"] for r in rows} == set(expected)
    for r in rows:
        n_words, n_hit, items = expected[r["doc_id"]]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"]) == (n_words, n_hit, len(items), sha(",".join(items)))
        assert r["contaminated"] == (n_hit > 0 and 20 * n_hit >= n_words)


def test_page_archive_returns_every_page(spark, odd_dir):
    pages = table(odd_dir, "pages")
    first = {}
    for page in sorted(pages, key=lambda p: p["page_id"]):
        first.setdefault((page["html"] or "").encode(), page["page_id"])
    expected = []
    for page in pages:
        payload = (page["html"] or "").encode()
        again = len(payload) >= 100 and first[payload] != page["page_id"]
        kind, refers_to = ("revisit", first[payload]) if again else ("response", None)
        expected.append((page["page_id"], len(payload), hashlib.sha256(payload).hexdigest(), kind, refers_to))
    got = [tuple(r) for r in jobs.page_archive(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_packed_pieces_hold_every_token_once(spark, odd_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    pieces, filled = {}, {}
    for r in jobs.packed_documents(spark, odd_dir).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc in table(odd_dir, "documents"):
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [1]
        at = 0
        for r in sorted(pieces[doc["doc_id"]], key=lambda r: r["start"]):
            own = ids[at : at + r["length"]]
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(struct.pack(f"<{len(own)}I", *own)))
            at += r["length"]
        assert at == len(ids)
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


@pytest.fixture(scope="module")
def packed(spark, odd_dir):
    """Text of every document that comes out of the pipeline, read back from its tokens."""
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    ids = {}
    for r in sorted(corpus_pipeline.run(spark, odd_dir).collect(), key=lambda r: (r["doc_id"], r["start"])):
        ids.setdefault(r["doc_id"], []).extend(struct.unpack(f"<{r['length']}I", r["ids"]))
    assert all(own[-1] == 1 for own in ids.values())
    return {doc_id: tokenizer.decode(own[:-1], skip_special_tokens=False) for doc_id, own in ids.items()}


def test_pipeline_leaves_out_copies_benchmark_and_secrets(odd_dir, packed):
    docs = {d["doc_id"]: d for d in table(odd_dir, "documents")}
    assert 0.3 * len(docs) < len(packed) < len(docs)
    judged = contamination([docs[k] for k in packed], table(odd_dir, "benchmark"))
    assert not [k for k, (n_words, n_hit, _) in judged.items() if n_hit and 20 * n_hit >= n_words]
    assert not [k for k, text in packed.items() for pattern, passes in SECRETS.values() for m in pattern.finditer(text) if passes(m)]
    sets = {k: shingles_of(docs[k]["text"]) for k in packed}
    sharing = {}
    for k, own in sets.items():
        for shingle in own:
            sharing.setdefault(shingle, []).append(k)
    pairs = {(a, b) for own in sharing.values() for a in own for b in own if a < b}
    assert not [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
