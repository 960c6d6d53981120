"""Jobs over a table folder: each reads its whole table and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from complaintlens.llm import chat, decontaminate, jaccard_join, language, merkle, neighbours, packing, page_text, passages, quality, secret_scan, warc
from complaintlens.llm.common import read_table, tokenizer_file, with_row_key


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page: page_id, url, text, n_chars."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return page_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per base kind, all spans and a digest of the base ones."""
    base = [r.kind for r in secret_scan.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    spans = F.col("secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    digest = F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(base))), 256)
    return found.select("doc_id", *map(count, base), digest.alias("base_sha256"), listed(spans).alias("spans"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words and benchmark items that it quotes."""
    docs = with_row_key(read_table(spark, folder, "documents").select("doc_id", "text"), "row")
    judged = decontaminate.judge_contamination(docs, read_table(spark, folder, "benchmark"))
    n_items, digest = F.size("items").cast("bigint").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return judged.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back by looking up its URL in their index."""
    pages = read_table(spark, folder, "pages")
    archive = warc.write_archive(pages)
    # Pages without a URL are filed under the empty one.
    records = warc.read_records(warc.look_up(archive, pages.select(F.coalesce("url", F.lit("")).alias("url"))))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of nearly equal documents it belongs to."""
    docs = with_row_key(read_table(spark, folder, "documents").select("doc_id", "text"), "row")
    return jaccard_join.similar_groups(docs).select("doc_id", "n_shingles", "component_id")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_vectors(read_table(spark, folder, "embeddings"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, one row per piece."""
    path = tokenizer_file("word_bpe_49k.json", tokenizer_folder)
    pieces = packing.pack_documents(packing.encode_documents(read_table(spark, folder, "documents"), path, end_id=1))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", checksum, "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with others."""
    return passages.shared_passages(read_table(spark, folder, "documents"))


def accepted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents fit for training with their chances of being poor or toxic."""
    judged = quality.judge_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.where("judgement.accepted").select("doc_id", "source", "lang", "judgement.poor", "judgement.toxic")


def formatted_conversations(turns: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """What is read back from the turns once they are formatted as chat tokens."""
    path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_folder)
    return chat.read_conversations(chat.format_turns(turns, path), path)


def checked_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of documents, and whether each one's ``copy`` still leads to its root.

    ``copy`` holds the same fields as somebody else has them.  A null copy doesn't verify.
    """
    fields = ("doc_id", "source", "lang", "n_chars", "text")
    copy = F.when(F.col("copy").isNotNull(), merkle.row_digest(*[F.col("copy")[name] for name in fields]))
    rows = docs.select("doc_id", "lang", merkle.row_digest(*map(F.col, fields)).alias("leaf"), copy.alias("copy"))
    proved = merkle.with_proofs(rows, F.col("leaf"), "doc_id", "lang")
    proved = proved.withColumn("folded_root", merkle.folded(F.col("row.copy"), F.col("proof")))
    digest = merkle.proof_digest(F.col("proof")).alias("proof_sha256")
    verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified")
    return proved.select("row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", digest, "folded_root", verified)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those whose language is known."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = language.identify_languages(docs, language.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("nearest").alias("lang_pred"), "score", F.col("language").isNull().alias("narrow"))
