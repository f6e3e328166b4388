"""Corpus jobs of (spark, data_dir): each applies one operator to a whole table with production settings.

Vocabulary files are found in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.archives import normalise_archives, read_records, write_archives
from tillsight.llm.codebooks import compress_vectors
from tillsight.llm.decontaminate import find_overlaps
from tillsight.llm.languages import fit_languages, predict_language
from tillsight.llm.lines import drop_repeated_lines
from tillsight.llm.manifest import build_proofs, row_hash
from tillsight.llm.neighbours import nearest_neighbours
from tillsight.llm.packing import pack_documents
from tillsight.llm.secrets import find_secrets
from tillsight.llm.simhash import near_duplicates
from tillsight.llm.tokens import count_tokens
from tillsight.llm.quality import score_quality
from tillsight.llm.toxicity import fit_toxicity, score_toxicity
from tillsight.session import materialize, state_dir
from tillsight.sources.tables import read_table


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the packed training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary_file("word_bpe_49k.json"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many of its words lie in passages of 10 or more words of benchmark items, and of which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_overlaps(docs, read_table(spark, data_dir, "benchmark"), window=10).select("doc_id", "overlap.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "longest")


def corpus_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = count_tokens(docs, vocabulary_file("piece_bpe_32k.model"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def span_list(spans: Column) -> Column:
    """Spans as 'kind:start:end', comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by known shape, and all spans, random strings included."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, vocabulary_file("byte_bpe_50k.tiktoken"))
    spans = F.col("secrets")
    known = F.filter(spans, lambda s: s["kind"] != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(span_list(known), 256).alias("base_sha256"), span_list(spans).alias("spans"),
                        count("random"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as web archives, normalised to one gzip member a record, and read back by offset."""
    folder = state_dir(spark, "archives")
    written = write_archives(read_table(spark, data_dir, "pages"), f"{folder}/whole")
    index = normalise_archives(written, f"{folder}/whole", f"{folder}/records")
    return read_records(index, f"{folder}/records").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=4, max_bits=4)


def corpus_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without lines that repeat elsewhere, and how many were removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, count_column="removed_lines")


def held_out(column: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure a classifier on it: one in five."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    scored = score_toxicity(docs, fit_toxicity(docs, labels), column="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document from its text and its metadata."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return score_quality(docs, labels, metadata=["lang", "source"]).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"), "text_score", "metadata_score",
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as 16 one-byte codes, its error and that of all embeddings with its label."""
    coded, books = compress_vectors(read_table(spark, data_dir, "embeddings"), keep=["label"])
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    byte = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.array_join(byte, "").alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from three quarters of those whose language is known."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    kept_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    profiles = fit_languages(docs.where(~kept_out))
    return predict_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id", kept_out.alias("held_out"), F.col("language.language").alias("lang_pred"), "language.score")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a hash tree, its proof, and whether the proof exposes a changed text.

    One document in five is checked with its text in lower case, as if it had been changed on the way.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    leaves = materialize(docs.select(
        "doc_id", "source", row_hash([*fields, F.col("text")]).alias("leaf"),
        F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
               row_hash([*fields, changed])).alias("received")))
    proofs, root = build_proofs(leaves, group="source", order="doc_id")
    return proofs.select("doc_id", "leaf", "subroot", F.lit(root).alias("root"), F.sha2("siblings", 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.lit(root)).alias("verified"))
