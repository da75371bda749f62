"""The corpus operators applied to whole tables: each job takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm import decontamination, importance, language, mixing, repeated_lines, similar_texts, unigram_counts, web_archives, whitening
from ticklake.llm import personal_data as personal
from ticklake.llm import token_frames as frames
from ticklake.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_frames(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of every document, written as seekable zstandard frames and read back."""
    return frames.token_frames(spark, read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Every page as a record of a web archive, in order of URL and time."""
    history = web_archives.archive_pages(spark, read_table(spark, base, "pages"))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key")


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    return unigram_counts.token_counts(read_table(spark, base, "documents"), tokenizer_file("piece_bpe_32k.model"))


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How far every document repeats benchmark texts, and the passages to remove."""
    return decontamination.removal_spans(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def mixed_sample(spark: SparkSession, base: str) -> DataFrame:
    """A sample of the documents with flattened source and language weights."""
    drawn = mixing.mix(read_table(spark, base, "documents"))
    return drawn.select("doc_id", "source", "lang", "topic", "probability")


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data found in every document."""
    return personal.personal_data(read_table(spark, base, "documents"))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return similar_texts.similar_texts(read_table(spark, base, "documents"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, base, "documents")
    model = language.fit_centroids(docs.where(~language.held_out()))
    found = language.identify(docs, model)
    return found.select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score", "rejected")


def shared_lines_removed(spark: SparkSession, base: str) -> DataFrame:
    """What stays of every document once lines that many documents share are removed."""
    kept = repeated_lines.without_repeated_lines(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first whitened components of every embedding."""
    return whitening.whiten(read_table(spark, base, "embeddings"))


def importance_sample(spark: SparkSession, base: str) -> DataFrame:
    """A quarter of the documents, drawn by likeness to the benchmark texts."""
    return importance.resample(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
