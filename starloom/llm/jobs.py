"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    decontaminate, divergence, filter_audit, language, language_model, licenses, neardup, packing, quality, repeats, rules,
    severity, sharding,
)
from starloom.llm.features import with_labels
from starloom.sources.tables import read_table


def _fold(parts: int) -> F.Column:
    """A document's fold: the checksum of its id written as text, modulo ``parts``."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts


def _labels(spark: SparkSession, tables: str, label: str) -> DataFrame:
    return read_table(spark, tables, "labels").select("doc_id", label).dropna()


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Languages of every document, learned from four fifths of the tagged ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(_fold(5) != 0))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "mixture")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = quality.fit(with_labels(docs, _labels(spark, tables, "quality").where(_fold(3) != 1), quality.SAMPLE_ROWS))
    scored = quality.score(docs, model)
    return scored.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Severity of toxic language in every document: expected grade, median grade and whether it is toxic."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    model = severity.fit(with_labels(docs, _labels(spark, tables, "toxic"), severity.SAMPLE_ROWS), "toxic", graded=False)
    scored = severity.score(docs, model)
    return scored.select("doc_id", "severity", "grade", (F.col("grade") > 0).alias("toxic"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts and equal source mixture."""
    placed = sharding.interleave(read_table(spark, tables, "documents"), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source",
    )


def packed_sequences(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents tokenised and packed into as few 4096-token sequences as best fit finds."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read_table(spark, tables, "documents"), tokenizer)


def document_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of every document and whether it keeps to the usual ranges of its language and source."""
    judged = rules.judge(read_table(spark, tables, "documents").select("doc_id", "text", "lang", "source"), keep_text=False)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_capitals"
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, and which one of it stays."""
    return neardup.near_duplicates(read_table(spark, tables, "documents").select("doc_id", "text")).drop("text_key", "group_key")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document and benchmark item that occurs in it, word for word or slightly edited."""
    return decontaminate.occurrences(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under models learned from six sevenths of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    scored = language_model.score(docs, docs.where(_fold(7) != 2))
    return scored.select(
        "doc_id", (_fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "bits_per_byte",
    )


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Every licence notice in the documents, with its coverage and place."""
    return licenses.scan(read_table(spark, tables, "documents"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages of 13 words or more that an earlier one holds."""
    left = repeats.remove_repeats(read_table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "repeats")


def source_divergence(spark: SparkSession, tables: str) -> DataFrame:
    """How far each source's words differ from the other sources of its language, and which terms set it apart."""
    return divergence.compare_sources(read_table(spark, tables, "documents"))


def filter_interactions(spark: SparkSession, tables: str) -> DataFrame:
    """What each of five document filters removes per language, in every order they could be applied."""
    judged = filter_audit.failures(read_table(spark, tables, "documents"))
    return filter_audit.audit(judged, read_table(spark, tables, "labels"))
