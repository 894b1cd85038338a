"""The corpus jobs over a folder of tables: what they return, and that held-out rows teach them nothing."""

import os
import zlib

import pytest
from pyspark.sql import functions as F

from starloom.llm import jobs


def fold(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def held_out(parts, which):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == which


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def changed(spark, tables, scratch, name, df):
    """A copy of the tables in which one is replaced."""
    for table in ("documents", "labels", "benchmark"):
        source = df if table == name else spark.read.parquet(f"{tables}/{table}.parquet")
        source.write.parquet(f"{scratch}/{table}.parquet")
    return scratch


def test_languages_are_learned_without_the_held_out_fifth(spark, tables, scratch):
    found = {r["doc_id"]: r for r in jobs.document_languages(spark, tables).collect()}
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert len(found) == docs.count()
    assert all(r["held_out"] == (fold(i, 5) == 0) and 0 <= r["score"] <= 1 for i, r in found.items())
    tags = {r["doc_id"]: r["lang"] for r in docs.where("lang is not null and text rlike '[a-z]{3}'").collect()}
    judged = [i for i in tags if found[i]["held_out"]]
    assert sum(found[i]["lang_pred"] == tags[i] for i in judged) >= 0.9 * len(judged)
    other = docs.withColumns({"lang": F.when(~held_out(5, 0), F.col("lang")).otherwise("made up"), "source": F.lit("x")})
    again = jobs.document_languages(spark, changed(spark, tables, scratch, "documents", other)).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in again} == {i: r["lang_pred"] for i, r in found.items()}


def test_quality_is_learned_without_the_held_out_third(spark, tables, scratch):
    rows = jobs.document_quality(spark, tables).collect()
    assert rows[0].__fields__ == ["doc_id", "held_out", "score", "predicted"]
    assert all(r["held_out"] == (fold(r["doc_id"], 3) == 1) and r["predicted"] == (r["score"] >= 0.5) for r in rows)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    flipped = labels.withColumn("quality", F.when(held_out(3, 1), 1 - F.col("quality")).otherwise(F.col("quality")))
    spark.conf.set("spark.sql.shuffle.partitions", "23")  # neither these labels nor the partitioning may change a score
    again = jobs.document_quality(spark, changed(spark, tables, scratch, "labels", flipped.repartition(5))).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert {r["doc_id"]: r["score"] for r in again} == {r["doc_id"]: r["score"] for r in rows}


def test_likelihood_is_learned_without_the_held_out_seventh(spark, tables, scratch):
    rows = {r["doc_id"]: r for r in jobs.document_likelihood(spark, tables).collect()}
    assert all(r["held_out"] == (fold(i, 7) == 2) and r["score"] < 0 and r["n_tokens"] > r["n_known"] - 1 for i, r in rows.items())
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    other = docs.withColumn("text", F.when(held_out(7, 2), F.lit("other words")).otherwise(F.col("text")))
    for r in jobs.document_likelihood(spark, changed(spark, tables, scratch, "documents", other)).collect():
        if not r["held_out"]:
            assert (r["base_score"], r["train_tokens"]) == pytest.approx((rows[r["doc_id"]]["base_score"], rows[r["doc_id"]]["train_tokens"]))
            assert r["score"] == pytest.approx(rows[r["doc_id"]]["score"])


def test_toxic_documents_are_told_from_clean_ones(spark, tables):
    found = {r["doc_id"]: r["severity"] for r in jobs.document_toxicity(spark, tables).collect()}
    labels = spark.read.parquet(f"{tables}/labels.parquet").where("toxic is not null").collect()
    mean = lambda kind: sum(found[r["doc_id"]] for r in labels if r["toxic"] == kind) / max(1, sum(r["toxic"] == kind for r in labels))
    assert len(found) == spark.read.parquet(f"{tables}/documents.parquet").count() and mean(1) >= mean(0)


COLUMNS = {
    "document_rules": ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
    "document_shards": ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"],
    "packed_sequences": ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
    "near_duplicate_groups": ["doc_id", "n_shingles", "component_id", "kept"],
    "documents_without_repeats": ["doc_id", "n_words", "n_removed", "kept_sha256"],
}


@pytest.mark.parametrize("name", COLUMNS)
def test_every_document_is_returned(spark, tables, name):
    found = getattr(jobs, name)(spark, tables)
    assert found.columns[: len(COLUMNS[name])] == COLUMNS[name]
    ids = {r["doc_id"] for r in found.select("doc_id").collect()}
    assert ids == {r["doc_id"] for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id").collect()}


def test_leaks_and_notices_name_documents(spark, tables):
    ids = {r["doc_id"] for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id").collect()}
    leaks = jobs.benchmark_leaks(spark, tables).collect()
    assert leaks and {r["doc_id"] for r in leaks} <= ids
    assert {r["doc_id"] for r in jobs.license_notices(spark, tables).collect()} <= ids
