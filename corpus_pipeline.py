"""Turn a table of raw documents into packed training sequences.

Each stage takes ``(spark, docs, tables)`` and returns the documents it keeps,
with the columns it was given; the last returns the packed pieces. Stages
are written as Parquet and read again, so a lost executor repeats one stage only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import decontaminate, neardup, packing, quality, rules
from starloom.llm.features import with_labels
from starloom.llm.stored import keep, small_or_shuffled, uniform
from starloom.sources.tables import read_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that the classifier finds at least as likely good as poor."""
    labels = read_table(spark, tables, "labels").select("doc_id", "quality").dropna()
    model = quality.fit(with_labels(docs.select("doc_id", "text"), labels, quality.SAMPLE_ROWS))
    return quality.score(docs, model, column="__good").where("__good >= 0.5").select(*docs.columns)


def drop_unusual(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents within the usual ranges of their language and source."""
    judged = rules.judge(docs.select("lang", "source", "text", F.struct(*docs.columns).alias("__row")))
    return judged.where("kept").select("__row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of every near-duplicate group, and one of every repeated row."""
    groups = neardup.near_duplicates(docs.select("doc_id", "text"))
    rows, _ = keep(groups.groupBy("doc_id", "text_key", "group_key").agg(F.count(F.lit(1)).alias("copies")), "duplicates")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    first = rows.where("group_key is not null").groupBy(F.col("group_key").alias("of")).agg(F.min(order).alias("first"))
    judged = rows.join(first, rows["group_key"] == first["of"], "left").select(
        F.col("doc_id").alias("__doc"), F.col("text_key").alias("__text"),
        (F.col("first").isNull() | (F.col("first") == order)).alias("stays"), "copies",
    )
    changed, n = keep(judged.where("not stays or copies > 1"), "duplicates")
    same = docs["doc_id"].eqNullSafe(F.col("__doc")) & (F.xxhash64(docs["text"]) == F.col("__text"))
    untouched = docs.join(small_or_shuffled(changed, n), same, "left_anti")
    repeated = docs.join(small_or_shuffled(changed.where("stays"), n), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return untouched.unionByName(repeated)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    keyed = docs.select(uniform("text").alias("__key"), "text")
    found = decontaminate.occurrences(keyed, read_table(spark, tables, "benchmark"), key="__key")
    leaks, rows = keep(found.select(F.col("__key").alias("__leak")).distinct(), "leaks")
    return docs.join(small_or_shuffled(leaks, rows), uniform(docs["text"]) == F.col("__leak"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("quality rules", drop_unusual),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs, _ = keep(stage(spark, docs, tables), f"pipeline-{name.replace(' ', '-')}")
    return docs
