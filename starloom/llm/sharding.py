"""Deal documents into shards that all carry the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.stored import buckets_for, keep, rank_in_groups, uniform


def interleave(docs: DataFrame, shards: int = 40, seed: int = 17) -> DataFrame:
    """Add ``shard`` and ``slot`` to slim document rows (doc_id, source, size, text_crc32).

    Rows are shuffled by a seeded hash within their source and ranked; a rank
    divided by the source's row count is the row's fractional rank. Sorting
    by it interleaves the sources in proportion at every point, so equal cuts
    give shards whose row counts differ by at most one and whose mixture
    matches the corpus. A phase per source keeps small sources from meeting
    at the same point. Null is a source of its own; repeated rows each get a slot.
    """
    spark = docs.sparkSession
    slim, rows = keep(
        docs.select(
            F.col("doc_id").cast("long"),
            "source",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        ).withColumn("shuffled", uniform(F.lit(seed), "doc_id", "text_crc32")),
        "shards",
    )
    ranked = rank_in_groups(slim, rows, ["source"], "shuffled", ["doc_id", "text_crc32"], "rank")
    totals = slim.groupBy(F.col("source").alias("__source")).agg(F.count(F.lit(1)).alias("total"))
    phase = uniform(F.lit(seed), "source") / F.lit(float(1 << 63))
    mixed, _ = keep(
        ranked.join(totals, ranked["source"].eqNullSafe(totals["__source"]))
        .withColumn("fraction", (F.col("rank") - 1 + phase) / F.col("total"))
        .drop("__source", "total", "rank"),
        "shards",
    )
    # Fractional ranks are spread evenly over 0..1, so equal ranges of them are equal shares of the rows.
    parts = buckets_for(spark, rows)
    split = mixed.withColumn("part", F.least(F.floor(F.col("fraction") * parts), F.lit(parts - 1)))
    counts = split.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("part").orderBy("fraction", "source", "shuffled", "doc_id"))
    position = (F.col("before") + F.col("within") - 1).alias("position")
    placed = split.withColumn("within", within).join(F.broadcast(offsets), "part").select("*", position)
    shard = F.expr(f"position * {shards} div {max(rows, 1)}")
    return placed.withColumn("shard", shard.cast("int")).withColumn(
        "slot", F.expr(f"position - (shard * {rows}L + {shards - 1}) div {shards}")
    ).select("doc_id", "source", "size", "text_crc32", "shard", "slot")
