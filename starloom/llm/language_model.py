"""Score documents by how well models of the corpus predict them."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import context_tree
from starloom.llm.stored import keep, small_or_shuffled, uniform
from starloom.llm.word_counts import count_words, lower_words
from starloom.llm.words import text_chunks


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """One row per document (row_key, doc_id) with two log10 probabilities of its text.

    ``score`` is the context-tree model's and ``base_score`` an add-one word
    model's; both learn from all rows of ``training``. ``bits_per_byte`` is the
    code length of the plain text. A null text is scored as an empty one, which
    is its end token alone. Repeated rows get equal scores.
    """
    spark = docs.sparkSession
    tree = context_tree.fit(training)
    prices = spark.sparkContext.broadcast((tree.shared, tree.prices))
    known = count_words(training)
    table = spark.sparkContext.broadcast((known.words, known.counts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = table.value
        price = context_tree.Scorer(*prices.value)
        for batch in batches:
            for chunk in text_chunks(batch.column(2)):
                found, bounds = lower_words(chunk)
                at = np.searchsorted(words, found)
                at[at == len(words)] = 0
                shared = words[at] == found if len(words) else np.zeros(len(found), dtype=bool)
                gain = np.zeros(len(found))
                gain[shared] = np.log10(counts[at[shared]] + 1.0)
                total = np.concatenate(([0.0], np.cumsum(gain)))
                seen = np.concatenate(([0], np.cumsum(shared)))
                rare = pa.ListArray.from_arrays(
                    pa.array((bounds - seen[bounds]).astype(np.int32)), pa.array(found[~shared].view(np.int64))
                )
                score, size, grams = price(chunk)
                rows = slice(chunk.first, chunk.first + len(chunk))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], batch.column(1)[rows], pa.array(np.diff(bounds) + 1),
                     pa.array(np.diff(seen[bounds])), pa.array(np.diff(total[bounds])), rare, pa.array(score),
                     pa.array(size), grams],
                    names=["row_key", "doc_id", "n_tokens", "shared", "gain", "rare", "price", "n_bytes", "grams"],
                )

    schema = (
        "row_key long, doc_id long, n_tokens long, shared long, gain double, rare array<long>, price double, "
        "n_bytes long, grams array<long>"
    )
    keyed = docs.select(uniform("doc_id", "text"), F.col("doc_id").cast("long"), "text")
    scored, _ = keep(keyed.mapInArrow(run, schema), "scores")
    rare = (
        scored.where(F.size("rare") > 0).select("row_key", "rare").dropDuplicates(["row_key"])
        .select("row_key", F.explode("rare").alias("word")).join(known.rare, "word")
        .groupBy(F.col("row_key").alias("of")).agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    )
    open_grams = scored.where(F.size("grams") > 0).select("row_key", "grams").dropDuplicates(["row_key"]).select(
        "row_key", F.explode("grams").alias("gram")
    )
    asked, n_asked = keep(open_grams.select("gram").distinct(), "contexts")
    priced, n_priced = keep(context_tree.price(asked, n_asked, tree), "contexts")
    others = open_grams.join(small_or_shuffled(priced, n_priced), "gram").groupBy(F.col("row_key").alias("priced")).agg(
        F.sum("price").alias("other_price")
    )
    floor = math.log10(known.tokens + known.distinct + 1)
    end = math.log10(known.ends + 1)
    joined = scored.join(rare, scored["row_key"] == rare["of"], "left").join(
        others, scored["row_key"] == others["priced"], "left"
    )
    score = F.col("price") + F.coalesce("other_price", F.lit(0.0))
    return joined.select(
        "row_key", "doc_id", "n_tokens",
        (F.col("shared") + F.coalesce("rare_known", F.lit(0)) + int(known.ends > 0)).cast("long").alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("gain") + F.coalesce("more", F.lit(0.0)) + end - F.col("n_tokens") * floor).alias("base_score"),
        score.alias("score"), (-score / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )
