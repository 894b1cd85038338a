"""Connected components of very large graphs by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import keep, small_or_shuffled


def _toward_minimum(links: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Relink every neighbour of a node to the smallest node around it.

    Minima are combined before the shuffle and stored, so a node with very many
    neighbours is joined like any other skewed key instead of gathered in one task.
    """
    least, nodes = keep(links.groupBy("node").agg(F.min("other").alias("least")), "components")
    least = least.select("node", F.least("least", "node").alias("least"))
    joined = links.join(small_or_shuffled(least, nodes), "node")
    relinked = joined.where("other > node") if keep_larger_only else joined
    out = relinked.select(F.col("other").alias("node"), F.col("least").alias("other"))
    if not keep_larger_only:
        out = out.unionByName(least.select("node", F.col("least").alias("other")))
    return out.where("node <> other").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``root``) of every node that has a link.

    ``links`` holds pairs of bigints ``a`` and ``b``; direction, repeats and
    self-links do not matter. Each round is stored, so lost executors only
    repeat the current one.
    """
    current, size = keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(),
        "components",
    )
    before = None
    while size:
        both = current.unionByName(current.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large, _ = keep(_toward_minimum(both, keep_larger_only=True), "components")
        # After a large-star step every link points from a node to a smaller one.
        current, size = keep(_toward_minimum(large, keep_larger_only=False), "components")
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            break
        before = state
    roots = current.select(F.col("other").alias("node"), F.col("other").alias("root"))
    return current.select("node", F.col("other").alias("root")).unionByName(roots).distinct()
