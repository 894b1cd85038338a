"""Quality rules whose thresholds follow the corpus instead of fixed cutoffs.

Each document is measured once (symbols, repeated lines and word windows, word
length, capitals). Mergeable quantile sketches describe every measure per
language and source; a document fails if a measure lies far outside the usual
range of its own group. Everything is built from SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import keep

BLANK = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW = 5

# How far beyond the middle half of its group a measure may lie, in distances from the group's median to its
# quartile, and the least distance assumed, so that a group of mostly equal texts still takes others.
SPREAD = {"symbols": 8.0, "repeated_lines": 5.0, "repeated_words": 5.0, "word_length": 8.0, "capitals": 8.0}
LEAST_DISTANCE = {"symbols": 0.003, "repeated_lines": 0.02, "repeated_words": 0.01, "word_length": 0.1, "capitals": 0.002}
# Most texts repeat nothing: their usual range comes from those that do.
WHERE_PRESENT = ("repeated_lines", "repeated_words")
TWO_SIDED = ("word_length", "capitals")
# A source's limits are mixed with those of its language, which count as so many documents.
LANGUAGE_WEIGHT = 50
# One symbol says little about a short text: symbols are measured as if it had so many more words.
PLAIN_WORDS = 100


def _repeated_words(documents: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside word windows that occur twice or more in the text.

    Windows are compared by hash. Only texts with any repetition sort theirs,
    so the usual text costs one pass.
    """
    window = F.when(
        F.size("__words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(0), F.size("__words") - WINDOW),
            lambda i: F.xxhash64(*[F.get("__words", i + k) for k in range(WINDOW)]),
        ),
    )
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    placed = F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def twin(at: Column, h: Column) -> Column:
        return F.coalesce(F.get("__placed", at)["h"] == h, F.lit(False))

    positions = F.sort_array(
        F.transform(F.filter("__placed", lambda p, i: twin(i - 1, p["h"]) | twin(i + 1, p["h"])), lambda p: p["i"])
    )
    covered = F.transform(
        "__positions", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("__positions", i + 1) - p, F.lit(WINDOW)))
    )
    return (
        documents.withColumn("__windows", window)
        .withColumn("__placed", F.when(repeats, placed))
        .withColumn("__positions", positions)
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)))
        .drop("__windows", "__placed", "__positions")
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add the counts of each whole text; a null text counts as empty. Columns of the same names are replaced."""
    text = F.coalesce("text", F.lit(""))
    split = (
        docs.withColumn("__words", F.filter(F.split(text, BLANK), lambda w: w != ""))
        .withColumn("__lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER)))
    )
    return (
        _repeated_words(split)
        .withColumns(
            {
                "n_words": F.size("__words").cast("long"),
                "word_chars": F.length(F.array_join("__words", "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
                "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
                "n_lines": F.size("__lines").cast("long"),
                "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
                "n_repeat_words": F.col("n_repeat_words").cast("long"),
            }
        )
        .drop("__words", "__lines")
    )


def _measures() -> dict[str, Column]:
    """The measures compared with other documents; null for a text without words."""
    return {
        "symbols": F.col("n_symbols") / (F.col("n_words") + PLAIN_WORDS),
        "repeated_lines": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_words": F.try_divide("n_repeat_words", "n_words"),
        "word_length": F.try_divide("word_chars", "n_words"),
        "capitals": F.try_divide("n_capitals", "word_chars"),
    }


def _base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def usual_ranges(measured: DataFrame, groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Per language and source, the lowest and highest usual value of every measure.

    Only texts that pass the base rule count. Sketches are combined before the
    shuffle, so a group that holds most rows costs no more than others. Limits
    are those of the group's own sketch, drawn towards its language's the fewer
    documents the group has. A limit is null if no text of the language shows
    the measure at all.
    """
    wide, narrow = groups
    values = {k: F.when(m > 0, m) if k in WHERE_PRESENT else m for k, m in _measures().items()}
    own = measured.where(~_base_failed()).select(*groups, *[m.alias(k) for k, m in values.items()]).groupBy(*groups).agg(
        *[F.count(k).alias(f"rows_{k}") for k in SPREAD], *[F.kll_sketch_agg_double(k).alias(k) for k in SPREAD]
    )
    merged = own.groupBy(F.col(wide).alias("__wide")).agg(
        *[F.sum(f"rows_{k}").alias(f"all_rows_{k}") for k in SPREAD],
        *[F.kll_merge_agg_double(k).alias(f"all_{k}") for k in SPREAD],
    )
    both = own.join(merged, own[wide].eqNullSafe(merged["__wide"]))

    def limit(name: str, prefix: str, quartile: float) -> Column:
        middle, outer = (F.kll_sketch_get_quantile_double(f"{prefix}{name}", F.lit(q)) for q in (0.5, quartile))
        distance = SPREAD[name] * F.greatest(F.abs(outer - middle), F.lit(LEAST_DISTANCE[name]))
        rows = F.col(f"all_rows_{name}" if prefix else f"rows_{name}")
        return F.when(rows > 0, outer + distance if quartile > 0.5 else outer - distance)

    ranges = []
    for name in SPREAD:
        share = F.col(f"rows_{name}") / (F.col(f"rows_{name}") + LANGUAGE_WEIGHT)
        for side, quartile in (("least", 0.25), ("most", 0.75)):
            if side == "most" or name in TWO_SIDED:
                general = limit(name, "all_", quartile)
                mixed = share * F.coalesce(limit(name, "", quartile), general) + (1 - share) * general
                ranges.append(mixed.alias(f"{side}_{name}"))
    return both.select(F.col(wide).alias("__wide"), F.col(narrow).alias("__narrow"), *ranges)


def judge(docs: DataFrame, keep_text: bool = True, groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Measure documents and add ``base_failed`` and ``kept``.

    ``base_failed`` marks texts under ten words (empty and null ones included)
    or with over a fifth of their words in repeated windows. The rest is kept
    if every measure lies in its group's usual range. Null languages and
    sources are groups of their own; repeated rows are judged alike.
    """
    columns = docs.columns if keep_text else [c for c in docs.columns if c != "text"]
    counts = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words"]
    measured = measure(docs).select(*[c for c in columns if c not in counts], *counts)
    stored, _ = keep(measured, "rules")
    ranges, _ = keep(usual_ranges(stored, groups), "rules")  # its known size decides how the join below runs
    outside = [m > F.col(f"most_{k}") for k, m in _measures().items()]
    outside += [m < F.col(f"least_{k}") for k, m in _measures().items() if k in TWO_SIDED]
    unusual = reduce(lambda a, b: a | b, [F.coalesce(o, F.lit(False)) for o in outside])
    base = _base_failed()
    same = stored[groups[0]].eqNullSafe(ranges["__wide"]) & stored[groups[1]].eqNullSafe(ranges["__narrow"])
    joined = stored.join(ranges, same, "left")
    return joined.select(
        *[c for c in stored.columns if c not in ("base_failed", "kept")],
        base.alias("base_failed"),
        (~base & ~unusual).alias("kept"),
    )
