"""Code length of text under a context-tree weighting model of its bytes.

Each byte is coded as eight binary decisions. For every context of up to
``DEPTH`` preceding bytes, a decision has a Krichevsky-Trofimov estimate from
its counts; the estimates of all depths are mixed with the weights that context-tree
weighting gives them. Texts are read in a plain form: words in lower case, one
space after each, then an end mark.

Context counts cover every training text and are summed by Spark. The prices of
the most frequent bytes after their contexts are looked up in a shared table of
bounded size; the others are worked out from the same counts and joined, so no
learned context is lost however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import keep
from starloom.llm.words import LOWER, Texts, find_words, text_chunks

DEPTH = 5
SPACE, END = 0x20, 0x0A
SHARED_GRAMS = 1 << 21
GRAMS_PER_TASK = 500_000
MEMO_BITS = 20


def plain_bytes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each byte to code packed with the ``DEPTH`` bytes before it (the nearest one lowest), and bounds by text."""
    lower = Texts(texts.first, LOWER[texts.data], texts.offsets)
    words = find_words(lower)
    lengths = words.ends - words.starts
    total = np.concatenate(([0], np.cumsum(lengths + 1)))
    starts = total[words.bounds[:-1]] + np.arange(len(texts)) * (DEPTH + 1)
    sizes = np.diff(total[words.bounds]) + 1
    stream = np.full(total[-1] + len(texts) * (DEPTH + 1), SPACE, dtype=np.uint8)
    # Every text begins after as many end marks as a context holds.
    marks = (starts[:, None] + np.arange(DEPTH)).ravel()
    stream[marks] = END
    stream[starts + DEPTH + sizes - 1] = END
    target = np.repeat(total[:-1] + (words.owner + 1) * (DEPTH + 1) - 1 - words.starts, lengths)
    source = np.repeat(words.starts - np.concatenate(([0], np.cumsum(lengths)[:-1])), lengths) + np.arange(lengths.sum())
    stream[source + target] = lower.data[source]
    packed = stream[DEPTH:].astype(np.uint64)
    for back in range(1, DEPTH + 1):
        packed |= stream[DEPTH - back : len(stream) - back].astype(np.uint64) << np.uint64(8 * back)
    coded = np.ones(len(packed), dtype=bool)
    later = marks[marks >= DEPTH] - DEPTH
    coded[later] = False
    return packed[coded], np.concatenate(([0], np.cumsum(sizes)))


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of equal keys."""
    found, at = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(at, np.concatenate(counts), minlength=len(found)).astype(np.int64)


def count_contexts(texts: DataFrame) -> DataFrame:
    """How often each byte follows each full context, over whole texts; one sum per task is shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, waiting = [], [], 0
        for batch in batches:
            for chunk in text_chunks(batch.column(0)):
                found, n = np.unique(plain_bytes(chunk)[0], return_counts=True)
                keys.append(found)
                counts.append(n)
                waiting += len(found)
                if waiting > 4_000_000:
                    keys, counts = ([x] for x in merged(keys, counts))
                    waiting = 0
        if keys:
            found, n = merged(keys, counts)
            for at in range(0, len(found), 100_000):
                part = slice(at, at + 100_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[part].view(np.int64)), pa.array(n[part])], names=["gram", "n"]
                )

    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive values (Stirling's series, shifted up by 7)."""
    shift = np.log(x)
    for k in range(1, 7):
        shift = shift + np.log(x + k)
    y = x + 7
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - 1 / (1680 * y**7)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to so many zeros and ones."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


@dataclass
class Level:
    """Decisions of one context depth; ``node`` packs the context with the bits decided so far."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    stop: np.ndarray


def deepest(grams: np.ndarray, counts: np.ndarray) -> Level:
    """The decisions of the full contexts."""
    context, symbol = grams >> np.uint64(8) << np.uint64(8), grams & np.uint64(255)
    nodes = np.concatenate([context | prefix(symbol, k) for k in range(8)])
    bits = np.concatenate([(symbol >> np.uint64(7 - k)) & np.uint64(1) for k in range(8)]).astype(bool)
    node, at = np.unique(nodes, return_inverse=True)
    n = np.tile(counts, 8)
    zeros, ones = (np.bincount(at, n * side, minlength=len(node)) for side in (~bits, bits))
    return Level(node, zeros, ones, log_estimate(zeros, ones), np.ones(len(node)))


def prefix(symbol: np.ndarray, decided: int) -> np.ndarray:
    """The first ``decided`` bits of a byte behind a leading one."""
    return np.uint64(1 << decided) | (symbol >> np.uint64(8 - decided))


def shortened(level: Level, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Decisions of contexts cut to ``depth`` bytes: node, zeros, ones and the log weight of their children."""
    node, at = np.unique(level.node & kept_bytes(depth), return_inverse=True)
    return node, *(np.bincount(at, v, minlength=len(node)) for v in (level.zeros, level.ones, level.log_weighted))


def kept_bytes(depth: int) -> np.uint64:
    """Mask of a decision and its nearest ``depth`` context bytes."""
    return np.uint64((1 << (8 * (depth + 1))) - 1)


def weighted(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> Level:
    """Decisions weighted against their children."""
    own = log_estimate(zeros, ones)
    both = np.logaddexp(own, below) - np.log(2)
    return Level(node, zeros, ones, both, np.exp(own - np.log(2) - both))


def far_levels(grams: np.ndarray, counts: np.ndarray) -> dict[int, Level]:
    """Decisions of all depths from ``DEPTH`` down to 2, learned from every gram that shares its nearest two bytes."""
    levels = {DEPTH: deepest(grams, counts)}
    for depth in range(DEPTH - 1, 1, -1):
        levels[depth] = weighted(*shortened(levels[depth + 1], depth))
    return levels


def mixed(grams: np.ndarray, levels: dict[int, Level], chances: np.ndarray | None = None) -> np.ndarray:
    """Chance of a one in each gram's eight decisions, mixed from the deepest of ``levels`` to the shallowest.

    ``chances`` are those of still deeper contexts; NaN stands where no context is known.
    """
    context, symbol = grams >> np.uint64(8) << np.uint64(8), grams & np.uint64(255)
    chances = np.full((len(grams), 8), np.nan) if chances is None else chances.copy()
    for depth, level in levels.items():
        nodes, stops, ones = level.node, level.stop, (level.ones + 0.5) / (level.zeros + level.ones + 1)
        if not len(nodes):
            continue
        for decided in range(8):
            node = (context | prefix(symbol, decided)) & kept_bytes(depth)
            at = np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)
            deeper = chances[:, decided]
            mix = np.where(np.isnan(deeper), ones[at], stops[at] * ones[at] + (1 - stops[at]) * deeper)
            chances[:, decided] = np.where(nodes[at] == node, mix, deeper)
    return chances


def log10_chance(grams: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log probability of each packed byte from the chances of its decisions; unknown ones are even."""
    bits = (grams[:, None] >> np.arange(7, -1, -1, dtype=np.uint64)) & np.uint64(1)
    chances = np.where(np.isnan(chances), 0.5, chances)
    return np.log10(np.where(bits == 1, chances, 1 - chances)).sum(1)


@dataclass
class Tree:
    """All counts (gram, n), the levels of depth 1 and 0, and the prices of the most frequent grams in their order."""

    counts: DataFrame
    rows: int
    near: dict[int, Level]
    shared: np.ndarray
    prices: np.ndarray


def by_nearest_bytes(grams: DataFrame, rows: int) -> DataFrame:
    """Bring grams together whose contexts share the nearest two bytes."""
    tasks = max(int(grams.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows // GRAMS_PER_TASK + 1)
    return grams.repartition(tasks, F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF)))


def gathered(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    """The columns of all batches; the first holds grams."""
    held = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches if len(b)]
    columns = [np.concatenate(side) for side in zip(*held)]
    return [columns[0].view(np.uint64), *columns[1:]] if columns else []


def fit(texts: DataFrame) -> Tree:
    """The tree learned from all rows of ``texts``; null texts count as empty."""
    counts, rows = keep(count_contexts(texts), "contexts")
    # Grams by the size class of their count, most frequent first, as long as they fit the shared table.
    size = F.floor(F.log2("n") * 8).cast("int")
    least, total = 1 << 30, 0
    for row in counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("grams")).orderBy(F.desc("size")).collect():
        total += row["grams"]
        if total > SHARED_GRAMS:
            break
        least = row["size"]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = gathered(batches)
        if not columns:
            return
        grams, n, frequent = columns
        levels = far_levels(grams, n)
        # The two lowest depths gather contexts of several tasks.
        node, *sums = shortened(levels[2], 1)
        none = pa.nulls(len(node), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(node.view(np.int64)), *map(pa.array, sums), none], names=names)
        grams = grams[frequent]
        for at in range(0, len(grams), 100_000):
            part = grams[at : at + 100_000]
            chances = pa.ListArray.from_arrays(
                pa.array(np.arange(len(part) + 1) * 8, pa.int32()), pa.array(mixed(part, levels).ravel())
            )
            none = pa.nulls(len(part), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), none, none, none, chances], names=names)

    names = ["gram", "zeros", "ones", "below", "chances"]
    schema = "gram long, zeros double, ones double, below double, chances array<double>"
    dealt = by_nearest_bytes(counts.select("gram", "n", (size >= least).alias("frequent")), rows)
    built, _ = keep(dealt.mapInArrow(build, schema), "contexts")
    sums = built.where("chances is null").groupBy("gram").agg(*(F.sum(c).alias(c) for c in names[1:4])).orderBy("gram").toArrow()
    first = weighted(sums["gram"].to_numpy().view(np.uint64), *(sums[c].to_numpy() for c in names[1:4]))
    near = {1: first, 0: weighted(*shortened(first, 0))}

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column(0).to_numpy().view(np.uint64)
            chances = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, 8)
            price = log10_chance(grams, mixed(grams, near, chances))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(price)], names=["gram", "price"])

    shared = built.where("chances is not null").select("gram", "chances").mapInArrow(finish, "gram long, price double").toArrow()
    grams = shared["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    return Tree(counts, rows, near, grams[order], shared["price"].to_numpy()[order])


def price(asked: DataFrame, rows: int, tree: Tree) -> DataFrame:
    """Log10 probability (gram, price) of each of the ``rows`` grams asked for, known to the tree or not."""
    near = tree.near

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = gathered(batches)
        if not columns or columns[1].all():
            return
        grams, n = columns
        levels = far_levels(grams[n > 0], n[n > 0]) | near
        grams = grams[n == 0]
        for at in range(0, len(grams), 100_000):
            part = grams[at : at + 100_000]
            found = log10_chance(part, mixed(part, levels))
            yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)), pa.array(found)], names=["gram", "price"])

    both = tree.counts.select("gram", "n").unionByName(asked.select("gram", F.lit(0).cast("long").alias("n")))
    return by_nearest_bytes(both, tree.rows + rows).mapInArrow(run, "gram long, price double")


class Scorer:
    """Scores texts by shared prices, remembering those of the bytes and contexts met most recently."""

    def __init__(self, shared: np.ndarray, prices: np.ndarray):
        self.shared, self.shared_prices = shared, prices
        self.keys = np.full(1 << MEMO_BITS, ~np.uint64(0))
        self.prices = np.zeros(1 << MEMO_BITS)

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Log10 probability of each text's shared grams, the number of bytes coded, and the grams without a shared price."""
        grams, bounds = plain_bytes(texts)
        place = ((grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - MEMO_BITS)).astype(np.int64)
        price = self.prices[place]
        new = np.flatnonzero(self.keys[place] != grams)
        if len(new):
            found, at = np.unique(grams[new], return_inverse=True)
            own = np.full(len(found), np.nan)
            if len(self.shared):
                row = np.minimum(np.searchsorted(self.shared, found), len(self.shared) - 1)
                own = np.where(self.shared[row] == found, self.shared_prices[row], np.nan)
            price[new] = own[at]
            self.keys[place[new]] = grams[new]
            self.prices[place[new]] = price[new]
        rare = np.isnan(price)
        before = np.concatenate(([0], np.cumsum(rare)))[bounds]
        others = pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), pa.array(grams[rare].view(np.int64)))
        return np.add.reduceat(np.where(rare, 0.0, price), bounds[:-1]), np.diff(bounds), others
