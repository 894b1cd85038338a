"""Packing, shards, rules and decontamination against plain-Python versions."""

import bisect
import collections
import os
import random
import re

import pyarrow as pa
import pytest

from starloom.llm import decontaminate, packing, rules, sharding
from starloom.llm.stored import rows_to_python
from starloom.llm.words import text_chunks

from .conftest import LINE

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def plain_best_fit(lengths: list[int], capacity: int) -> int:
    room = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(room, length)
        left = room.pop(at) if at < len(room) else capacity
        bisect.insort(room, left - length)
    return len(room)


@pytest.mark.parametrize("seed", range(6))
def test_plan_equals_best_fit_document_by_document(seed):
    rng = random.Random(seed)
    capacity = rng.choice([10, 64, 100])
    lengths = [rng.randint(1, capacity) for _ in range(rng.choice([1, 50, 700]))]
    plan = packing.best_fit_decreasing(collections.Counter(lengths), capacity)
    used = collections.defaultdict(list)
    for length, _, pieces, first, offset in plan.tolist():
        for k in range(pieces):
            used[first + k].append((offset, length))
    assert len(used) == plain_best_fit(lengths, capacity)
    assert sorted(x for s in used.values() for _, x in s) == sorted(lengths)
    for spans in used.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= capacity


def test_cached_words_give_the_tokens_of_the_whole_text():
    words = packing.WordIds(TOKENIZER)
    parts = ["Bridge", "b", "É", "İ", "Σ", ".", ",", "'LL", "n't", " ", "\n", "\x1c", "\xa0", "\u2028", "\u0301", "23", "中", "<|endoftext|>", "<|ENDOFTEXT|>"]
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 8)))
        whole = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert list(memoryview(words.encode(text.encode())).cast("I")) == whole, text


def test_new_plain_words_need_only_the_model():
    words = packing.WordIds(TOKENIZER)
    whole, words.tokenizer = words.tokenizer, None
    rng = random.Random(3)
    letters = [chr(n) for n in range(0x41, 0x100) if chr(n).isalpha() and chr(n) not in "ªµº"]
    marks = [chr(n) for n in range(0x21, 0x7F) if not chr(n).isalnum()]
    for _ in range(3000):
        word = "".join(rng.choices(letters, k=rng.randint(0, 9)) + rng.choices(marks, k=rng.choice([0, 0, 1, 3])))
        ids = whole.encode(word, add_special_tokens=False).ids
        assert list(memoryview(words.encode(word.encode())).cast("I")) == ids, word


def test_packing_hands_few_texts_at_a_time_to_python(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, sizes = spark.conf.get(name), "n long"
    count = lambda batches: (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches)
    with rows_to_python(spark, 30):
        assert sorted(r["n"] for r in spark.range(0, 100, 1, 1).mapInArrow(count, sizes).collect()) == [10, 30, 30, 30]
    assert spark.conf.get(name) == before


def test_packed_tokens_are_the_tokenizers(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer

    packed = packing.pack(odd_docs, TOKENIZER, capacity=512, with_ids=True)
    rows = packed.collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for doc in odd_docs.where("doc_id <> 2").collect():
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids + [1]
        pieces = sorted((r for r in rows if r["doc_id"] == doc["doc_id"]), key=lambda r: r["piece"])
        assert [t for p in pieces for t in p["ids"]] == ids
        assert [p["start"] for p in pieces] == list(range(0, len(ids), 512))
    joined = {r["sequence_id"]: r["ids"] for r in packing.sequences(packed).collect()}
    assert all(joined[r["sequence_id"]][r["offset"] : r["offset"] + r["length"]] == r["ids"] for r in rows)
    assert packing.pack(no_docs, TOKENIZER).count() == 0


def test_shards_share_rows_and_sources(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, f"t{i}", "big" if i % 3 else f"s{i % 7}") for i in range(1003)], "doc_id long, text string, source string")
    rows = sharding.interleave(docs, shards=10).collect()
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    assert sorted(len(s) for s in shards.values()) == [100] * 7 + [101] * 3
    for own in shards.values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["source"] == "big" for r in own) - 66.8) < 2.5
    assert sorted(r["slot"] for r in sharding.interleave(odd_docs, shards=1).collect()) == list(range(10))
    assert sharding.interleave(no_docs).count() == 0


def counts(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_rule_counts_and_verdicts(spark, odd_docs, no_docs):
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choice(LINE.split()) + str(rng.randrange(99)) for _ in range(40)), "en", "a") for i in range(300)]
    docs += [(900, f"{LINE}\n{LINE}\n{docs[0][1]} {docs[1][1]} {docs[2][1]} {docs[3][1]} {docs[4][1]}", "en", "a"),
             (901, docs[5][1].replace(" ", "%% "), "en", "a"), (902, f"{LINE} " * 3, "en", "a"), (903, "few words", "en", "a")]
    judged = {r["doc_id"]: r for r in rules.judge(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")).collect()}
    for i, text, *_ in docs:
        r = judged[i]
        assert counts(text) == (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
    assert all(judged[i]["kept"] for i in range(300))
    assert not judged[901]["kept"] and not judged[901]["base_failed"]
    assert judged[902]["base_failed"] and judged[903]["base_failed"]
    odd = rules.judge(odd_docs.withColumnRenamed("n_chars", "kept")).collect()
    assert len(odd) == 10 and all(r["base_failed"] and not r["kept"] for r in odd if r["doc_id"] in (3, 4, 5, None))
    assert rules.judge(no_docs).count() == 0


def test_usual_ranges_follow_their_groups(spark):
    rng = random.Random(5)
    rows = []  # measured texts of three sources: plain ones, ones full of symbols and repeats, and a small source
    for source, n, rate in (("plain", 900, 1), ("tables", 900, 12), ("small", 10, 12)):
        for _ in range(n):
            repeats = rng.choice((0, 0, 0, rng.randrange(1, 4) * rate))
            rows.append(("en", source, 300, 1500 + rng.randrange(100) * rate, rng.randrange(9) * rate, 20 * rate, 60, repeats // 3, repeats))
    names = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words"]
    measured = spark.createDataFrame(rows, "lang string, source string, " + ", ".join(f"{n} long" for n in names))
    ranges = {r["__narrow"]: r for r in rules.usual_ranges(measured).collect()}

    def exact(name: str, source: str | None) -> tuple[float, int]:
        values = measured.where("true" if source is None else f"source = '{source}'").select(rules._measures()[name].alias("v")).toPandas()["v"]
        values = values[values > 0] if name in rules.WHERE_PRESENT else values
        middle, upper = values.quantile([0.5, 0.75], interpolation="lower")
        return upper + rules.SPREAD[name] * max(upper - middle, rules.LEAST_DISTANCE[name]), len(values)

    for name in rules.SPREAD:
        general, _ = exact(name, None)
        for source in ranges:
            own, n = exact(name, source)
            mixed = (n * own + rules.LANGUAGE_WEIGHT * general) / (n + rules.LANGUAGE_WEIGHT)
            assert abs(ranges[source][f"most_{name}"] - mixed) <= 0.15 * mixed  # sketches are off by about 1% of ranks
        assert ranges["plain"][f"most_{name}"] < ranges["tables"][f"most_{name}"]


def test_every_measure_can_reject(spark):
    rng = random.Random(2)

    def text(words: int = 120) -> list[str]:
        return ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 8))) for _ in range(words)]

    usual = [" ".join(text()) for _ in range(300)]
    odd = {
        "symbols": " ".join(w + "#" for w in text()), "capitals": " ".join(w.upper() for w in text()),
        "word_length": " ".join(w * 4 for w in text()), "repeated_lines": "\n".join(line for w in text() for line in (w, "ab")),
        "repeated_words": " ".join([*(t := text(200)), *t[:18]]),
    }
    # A few texts with one short repeat each show what is usual where anything repeats.
    repeats = [" ".join([*(t := text(400)), *t[:5]]) + "\nx y\nx y\n" + "\n".join(" ".join(text(3)) for _ in range(60)) for _ in range(40)]
    rows = [(i, t, "en", "a") for i, t in enumerate([*usual, *repeats, *odd.values()])]
    judged = rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).orderBy("doc_id").collect()
    assert sum(r["kept"] for r in judged[: -len(odd)]) == len(rows) - len(odd)
    assert {k: (r["kept"], r["base_failed"]) for k, r in zip(odd, judged[-len(odd) :])} == {k: (False, False) for k in odd}


def test_benchmark_items_are_found_with_edits(spark, odd_docs, no_docs):
    item = "Which ancient harbour city first traded amber, salt and painted glass with the northern islands?"
    changed = item.replace("painted", "coloured").replace("first ", "")
    docs = [(1, f"{LINE} {item} {LINE}"), (2, f"{LINE}\n{changed.upper()}"), (3, LINE), (4, item[:40])]
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontaminate.occurrences(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert {k: (r["item_id"], r["edits"]) for k, r in found.items()} == {1: (7, 0), 2: (7, 2)}
    size = len(LINE.split())
    assert (found[1]["first_word"], found[1]["last_word"]) == (size, size + len(item.split()) - 1)
    assert decontaminate.occurrences(odd_docs, items).count() == decontaminate.occurrences(no_docs, items).count() == 0
    assert decontaminate.occurrences(odd_docs, items.limit(0)).count() == 0


def share_found(items, edited):
    index, found = decontaminate.index_items(list(range(len(items))), pa.array([" ".join(w) for w in items])), set()
    for chunk in text_chunks(pa.array([" ".join(w) for w in edited])):
        words, bounds, _ = decontaminate.word_hashes(chunk)
        rows = decontaminate.confirm(index, words, bounds, *decontaminate.candidates(index, words, bounds))
        found |= {(chunk.first + int(text), int(item)) for text, item in rows[:, :2]}
    return sum((k, k) in found for k in range(len(items))) / len(items)


def test_items_edited_up_to_the_tolerance_are_found():
    rng, n, size = random.Random(5), 2000, 40
    items = [[f"w{rng.randrange(10**6)}" for _ in range(size)] for _ in range(n)]
    edited = [list(words) for words in items]
    for words in edited:
        for k in rng.sample(range(size), int(decontaminate.TOLERANCE * size)):
            words[k] = f"x{rng.randrange(10**6)}"
    assert share_found(items, edited) >= 1 - 1 / 1000


@pytest.mark.parametrize("size", [5, 14, 25, 59])
def test_items_with_words_added_or_left_out_are_found(size):
    rng, n = random.Random(size), 500
    items = [[f"w{rng.randrange(10**6)}" for _ in range(size)] for _ in range(n)]
    longer, shorter = [list(w) for w in items], [list(w) for w in items]
    for words, cut in zip(longer, shorter):
        for _ in range(int(decontaminate.TOLERANCE * size)):
            words.insert(rng.randrange(len(words) + 1), f"x{rng.randrange(10**6)}")
            del cut[rng.randrange(len(cut))]
    assert share_found(items, longer) >= 0.99 and share_found(items, shorter) >= 0.99
