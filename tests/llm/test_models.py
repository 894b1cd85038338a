"""Learned operators: held-out accuracy on made-up texts, sums of probabilities and odd rows."""

import collections
import math
import random

import numpy as np
import pyarrow as pa

from starloom.llm import context_tree, language, language_model, quality, severity
from starloom.llm.words import text_chunks

rng = random.Random(7)
TONGUES = {"aa": "lo ka mi ne tu".split(), "bb": "schr upf eng ich tz".split(), "cc": "oui eau que ais ent".split()}


def prose(lang: str, words: int, longest: int = 3) -> str:
    return " ".join("".join(rng.choices(TONGUES[lang], k=rng.randint(1, longest))) for _ in range(words))


def test_languages_alone_and_mixed(spark, odd_docs, no_docs):
    train = spark.createDataFrame([(prose(k, 60), k) for k in TONGUES for _ in range(30)], "text string, lang string")
    model = language.fit(train)
    docs = [(i, prose(k, 25), k) for i, k in enumerate(list(TONGUES) * 20)]
    docs.append((99, f"{prose('aa', 80)} {prose('bb', 80)}", "aa+bb"))
    found = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(docs, "doc_id long, text string, lang string"), model).collect()}
    assert all(found[i]["lang_pred"] == k for i, _, k in docs[:-1])
    assert set(found[99]["mixture"]) == {"aa", "bb"} and abs(sum(found[99]["mixture"].values()) - 1) < 1e-3
    odd = language.identify(odd_docs, model).collect()
    assert {r["doc_id"] for r in odd if r["lang_pred"] == "und"} == {3, 4, 5, 8}
    assert language.identify(no_docs, language.fit(no_docs)).count() == 0
    assert {r["lang_pred"] for r in language.identify(odd_docs, language.fit(no_docs)).collect()} == {"und"}


def labelled(spark, n: int):
    rows = []
    for i in range(n):
        bad = rng.random() < 0.3
        text = prose("aa", 30)
        rows.append((i, " ".join(f"{w}%%%" for w in text.split()) if bad else text, int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_quality_of_unseen_texts(spark, odd_docs, no_docs):
    model = quality.fit(labelled(spark, 300))
    scored = quality.score(labelled(spark, 200), model).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(r["quality"]) for r in scored]) > 0.97
    odd = quality.score(odd_docs.withColumnRenamed("n_chars", "score"), model)
    assert odd.count() == 10 and all(0 <= r["score"] <= 1 for r in odd.collect())
    empty = quality.fit(no_docs.selectExpr("text", "1 as quality"))
    assert {r["score"] for r in quality.score(odd_docs, empty).collect()} == {0.5}


def test_severity_is_ordered(spark, odd_docs, no_docs):
    # Made-up stems stand for insults; their endings vary, so most full forms are new to the model.
    def row(grade):
        stems = rng.sample(["grrr", "pfff", "zonk", "blar", "quax", "vrum"], 3 * grade)
        words = prose("aa", 30).split() + [stem + prose("cc", 1) for stem in stems]
        return " ".join(rng.sample(words, len(words))), grade

    model = severity.fit(spark.createDataFrame([row(i % 3) for i in range(300)], "text string, grade int"), "grade")
    assert (np.diff(model.thresholds) >= 0).all()
    scored = severity.score(spark.createDataFrame([(*row(i % 3), i % 3) for i in range(90)], "text string, grade int, truth int"), model).toPandas()
    means = scored.groupby("truth")["severity"].mean()
    assert means[0] < 0.3 < means[1] < means[2]
    assert ((scored["grade"] > 0) == (scored["truth"] > 0)).mean() > 0.95
    assert severity.score(odd_docs, severity.fit(no_docs.selectExpr("text", "1 as toxic"), "toxic", graded=False)).count() == 10


def test_context_tree_is_a_probability_and_predicts(spark, odd_docs, no_docs):
    train = spark.createDataFrame([(i, prose("cc", 50, longest=6)) for i in range(150)], "doc_id long, text string")
    tree = context_tree.fit(train)
    (chunk,) = text_chunks(pa.array([prose("cc", 5)]))
    grams, _ = context_tree.plain_bytes(chunk)
    for context in grams[[0, 3, len(grams) - 1]] >> np.uint64(8) << np.uint64(8):
        asked = spark.createDataFrame([(int(context) | k,) for k in range(256)], "gram long")
        chances = [10 ** r["price"] for r in context_tree.price(asked, 256, tree).collect()]
        assert len(chances) == 256 and abs(sum(chances) - 1) < 1e-9
    held = spark.createDataFrame([(i, prose("cc", 50, longest=6)) for i in range(20)], "doc_id long, text string")
    scored = language_model.score(held, train).toPandas()
    assert (scored["bits_per_byte"] < 1.2).all() and (scored["base_score"] < 0).all()
    odd = language_model.score(odd_docs, odd_docs).collect()
    assert len(odd) == 10 and {r["n_tokens"] for r in odd if r["doc_id"] in (3, 4, 5)} == {1}
    assert language_model.score(no_docs, no_docs).count() == 0


def plain_tree_score(training: list[str], text: str) -> float:
    """Log10 probability of a text under a context tree kept in dictionaries, one decision after the other."""
    depth = context_tree.DEPTH

    def decisions(t: str):
        coded = b"\n" * depth + b"".join(w.encode() + b" " for w in t.split()) + b"\n"
        for i in range(depth, len(coded)):
            bits = f"{coded[i]:08b}"
            for k in range(8):
                yield [(coded[i - d : i], bits[:k]) for d in range(depth + 1)], int(bits[k])

    counts = collections.defaultdict(lambda: [0, 0])
    for t in training:
        for nodes, bit in decisions(t):
            for node in nodes:
                counts[node][bit] += 1
    own = {n: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi) for n, (a, b) in counts.items()}
    below, weighted = collections.defaultdict(float), {}
    for node in sorted(counts, key=lambda n: -len(n[0])):
        full = len(node[0]) == depth
        weighted[node] = own[node] if full else np.logaddexp(own[node], below[node]) - math.log(2)
        if node[0]:
            below[node[0][1:], node[1]] += weighted[node]
    total = 0.0
    for nodes, bit in decisions(text):
        chance = None
        for node in reversed(nodes):
            if node in counts:
                a, b = counts[node]
                stop = 1.0 if len(node[0]) == depth else math.exp(own[node] - math.log(2) - weighted[node])
                one = (b + 0.5) / (a + b + 1)
                chance = one if chance is None else stop * one + (1 - stop) * chance
        chance = 0.5 if chance is None else chance
        total += math.log10(chance if bit else 1 - chance)
    return total


def test_scores_equal_a_plain_context_tree(spark):
    training = [prose("cc", 12, longest=6) for _ in range(12)] + ["once only", ""]
    texts = [training[0], prose("cc", 9), "once more zebra", "", "Ünseen Q"]
    frame = [spark.createDataFrame(list(enumerate(t)), "doc_id long, text string") for t in (texts, training)]
    scored = {r["doc_id"]: r["score"] for r in language_model.score(*frame).collect()}
    for i, text in enumerate(texts):
        lower = "".join(c.lower() if c.isascii() else c for c in text)
        assert math.isclose(scored[i], plain_tree_score(training, lower), rel_tol=1e-9)


def test_contexts_beyond_the_shared_table_count_in_full(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose("cc", 60, longest=6)) for i in range(30)], "doc_id long, text string")
    whole = {r["doc_id"]: r["score"] for r in language_model.score(docs, docs.where("doc_id > 3")).collect()}
    monkeypatch.setattr(context_tree, "SHARED_GRAMS", 40)
    assert 0 < len(context_tree.fit(docs).shared) <= 40
    cut = {r["doc_id"]: r["score"] for r in language_model.score(docs, docs.where("doc_id > 3")).collect()}
    assert whole.keys() == cut.keys() and all(math.isclose(whole[k], cut[k], rel_tol=1e-9) for k in whole)


def test_log_gamma():
    x = np.array([0.5, 1.0, 2.0, 10.5, 1e6])
    assert np.allclose(context_tree.log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-10, atol=1e-9)
