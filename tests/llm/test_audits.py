"""Source comparison and filter audit against plain versions over all documents."""

import collections
import itertools
import random
import re

import numpy as np

from starloom.llm import divergence, filter_audit

DOCS = "doc_id long, text string, lang string, source string"


def plain_comparison(rows, least_documents):
    used, held, groups = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), set()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = [t.translate(lower) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        used[lang, source].update(terms)
        held[lang].update(set(terms))
    out = []
    for lang, source in groups:
        kept = sorted(t for t, n in held[lang].items() if n >= least_documents)
        total = collections.Counter()
        for other in groups:
            if other[0] == lang:
                total.update(used[other])

        def shares(counts):
            n = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // n for t in kept}

        p, q = shares(used[lang, source]), shares(total)
        pairs = []
        for other in groups:
            if other[0] == lang and other[1] != source:
                r = shares(used[other])
                pairs.append((sum(abs(p[t] - r[t]) for t in kept), other[1]))
        terms = [(p[t] - q[t], t) for t in kept if used[lang, source][t] and p[t] > q[t]]
        for part, found, most in (("pair", pairs, None), ("term", terms, 50)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            out += [(lang, source, part, item, value, k) for k, (value, item) in enumerate(found[:most], start=1)]
    return sorted(out)


def test_source_comparison_matches_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 50)
    rng = random.Random(6)
    vocabulary = [f"{a}{b}" for a in ("Wo", "ö", "x-", "né") for b in "abcdefghijklmnopqrstuvwxyz日"]
    rows = []
    for i in range(900):
        lang, source = rng.choice(["en", "de", None]), rng.choice([f"s{k}" for k in range(11)] + [None])
        weights = [1 + (hash((k, source and ord(source[1]))) % 7) for k in range(len(vocabulary))]
        rows.append((i, " ".join(rng.choices(vocabulary, weights, k=rng.randrange(40))), lang, source))
    rows += [(901, "... 12", "en", "empty"), (902, None, "xx", "one"), (903, "few words", "xx", "two"), (903, "few words", "xx", "two")]
    found = divergence.compare_sources(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, found)) == plain_comparison(rows, 30)


def test_source_comparison_of_odd_rows(odd_docs, no_docs):
    found = divergence.compare_sources(odd_docs).collect()
    assert sorted((r["lang"], r["source"], r["item"], r["value"]) for r in found) == [
        ("", "", "b", 0), ("", "b", "", 0), ("en", "", "a", 0), ("en", "a", "", 0),
    ]
    assert divergence.compare_sources(no_docs).count() == 0


def test_overlap_and_shares_are_exact():
    rng = np.random.default_rng(2)
    for sizes in ((0, 5), (3, 4000), (900, 1000), (2000, 30_000)):
        short, long = (np.unique(rng.integers(0, 40_000, n)) for n in sizes)
        a, b = divergence.overlap(short, long)
        assert short[a].tolist() == long[b].tolist() == np.intersect1d(short, long).tolist()
    counts, size = [0, 1, 10**6, 4 * 10**14, 8 * 10**15], 8 * 10**15 + 17
    assert divergence.billionths(np.array(counts), size).tolist() == [1 + 10**9 * (c + 5) // size for c in counts]


def plain_audit(rows, labels):
    failed = []
    for i, text, lang, _ in rows:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        place = filter_audit.LAST_ID if i is None else i
        failed.append({
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)),
            "E": any((o[1] or "") == t and (filter_audit.LAST_ID if o[0] is None else o[0]) < place for o in rows),
        })
    out = []
    for part in {r[2] or "" for r in rows}:
        own = [k for k, r in enumerate(rows) if (r[2] or "") == part]
        steps, shares = [], collections.Counter()
        for order in itertools.permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, start=1):
                hit = {k for k in own if failed[k][name]}
                removed, left = left & hit, left - hit
                shares[name] += len(removed)
                said = [labels.get(rows[k][0], (None, None)) for k in removed]
                steps.append((name, (
                    part, "".join(order), step, len(left), len(removed), len(hit - removed), sum(sum(failed[k].values()) == 1 for k in hit),
                    sum(g == 1 for g, _ in said), sum(t == 1 for _, t in said),
                )))
        out += [(*row, shares[name]) for name, row in steps]
    return sorted(out)


def test_filter_audit_matches_all_orders(spark, odd_docs, no_docs):
    rng = random.Random(9)
    rows = []
    for i in range(160):
        words = [f"{rng.choice(['w', 'W', 'É', 'WW'])}{rng.randrange(rng.choice([60, 5000]))}" for _ in range(rng.choice([40, 99, 100, 130]))]
        rows.append((i, " ".join(words) + rng.choice(["", "", " 5%"]), rng.choice(["en", "de", None]), "s"))
    rows += [(500 + k, rows[k][1], "en", "s") for k in range(0, 90, 3)] + [(501, "", "de", "s"), (502, None, "de", "s")]
    rows += [tuple(r)[:4] for r in odd_docs.collect()]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(3, 530)]
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit(filter_audit.failures(spark.createDataFrame(rows, DOCS)), table)
    assert sorted(map(tuple, found.collect())) == plain_audit(rows, {i: (g, t) for i, g, t in labels})
    assert filter_audit.audit(filter_audit.failures(no_docs), table).count() == 0
