"""Collocations, spelling variants and line quality against brute force, on small rows made up for the tests."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from churnscope.llm import collocations, line_quality, spelling_variants

A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def phrase_rows(seed=3):
    rng = random.Random(seed)
    said = ["New York", "new york city", "É É", "the", "the the", "a", "of", "Ärger", "x" * 300]
    text = lambda: "".join(rng.choice(said) + rng.choice([" ", " ", "\t", ". ", "\n", "  ", "!"]) for _ in range(rng.choice([0, 1, 30, 200])))
    rows = [(text(), rng.choice(["en", "de", None, "und"]), 1, "clash") for _ in range(60)]
    return rows + [rows[0]] * 3 + [(None, "en", 1, "clash"), ("", None, 1, "clash"), (" .\n", "empty", 1, "clash")]


def best_phrases(rows, longest, least, top):
    counts = {}
    for text, lang, *_ in rows:
        c = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(A_TO_Z)):
            words = re.findall(r"[^ \t]+", piece)
            for m in range(1, longest + 1):
                c.update(zip(*(words[i:] for i in range(m)), strict=False))
    out = []
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        found = []
        for p, a in frequent.items():
            if not any(inside(p, q) and 2 * b >= a for q, b in frequent.items()):
                score, _, left, right = min((10**6 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        total = sum(n for p, n in c.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize(("longest", "top"), [(2, 5), (3, 2000), (4, 7)])
def test_collocations(spark, monkeypatch, longest, top):
    monkeypatch.setattr(collocations, "BYTES_AT_ONCE", 500)  # texts are read in many stretches
    docs = spark.createDataFrame(phrase_rows(), "text string, lang string, n int, word string")
    got = collocations.collocations(docs, longest=longest, top=top).collect()
    assert sorted(map(tuple, got)) == best_phrases(phrase_rows(), longest, 10, top) and got


def test_no_phrases_without_texts(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    rng = random.Random(5)
    words = {"aaaaaaa", "aaaaaaaa", "aaaaaaaaa", "grüße" * 2, "grusse" * 2, "b" * 3000, "b" * 3001, "b" * 1500 + "c" + "b" * 1499, "zzzzzzz"}
    for _ in range(40):
        base = "".join(rng.choice("abé") for _ in range(rng.choice([7, 8, 12])))
        words.add(base)
        for _ in range(4):
            i = rng.randrange(len(base) + 1)
            words.add(base[:i] + rng.choice(["", "a", "ü"]) + base[i + rng.choice([0, 1]) :])
    n = {w: rng.choice([2, 2, 20, 200, 2000]) for w in sorted(words) if len(w) >= 7}
    rows = spark.createDataFrame([(w, c, 0, "clash") for w, c in n.items()] + [(None, 5, 0, "clash")], "word string, n long, node int, form string")
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    root = lambda w: root(form[w]) if form[w] else w
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants.spelling_variants(rows).collect()}
    assert got == {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}
    assert any(root(w) != form[w] for w in n if form[w])


def test_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "ÀB-c3d\nÉÿ Ω x"), (2, None), (3, ""), (4, "Same same Same")], "id int, text string")
    runs = spelling_variants.letter_runs(docs)
    assert sorted(map(tuple, runs.collect())) == sorted([(1, "Àb"), (1, "c"), (1, "d"), (1, "Éÿ"), (1, "x"), *[(4, "same")] * 3])
    long_runs = spelling_variants.letter_runs(docs, least_letters=2)
    assert sorted(map(tuple, long_runs.collect())) == sorted([(1, "Àb"), (1, "Éÿ"), *[(4, "same")] * 3])
    counted = spelling_variants.counted_words(runs.withColumnRenamed("run", "word"), least_letters=2)
    assert [tuple(r) for r in counted.collect()] == [("same", 3)]
    assert spelling_variants.spelling_variants(counted.limit(0)).isEmpty()


def test_marginals_of_lines():
    rng = np.random.default_rng(0)
    field = line_quality.LineField(np.zeros((3, line_quality.FEATURES, line_quality.BINS)), rng.normal(size=(2, 2)))
    evidence, first = 3 * rng.normal(size=9), np.array([0, 4, 5])
    chance, pairs = field.marginals(evidence, first)
    for k, (a, b) in enumerate([(0, 4), (4, 5), (5, 9)]):
        singles, both = np.zeros((b - a, 2)), np.zeros((b - a - 1, 2, 2))
        for y in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(evidence[a:b] @ np.array(y) + sum(field.follows[i, j] for i, j in itertools.pairwise(y)))
            singles[np.arange(b - a), y] += weight
            for i in range(b - a - 1):
                both[i, y[i], y[i + 1]] += weight
        assert np.allclose(singles / singles[0].sum(), chance[a:b]) and np.allclose(both / singles[0].sum(), pairs[a - k : b - k - 1])


def test_quality_of_held_out_documents(spark, sf001):
    from churnscope.sources.tables import read_table

    scored = line_quality.document_quality(spark, sf001).where("held_out").join(read_table(spark, sf001, "labels"), "doc_id")
    good, bad = ([r["score"] for r in scored.where(f"quality = {k}").collect()] for k in (1, 0))
    assert np.mean([(g > b) + (g == b) / 2 for g in good for b in bad]) > 0.9


def test_quality_of_odd_texts():
    model = line_quality.fit_quality([], np.zeros(0, np.int64))
    texts = [None, "", "\n" * 5000, "word " * 200_000, "ok\n", "\ud800"]
    assert model.score(texts) == pytest.approx([line_quality.THRESHOLD] * len(texts))
    assert len(model.score([])) == 0
