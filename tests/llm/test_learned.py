"""Whitening against exact fractions, the text classifier on held-out texts."""

import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from saldo.llm import classifier
from saldo.llm.whitening import covariance, fit, identity_error, whiten, whole_vectors

VECTORS = "vec_id long, embedding array<float>, n string"


def _vectors(spark, rows):
    return whole_vectors(spark.createDataFrame(
        [(i, v, "x") for i, v in enumerate(rows)], VECTORS).repartition(3))


def test_covariance_is_exact_also_for_large_components(spark):
    rng = np.random.default_rng(3)
    for scale in (1.0, 1e6, 1e11):
        rows = (rng.normal(size=(40, 5)) * scale + 0.3).astype("f4").tolist()
        vectors = _vectors(spark, rows)
        x = [r["x"] for r in vectors.orderBy("vec_id").collect()]
        n, sums, matrix = covariance(vectors)
        assert (n, sums) == (40, [sum(c) for c in zip(*x)])
        mean = [Fraction(s, n) for s in sums]
        for i in range(5):
            for j in range(5):
                exact = sum((r[i] - mean[i]) * (r[j] - mean[j]) for r in x) / n
                assert matrix[i, j] == pytest.approx(float(exact), rel=1e-14)


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(5)
    rows = (rng.normal(size=(500, 6)) @ rng.normal(size=(6, 12))).astype("f4").tolist()
    vectors = _vectors(spark, rows + [None, [], [None] * 12, [float("nan")] * 12, [1.0] * 3])
    learned = fit(vectors)
    # Rounding to whole numbers adds a little variance in the other directions.
    assert (learned.n, learned.variances.shape) == (500, (8,))
    found = whiten(vectors, learned)
    assert identity_error(found, 8) < 1e-6
    x = np.array([r["x"] for r in vectors.orderBy("vec_id").collect()])
    got = found.orderBy("vec_id").collect()
    exact = [sum((500 * int(c) - s) ** 2 for c, s in zip(r, learned.sums)) for r in x]
    assert [int(r["deviation"]) for r in got] == exact
    centred = x - x.mean(0)
    expected = centred @ learned.axes / np.sqrt(learned.variances)
    assert np.allclose([r["whitened"] for r in got], expected, atol=1e-9)


def test_constant_and_missing_vectors(spark):
    same = _vectors(spark, [[1.0, 2.0, 3.0]] * 4)
    rows = whiten(same, fit(same)).collect()
    assert [(r["whitened"], r["deviation"]) for r in rows] == [([], 0)] * 4
    none = same.limit(0)
    assert whiten(none, fit(none)).count() == 0


def _texts(seed, n):
    """Made-up sentences, and junk of two sorts: words repeated, signs between."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8)))
                 for _ in range(rng.randint(40, 200))]
        if i % 4 == 1:
            words[20:] = [words[0]] * 30
        elif i % 4 == 3:
            words = [w + "$$" for w in words]
        rows.append((i, " ".join(words), i % 2 == 0))
    return rows


def test_classifier_tells_held_out_texts_apart(spark):
    rows = _texts(1, 600)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows] + [(1, None)],
                                   "doc_id long, quality int")
    net = classifier.learn(docs, labels, ~classifier.held_out(F.col("doc_id")))
    scores = {r["doc_id"]: r["score"] for r in classifier.text_scores(docs, net).where(
        classifier.held_out(F.col("doc_id"))).collect()}
    right = [(s >= 0.5) == rows[i][2] for i, s in scores.items()]
    assert len(right) > 150 and np.mean(right) > 0.95


def test_every_byte_of_a_long_text_counts(monkeypatch):
    rows = _texts(2, 200)
    net = classifier.fit([t for _, t, _ in rows], [good for *_, good in rows])
    clean = " ".join(t for _, t, good in rows if good)
    assert classifier.score(clean, net) > 0.5
    for junk in (clean + " $$" * 10, clean[:7000] + " $$" * 10 + clean[7000:]):
        assert classifier.score(junk, net) < 0.5
        whole = classifier.score(junk, net)
        monkeypatch.setattr(classifier, "SLAB", 256)
        assert classifier.score(junk, net) == pytest.approx(whole, rel=1e-5)
        monkeypatch.undo()


def test_classifier_without_labels_or_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a" * 50)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    net = classifier.learn(docs, labels, F.lit(True))
    assert [r["score"] for r in classifier.text_scores(docs, net).collect()] == [0.5] * 3
    assert classifier.text_scores(docs.limit(0), net).count() == 0
