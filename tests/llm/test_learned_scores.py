"""Whitening and toxicity. Vectors and texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from carecadence.llm import toxicity
from carecadence.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<double>, x string"


def whitened(spark, rows):
    found = whiten(spark.createDataFrame([(i, v, "clash") for i, v in rows], VECTORS)).orderBy("vec_id", "component")
    return found.toPandas()


@pytest.mark.parametrize("scale", [[1] * 6, [100, 30, 10, 3, 1, 0.3]])
def test_whitening_equals_eigenvectors_of_the_covariance(spark, scale):
    vectors = np.random.default_rng(5).normal(size=(300, 6)) * scale
    vectors[7] = vectors[8]  # fitted once
    rows = [*enumerate(vectors.tolist()), (300, None), (301, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (304, [1.0])]
    got = whitened(spark, rows)
    x = np.floor(64 * vectors)
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - fit.mean(axis=0)) @ axes / np.sqrt(values)
    found = got.whitened.to_numpy().reshape(300, 6)
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(got.explained[:6], values / values.sum(), rtol=1e-9)
    assert got.identity_error.max() < 1e-10 and set(got.n) == {299}
    exact = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(axis=0), strict=True)) for row in x]
    assert got.deviation[::6].tolist() == exact


def test_whitening_without_variance(spark):
    assert whitened(spark, []).empty
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]).empty
    assert whitened(spark, [(1, []), (2, None)]).empty
    # All vectors on a line, one of them far out: a single component, and a distance too long to be exact.
    got = whitened(spark, [(i, [float(i), 2.0 * i, 5.0]) for i in range(10)] + [(10, [1e9, 2e9, 5.0])])
    assert set(got.component) == {1} and got.deviation.isna().all()


def made_up_texts(toxic_words, count=600):
    draw = random.Random(2)
    words = ["".join(draw.choice(["ba", "do", "ki", "lu", "me", "ra"]) for _ in range(draw.randint(1, 4))) for _ in range(400)]
    for i in range(count):
        text = draw.choices(words, k=60)
        if i % 3 == 0:
            for _ in range(4):
                text[draw.randrange(60)] = draw.choice(toxic_words)
        yield i, " ".join(text), int(i % 3 == 0)


def test_toxic_texts_are_found_by_words_and_their_parts(spark):
    # Made-up insults; half of the texts to judge hold forms of them that no training text has.
    rows = list(made_up_texts(["grumzel", "vexnot", "quifft"]))
    docs = spark.createDataFrame([(i, text, "clash") for i, text, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows[:400]] + [(1, 0), (None, 1), (9999, 1), (2, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    new = [text.replace("grumzel", "grumzels").replace("quifft", "quiffters") for _, text, _ in rows[400:]]
    judged = spark.createDataFrame(list(enumerate(new)), "i long, text string").select("i", toxicity.probability(model).alias("p"))
    right = sum((row.p >= 0.5) == bool(rows[400 + row.i][2]) for row in judged.collect())
    assert right >= 0.95 * len(new)

    odd = spark.createDataFrame([(None,), ("",), ("12 !?",), ("x" * 1_000_000,)], "text string")
    assert all(0 <= row.p < 0.5 for row in odd.select(toxicity.probability(model).alias("p")).collect())


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = toxicity.train(docs, docs.select("doc_id", F.lit(1).alias("toxic")))
    assert model is None and docs.select(toxicity.probability(model).alias("p")).first().p == 0
