"""Held-out accuracy of the classifiers, and their results for odd rows."""

import os
from itertools import combinations

import numpy as np
import pytest

from catlens.llm import jobs, quality
from catlens.llm.samples import labelled_texts


def outcome(spark, job, label):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found = job(spark, folder).where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id").select("predicted", label).toPandas()
    return found.predicted.to_numpy() == 1, found[label].to_numpy() == 1


def test_quality_of_held_out_documents(spark):
    said, good = outcome(spark, jobs.score_quality, "quality")
    assert said[good].mean() > 0.98
    assert said[~good].mean() < 0.05


def test_toxicity_of_held_out_documents(spark):
    said, toxic = outcome(spark, jobs.score_toxicity, "toxic")
    assert said[toxic].mean() > 0.85
    assert said[~toxic].mean() < 0.02


def test_gradient_of_the_quality_network():
    model = quality.QualityModel(filters=3)
    laid, y = quality.lay(["one two three " * 30, "", "ab", "x|y " * 100]), np.array([1.0, 0, 1, 0])

    def loss():
        p = model.probability(model.pooled(laid))
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for values, slopes in zip(model.parameters(), model.slopes(laid, y), strict=True):
        place = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        at = values[place]
        values[place] = at + 1e-3
        above = loss()
        values[place] = at - 1e-3
        assert abs((above - loss()) / 2e-3 - slopes[place]) < 1e-2 * abs(slopes[place]) + 1e-4
        values[place] = at


def test_a_score_does_not_depend_on_other_texts():
    model = quality.QualityModel()
    texts = ["abc " * 50, None, "z" * 128, "some words"]
    assert np.allclose(model.score(texts), [model.score([x])[0] for x in texts])


def test_samples_are_bounded_and_skip_nulls(spark):
    docs = spark.createDataFrame([(i, None if i == 3 else f"text {i}") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, None if i == 4 else i % 2) for i in range(20)] + [(None, 1)], "doc_id long, quality int")
    assert len(labelled_texts(docs, labels, "quality")) == 18
    assert len(labelled_texts(docs, labels, "quality", most=5)) <= 5
