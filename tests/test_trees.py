"""Trees grown on binned inputs: MLlib's splits and about its accuracy, for any number of rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnwise.operators import metrics
from churnwise.operators import models as mdl
from churnwise.operators import trees


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up customers: a label that depends on three of six inputs, one of them with few values."""
    noise = [F.rand(seed) for seed in range(7)]
    inputs = [F.round(noise[0] * 4), noise[1], noise[2] * 9, F.floor(noise[3] * 2).cast("double"), noise[4], F.lit(1.0)]
    chance = inputs[0] / 8 + inputs[1] / 4 + F.when(inputs[2] > 6, 0.25).otherwise(0)
    made = spark.range(0, 6000, 1, 4).select(
        "id", (noise[5] < chance).cast("double").alias("label"), array_to_vector(F.array(*inputs)).alias("features"))
    made = made.persist()
    yield made
    made.unpersist()


def _auc(model, rows):
    scored = mdl.score(model, rows, keep=["label"])
    return metrics.roc_auc(scored, "label", "probability").first()["auc"]


def test_boosted_trees_split_like_mllib(spark, rows):
    learner = mdl.gradient_boosting(rounds=3, depth=3)
    ours, theirs = (mdl.score(m, rows, keep=["id"]) for m in (trees.fit_trees(learner, rows), learner.fit(rows)))
    far = ours.join(theirs.withColumnRenamed("probability", "expected"), "id").where(
        F.abs(F.col("probability") - F.col("expected")) > 1e-9)
    assert far.count() == 0


def test_forest_is_as_good_as_mllibs_and_can_be_repeated(spark, rows, tmp_path):
    learner = mdl.random_forest(trees=20, depth=5)
    train, test = rows.where("id % 4 != 0"), rows.where("id % 4 = 0")
    model, again, theirs = trees.fit_trees(learner, train), trees.fit_trees(learner, train), learner.fit(train)
    assert model.getNumTrees == 20 and model.toDebugString.split("\n", 1)[1] == again.toDebugString.split("\n", 1)[1]
    assert _auc(model, test) > _auc(theirs, test) - 0.02
    assert np.allclose(model.featureImportances.toArray(), theirs.featureImportances.toArray(), atol=0.1)
    model.save(str(tmp_path / "forest"))


def test_many_rows_are_learned_on_bins(spark, rows, monkeypatch):
    monkeypatch.setattr(mdl, "MANY_ROWS", 1000)
    monkeypatch.setattr(mdl.GBTClassifier, "_fit", lambda *_: pytest.fail("fitted on whole vectors"))
    assert _auc(mdl.fit(mdl.gradient_boosting(rounds=2, depth=2), rows), rows) > 0.6


def test_thresholds_part_values_evenly():
    values, counts = trees._count_values(np.arange(100_000.0), np.ones(100_000))
    assert len(values) <= trees.VALUES and counts.sum() == 100_000
    cuts = trees.thresholds(values, counts, 32)
    assert len(cuts) == 31 and np.allclose(np.diff(cuts), 3125, atol=30)
    assert trees.thresholds(np.array([1.0, 2.0, 9.0]), np.array([5, 1, 1]), 32).tolist() == [1.5, 5.5]
