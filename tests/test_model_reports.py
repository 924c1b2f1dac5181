"""Reports on the trained models against the tables that they are drawn from, and batch scoring as a whole."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnwise.plans import modeling as md
from churnwise.schema import BEHAVIOUR_COLUMNS
from churnwise.sources.tables import read_score_requests


def test_top_features_are_the_largest_importances(spark, sf001):
    every = sorted(md.feature_importances(spark, sf001).collect(), key=lambda r: (-r.importance, r.position))
    top = sorted(md.top_features(spark, sf001).collect())
    assert [tuple(r) for r in top] == [(i + 1, r.feature, r.importance) for i, r in enumerate(every[:10])]


def test_long_metrics_equal_the_comparison(spark, sf001):
    table = {r.model: r for r in md.churn_model_comparison(spark, sf001).collect()}
    found = {(r.model, r.metric): r.value for r in md.model_metrics_long(spark, sf001).collect()}
    assert found == {(name, k): r[k] for name, r in table.items() for k in ("auc", "accuracy", "f1")}
    assert len(found) == 9


def test_calibration_equals_the_scored_rows(spark, sf001):
    rows, total, churned = Counter(), Counter(), Counter()
    for r in md.score_customers(spark, sf001).collect():
        key = (r.model, min(math.floor(10 * r.probability), 9))
        rows[key] += 1
        total[key] += r.probability
        churned[key] += r.churned == 1
    found = {(r.model, r.bin): r for r in md.model_calibration(spark, sf001).collect()}
    assert found.keys() == rows.keys()
    for key, r in found.items():
        assert r.rows == rows[key]
        assert r.mean_probability == pytest.approx(total[key] / rows[key])
        assert r.churn_rate == pytest.approx(churned[key] / rows[key])


def test_batch_scoring(spark, sf001, tmp_path):
    scores = md.batch_churn_scoring(spark, sf001, str(tmp_path))
    requests = read_score_requests(spark, sf001)
    both = requests.join(scores.withColumnRenamed("customer_id", "scored_customer"), "request_id")
    assert scores.count() == requests.count() == both.count()
    assert both.where(~F.col("customer_id").eqNullSafe(F.col("scored_customer"))).count() == 0
    known = scores.where("churn_probability IS NOT NULL")
    assert known.where("churn_probability NOT BETWEEN 0 AND 1").count() == 0
    assert known.where("prediction != CAST(churn_probability > 0.5 AS INT)").count() == 0
    assert both.where("rating IS NULL AND churn_probability IS NOT NULL").count() == 0
    # Requests that were sent again get the same score.
    resent = both.groupBy("customer_id", *BEHAVIOUR_COLUMNS).agg(
        F.count("*").alias("n"), F.count_distinct("churn_probability").alias("scores")).where("n > 1")
    assert resent.count() > 0 and resent.where("scores > 1").count() == 0
    assert spark.read.json(str(tmp_path / "scoring_model_info")).first().model == "logistic_regression"
