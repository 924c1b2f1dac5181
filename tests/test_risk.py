"""Rule-based risk queries against their SQL statements, plus the label-draw laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from churnwise.plans import risk as r
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    (r.churn_risk, r.CHURN_RISK_SQL),
    (r.draw_label, r.DRAW_LABEL_SQL),
    (r.roc_auc, r.ROC_AUC_SQL),
    (r.accuracy, r.ACCURACY_SQL),
    (r.weighted_f1, r.WEIGHTED_F1_SQL),
    (r.rule_confusion_matrix, r.RULE_CONFUSION_MATRIX_SQL),
    (r.roc_curve_points, r.ROC_CURVE_POINTS_SQL),
    (r.risk_calibration, r.RISK_CALIBRATION_SQL),
    (r.metrics_by_category, r.METRICS_BY_CATEGORY_SQL),
    (r.top_risk_customers, r.TOP_RISK_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, scale, query, sql):
    assert_same_rows(query(spark, data_dir(scale)), duck(scale), sql)


def test_risk_is_exact_tenth(spark, sf001):
    values = {row.churn_risk for row in r.churn_risk(spark, sf001).select("churn_risk").distinct().collect()}
    assert values <= {i / 10 for i in range(11)}


def test_draw_label_laws(spark, sf001):
    drawn = r.draw_label(spark, sf001)
    stats = drawn.groupBy("churn_risk").agg(F.count("*").alias("m"), F.avg("churned").alias("share")).collect()
    for row in stats:
        p = row.churn_risk
        if p in (0.0, 1.0):
            assert row.share == p
        else:
            assert abs(row.share - p) <= 4 * math.sqrt(p * (1 - p) / row.m)
    # The same customer gets the same label under any partitioning.
    again = r.draw_label(spark, sf001).repartition(3, "churn_risk")
    diff = drawn.exceptAll(again).count() + again.exceptAll(drawn).count()
    assert diff == 0


def test_metrics_on_hand_worked_scores(spark):
    # Scores and labels of a small hand-worked example.
    from churnwise.operators import metrics as m

    rows = [(1, 0.9), (1, 0.6), (1, 0.4), (0, 0.7), (0, 0.6), (0, 0.3), (0, 0.2), (0, 0.1)]
    df = spark.createDataFrame(rows, "label INT, score DOUBLE").withColumn(
        "prediction", (F.col("score") > 0.5).cast("int"))
    auc = m.roc_auc(df, "label", "score").first()
    assert auc.positives == 3 and auc.negatives == 5
    assert math.isclose(auc.auc, 0.766667, abs_tol=1e-6)
    cls = m.classification_metrics(df, "label", "prediction").first()
    assert math.isclose(cls.accuracy, 0.625)
    assert math.isclose(cls.weighted_f1, 0.630952, abs_tol=1e-6)
