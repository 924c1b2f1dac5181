"""Physical plans: no Python evaluation, no needless shuffles, narrow scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from churnwise.operators.features import engineer_features
from churnwise.plans import approx, features, quality, risk, segments
from churnwise.plans.common import current
from tests.conftest import data_dir


def plan_of(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


LAZY_QUERIES = [
    segments.churn_rate, segments.describe_measures, segments.churn_by_category, segments.top_churn_categories,
    segments.churn_flag_profile, segments.churn_by_age_band, risk.churn_risk, risk.draw_label,
    risk.accuracy, risk.weighted_f1, risk.rule_confusion_matrix, risk.risk_calibration,
    risk.top_risk_customers, features.feature_label_correlation, features.feature_means_by_label,
    quality.record_quality_report, quality.duplicate_record_report, quality.late_arrival_report,
    quality.monthly_churn_trend, quality.cold_start_requests, quality.score_input_drift,
    approx.approx_distinct_customers, approx.approx_spend_quantiles,
]


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=[q.__name__ for q in LAZY_QUERIES])
def test_no_python_evaluation(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, node


def test_feature_projection_has_no_shuffle(spark):
    customers = spark.read.parquet(data_dir("sf0.01") + "/customer_records.parquet")
    plan = plan_of(engineer_features(customers))
    assert "Exchange" not in plan and "Python" not in plan


def test_fixed_width_current_customers_hash_aggregate(spark):
    plan = plan_of(current(spark, data_dir("sf0.01"), ["churned", "rating"]))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_narrow_scan(spark):
    plan = plan_of(segments.churn_by_device(spark, data_dir("sf0.01")))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "device" in read and "churned" in read
    for unused in ("category", "purchase_amount", "age", "gender", "ingested_at"):
        assert unused not in read, unused
