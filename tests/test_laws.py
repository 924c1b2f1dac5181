"""Laws that hold between queries, on the regular and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from churnwise.operators.snapshots import customers_as_of
from churnwise.plans import ingest, risk, segments
from churnwise.sources.tables import read_customer_records
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_as_of_after_everything_is_current(spark, scale):
    d = data_dir(scale)
    later = customers_as_of(read_customer_records(spark, d), dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc))
    current = ingest.current_customer_table(spark, d)
    assert later.exceptAll(current).count() == 0 and current.exceptAll(later).count() == 0


@pytest.mark.parametrize("scale", SCALES)
def test_counts_add_up(spark, scale):
    d = data_dir(scale)
    customers = segments.churn_rate(spark, d).first()
    assert sum(r["count"] for r in segments.churn_distribution(spark, d).collect()) == customers.customers
    confusion = risk.rule_confusion_matrix(spark, d).first()
    assert confusion.tp + confusion.fp + confusion.tn + confusion.fn == customers.labeled
    assert sum(r.customers for r in risk.risk_calibration(spark, d).collect()) == customers.customers


@pytest.mark.parametrize("scale", SCALES)
def test_roc_points_monotone(spark, scale):
    points = sorted(risk.roc_curve_points(spark, data_dir(scale)).collect(), key=lambda r: -r.threshold)
    for a, b in zip(points, points[1:]):
        assert b.tpr >= a.tpr and b.fpr >= a.fpr
    assert points[-1].tpr == 1.0 and points[-1].fpr == 1.0
