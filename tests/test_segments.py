"""Segment reports against their SQL statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from churnwise.plans import segments as s
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    (s.churned_customers, s.CHURNED_CUSTOMERS_SQL),
    (s.select_measures, s.SELECT_MEASURES_SQL),
    (s.describe_measures, s.DESCRIBE_MEASURES_SQL),
    (s.churn_distribution, s.CHURN_DISTRIBUTION_SQL),
    (s.churn_rate, s.CHURN_RATE_SQL),
    (s.churn_by_category, s.CHURN_BY_CATEGORY_SQL),
    (s.top_churn_categories, s.TOP_CHURN_CATEGORIES_SQL),
    (s.churn_by_device, s.CHURN_BY_DEVICE_SQL),
    (s.churn_by_membership, s.CHURN_BY_MEMBERSHIP_SQL),
    (s.churned_vs_retained, s.CHURNED_VS_RETAINED_SQL),
    (s.churn_segment_report, s.CHURN_SEGMENT_REPORT_SQL),
    (s.churn_by_payment_method, s.CHURN_BY_PAYMENT_METHOD_SQL),
    (s.churn_by_rating, s.CHURN_BY_RATING_SQL),
    (s.member_discount_churn, s.MEMBER_DISCOUNT_CHURN_SQL),
    (s.churn_by_category_device, s.CHURN_BY_CATEGORY_DEVICE_SQL),
    (s.churn_by_age_band, s.CHURN_BY_AGE_BAND_SQL),
    (s.churn_by_purchase_month, s.CHURN_BY_PURCHASE_MONTH_SQL),
    (s.churn_by_weekday, s.CHURN_BY_WEEKDAY_SQL),
    (s.inactivity_churn_curve, s.INACTIVITY_CHURN_CURVE_SQL),
    (s.churn_flag_profile, s.CHURN_FLAG_PROFILE_SQL),
    (s.segment_churn_lift, s.SEGMENT_CHURN_LIFT_SQL),
    (s.churn_cohorts, s.CHURN_COHORTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, scale, query, sql):
    assert_same_rows(query(spark, data_dir(scale)), duck(scale), sql)


def test_segment_report_sums(spark, sf001):
    rows = s.churn_segment_report(spark, sf001).collect()
    total = [r.customers for r in rows if r.dimension == "all"]
    assert len(total) == 1
    for dim in s.SEGMENT_DIMENSIONS:
        assert sum(r.customers for r in rows if r.dimension == dim) == total[0]
