"""Feature and data-quality queries against their SQL statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.operators.sequence import consecutive_pairs
from churnwise.plans import features as f
from churnwise.plans import quality as q
from churnwise.schema import RECORD_SCHEMA
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    (f.customer_feature_table, f.CUSTOMER_FEATURE_TABLE_SQL),
    (f.feature_label_correlation, f.FEATURE_LABEL_CORRELATION_SQL),
    (f.feature_means_by_label, f.FEATURE_MEANS_BY_LABEL_SQL),
    (q.record_quality_report, q.RECORD_QUALITY_REPORT_SQL),
    (q.duplicate_record_report, q.DUPLICATE_RECORD_REPORT_SQL),
    (q.churn_transitions, q.CHURN_TRANSITIONS_SQL),
    (q.late_arrival_report, q.LATE_ARRIVAL_REPORT_SQL),
    (q.monthly_churn_trend, q.MONTHLY_CHURN_TREND_SQL),
    (q.cold_start_requests, q.COLD_START_REQUESTS_SQL),
    (q.score_input_drift, q.SCORE_INPUT_DRIFT_SQL),
    (q.customers_as_of, q.CUSTOMERS_AS_OF_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    assert_same_rows(query(spark, data_dir(scale)), duck(scale), sql, rel=1e-7)


def test_table_profile(spark, sf001):
    rows = q.table_profile(spark, sf001).orderBy("position").collect()
    assert [r.column_name for r in rows] == RECORD_SCHEMA.fieldNames()
    assert rows[0].data_type == "bigint" and rows[-1].data_type == "timestamp"
    assert {r.column_count for r in rows} == {20}
    assert {r.row_count for r in rows} == {24000}


def test_feature_boundary_rows(spark):
    # Hand-worked rows on each side of every threshold, a rounding tie and a row with gaps.
    from churnwise.operators.features import engineer_features

    rows = [
        ("at", 100.00, 4, 3, 100, 90, 20, 5, dt.date(2024, 1, 7)),
        ("past", 100.01, 1, 2, 10, 91, 21, 6, dt.date(2020, 2, 29)),
        ("tie", 71.21, 2, 1, 10, 364, 0, 9, dt.date(2024, 12, 30)),
        ("gaps", 5.00, 0, None, 499, 0, 5, 0, None),
    ]
    schema = ("customer_id STRING, purchase_amount DOUBLE, quantity INT, rating INT, review_length INT, "
              "days_since_last_purchase INT, total_past_purchases INT, returns INT, purchase_date DATE")
    got = {r.customer_id: r for r in engineer_features(spark.createDataFrame(rows, schema)).collect()}
    expect = {
        "at": (25.0, 0.2381, 0, 0, 0, 0, 0, 8.15, 2024, 1, 1, 4.6151),
        "past": (100.01, 0.2727, 1, 1, 1, 1, 1, 6.74, 2020, 2, 7, 4.6152),
        "tie": (35.61, 9.0, 0, 1, 1, 0, 1, -4.09, 2024, 12, 2, 4.2796),
        "gaps": (None, 0.0, 0, 0, 0, 0, 0, None, None, None, None, 1.7918),
    }
    for key, values in expect.items():
        row = got[key]
        assert tuple(row[c] for c in f.FEATURE_COLUMNS) == values, key


def test_consecutive_pairs_split_hot_key(spark):
    # One hot key spread over many partitions, plus a cold key; compare with a brute-force walk.
    hot = [("hot", i // 3, i, i % 2) for i in range(300)]
    cold = [("cold", 5, 1, 0), ("cold", 5, 2, 1), ("cold", 7, 0, 1)]
    df = spark.createDataFrame(hot + cold, "k STRING, t INT, r INT, v INT")
    pairs = consecutive_pairs(df, "k", ["t", "r"], ["v"], partitions=16)
    got = sorted((r.k, r.prev_v, r.v) for r in pairs.collect())
    expected = []
    for key in ("hot", "cold"):
        seq = sorted((t, r, v) for k, t, r, v in hot + cold if k == key)
        expected += [(key, a[2], b[2]) for a, b in zip(seq, seq[1:])]
    assert got == sorted(expected)
