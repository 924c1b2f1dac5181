"""Approximate summaries checked against exact answers within their stated bounds."""

from __future__ import annotations

import math

import pytest

from churnwise.plans import approx as a
from tests.conftest import data_dir, duck
from churnwise.plans.common import CURRENT_CUSTOMERS_SQL

CATEGORY = "lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_customers(spark, scale):
    got = {r.category: r.distinct_customers for r in a.approx_distinct_customers(spark, data_dir(scale)).collect()}
    exact = dict(duck(scale).sql(
        f"SELECT {CATEGORY}, count(DISTINCT customer_id) FROM customer_records GROUP BY 1").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.02 * n, (k, got[k], n)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_spend_quantiles(spark, scale):
    rows = a.approx_spend_quantiles(spark, data_dir(scale)).collect()
    con = duck(scale)
    values = {}
    for cat, v in con.sql(CURRENT_CUSTOMERS_SQL + f"SELECT {CATEGORY}, purchase_amount FROM current_customers "
                          "WHERE purchase_amount IS NOT NULL").fetchall():
        values.setdefault(cat, []).append(v)
    assert {r.category for r in rows} == set(values)
    for r in rows:
        vs = sorted(values[r.category])
        n = len(vs)
        assert r.n == n
        assert r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks, (r.category, q, got)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_binned_auc(spark, scale):
    got = a.approx_roc_auc(spark, data_dir(scale)).first()
    from churnwise.plans.features import FEATURES_SQL

    score = f"-({FEATURES_SQL['engagement_score']})"
    pairs = duck(scale).sql(
        CURRENT_CUSTOMERS_SQL + f", s AS (SELECT churned, {score} AS score FROM labeled_customers) "
        "SELECT churned, score FROM s WHERE score IS NOT NULL").fetchall()
    pos = sorted(s for y, s in pairs if y == 1)
    neg = sorted(s for y, s in pairs if y == 0)
    import bisect

    wins = sum(bisect.bisect_left(neg, s) + 0.5 * (bisect.bisect_right(neg, s) - bisect.bisect_left(neg, s))
               for s in pos)
    exact = wins / (len(pos) * len(neg))
    assert got.positives == len(pos) and got.negatives == len(neg)
    assert math.isclose(got.auc, exact, abs_tol=0.002)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_frequent_customers(spark, scale):
    got = {r.customer_id: r.records for r in a.frequent_customers_approx(spark, data_dir(scale)).collect()}
    con = duck(scale)
    n = con.sql("SELECT count(DISTINCT record_id) FROM customer_records").fetchall()[0][0]
    exact = dict(con.sql("SELECT customer_id, count(DISTINCT record_id) FROM customer_records GROUP BY 1").fetchall())
    for cust, cnt in exact.items():
        if cnt > 0.01 * n:
            assert cust in got
        if cnt < 0.009 * n:
            assert cust not in got
    for cust, est in got.items():
        assert abs(est - exact[cust]) <= 0.001 * n
