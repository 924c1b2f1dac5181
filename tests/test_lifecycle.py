"""Customer value, tenure, screening and scoring delays against their SQL statements and laws."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.operators.sequence import exact_percentiles
from churnwise.plans import lifecycle as lc
from churnwise.plans import modeling
from churnwise.sources.tables import read_customer_records
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    (lc.rfm_scores, lc.RFM_SCORES_SQL),
    (lc.churn_survival_curve, lc.CHURN_SURVIVAL_CURVE_SQL),
    (lc.screen_customer_records, lc.SCREEN_CUSTOMER_RECORDS_SQL),
    (lc.score_request_latency, lc.SCORE_REQUEST_LATENCY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, scale, query, sql):
    assert_same_rows(query(spark, data_dir(scale)), duck(scale), sql)


def test_screening_splits_all_records(spark, sf001, tmp_path):
    lc.screen_customer_records(spark, sf001, str(tmp_path))
    usable = spark.read.parquet(str(tmp_path / "usable"))
    rejected = spark.read.parquet(str(tmp_path / "quarantine"))
    together = usable.unionByName(rejected.drop("reasons"))
    expected = read_customer_records(spark, sf001).distinct()
    assert together.count() == expected.count()
    assert together.exceptAll(expected).count() == 0


def test_exact_percentiles(spark):
    rows = [("a", float(v)) for v in [1, 1, 2, 3, 3, 3, 9, 10, 10, float("inf")]] + [("b", None), (None, 4.0)]
    found = exact_percentiles(spark.createDataFrame(rows, "g string, v double"), "v", [20, 50, 95], ["g"]).collect()
    assert {tuple(r) for r in found} == {("a", 1.0, 3.0, float("inf")), (None, 4.0, 4.0, 4.0)}


def test_scoring_model_decay(spark, sf001, tmp_path):
    fitted_at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = {r.arrival_month: r for r in modeling.scoring_model_decay(spark, sf001).collect()}
    assert min(rows) >= fitted_at.date() and len(rows) >= 12
    assert all(r.auc is None or 0 <= r.auc <= 1 for r in rows.values())
    total = sum(r.rows for r in rows.values())
    assert sum(r.auc * r.rows for r in rows.values() if r.auc is not None) / total > 0.6
    # Records that arrive later change no earlier month.
    records = read_customer_records(spark, sf001).where(F.col("ingested_at") < "2025-06-01")
    records.write.parquet(str(tmp_path / "customer_records.parquet"))
    earlier = modeling.scoring_model_decay(spark, str(tmp_path)).collect()
    assert len(earlier) == 5
    for r in earlier:
        full = rows[r.arrival_month]
        assert (r.rows, r.churned) == (full.rows, full.churned) and r.auc == pytest.approx(full.auc, abs=1e-3)
