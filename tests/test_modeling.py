"""Model preparation and training laws: split, indexes, vectors, scaling,
metrics consistency and scoring of requests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators.models import score_requests
from churnwise.plans import modeling as md
from churnwise.plans.common import CURRENT_CUSTOMERS_SQL
from churnwise.plans.features import FEATURES_SQL
from churnwise.schema import NUMERIC_INPUTS
from tests.conftest import data_dir, duck

CATEGORY = "lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))"
SETTINGS = {"trees": 20, "forest_depth": 5, "rounds": 10, "boost_depth": 4}


def test_split_laws(spark, sf001):
    split = md.train_test_split(spark, sf001)
    n = split.count()
    assert split.select("customer_id").distinct().count() == n
    train = split.where("split = 'train'").count()
    assert abs(train / n - 0.8) <= 4 * math.sqrt(0.16 / n)
    again = md.train_test_split(spark, sf001).repartition(5)
    assert split.exceptAll(again).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_index_categories_against_sql(spark, scale):
    got = {(r.input_column, r.value): (r.frequency, r["index"]) for r in md.index_categories(spark, data_dir(scale)).collect()}
    con = duck(scale)
    for col, expr in [("category", CATEGORY), ("gender", "gender"), ("device", "device"),
                      ("payment_method", "payment_method")]:
        counts = con.sql(CURRENT_CUSTOMERS_SQL + f"SELECT {expr} AS v, count(*) FROM current_customers GROUP BY 1").fetchall()
        known = sorted([(v, c) for v, c in counts if v is not None], key=lambda t: (-t[1], t[0]))
        for i, (v, c) in enumerate(known):
            assert got[(col, v)] == (c, float(i))
        nulls = sum(c for v, c in counts if v is None)
        assert got[(col, None)] == (nulls, float(len(known)))
    assert len(got) == sum(1 for _ in got)


def test_assembled_vectors_match_features(spark, sf001):
    vectors = {r.customer_id: r.features for r in md.assemble_features(spark, sf001).collect()}
    index = {(r.input_column, r.value): r["index"] for r in md.index_categories(spark, sf001).collect()}
    cols = ", ".join(f"{FEATURES_SQL.get(c, c)} AS {c}" for c in NUMERIC_INPUTS)
    rows = duck("sf0.01").sql(
        CURRENT_CUSTOMERS_SQL + f", f AS (SELECT customer_id, {cols}, {CATEGORY} AS category, gender, device, "
        "payment_method FROM current_customers) SELECT * FROM f WHERE " +
        " AND ".join(f"{c} IS NOT NULL" for c in NUMERIC_INPUTS)).fetchall()
    assert len(rows) == len(vectors)
    for row in rows[:500]:
        vec = vectors[row[0]]
        assert len(vec) == 25
        for a, b in zip(vec[:21], row[1:22]):
            assert math.isclose(a, float(b), rel_tol=1e-12, abs_tol=1e-12)
        for a, (col, v) in zip(vec[21:], zip(["category", "gender", "device", "payment_method"], row[22:])):
            assert a == index[(col, v)]


def test_scaled_positions_standardised(spark, sf001):
    arr = np.array([r.features for r in md.scale_features(spark, sf001).collect()])
    for j in range(arr.shape[1]):
        col = arr[:, j]
        if np.all(col == 0):
            continue
        assert abs(col.mean()) < 1e-9
        assert abs(col.std(ddof=1) - 1) < 1e-9


def test_prepare_fits_on_train_side(spark, sf001):
    prepared = md.prepare_features(spark, sf001)
    train = np.array([r.features for r in prepared.where("split = 'train'").collect()])
    for j in range(train.shape[1]):
        col = train[:, j]
        if not np.all(col == 0):
            assert abs(col.mean()) < 1e-9 and abs(col.std(ddof=1) - 1) < 1e-9
    split = md.train_test_split(spark, sf001)
    joined = prepared.join(split.withColumnRenamed("split", "s2"), "customer_id")
    assert joined.where("split <> s2").count() == 0


def test_logistic_coefficients_near_optimal(spark, sf001):
    from pyspark.ml.classification import LogisticRegression

    from churnwise.operators import models as mdl
    from churnwise.operators.prepare import fit_preparation, model_inputs
    from churnwise.plans.common import current

    coef = {r.term: r.coefficient for r in md.logistic_regression(spark, sf001).collect()}
    assert len(coef) == 26
    rows = model_inputs(current(spark, sf001), require_label=True)
    data = mdl.training_frame(fit_preparation(rows).transform(rows)).collect()
    x = np.array([r.features.toArray() for r in data])
    y = np.array([r.label for r in data])

    def loss(w, b):
        z = x @ w + b
        return float(np.mean(np.logaddexp(0, z) - y * z))

    terms = list(coef)[:-1]
    ours = loss(np.array([coef[t] for t in terms]), coef["intercept"])
    # A long, tightly converged fit approximates the smallest reachable loss.
    best = LogisticRegression(featuresCol="features", labelCol="label", maxIter=500, tol=1e-12, regParam=0.0)
    frame = spark.createDataFrame(data)
    fitted = best.fit(frame)
    optimum = loss(fitted.coefficients.toArray(), fitted.intercept)
    assert ours <= 1.001 * optimum


def test_model_run_laws(spark, sf001):
    out = md.train_and_compare(spark, sf001, settings=SETTINGS)
    comparison = spark.read.parquet(out + "/comparison").collect()
    assert {r.model for r in comparison} == {"logistic_regression", "random_forest", "gradient_boosting"}
    assert len({r.test_rows for r in comparison}) == 1
    for r in comparison:
        assert 0 <= r.auc <= 1 and 0 <= r.accuracy <= 1 and 0 <= r.f1 <= 1
        assert 0.55 <= r.auc <= 0.8
    scored = spark.read.parquet(out + "/scored")
    assert scored.where("probability < 0 OR probability > 1").count() == 0
    counts = scored.groupBy("model").count().collect()
    assert len({c["count"] for c in counts}) == 1
    split = md.train_test_split(spark, sf001).where("split = 'train'")
    assert scored.join(split, "customer_id", "left_semi").count() == 0
    importances = spark.read.parquet(out + "/importances").collect()
    assert len(importances) == 25 and abs(sum(r.importance for r in importances) - 1) < 1e-9
    assert all(r.importance >= 0 for r in importances)
    from churnwise.operators import metrics as m

    conf = {r.model: r for r in m.confusion_counts(scored, "churned", "prediction", by=["model"]).collect()}
    for r in comparison:
        c = conf[r.model]
        assert c.tp + c.fp + c.tn + c.fn == r.test_rows
        assert math.isclose((c.tp + c.tn) / r.test_rows, r.accuracy)
    best = spark.read.parquet(out + "/best").first()
    assert best.auc == max(r.auc for r in comparison)


def test_request_scoring(spark, sf001, tmp_path):
    from pyspark.ml import PipelineModel

    from churnwise.sources.tables import read_score_requests

    path = md.train_scoring_model(spark, sf001, str(tmp_path))
    model = PipelineModel.load(path)
    requests = read_score_requests(spark, sf001)
    scores = score_requests(model, requests)
    assert scores.count() == requests.count()
    assert scores.select("request_id").distinct().count() == requests.count()
    assert scores.where("churn_probability < 0 OR churn_probability > 1").count() == 0
    # Requests equal in all columns but id and time get equal scores.
    behaviour = [c for c in requests.columns if c not in ("request_id", "requested_at")]
    joined = requests.join(scores.drop("customer_id"), "request_id")
    spread = joined.groupBy(*behaviour).agg(F.countDistinct("churn_probability").alias("k"))
    assert spread.where("k > 1").count() == 0
    # A made-up request with an unseen category still gets a score.
    odd = requests.limit(1).withColumn("category", F.lit("never seen before")).withColumn("quantity", F.lit(2))
    assert score_requests(model, odd).first().churn_probability is not None


def test_model_metrics_by_category(spark, sf001):
    out = md.model_run(spark, sf001)
    per_category = md.model_metrics_by_category(spark, sf001).collect()
    comparison = {r.model: r for r in spark.read.parquet(out + "/comparison").collect()}
    for model, overall in comparison.items():
        rows = [r for r in per_category if r.model == model]
        assert sum(r.rows for r in rows) == overall.test_rows
        correct = sum(r.accuracy * r.rows for r in rows)
        assert math.isclose(correct / overall.test_rows, overall.accuracy)
        assert all(r.auc is None or 0 <= r.auc <= 1 for r in rows)


def test_retention_targets(spark, sf001):
    from churnwise.plans.common import current

    targets = md.retention_targets(spark, sf001)
    rows = targets.collect()
    expected = current(spark, sf001, ["days_since_last_purchase"]).where("days_since_last_purchase > 60").count()
    assert len(rows) == expected
    assert all(r.days_since_last_purchase > 60 for r in rows)
    probs = [r.churn_probability for r in rows]
    known = [p for p in probs if p is not None]
    assert known == sorted(known, reverse=True)
    assert all(p is not None for p in probs[: len(known)])
    assert all(0 <= p <= 1 for p in known)
