"""Early warning, renewal of the scoring model, AUC intervals, tenure hazards and segments against plain versions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnwise.operators.bootstrap import auc_intervals
from churnwise.operators.prepare import model_inputs
from churnwise.plans import foresight, lifecycle
from churnwise.plans import modeling as md
from churnwise.sources.tables import read_customer_records, read_customer_signups
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_past_states_equal_a_search_for_each_date(spark, scale):
    records = read_customer_records(spark, data_dir(scale))
    found = {
        (r["as_of"], r["customer_id"]): (r["record_id"], r["outcome"])
        for r in foresight.past_states(records, foresight.STATE_DATES).collect()
    }
    rows = records.select("customer_id", "record_id", "updated_at", "ingested_at", "churned").distinct().toPandas()
    want = {}
    for day in foresight.STATE_DATES:
        start = pd.Timestamp(day)
        known = rows[rows["ingested_at"] <= start].sort_values(["updated_at", "record_id"]).groupby("customer_id").last()
        ahead = rows[(rows["updated_at"] > start) & (rows["updated_at"] <= start + pd.Timedelta(days=90))]
        churned = ahead.dropna(subset="churned").groupby("customer_id")["churned"].max()
        for customer, outcome in churned.items():
            if customer in known.index:
                want[day, customer] = int(known.loc[customer, "record_id"]), int(outcome == 1)
    assert found == want and want


def test_later_outcomes_change_no_warning(spark, sf001, tmp_path):
    first = foresight.early_churn_warning(spark, sf001, str(tmp_path / "out"))
    read_customer_records(spark, sf001).withColumn(
        "churned", F.when(F.col("updated_at") > "2025-10-02", 1 - F.col("churned")).otherwise(F.col("churned"))
    ).write.parquet(str(tmp_path / "customer_records.parquet"))
    again = foresight.early_churn_warning(spark, str(tmp_path)).withColumnRenamed("churn_probability", "other")
    both = first.join(again.drop("outcome"), ["as_of", "customer_id", "record_id"])
    assert both.count() > 0.9 * first.count()
    assert both.agg(F.max(F.abs(F.col("churn_probability") - F.col("other")))).first()[0] < 1e-6
    assert {r["as_of"] for r in spark.read.parquet(str(tmp_path / "out" / "later_auc")).collect()} == {
        dt.date(2025, 7, 1), dt.date(2025, 10, 1)
    }
    assert spark.read.parquet(str(tmp_path / "out" / "today")).count() > 0


def test_the_better_model_is_put_into_use(spark, sf001, tmp_path):
    rows = {r["model"]: r for r in foresight.scoring_model_refresh(spark, sf001, out_dir=str(tmp_path)).collect()}
    assert rows["new"]["in_use"] == (rows["new"]["auc"] > rows["present"]["auc"]) != rows["present"]["in_use"]
    later = read_customer_records(spark, sf001).distinct().where("ingested_at > '2025-07-01'")
    assert rows["new"]["test_rows"] == rows["present"]["test_rows"] == model_inputs(later, require_label=True).count()
    assert rows["new"]["train_rows"] > rows["present"]["train_rows"] > 0
    assert isinstance(foresight.model_in_use(spark, str(tmp_path)), PipelineModel)


def _auc(scores: np.ndarray, positive: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    n = positive.sum()
    return (ranks[positive].sum() - n * (n + 1) / 2) / (n * (len(ranks) - n))


@pytest.mark.parametrize("rows", [250, 3000])
def test_auc_intervals_match_redrawn_rows(spark, rows):
    random = np.random.default_rng(3)
    churned = random.random(rows) < 0.25
    first = random.normal(churned * 0.9, 1)
    scores = {"a": first, "b": first + random.normal(0, 0.5, rows), "c": np.round(random.normal(churned * 0.3, 1))}
    table = pd.concat([
        pd.DataFrame({"model": m, "customer_id": np.arange(rows), "churned": churned.astype(int), "probability": s})
        for m, s in scores.items()
    ])
    aucs = {m: float(_auc(s, churned)) for m, s in scores.items()}
    found = {r["model"]: r for r in auc_intervals(spark.createDataFrame(table), aucs).collect()}
    drawn = []
    for _ in range(4000):
        chosen = random.integers(0, rows, rows)
        drawn.append([_auc(s[chosen], churned[chosen]) for s in scores.values()])
    drawn = np.array(drawn)
    for i, model in enumerate(scores):
        for name, values in (("auc", drawn[:, i]), ("gap", drawn[:, 0] - drawn[:, i])):
            low, high = np.quantile(values, [0.025, 0.975])
            off = max(abs(found[model][f"{name}_low"] - low), abs(found[model][f"{name}_high"] - high))
            assert off <= 0.1 * (high - low), (model, name)


def test_auc_intervals_without_both_classes(spark):
    scored = spark.createDataFrame([("a", 1, 0, 0.5)], "model STRING, customer_id INT, churned INT, probability DOUBLE")
    assert [tuple(r) for r in auc_intervals(scored, {"a": None}).collect()] == [("a", *[None] * 6)]


def test_single_models_are_fitted_alone_and_taken_over(spark, tmp_path):
    read_customer_records(spark, data_dir("sf0.001")).write.parquet(str(tmp_path / "customer_records.parquet"))
    settings = {"trees": 5, "rounds": 3}
    alone = md.single_model_metrics(spark, str(tmp_path), "random_forest", settings=settings).collect()
    key = md._run_key(spark, str(tmp_path), {**settings, "seed": 42})
    begun = spark.conf.get(key + ".begun")
    assert md._fitted(spark, begun) == ["random_forest"]
    assert md.model_run(spark, str(tmp_path), settings=settings) == begun
    compared = spark.read.parquet(begun + "/comparison").where("model = 'random_forest'")
    assert compared.select(*alone[0].asDict()).collect() == alone


def test_importances_need_only_the_forest(spark, tmp_path, monkeypatch):
    read_customer_records(spark, data_dir("sf0.001")).write.parquet(str(tmp_path / "customer_records.parquet"))
    asked, fit_models = [], md.fit_models

    def few_trees(customers, out, names, seed, settings):
        asked.extend(names)
        return fit_models(customers, out, names, seed, {"trees": 3, "rounds": 2})

    monkeypatch.setattr(md, "fit_models", few_trees)
    assert md.top_features(spark, str(tmp_path)).count() == 10
    assert asked == ["random_forest"]


def test_hazards_equal_newton_steps_over_customer_months(spark, sf001):
    found = {r["trait"]: r["odds_ratio"] for r in lifecycle.churn_hazard_by_tenure(spark, sf001).collect()}
    records = read_customer_records(spark, sf001).distinct().toPandas().sort_values(["updated_at", "record_id"])
    starts = read_customer_signups(spark, sf001).toPandas().groupby("customer_id")["signed_up_at"].min().dropna()
    rows = records.groupby("customer_id").tail(1).join(starts, "customer_id", "inner")
    rows = rows[rows["churned"].notna() & (rows["updated_at"] >= rows["signed_up_at"])].dropna(subset=lifecycle.LASTING_TRAITS)
    tenure = ((rows["updated_at"] - rows["signed_up_at"]) // pd.Timedelta(days=30)).to_numpy()
    inputs = {"age": rows["age"] / 10, "is_member": rows["is_member"]}
    for column in ("gender", "device", "payment_method"):
        counts = rows[column].value_counts()
        usual = min(counts[counts == counts.max()].index)
        inputs |= {f"{column}={v}": (rows[column] == v) for v in counts.index if v != usual}
    traits = np.stack([np.asarray(v, float) for v in inputs.values()], axis=1)
    who = np.repeat(np.arange(len(rows)), tenure + 1)
    month = np.concatenate([np.arange(t + 1) for t in tenure])
    churned = (month == tenure[who]) & (rows["churned"].to_numpy()[who] == 1)
    rates = pd.Series(churned).groupby(month).transform("mean").to_numpy()
    telling = (rates > 0) & (rates < 1)
    who, churned, month = who[telling], churned[telling], np.unique(month[telling], return_inverse=True)[1]
    x = np.hstack([traits[who], np.eye(month.max() + 1)[month]])
    rates = np.bincount(month, churned) / np.bincount(month)
    weights = np.concatenate([np.zeros(traits.shape[1]), np.log(rates / (1 - rates))])
    for _ in range(15):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (churned - p))
    assert found == pytest.approx(dict(zip(inputs, np.exp(weights))), rel=1e-5)


def _plain_kmeans(x: np.ndarray, k: int, random: np.random.Generator) -> float:
    centers = x[random.choice(len(x), 1)]
    while len(centers) < k:
        nearest = ((x[:, None] - centers) ** 2).sum(axis=2).min(axis=1)
        centers = np.vstack([centers, x[random.choice(len(x), p=nearest / nearest.sum())]])
    for _ in range(60):
        own = ((x[:, None] - centers) ** 2).sum(axis=2).argmin(axis=1)
        centers = np.stack([x[own == i].mean(axis=0) if (own == i).any() else centers[i] for i in range(k)])
    return ((x - centers[own]) ** 2).sum()


def test_segments_are_as_close_as_the_best_of_many_starts(spark, sf001, tmp_path):
    segments = lifecycle.customer_segments(spark, sf001, out_dir=str(tmp_path))
    rows = spark.read.parquet(str(tmp_path / "customers")).toPandas()
    assert len(rows) == segments.count() == rows["customer_id"].nunique()
    rows = rows.dropna(subset="segment")
    x = rows[lifecycle.SEGMENT_INPUTS].to_numpy(float)
    x = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    own = sum(((x[part] - x[part].mean(axis=0)) ** 2).sum() for part in (rows["segment"] == s for s in range(1, 6)))
    random = np.random.default_rng(1)
    assert own <= 1.03 * min(_plain_kmeans(x, 5, random) for _ in range(15))
    profile = spark.read.parquet(str(tmp_path / "profile")).toPandas()
    assert profile["customers"].sum() == len(rows) and len(profile) == 5


def test_whole_records_are_not_repeated_for_every_date(spark, sf001):
    states = foresight.past_states(read_customer_records(spark, sf001), foresight.STATE_DATES)
    plan = states._jdf.queryExecution().optimizedPlan().toString().splitlines()
    repeated = [" ".join(plan[i : i + 2]) for i, line in enumerate(plan) if "Generate explode" in line]
    assert repeated and not any("payment_method" in lines for lines in repeated)


def test_a_search_for_segments_costs_the_same_for_more_customers(spark, tmp_path, monkeypatch):
    sizes = []

    class Counted(lifecycle.KMeans):
        def fit(self, dataset, params=None):
            sizes.append(dataset.count())
            return super().fit(dataset, params)

    monkeypatch.setattr(lifecycle, "KMeans", Counted)
    records = read_customer_records(spark, data_dir("sf0.001"))
    for copies in (1, 4):
        more = records.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
        more = more.withColumn("customer_id", F.concat_ws("-", "customer_id", "copy")).withColumn("record_id", F.col("record_id") * 4 + F.col("copy"))
        more.drop("copy").write.parquet(str(tmp_path / f"{copies}" / "customer_records.parquet"))
        lifecycle.customer_segments(spark, str(tmp_path / f"{copies}"), starts=1)
    assert sizes[1] < 1.1 * sizes[0]
