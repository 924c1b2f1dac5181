"""The outlier rule against a plain numpy version, with sources of a few texts among large ones."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm import outliers
from tests.conftest import data_dir


def _quantile(values, share):
    return np.quantile(values, share, method="inverted_cdf", axis=0)


def _distances(x: np.ndarray, center: np.ndarray, factor: np.ndarray) -> np.ndarray:
    return (np.linalg.solve(factor, (x - center).T) ** 2).sum(axis=0)


def _factor(covariance: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Cholesky factor in which each pivot is at least as large as the least deviation."""
    factor = np.zeros_like(covariance)
    for j in range(len(covariance)):
        for i in range(j, len(covariance)):
            rest = covariance[i, j] - factor[i, :j] @ factor[j, :j]
            factor[i, j] = np.sqrt(max(rest, 0) + least[i] ** 2) if i == j else rest / factor[j, j]
    return factor


def _plain(x: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Scaled squared distances of the texts of one language."""
    least = np.array(list(outliers._VALUES.values()))
    low, middle, high = (_quantile(x, q) for q in (0.25, 0.5, 0.75))
    names = np.unique(source)
    estimates = {s: (middle, np.diag(np.maximum((high - low) / 1.35, least))) for s in names}
    weight = {s: (source == s).sum() / ((source == s).sum() + outliers.LANGUAGE_WEIGHT) for s in names}

    def measure():
        found = np.zeros(len(x))
        for s in names:
            found[source == s] = _distances(x[source == s], *estimates[s])
        return found

    for _ in range(outliers.STEPS):
        distance = measure()
        whole = x[distance <= _quantile(distance, outliers.CORE_SHARE)]
        for s in names:
            own = distance[source == s]
            core = x[source == s][own <= _quantile(own, outliers.CORE_SHARE)]
            w = weight[s]
            center = w * core.mean(axis=0) + (1 - w) * whole.mean(axis=0)
            covariance = w * np.cov(core.T, ddof=0) + (1 - w) * np.cov(whole.T, ddof=0)
            estimates[s] = center, _factor(covariance, least)
    distance = measure()
    for s in names:
        w, own = weight[s], source == s
        middle = _quantile(distance[own], 0.5) ** w * _quantile(distance, 0.5) ** (1 - w)
        distance[own] /= max(middle / outliers._MEDIAN, 1)
    return distance


def test_verdicts_equal_a_plain_version(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 40 == 0, "small").otherwise(F.col("source")))
    found = outliers.judge_statistics(docs).join(docs.select("doc_id", "lang", "source"), "doc_id").toPandas()
    failed = (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])
    assert (found["base_failed"] == failed).all() and found["distance"].isna().equals(failed)
    assert (found["kept"] == (found["distance"] <= outliers.LIMIT)).all()
    rows = found[~failed]
    words = rows["n_words"].clip(lower=1)
    x = np.stack([
        np.log((rows["word_chars"] + 600) / (words + 100)), np.sqrt(rows["n_symbols"] / (words + 20)),
        np.sqrt(rows["n_dup_lines"] * 10 / (words + 100)), np.sqrt(rows["n_repeat_words"] / (words + 20)),
    ], axis=1)
    language, source = (rows[c].fillna("none").to_numpy() for c in ("lang", "source"))
    for name in np.unique(language):
        own = language == name
        assert rows["distance"][own].tolist() == pytest.approx(_plain(x[own], source[own]).tolist(), rel=1e-6)


def test_most_labelled_texts_are_judged_rightly(spark):
    docs, labels = (spark.read.parquet(os.path.join(data_dir("sf0.01"), f"{t}.parquet")) for t in ("documents", "labels"))
    judged = outliers.judge_statistics(docs).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    kept = dict(judged.where("quality IN (0, 1)").collect())
    assert kept[1] > 0.95 and kept[0] < 0.1
