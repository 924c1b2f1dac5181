"""Churn classifiers: training, scoring, comparison and importances.

Models are MLlib's, whose learners are distributed (gradient sums for logistic
regression, split histograms for trees); on many rows ``trees`` grows the forests
and boosted trees, with the same definitions in less time and memory. The prepared training
rows are repartitioned across the cluster and persisted once, narrow
(label and vector only), for all iterations; iterative tree fits checkpoint
their state to the shared folder so a lost executor does not replay the
whole lineage. A scored table is computed once per model and every metric
is an aggregate of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.features import normalize_text
from churnwise.operators import metrics as m
from churnwise.operators.features import engineer_features
from churnwise.operators.prepare import VECTOR
from churnwise.operators.trees import fit_trees
from churnwise.schema import NUMERIC_INPUTS
from churnwise.storage import ensure_checkpoint_dir

LABEL = "label"
MODEL_ORDER = ("logistic_regression", "random_forest", "gradient_boosting")


def logistic_regression(max_iter: int = 20) -> LogisticRegression:
    """Unregularised binary logistic regression with an intercept."""
    return LogisticRegression(featuresCol=VECTOR, labelCol=LABEL, maxIter=max_iter, regParam=0.0,
                              elasticNetParam=0.0, fitIntercept=True, tol=1e-6)


def random_forest(trees: int = 100, depth: int = 8, seed: int = 42) -> RandomForestClassifier:
    """Gini forest on bootstrap samples with a per-split feature subset.

    Node ids are cached next to the rows (checkpointed every 10 passes), so the
    100 growing trees are not shipped to every task on every pass.
    """
    return RandomForestClassifier(featuresCol=VECTOR, labelCol=LABEL, numTrees=trees, maxDepth=depth, seed=seed,
                                  impurity="gini", bootstrap=True, featureSubsetStrategy="auto",
                                  cacheNodeIds=True, checkpointInterval=10)


def gradient_boosting(rounds: int = 50, depth: int = 6, seed: int = 42, step: float = 0.1) -> GBTClassifier:
    """Boosted trees with logistic loss.

    One shallow tree per round is cheap to ship to the tasks, so node ids are
    not cached; the running predictions are
    still checkpointed every 10 rounds to cut the lineage.
    """
    return GBTClassifier(featuresCol=VECTOR, labelCol=LABEL, maxIter=rounds, maxDepth=depth, seed=seed,
                         stepSize=step, lossType="logistic", cacheNodeIds=False, checkpointInterval=10)


#: A task of a training pass holds at most about so many rows.
ROWS_A_PARTITION = 250_000


def training_frame(prepared: DataFrame, label: str = "churned", partitions: int | None = None,
                   keep: Sequence[str] = ()) -> DataFrame:
    """Narrow (label, vector) rows spread over ``partitions`` tasks and persisted.

    By default one partition per core of the cluster, so that every pass of an
    iterative fit is a single wave of tasks, and more where a partition would
    otherwise exceed ``ROWS_A_PARTITION``.
    """
    cores = prepared.sparkSession.sparkContext.defaultParallelism
    n = partitions or max(cores, -(-prepared.count() // ROWS_A_PARTITION))
    narrow = prepared.select(*keep, F.col(label).cast("double").alias(LABEL), VECTOR)
    return narrow.repartition(n).persist(StorageLevel.MEMORY_AND_DISK)


#: From so many rows on, trees are grown on binned inputs; on fewer, the passes cost more than they save.
MANY_ROWS = 1_000_000


def fit(learner, train: DataFrame):
    """The model of ``learner`` on the rows of a ``training_frame``."""
    ensure_checkpoint_dir(train.sparkSession)
    if isinstance(learner, (RandomForestClassifier, GBTClassifier)) and train.count() >= MANY_ROWS:
        return fit_trees(learner, train)
    return learner.fit(train)


def score(model, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus probability of churn and the 0/1 prediction (probability > 0.5)."""
    scored = model.transform(rows)
    probability = vector_to_array(F.col("probability")).getItem(1)
    return scored.select(
        *keep, probability.alias("probability"), (probability > 0.5).cast("int").alias("prediction")
    )


def evaluate(scored: DataFrame, label: str = "churned", by: Sequence[str] = ("model",)) -> DataFrame:
    """Per model: auc (ties half), accuracy, support-weighted f1 and test_rows.

    The prediction is probability > 0.5, so every metric comes from one
    reduction of the scored rows to class counts per (model, probability).
    """
    summary = m.threshold_summary(scored, label, "probability", 0.5, by=list(by))
    return summary.select(*by, "auc", "accuracy", F.col("weighted_f1").alias("f1"), F.col("rows").alias("test_rows"))


def feature_importances(forest_model, names: Sequence[str]) -> list[tuple[int, str, float]]:
    """(position, name, importance) of every input of a fitted tree ensemble."""
    weights = forest_model.featureImportances.toArray()
    return [(i, name, float(w)) for i, (name, w) in enumerate(zip(names, weights))]


def pick_best(comparison: DataFrame, metric: str = "auc", order: Sequence[str] = MODEL_ORDER) -> DataFrame:
    """The row with the highest ``metric``; the earlier model in ``order`` wins a tie."""
    position = F.array_position(F.array(*[F.lit(n) for n in order]), F.col("model"))
    return comparison.orderBy(F.col(metric).desc_nulls_last(), position.asc()).limit(1)


def metrics_long(comparison: DataFrame, metrics: Sequence[str] = ("auc", "accuracy", "f1")) -> DataFrame:
    """One row per (model, metric, value)."""
    return comparison.unpivot("model", list(metrics), "metric", "value")


def score_rows(model, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus churn_probability and prediction, one pass over ``rows``.

    Each row is scored from its own columns only. A row with a missing
    numeric input gets null in both columns (its inputs are filled only so
    the vector can be built, and its score is then discarded); unseen
    category values get the last index.
    """
    featured = engineer_features(rows).withColumn("category", normalize_text("category"))
    complete = F.lit(True)
    for c in NUMERIC_INPUTS:
        complete = complete & F.col(c).isNotNull()
    filled = featured.withColumn("_complete", complete).fillna(0, subset=NUMERIC_INPUTS)
    scored = model.transform(filled)
    probability = F.when(F.col("_complete"), vector_to_array(F.col("probability")).getItem(1))
    return scored.select(
        *keep, probability.alias("churn_probability"), (probability > 0.5).cast("int").alias("prediction"),
    )


def score_requests(model, requests: DataFrame) -> DataFrame:
    """One row per request: request_id, customer_id, churn_probability, prediction."""
    return score_rows(model, requests, ["request_id", "customer_id"])
