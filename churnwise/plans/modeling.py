"""Model preparation, training, comparison and scoring queries.

The training job (``train_and_compare``) reduces the records to current
labeled customers with complete inputs, splits them 80/20 by a keyed hash
*before* fitting anything, fits category indexing and standardisation on the
training side, trains the logistic, random-forest and boosted-tree models,
and writes its artifacts under one run folder:

* ``preparation/`` and ``models/<name>/``: the fitted pipeline and models;
* ``scored/``: every test customer's probability and prediction per model;
* ``comparison/``, ``importances/`` and ``best/``: the report tables.

Report queries (comparison, best model, metrics, confusion, calibration,
importances) read these tables. Within a session the latest run for the
same input folder and settings is reused, so reports do not retrain; a new
input or new settings trains again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions.rules import churn_risk as churn_risk_col
from churnwise.operators import metrics as m
from churnwise.operators import models as mdl
from churnwise.operators.bootstrap import auc_intervals
from churnwise.operators.prepare import (
    RAW_VECTOR,
    VECTOR,
    category_index_table,
    fit_preparation,
    model_inputs,
    split_sides,
)
from churnwise.operators.profiles import with_normalized_category
from churnwise.operators.quality import distinct_records, utc_date
from churnwise.operators.snapshots import current_customers
from churnwise.plans.common import CURRENT_CUSTOMERS_SQL, current
from churnwise.schema import CATEGORICAL_INPUTS, MODEL_INPUT_NAMES
from churnwise.sources.tables import CUSTOMER_RECORDS, read_customer_records, read_score_requests, table_path
from churnwise.storage import content_key, ensure_checkpoint_dir, is_directory, run_dir

_RUN_CONF = "churnwise.model_run."
_BEGUN = ".begun"


# ---------------------------------------------------------------- preparation


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """customer_id and side ('train' about 80 %, 'test') of every labeled current customer."""
    labeled = current(spark, data_dir, ["churned"]).where(F.col("churned").isNotNull())
    return split_sides(labeled.select("customer_id"), seed=seed)


TRAIN_TEST_SPLIT_SQL = CURRENT_CUSTOMERS_SQL + """
SELECT customer_id,
       CASE WHEN (CAST(concat('0x', substr(md5('42:split:' || customer_id), 1, 8)) AS BIGINT) + 0.5)
                 / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split
FROM labeled_customers
"""


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ranked codes of category, gender, device and payment method."""
    customers = with_normalized_category(current(spark, data_dir, CATEGORICAL_INPUTS))
    return category_index_table(customers, CATEGORICAL_INPUTS)


_NORMALIZED_CATEGORY_SQL = "lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))"

INDEX_CATEGORIES_SQL = CURRENT_CUSTOMERS_SQL + ", long AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS input_column, {_NORMALIZED_CATEGORY_SQL if c == 'category' else c} AS value "
    f"FROM current_customers"
    for c in CATEGORICAL_INPUTS
) + """
), counts AS (
    SELECT input_column, value, count(*) AS frequency FROM long GROUP BY input_column, value
)
SELECT input_column, value, frequency::BIGINT AS frequency,
       (row_number() OVER (PARTITION BY input_column ORDER BY frequency DESC, value) - 1)::DOUBLE AS index
FROM counts WHERE value IS NOT NULL
UNION ALL
SELECT input_column, NULL AS value,
       coalesce(sum(frequency) FILTER (WHERE value IS NULL), 0)::BIGINT AS frequency,
       count(value)::DOUBLE AS index
FROM counts GROUP BY input_column
"""


def _vectors(prepared: DataFrame, vector: str, keep=("customer_id",)) -> DataFrame:
    return prepared.select(*keep, vector_to_array(F.col(vector)).alias("features"))


def _written_once(rows: DataFrame) -> DataFrame:
    """Rows that are fitted on and then transformed lazily: read from the shared folder both times, none left cached."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 model inputs of each current customer with complete inputs, as one array."""
    rows = _written_once(model_inputs(current(spark, data_dir)))
    prep = fit_preparation(rows, scale=False)
    return _vectors(prep.transform(rows), RAW_VECTOR)


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembled vectors standardised per position (sample standard deviation)."""
    rows = _written_once(model_inputs(current(spark, data_dir)))
    prep = fit_preparation(rows)
    return _vectors(prep.transform(rows), VECTOR)


def _split_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    rows = split_sides(model_inputs(current(spark, data_dir), require_label=True), seed=seed)
    return _written_once(rows)


def prepare_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Preparation fitted on the training side and applied to both sides.

    The fitted preparation is saved (``out_dir``/preparation) for scoring
    later rows with exactly the same indexes and scaling.
    """
    rows = _split_rows(spark, data_dir)
    prep = fit_preparation(rows.where(F.col("split") == "train"))
    prep.write().overwrite().save(os.path.join(out_dir or run_dir(spark, "prepare_features"), "preparation"))
    return _vectors(prep.transform(rows), VECTOR, keep=("customer_id", "split"))


# ---------------------------------------------------------------- training


def logistic_regression(spark: SparkSession, data_dir: str, max_iter: int = 20) -> DataFrame:
    """Coefficients of the unregularised logistic model fitted on all labeled customers."""
    rows = model_inputs(current(spark, data_dir), require_label=True).persist(StorageLevel.MEMORY_AND_DISK)
    prep = fit_preparation(rows)
    train = mdl.training_frame(prep.transform(rows))
    model = mdl.fit(mdl.logistic_regression(max_iter), train)
    train.unpersist()
    rows.unpersist()
    terms = [(name, float(w)) for name, w in zip(MODEL_INPUT_NAMES, model.coefficients.toArray())]
    terms.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(terms, "term STRING, coefficient DOUBLE")


def _run_key(spark: SparkSession, data_dir: str, settings: dict) -> str:
    """Names a training run by its settings and the files it read, so that changed records mean a new run."""
    files = content_key(spark, table_path(data_dir, CUSTOMER_RECORDS))
    text = repr((data_dir, files, sorted(settings.items())))
    return _RUN_CONF + hashlib.sha1(text.encode()).hexdigest()[:16]


def train_and_compare(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42,
                      settings: dict | None = None) -> str:
    """Train and evaluate the three classifiers on the current customers in
    ``data_dir``; write all artifacts; return the run folder.

    Models that a single-model report of the session has already fitted on the
    same input are taken over.
    """
    settings = dict(settings or {})
    key = _run_key(spark, data_dir, {**settings, "seed": seed})
    begun = None if out_dir else spark.conf.get(key + _BEGUN, None)
    out = out_dir or begun or run_dir(spark, "churn_model_comparison")
    compare_on_customers(current(spark, data_dir), out, seed, settings, _fitted(spark, begun))
    spark.conf.set(key, out)
    return out


def fit_models(customers: DataFrame, out: str, names: Sequence[str], seed: int = 42,
               settings: dict | None = None) -> dict[str, float]:
    """Fit the named classifiers on labeled ``customers`` with complete inputs.

    Splits them by keyed hash, fits preparation on the training side, fits the
    models side by side on the same cached rows, and writes preparation, models,
    scored test rows and the forest's importances under ``out``. Returns the
    seconds until each model was fitted and had scored the test side.
    """
    spark = customers.sparkSession
    settings = dict(settings or {})
    learners = {
        "logistic_regression": lambda: mdl.logistic_regression(settings.get("max_iter", 20)),
        "random_forest": lambda: mdl.random_forest(settings.get("trees", 100), settings.get("forest_depth", 8), seed),
        "gradient_boosting": lambda: mdl.gradient_boosting(settings.get("rounds", 50),
                                                           settings.get("boost_depth", 6), seed),
    }
    rows = split_sides(model_inputs(customers, require_label=True), seed=seed)
    rows = rows.select("customer_id", "churned", "split", *MODEL_INPUT_NAMES).persist(StorageLevel.MEMORY_AND_DISK)
    prep = fit_preparation(rows.where(F.col("split") == "train"))
    prep.write().overwrite().save(os.path.join(out, "preparation"))
    prepared = prep.transform(rows)
    train = mdl.training_frame(prepared.where(F.col("split") == "train"))
    test = mdl.training_frame(prepared.where(F.col("split") == "test"), keep=("customer_id", "churned"))
    for side in (train, test):
        side.count()  # both sides are filled before the rows they come from are released
    rows.unpersist()

    def fit_one(name: str) -> float:
        started = time.perf_counter()
        model = mdl.fit(learners[name](), train)
        scored = mdl.score(model, test, keep=("customer_id", "churned"))
        scored.write.mode("overwrite").parquet(os.path.join(out, "scored", f"model={name}"))
        seconds = time.perf_counter() - started
        if name == "random_forest":
            importances = mdl.feature_importances(model, MODEL_INPUT_NAMES)
            spark.createDataFrame(importances, "position INT, feature STRING, importance DOUBLE").coalesce(1).write.mode(
                "overwrite").parquet(os.path.join(out, "importances"))
        model.write().overwrite().save(os.path.join(out, "models", name))
        return seconds

    with ThreadPoolExecutor(len(learners)) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(fit_one), name) for name in names}
        seconds = {name: fit.result() for name, fit in running.items()}
    train.unpersist()
    test.unpersist()
    return seconds


def compare_on_customers(customers: DataFrame, out: str, seed: int = 42, settings: dict | None = None,
                         fitted: Sequence[str] = ()) -> dict[str, float]:
    """The training job on any customer table (17 customer columns).

    Fits the classifiers (see ``fit_models``) but for those already ``fitted`` under
    ``out``, and writes the comparison and the best model beside them. Returns the
    seconds of each new fit.
    """
    spark = customers.sparkSession
    missing = [name for name in mdl.MODEL_ORDER if name not in fitted]
    seconds = fit_models(customers, out, missing, seed, settings) if missing else {}
    comparison = mdl.evaluate(spark.read.parquet(os.path.join(out, "scored")))
    comparison.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "comparison"))
    mdl.pick_best(spark.read.parquet(os.path.join(out, "comparison"))).write.mode("overwrite").parquet(
        os.path.join(out, "best"))
    return seconds


def _fitted(spark: SparkSession, out: str | None) -> list[str]:
    """Classifiers whose fit under ``out`` is complete: the model is written last."""
    done = [os.path.join(out, "models", name, "metadata") for name in mdl.MODEL_ORDER] if out else []
    return [name for name, path in zip(mdl.MODEL_ORDER, done) if is_directory(spark, path)]


def _finished_run(spark: SparkSession, key: str) -> str | None:
    existing = spark.conf.get(key, None)
    return existing if existing and is_directory(spark, os.path.join(existing, "best")) else None


def model_run(spark: SparkSession, data_dir: str, seed: int = 42, settings: dict | None = None) -> str:
    """The session's latest complete training run for ``data_dir``, training one if needed."""
    key = _run_key(spark, data_dir, {**(settings or {}), "seed": seed})
    return _finished_run(spark, key) or train_and_compare(spark, data_dir, seed=seed, settings=settings)


def single_model_run(spark: SparkSession, data_dir: str, name: str, seed: int = 42, settings: dict | None = None) -> str:
    """A run folder of the session that holds one classifier; only that one is fitted, unless a run has it."""
    key = _run_key(spark, data_dir, {**(settings or {}), "seed": seed})
    out = _finished_run(spark, key)
    if out is None:
        out = spark.conf.get(key + _BEGUN, None) or run_dir(spark, "churn_model_comparison")
        if name not in _fitted(spark, out):
            fit_models(current(spark, data_dir), out, [name], seed, settings)
        spark.conf.set(key + _BEGUN, out)
    return out


def single_model_metrics(spark: SparkSession, data_dir: str, name: str, seed: int = 42,
                         settings: dict | None = None) -> DataFrame:
    """Held-out metrics of one classifier."""
    out = single_model_run(spark, data_dir, name, seed, settings)
    scored = spark.read.parquet(os.path.join(out, "scored", f"model={name}")).withColumn("model", F.lit(name))
    return mdl.evaluate(scored).select(*_COMPARISON_COLUMNS)


def _artifact(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(model_run(spark, data_dir), name))


_COMPARISON_COLUMNS = ["model", "auc", "accuracy", "f1", "test_rows"]


def churn_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, accuracy, weighted F1 and test rows of the three classifiers."""
    return _artifact(spark, data_dir, "comparison").select(*_COMPARISON_COLUMNS)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of the 100-tree, depth-8 forest."""
    return single_model_metrics(spark, data_dir, "random_forest")


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out metrics of the 50-round, depth-6 boosted trees."""
    return single_model_metrics(spark, data_dir, "gradient_boosting")


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's churn probability and prediction for every test customer."""
    return _artifact(spark, data_dir, "scored").select("model", "customer_id", "churned", "probability",
                                                       "prediction")


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each of the 25 inputs in the trained forest."""
    run = single_model_run(spark, data_dir, "random_forest")
    return spark.read.parquet(os.path.join(run, "importances")).select("position", "feature", "importance")


def top_features(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most important inputs, ties by position."""
    order = [F.col("importance").desc(), F.col("position").asc()]
    top = feature_importances(spark, data_dir).orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "feature", "importance")


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison row with the highest held-out AUC."""
    return _artifact(spark, data_dir, "best").select(*_COMPARISON_COLUMNS)


def model_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison as (model, metric, value) rows."""
    return mdl.metrics_long(churn_model_comparison(spark, data_dir))


def model_metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out rows, AUC, accuracy and weighted F1 of each trained model within each category.

    Joins the training run's scored test customers with their (normalised)
    category; one pass reduces them to class counts, from which all metrics come.
    """
    scored = score_customers(spark, data_dir)
    categories = with_normalized_category(current(spark, data_dir, ["category"]))
    by_category = scored.join(categories, "customer_id", "left")
    return m.threshold_summary(by_category, "churned", "probability", 0.5, by=["model", "category"])


def model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out tp, fp, tn, fn per model."""
    return m.confusion_counts(score_customers(spark, data_dir), "churned", "prediction", by=["model"])


def model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted probability against observed churn per probability tenth, per model."""
    return m.calibration_bins(score_customers(spark, data_dir), "churned", "probability", by=["model"])


def model_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How certain each model's held-out AUC is, and whether the best model is really better than the others."""
    aucs = {r["model"]: r["auc"] for r in churn_model_comparison(spark, data_dir).collect()}
    return auc_intervals(score_customers(spark, data_dir), aucs)


# ---------------------------------------------------------------- scoring


def scoring_model_path(out_dir: str) -> str:
    return os.path.join(out_dir, "scoring_model")


def train_scoring_model(spark: SparkSession, data_dir: str, out_dir: str, max_iter: int = 20) -> str:
    """Fit and save the scoring model on all labeled current customers; returns its folder."""
    return fit_scoring_model(current(spark, data_dir), out_dir, max_iter)


def fit_scoring_model(customers: DataFrame, out_dir: str, max_iter: int = 20) -> str:
    """Fit preparation and a logistic model on the labeled ones of ``customers``; save both.

    Returns the folder of the saved PipelineModel (preparation + classifier),
    which scores any table with the behaviour columns once ``model_inputs``
    has derived the features.
    """
    spark = customers.sparkSession
    rows = model_inputs(customers, require_label=True).persist(StorageLevel.MEMORY_AND_DISK)
    prep = fit_preparation(rows)
    train = mdl.training_frame(prep.transform(rows))
    classifier = mdl.fit(mdl.logistic_regression(max_iter), train)
    train.unpersist()
    rows.unpersist()
    pipeline = PipelineModel(stages=[*prep.stages, classifier])
    path = scoring_model_path(out_dir)
    pipeline.write().overwrite().save(path)
    spark.createDataFrame([("logistic_regression", path)], "model STRING, path STRING").write.mode(
        "overwrite").json(os.path.join(out_dir, "scoring_model_info"))
    return path


def batch_churn_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on labeled current customers, score every request, write the scores."""
    out = out_dir or run_dir(spark, "batch_churn_scoring")
    model = PipelineModel.load(train_scoring_model(spark, data_dir, out))
    scores = mdl.score_requests(model, read_score_requests(spark, data_dir))
    scores.write.mode("overwrite").parquet(os.path.join(out, "scores"))
    return spark.read.parquet(os.path.join(out, "scores"))


def retention_targets(spark: SparkSession, data_dir: str, inactive_days: int = 60,
                      out_dir: str | None = None) -> DataFrame:
    """Current customers inactive for more than ``inactive_days``, most likely to churn first.

    A churn model fitted on labeled current customers scores every inactive
    customer (labeled or not) from its current snapshot; the rule-based risk
    is shown beside it. The list is sorted by probability (a distributed
    sort), ties by customer_id; customers with incomplete inputs come last.
    """
    out = out_dir or run_dir(spark, "retention_targets")
    model = PipelineModel.load(train_scoring_model(spark, data_dir, out))
    inactive = current(spark, data_dir).where(F.col("days_since_last_purchase") > inactive_days)
    scored = mdl.score_rows(model, inactive.withColumn("churn_risk", churn_risk_col()),
                            ["customer_id", "days_since_last_purchase", "churn_risk"])
    return scored.orderBy(F.col("churn_probability").desc_nulls_last(), F.col("customer_id"))


DEFAULT_FITTED_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def scoring_model_decay(spark: SparkSession, data_dir: str, fitted_at: dt.datetime = DEFAULT_FITTED_AT,
                        out_dir: str | None = None) -> DataFrame:
    """How well a model fitted at ``fitted_at`` ranks the labeled snapshots of each later arrival month.

    The model sees only records that had arrived by then. A falling AUC says that it
    is time to fit it again.
    """
    delivered = read_customer_records(spark, data_dir)
    known = delivered.where(F.col("ingested_at") <= F.lit(fitted_at))
    model = PipelineModel.load(
        fit_scoring_model(current_customers(known), out_dir or run_dir(spark, "scoring_model_decay")))
    later = delivered.where((F.col("ingested_at") > F.lit(fitted_at)) & F.col("churned").isNotNull())
    months = distinct_records(later).withColumn("arrival_month", F.trunc(utc_date("ingested_at"), "month"))
    scored = mdl.score_rows(model, months, ["arrival_month", "churned"])
    return m.roc_auc(scored, "churned", "churn_probability", by=["arrival_month"]).select(
        "arrival_month", (F.col("positives") + F.col("negatives")).alias("rows"),
        F.col("positives").alias("churned"), "auc",
    )
