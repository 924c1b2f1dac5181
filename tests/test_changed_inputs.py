"""Jobs over inputs that change, land late or lack a class: tables the tests build themselves."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from churnwise.operators import metrics
from churnwise.operators.features import correlation_with_label
from churnwise.plans import modeling, quality, streams
from churnwise.sources.tables import CUSTOMER_RECORDS, table_path


@pytest.fixture
def landed(spark, tmp_path, sf001):
    """Records in random order over three files, one of them landed with an old modification time."""
    source = spark.read.parquet(table_path(sf001, CUSTOMER_RECORDS))
    folder = table_path(str(tmp_path / "data"), CUSTOMER_RECORDS)
    source.repartition(3, F.rand(1)).write.parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    os.utime(os.path.join(folder, files[1]), (1_000_000_000, 1_000_000_000))
    return str(tmp_path / "data"), source


def test_streams_read_every_record_in_any_order(spark, landed):
    data_dir, source = landed
    records = source.select("record_id").distinct().count()
    assert streams.streaming_dedup_records(spark, data_dir).count() == records
    hours = streams.streaming_arrivals_per_hour(spark, data_dir)
    assert hours.agg(F.sum(F.col("records") + F.col("late_records"))).first()[0] == records


def test_changed_records_mean_a_new_training_run(spark, tmp_path, sf001):
    settings = {"trees": 2, "forest_depth": 2, "rounds": 1, "boost_depth": 2, "max_iter": 2}
    source = spark.read.parquet(table_path(sf001, CUSTOMER_RECORDS))
    path = table_path(str(tmp_path), CUSTOMER_RECORDS)
    source.write.parquet(path)
    first = modeling.model_run(spark, str(tmp_path), settings=settings)
    assert modeling.model_run(spark, str(tmp_path), settings=settings) == first
    source.where("record_id % 2 = 0").write.mode("overwrite").parquet(path)
    assert modeling.model_run(spark, str(tmp_path), settings=settings) != first


def test_auc_without_known_labels_or_with_one_class(spark):
    none = spark.createDataFrame([(None, 0.1), (None, 0.2)], "label INT, score DOUBLE")
    row = metrics.roc_auc(none, "label", "score").first()
    assert (row["positives"], row["negatives"], row["auc"]) == (0, 0, None)
    one = spark.createDataFrame([(1, 0.1), (1, 0.2)], "label INT, score DOUBLE")
    row = metrics.roc_auc(one, "label", "score").first()
    assert (row["positives"], row["negatives"], row["auc"]) == (2, 0, None)


def test_correlation_with_a_constant_is_null(spark):
    rows = spark.createDataFrame([(1.0, 2.0, 0), (1.0, 3.0, 1), (1.0, 5.0, 1)], "a DOUBLE, b DOUBLE, churned INT")
    found = {r["feature"]: r for r in correlation_with_label(rows, ["a", "b"]).collect()}
    assert found["a"]["correlation"] is None and found["a"]["n"] == 3
    assert found["b"]["correlation"] == pytest.approx(0.7559289)


def test_profile_shows_the_table_as_stored(spark, tmp_path, sf001):
    source = spark.read.parquet(table_path(sf001, CUSTOMER_RECORDS))
    changed = source.withColumn("age", F.col("age").cast("long")).withColumn("added", F.lit("x"))
    changed.write.parquet(table_path(str(tmp_path), CUSTOMER_RECORDS))
    text = str([r.asDict() for r in quality.table_profile(spark, str(tmp_path)).collect()])
    assert "added" in text and "bigint" in text.lower()


def test_restarted_scoring_keeps_its_model(spark, tmp_path, sf001):
    out = str(tmp_path / "out")
    first = streams.streaming_churn_scoring(spark, sf001, out).count()
    before = {f: os.path.getmtime(os.path.join(out, "scoring_model", f)) for f in os.listdir(out + "/scoring_model")}
    assert streams.streaming_churn_scoring(spark, sf001, out).count() == first
    assert before == {f: os.path.getmtime(os.path.join(out, "scoring_model", f)) for f in before}
