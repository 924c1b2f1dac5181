"""Streaming jobs: final tables equal their batch counterparts, and a job
stopped and restarted on the same checkpoint loses and repeats nothing."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from churnwise.functions.features import normalize_text
from churnwise.operators.models import score_requests
from churnwise.operators.quality import MICROS_PER_HOUR, utc_hour
from churnwise.operators.snapshots import current_snapshots
from churnwise.plans import ingest, streams
from churnwise.plans.modeling import train_scoring_model
from churnwise.sources.tables import read_csv_lines, read_customer_records, read_score_log, read_score_requests
from churnwise.streaming import jobs, sources
from churnwise.streaming.sources import request_stream, score_log_stream
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck


@pytest.fixture(autouse=True)
def one_file_a_batch(monkeypatch):
    monkeypatch.setattr(sources, "BATCH_BYTES", 1)


def same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def batch_category_counts(records):
    distinct = records.distinct().select(normalize_text("category").alias("category"), "churned")
    return distinct.groupBy("category").agg(
        F.count("*").alias("records"), F.count("churned").alias("labeled"),
        F.count_if(F.col("churned") == 1).alias("churned"),
    ).withColumn("churn_rate", F.try_divide(F.col("churned").cast("double"), F.col("labeled")))


def batch_arrivals(records):
    distinct = records.distinct()
    delay = F.unix_micros("ingested_at") - F.unix_micros("updated_at")
    return distinct.groupBy(utc_hour("updated_at").alias("window_start")).agg(
        F.count_if(delay <= 24 * MICROS_PER_HOUR).alias("records"),
        F.count_if(delay > 24 * MICROS_PER_HOUR).alias("late_records"),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_record_streams_equal_batch(spark, scale):
    d = data_dir(scale)
    records = read_customer_records(spark, d)
    same(streams.streaming_dedup_records(spark, d), records.distinct())
    same(streams.streaming_latest_snapshot(spark, d), current_snapshots(records))
    same(streams.streaming_churn_by_category(spark, d), batch_category_counts(records))
    arrivals = streams.streaming_arrivals_per_hour(spark, d)
    same(arrivals, batch_arrivals(records))
    total = arrivals.agg(F.sum("records") + F.sum("late_records")).first()[0]
    assert total == records.select("record_id").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_stream_equals_batch(spark, scale):
    d = data_dir(scale)
    same(streams.streaming_csv_ingest(spark, d), ingest.load_customer_csv(spark, d))


def test_scoring_stream_equals_batch(spark, sf001, tmp_path):
    model_dir = train_scoring_model(spark, sf001, str(tmp_path / "model"))
    streamed = streams.streaming_churn_scoring(spark, sf001, str(tmp_path / "run"), model_dir=model_dir)
    batch = score_requests(PipelineModel.load(model_dir), read_score_requests(spark, sf001))
    same(streamed, batch)
    assert streamed.select("request_id").distinct().count() == read_score_requests(spark, sf001).count()


def _land(df, folder, name):
    # Each landed file is written on its own, so files arrive one after another.
    tmp = folder + "_staging_" + name
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(tmp, part), os.path.join(folder, name + ".parquet"))
    time.sleep(1.1)


def test_record_streams_restart(spark, tmp_path):
    records = read_customer_records(spark, data_dir("sf0.001"))
    landing = str(tmp_path / "landing")
    table_dir = os.path.join(landing, "customer_records.parquet")
    thirds = records.withColumn("_t", F.ntile(3).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("ingested_at", "record_id")))
    for k in (1, 2):
        _land(thirds.where(F.col("_t") == k).drop("_t"), table_dir, f"part{k}")
    runs = {}
    for name, job in [("dedup", streams.streaming_dedup_records), ("latest", streams.streaming_latest_snapshot),
                      ("category", streams.streaming_churn_by_category),
                      ("arrivals", streams.streaming_arrivals_per_hour)]:
        out = str(tmp_path / name)
        job(spark, landing, out)
        runs[name] = (job, out)
    _land(thirds.where(F.col("_t") == 3).drop("_t"), table_dir, "part3")
    results = {name: job(spark, landing, out) for name, (job, out) in runs.items()}
    same(results["dedup"], records.distinct())
    same(results["latest"], current_snapshots(records))
    same(results["category"], batch_category_counts(records))
    same(results["arrivals"], batch_arrivals(records))


@pytest.mark.parametrize("compact_every", [jobs.COMPACT_EVERY, 2])
def test_csv_stream_restart_and_late_retry(spark, tmp_path, monkeypatch, compact_every):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", compact_every)
    lines = read_csv_lines(spark, data_dir("sf0.01"))
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    originals = [f for f in files if not f.endswith("_retry.csv")]
    retries = [f for f in files if f.endswith("_retry.csv")]
    assert retries
    landing = str(tmp_path / "landing")
    folder = os.path.join(landing, "customer_csv_lines.parquet")
    # Originals land first, one file per micro-batch; the retries land after a restart.
    for i, f in enumerate(originals):
        _land(lines.where(F.col("file_name") == f), folder, f"orig{i:03d}")
    out = str(tmp_path / "run")
    streams.streaming_csv_ingest(spark, landing, out)
    for i, f in enumerate(retries):
        _land(lines.where(F.col("file_name") == f), folder, f"retry{i:03d}")
    result = streams.streaming_csv_ingest(spark, landing, out)
    same(result, ingest.load_customer_csv(spark, data_dir("sf0.01")))


def test_compaction_keeps_the_table(spark, tmp_path):
    records = read_customer_records(spark, data_dir("sf0.001"))
    landing = str(tmp_path / "landing")
    folder = os.path.join(landing, "customer_records.parquet")
    halves = records.withColumn("_h", (F.col("record_id") % 2).cast("int"))
    _land(halves.where("_h = 0").drop("_h"), folder, "a")
    out = str(tmp_path / "run")
    streams.streaming_latest_snapshot(spark, landing, out)
    assert jobs.compact_latest_snapshots(spark, out + "/output") is not None
    _land(halves.where("_h = 1").drop("_h"), folder, "b")
    same(streams.streaming_latest_snapshot(spark, landing, out), current_snapshots(records))


def test_job_compacts_its_change_sets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    records = read_customer_records(spark, data_dir("sf0.001"))
    landing, out = str(tmp_path / "landing"), str(tmp_path / "run")
    for k in range(5):
        part = records.where(F.col("record_id") % 5 == k)
        _land(part, os.path.join(landing, "customer_records.parquet"), f"part{k}")
    same(streams.streaming_latest_snapshot(spark, landing, out), current_snapshots(records))
    bases = jobs.committed_batch_ids(spark, out + "/output/base")
    assert [b for b, _ in bases] == [1, 3]
    assert len(jobs.committed_batch_ids(spark, out + "/output/changes", after=bases[-1][0])) == 1


def test_a_backlog_of_small_files_takes_few_batches(spark, tmp_path, monkeypatch):
    records = read_customer_records(spark, data_dir("sf0.001"))
    folder = tmp_path / "customer_records.parquet"
    records.repartition(12).write.parquet(str(folder))
    size = sum(f.stat().st_size for f in folder.glob("*.parquet"))
    monkeypatch.setattr(sources, "BATCH_BYTES", size // 2)
    same(streams.streaming_latest_snapshot(spark, str(tmp_path), str(tmp_path / "run")), current_snapshots(records))
    assert 2 <= len(jobs.committed_batches(spark, str(tmp_path / "run/output/changes"))) <= 3


def test_long_streams_read_few_folders_and_survive_a_replay(spark, tmp_path, monkeypatch):
    """Seven batches that repeat earlier records; the last one runs again as after a failure before its commit."""
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    looked_up, seen_in_week = [], jobs._seen_in_week
    monkeypatch.setattr(jobs, "_seen_in_week", lambda *a: looked_up.append(seen_in_week(*a)) or looked_up[-1])
    records = read_customer_records(spark, data_dir("sf0.001")).where("updated_at < '2024-01-29'").cache()
    landing = str(tmp_path / "landing")
    for k in range(7):
        part = records.where((F.col("record_id") % 7 == k) | (F.col("record_id") % 7 == k // 2))
        _land(part, os.path.join(landing, "customer_records.parquet"), f"part{k}")
    for job, expected in [(streams.streaming_dedup_records, records.distinct()),
                          (streams.streaming_churn_by_category, batch_category_counts(records)),
                          (streams.streaming_arrivals_per_hour, batch_arrivals(records))]:
        out = str(tmp_path / job.__name__)
        same(job(spark, landing, out), expected)
        for name in ("6", ".6.crc"):
            os.remove(os.path.join(out, "checkpoint", "commits", name))
        same(job(spark, landing, out), expected)
    assert len(looked_up) > 60 and max(map(len, looked_up)) <= 2
    records.unpersist()


def test_scoring_stream_restart(spark, sf001, tmp_path):
    requests = read_score_requests(spark, sf001)
    landing = str(tmp_path / "landing")
    folder = os.path.join(landing, "score_requests.parquet")
    parity = (F.col("request_id") % 2).cast("int")
    _land(requests.where(parity == 0), folder, "a")
    model_dir = train_scoring_model(spark, sf001, str(tmp_path / "model"))
    out = str(tmp_path / "run")
    streams.streaming_churn_scoring(spark, landing, out, model_dir=model_dir)
    _land(requests.where(parity == 1), folder, "b")
    streamed = streams.streaming_churn_scoring(spark, landing, out, model_dir=model_dir)
    assert streamed.count() == requests.count()
    assert streamed.select("request_id").distinct().count() == requests.count()
    same(streamed, score_requests(PipelineModel.load(model_dir), requests))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_overdue_requests_match_sql(spark, scale):
    assert_same_rows(streams.unscored_request_alerts(spark, data_dir(scale)), duck(scale), streams.UNSCORED_REQUEST_ALERTS_SQL)


def test_overdue_requests_in_any_order_and_after_a_restart(spark, sf001, tmp_path):
    """Files of both tables land mixed and in two goes; the change sets are folded every other batch."""
    requests, log = read_score_requests(spark, sf001), read_score_log(spark, sf001)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for go in (1, 0):
        for table, name in ((requests, "score_requests"), (log, "score_log")):
            own = table.where(F.pmod(F.xxhash64(F.col(table.columns[0])), F.lit(2)) == go)
            own.repartition(3).write.mode("append").parquet(str(tmp_path / f"{name}.parquet"))
        both = request_stream(spark, str(tmp_path)), score_log_stream(spark, str(tmp_path))
        streams.await_completion(jobs.unscored_requests(*both, out, checkpoint, compact_every=2))
    assert_same_rows(jobs.read_overdue(spark, out), duck("sf0.01"), streams.UNSCORED_REQUEST_ALERTS_SQL)
    base = jobs.committed_batches(spark, out + "/base")[-1]
    assert spark.read.parquet(base).count() < requests.count() / 2
