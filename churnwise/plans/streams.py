"""Streaming queries: each runs its continuous job over everything that has
landed (an available-now trigger), then returns the job's result table.

Run with a processing-time trigger instead (the jobs' ``available_now=False``)
they keep running and pick up new files as they land; restarting with the
same checkpoint continues without loss or double counting.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from churnwise.plans.modeling import scoring_model_path, train_scoring_model
from churnwise.schema import RECORD_SCHEMA, SNAPSHOT_COLUMNS
from churnwise.storage import is_directory, run_dir
from churnwise.streaming import jobs
from churnwise.streaming.sources import csv_line_stream, record_stream, request_stream, score_log_stream


def await_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def _folders(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or run_dir(spark, job)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def streaming_dedup_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each delivered record once, from the record stream."""
    out, checkpoint = _folders(spark, "streaming_dedup_records", out_dir)
    await_completion(jobs.dedup_records(record_stream(spark, data_dir), out, checkpoint))
    return jobs.read_unseen(spark, out, RECORD_SCHEMA)


def streaming_latest_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current customer table kept up to date from the record stream."""
    out, checkpoint = _folders(spark, "streaming_latest_snapshot", out_dir)
    await_completion(jobs.latest_snapshots(record_stream(spark, data_dir), out, checkpoint))
    return jobs.read_latest_snapshots(spark, out)


def streaming_churn_by_category(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running churn counts per category over every distinct streamed record."""
    out, checkpoint = _folders(spark, "streaming_churn_by_category", out_dir)
    await_completion(jobs.churn_by_category(record_stream(spark, data_dir), out, checkpoint))
    return jobs.read_churn_by_category(spark, out)


def streaming_arrivals_per_hour(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """On-time and late snapshots per event-time hour from the record stream."""
    out, checkpoint = _folders(spark, "streaming_arrivals_per_hour", out_dir)
    await_completion(jobs.arrivals_per_hour(record_stream(spark, data_dir), out, checkpoint))
    return jobs.read_arrivals(spark, out)


def streaming_csv_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid customer rows of landed CSV lines, parsed continuously."""
    out, checkpoint = _folders(spark, "streaming_csv_ingest", out_dir)
    await_completion(jobs.csv_ingest(csv_line_stream(spark, data_dir), out, checkpoint))
    return jobs.read_ingested(spark, out)


def streaming_churn_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            model_dir: str | None = None) -> DataFrame:
    """Score the request stream with a model fitted beforehand on labeled customers.

    ``model_dir`` names a saved scoring PipelineModel; without it one is fitted
    first (as the batch scoring job does) and saved next to the output. A restart
    finds that model again, so that one output holds the scores of one model.
    """
    base = out_dir or run_dir(spark, "streaming_churn_scoring")
    model_path = model_dir or scoring_model_path(base)
    if not model_dir and not is_directory(spark, os.path.join(model_path, "stages")):
        train_scoring_model(spark, data_dir, base)
    model = PipelineModel.load(model_path)
    out, checkpoint = os.path.join(base, "output"), os.path.join(base, "checkpoint")
    await_completion(jobs.churn_scoring(request_stream(spark, data_dir), model, out, checkpoint))
    return spark.read.schema(
        "request_id BIGINT, customer_id STRING, churn_probability DOUBLE, prediction INT").parquet(out)


def unscored_request_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests that got no score within an hour, from the request stream and the scoring job's log."""
    out, checkpoint = _folders(spark, "unscored_request_alerts", out_dir)
    await_completion(
        jobs.unscored_requests(request_stream(spark, data_dir), score_log_stream(spark, data_dir), out, checkpoint)
    )
    return jobs.read_overdue(spark, out)


UNSCORED_REQUEST_ALERTS_SQL = """
WITH present AS (
    SELECT greatest((SELECT max(requested_at) FROM score_requests), (SELECT max(scored_at) FROM score_log)) AS now
), first_scores AS (
    SELECT request_id, min(scored_at) AS scored_at FROM score_log GROUP BY request_id
)
SELECT DISTINCT request_id, customer_id, requested_at, scored_at
FROM score_requests LEFT JOIN first_scores USING (request_id), present
WHERE (scored_at IS NULL OR scored_at > requested_at + INTERVAL 60 MINUTE)
      AND requested_at + INTERVAL 60 MINUTE < now
"""

STREAMING_DEDUP_RECORDS_SQL = "SELECT DISTINCT * FROM customer_records\n"

STREAMING_LATEST_SNAPSHOT_SQL = f"""
SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM customer_records
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, record_id DESC) = 1
"""

STREAMING_CHURN_BY_CATEGORY_SQL = """
WITH u AS (SELECT DISTINCT * FROM customer_records)
SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS category, count(*)::BIGINT AS records,
       count(churned)::BIGINT AS labeled, (count(*) FILTER (WHERE churned = 1))::BIGINT AS churned,
       (count(*) FILTER (WHERE churned = 1))::DOUBLE / nullif(count(churned), 0) AS churn_rate
FROM u GROUP BY 1
"""

STREAMING_ARRIVALS_PER_HOUR_SQL = """
WITH u AS (SELECT DISTINCT record_id, updated_at, ingested_at FROM customer_records)
SELECT date_trunc('hour', updated_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       (count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(updated_at) <= 24 * 3600000000))::BIGINT AS records,
       (count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(updated_at) > 24 * 3600000000))::BIGINT
           AS late_records
FROM u GROUP BY 1
"""
