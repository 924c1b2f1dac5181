"""Data-quality and history queries over the raw records and requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.features import normalize_text
from churnwise.operators import quality as q
from churnwise.operators.snapshots import current_customers, customers_as_of as as_of_table
from churnwise.plans.common import CURRENT_CUSTOMERS_SQL, records
from churnwise.schema import RECORD_COLUMNS, SNAPSHOT_COLUMNS
from churnwise.sources.tables import CUSTOMER_RECORDS, read_score_requests, table_path

_CATEGORY_SQL = "lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))"


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and column layout of the raw customer records, as stored rather than as declared."""
    return q.table_profile(spark.read.parquet(table_path(data_dir, CUSTOMER_RECORDS)))


def record_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness and exact cardinality of every raw record column."""
    return q.column_quality(records(spark, data_dir))


RECORD_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"count(DISTINCT {c})::BIGINT AS distinct_values FROM customer_records\n"
    for c in RECORD_COLUMNS
)


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered rows, customers with several snapshots, customers with a tied latest snapshot."""
    return q.duplicate_summary(records(spark, data_dir))


DUPLICATE_RECORD_REPORT_SQL = """
WITH per_customer AS (
    SELECT customer_id, count(DISTINCT record_id) AS n_records, max(updated_at) AS latest
    FROM customer_records GROUP BY customer_id
), tied AS (
    SELECT r.customer_id FROM customer_records r JOIN per_customer p
      ON r.customer_id = p.customer_id AND r.updated_at = p.latest
    GROUP BY r.customer_id HAVING count(DISTINCT r.record_id) >= 2
)
SELECT (SELECT count(*) FROM customer_records)::BIGINT AS rows,
       (SELECT count(DISTINCT record_id) FROM customer_records)::BIGINT AS distinct_records,
       ((SELECT count(*) FROM customer_records) - (SELECT count(DISTINCT record_id) FROM customer_records))::BIGINT
           AS redelivered_rows,
       (SELECT count(*) FROM per_customer)::BIGINT AS customers,
       (SELECT count(*) FROM per_customer WHERE n_records >= 2)::BIGINT AS multi_snapshot_customers,
       (SELECT count(*) FROM tied)::BIGINT AS tied_latest_customers
"""


def churn_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often labels change between consecutive snapshots of a customer."""
    return q.label_transitions(records(spark, data_dir))


CHURN_TRANSITIONS_SQL = """
WITH unique_records AS (SELECT DISTINCT record_id, customer_id, updated_at, churned FROM customer_records
                        WHERE churned IS NOT NULL),
pairs AS (
    SELECT customer_id, lag(churned) OVER (PARTITION BY customer_id ORDER BY updated_at, record_id) AS from_churned,
           churned AS to_churned,
           row_number() OVER (PARTITION BY customer_id ORDER BY updated_at, record_id) AS pos
    FROM unique_records
)
SELECT from_churned, to_churned, count(*)::BIGINT AS transitions, count(DISTINCT customer_id)::BIGINT AS customers
FROM pairs WHERE pos > 1 GROUP BY 1, 2
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: records, records over a day late and the largest delay in hours."""
    return q.late_arrivals(records(spark, data_dir))


LATE_ARRIVAL_REPORT_SQL = """
WITH u AS (SELECT DISTINCT record_id, updated_at, ingested_at FROM customer_records),
d AS (SELECT (ingested_at AT TIME ZONE 'UTC')::DATE AS arrival_date,
             epoch_us(ingested_at) - epoch_us(updated_at) AS delay FROM u)
SELECT arrival_date, count(*)::BIGINT AS records,
       (count(*) FILTER (WHERE delay > 24 * 3600000000))::BIGINT AS late_records,
       max(delay) / 3600000000.0 AS max_delay_hours
FROM d GROUP BY 1
"""


def monthly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate of snapshots per UTC calendar month of snapshot time."""
    return q.monthly_trend(records(spark, data_dir))


MONTHLY_CHURN_TREND_SQL = """
WITH u AS (SELECT DISTINCT record_id, customer_id, updated_at, churned FROM customer_records)
SELECT date_trunc('month', (updated_at AT TIME ZONE 'UTC'))::DATE AS month, count(*)::BIGINT AS records,
       count(churned)::BIGINT AS labeled, (count(*) FILTER (WHERE churned = 1))::BIGINT AS churned,
       (count(*) FILTER (WHERE churned = 1))::DOUBLE / nullif(count(churned), 0) AS churn_rate,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM u GROUP BY 1
"""


def cold_start_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score requests for customers without any snapshot."""
    return q.unknown_customers(read_score_requests(spark, data_dir), records(spark, data_dir))


COLD_START_REQUESTS_SQL = """
SELECT request_id, customer_id, requested_at FROM score_requests
WHERE customer_id NOT IN (SELECT customer_id FROM customer_records)
"""

DRIFT_INPUTS = ["category", "gender", "device", "payment_method", "is_member", "discount_used"]


def score_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability of categorical inputs: current customers against requests."""
    inputs = {c: (normalize_text(c) if c == "category" else F.col(c)) for c in DRIFT_INPUTS}
    expected = current_customers(records(spark, data_dir), DRIFT_INPUTS)
    actual = read_score_requests(spark, data_dir)
    return q.population_stability(expected, actual, inputs)


SCORE_INPUT_DRIFT_SQL = CURRENT_CUSTOMERS_SQL + ", long AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS input, {_CATEGORY_SQL if c == 'category' else c}::VARCHAR AS value, 'e' AS side "
    f"FROM current_customers UNION ALL SELECT '{c}', {_CATEGORY_SQL if c == 'category' else c}::VARCHAR, 'a' "
    f"FROM score_requests"
    for c in DRIFT_INPUTS
) + """
), counts AS (
    SELECT input, value, count(*) FILTER (WHERE side = 'e') AS ne, count(*) FILTER (WHERE side = 'a') AS na
    FROM long GROUP BY input, value
), shares AS (
    SELECT input,
           CASE WHEN ne > 0 THEN ne / sum(ne) OVER (PARTITION BY input)::DOUBLE ELSE 0.0001 END AS e,
           CASE WHEN na > 0 THEN na / sum(na) OVER (PARTITION BY input)::DOUBLE ELSE 0.0001 END AS a
    FROM counts
)
SELECT input, count(*)::BIGINT AS values, sum((a - e) * ln(a / e)) AS psi FROM shares GROUP BY input
"""

DEFAULT_AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def customers_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The customer table as it stood at ``as_of``."""
    return as_of_table(records(spark, data_dir), as_of)


CUSTOMERS_AS_OF_SQL = f"""
SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM customer_records
WHERE updated_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, record_id DESC) = 1
"""
