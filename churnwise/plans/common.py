"""Shared inputs of the query plans, and the SQL that states them.

The ``*_SQL`` constants in the plan modules describe the same results in plain
SQL over tables registered under their names (customer_records,
score_requests, customer_csv_lines). The test suite runs them on an
independent engine and compares.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators.snapshots import current_customers
from churnwise.sources.tables import read_customer_records

# Current customers: per customer_id the snapshot with the latest updated_at,
# ties to the larger record_id. Copies of a record are identical, so they need
# no separate removal.
CURRENT_CUSTOMERS_SQL = """
WITH current_snapshots AS (
    SELECT * EXCLUDE (ingested_at) FROM customer_records
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, record_id DESC) = 1
),
current_customers AS (
    SELECT * EXCLUDE (record_id, updated_at) FROM current_snapshots
),
labeled_customers AS (
    SELECT * FROM current_customers WHERE churned IS NOT NULL
)
"""

# The churn-risk rule in integer tenths.
RISK_SQL = """(
    (CASE WHEN days_since_last_purchase > 90 THEN 3 ELSE 0 END
     + CASE WHEN rating <= 2 THEN 3 ELSE 0 END
     + CASE WHEN returns > 5 THEN 2 ELSE 0 END
     + CASE WHEN total_past_purchases < 5 THEN 2 ELSE 0 END)::DOUBLE / 10
)"""


def round_half_up_sql(expr: str, digits: int) -> str:
    """Half-up rounding of a double on its shortest decimal text, as Spark's round does."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 18), {digits})::DOUBLE"


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_customer_records(spark, data_dir)


def current(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current customers from the raw records in ``data_dir``: customer_id and
    ``columns`` (default all 17 customer columns)."""
    return current_customers(read_customer_records(spark, data_dir), columns)


def labeled(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current customers whose churn outcome is known."""
    columns = None if columns is None else [*columns, "churned"]
    return current(spark, data_dir, columns).where("churned IS NOT NULL")


# Inputs of the churn-risk rule and of the engagement score.
RISK_INPUTS = ["days_since_last_purchase", "rating", "returns", "total_past_purchases"]
ENGAGEMENT_INPUTS = ["total_past_purchases", "rating", "days_since_last_purchase", "review_length", "returns"]
