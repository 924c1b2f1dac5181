"""Feature queries: the 29-column feature table and how each model input
relates to the churn label."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators.features import correlation_with_label, engineer_features, means_by_label
from churnwise.plans.common import CURRENT_CUSTOMERS_SQL, current, labeled, round_half_up_sql
from churnwise.schema import CUSTOMER_COLUMNS, FEATURE_COLUMNS, NUMERIC_INPUTS
from churnwise.storage import run_dir


def customer_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current customers with the twelve features, written as Parquet and read back."""
    table = engineer_features(current(spark, data_dir))
    target = out_dir or os.path.join(run_dir(spark, "customer_feature_table"), "features")
    table.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select(*CUSTOMER_COLUMNS, *FEATURE_COLUMNS)


# The twelve features in SQL, with Spark's half-up rounding.
FEATURES_SQL = {
    "spend_per_item": round_half_up_sql("purchase_amount / nullif(quantity, 0)", 2),
    "return_rate": round_half_up_sql("returns / nullif(total_past_purchases::BIGINT + 1, 0)", 4),
    "is_high_spender": "(CASE WHEN purchase_amount > 100 THEN 1 ELSE 0 END)::INT",
    "is_inactive": "(CASE WHEN days_since_last_purchase > 90 THEN 1 ELSE 0 END)::INT",
    "is_low_rating": "(CASE WHEN rating <= 2 THEN 1 ELSE 0 END)::INT",
    "is_frequent_buyer": "(CASE WHEN total_past_purchases > 20 THEN 1 ELSE 0 END)::INT",
    "is_high_returner": "(CASE WHEN returns > 5 THEN 1 ELSE 0 END)::INT",
    "engagement_score": round_half_up_sql(
        "total_past_purchases * 0.3::DOUBLE + rating * 0.3::DOUBLE"
        " + (365 - days_since_last_purchase::BIGINT) * 0.01::DOUBLE"
        " + review_length * 0.01::DOUBLE - returns * 0.5::DOUBLE", 2),
    "purchase_year": "year(purchase_date)::INT",
    "purchase_month": "month(purchase_date)::INT",
    "purchase_day": "(dayofweek(purchase_date) + 1)::INT",
    "log_purchase": round_half_up_sql("CASE WHEN purchase_amount + 1 > 0 THEN ln(purchase_amount + 1) END", 4),
}

FEATURE_TABLE_CTE = CURRENT_CUSTOMERS_SQL + ", feature_table AS (SELECT " + ", ".join(
    [*CUSTOMER_COLUMNS, *[f"{expr} AS {name}" for name, expr in FEATURES_SQL.items()]]
) + " FROM current_customers)\n"

CUSTOMER_FEATURE_TABLE_SQL = FEATURE_TABLE_CTE + "SELECT * FROM feature_table\n"


def feature_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric model input with the label."""
    return correlation_with_label(engineer_features(labeled(spark, data_dir)), NUMERIC_INPUTS)


FEATURE_LABEL_CORRELATION_SQL = FEATURE_TABLE_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count({c})::BIGINT AS n, corr({c}::DOUBLE, churned::DOUBLE) AS correlation "
    f"FROM feature_table WHERE churned IS NOT NULL\n"
    for c in NUMERIC_INPUTS
)


def feature_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each numeric model input for churned and retained customers."""
    return means_by_label(engineer_features(labeled(spark, data_dir)), NUMERIC_INPUTS)


FEATURE_MEANS_BY_LABEL_SQL = FEATURE_TABLE_CTE + "\nUNION ALL\n".join(
    f"SELECT churned, '{c}' AS feature, count({c})::BIGINT AS n, avg({c}::DOUBLE) AS mean "
    f"FROM feature_table WHERE churned IS NOT NULL GROUP BY churned\n"
    for c in NUMERIC_INPUTS
)
