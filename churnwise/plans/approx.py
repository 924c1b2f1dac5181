"""Approximate summaries: distinct customers, spend quantiles, a binned AUC and
the customers that hold a large share of all records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.features import engagement_score, normalize_text
from churnwise.operators import approx
from churnwise.operators.profiles import with_normalized_category
from churnwise.plans.common import ENGAGEMENT_INPUTS, current, labeled, records


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per normalised category over all records."""
    raw = records(spark, data_dir).select(normalize_text("category").alias("category"), "customer_id")
    return approx.approx_distinct(raw, ["category"], "customer_id", alias="distinct_customers")


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of purchase amount per category."""
    customers = with_normalized_category(current(spark, data_dir, ["category", "purchase_amount"]))
    return approx.approx_quantiles(customers, ["category"], "purchase_amount", [0.5, 0.9, 0.99],
                                   ["p50", "p90", "p99"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC of low engagement (negated engagement score) as a churn signal."""
    scored = labeled(spark, data_dir, ENGAGEMENT_INPUTS).select("churned", (-engagement_score()).alias("score"))
    return approx.binned_roc_auc(scored.where(F.col("score").isNotNull()), "churned", "score")


def frequent_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with more than 1 % of all distinct records, and their record counts."""
    raw = records(spark, data_dir).select("customer_id", "record_id")
    return approx.heavy_hitters(raw, "customer_id", "record_id", share=0.01)
