"""Readers for the raw inputs, always with a declared schema.

Each reader takes the folder that holds the tables (one Parquet dataset per
table, ``<folder>/<table>.parquet``) or a direct path. Column pruning and filter
pushdown reach the Parquet scan because nothing here materialises the data.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnwise.schema import CSV_LINE_SCHEMA, RECORD_SCHEMA, REQUEST_SCHEMA, SCORE_LOG_SCHEMA, SIGNUP_SCHEMA

CUSTOMER_RECORDS = "customer_records"
CUSTOMER_CSV_LINES = "customer_csv_lines"
SCORE_REQUESTS = "score_requests"
SCORE_LOG = "score_log"
CUSTOMER_SIGNUPS = "customer_signups"


def table_path(data_dir: str, table: str) -> str:
    """Path of ``table`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer snapshots as delivered (20 columns, copies included)."""
    return spark.read.schema(RECORD_SCHEMA).parquet(table_path(data_dir, CUSTOMER_RECORDS))


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring requests: id, customer, 15 behaviour columns, request time."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(data_dir, SCORE_REQUESTS))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical lines of landed customer CSV files."""
    return spark.read.schema(CSV_LINE_SCHEMA).parquet(table_path(data_dir, CUSTOMER_CSV_LINES))


def read_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the scoring job wrote each score."""
    return spark.read.schema(SCORE_LOG_SCHEMA).parquet(table_path(data_dir, SCORE_LOG))


def read_customer_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """When customers opened their accounts."""
    return spark.read.schema(SIGNUP_SCHEMA).parquet(table_path(data_dir, CUSTOMER_SIGNUPS))
