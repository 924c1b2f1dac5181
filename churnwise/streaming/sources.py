"""Streaming readers of the raw tables, always with the declared schema.

A table is either a folder of Parquet files (files landing over time, read in
arrival order) or a single Parquet file inside the data folder, which is then
streamed through a file-name filter on that folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnwise.schema import CSV_LINE_SCHEMA, RECORD_SCHEMA, REQUEST_SCHEMA, SCORE_LOG_SCHEMA
from churnwise.sources.tables import CUSTOMER_CSV_LINES, CUSTOMER_RECORDS, SCORE_LOG, SCORE_REQUESTS, table_path
from churnwise.storage import is_directory


#: A micro-batch takes as many files as hold about so much, at least one.
BATCH_BYTES = 512 << 20


def read_table_stream(spark: SparkSession, data_dir: str, table: str, schema: StructType) -> DataFrame:
    """Stream ``table`` from ``data_dir``, oldest files first, a bounded volume per micro-batch.

    Every batch has costs of its own, so a backlog of many small files is caught up
    with in few batches.
    """
    path = table_path(data_dir, table)
    # A file may land long after newer ones; by default the reader skips files a week behind the newest.
    reader = (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .option("maxFileAge", "36500d")
    )
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)


def record_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, CUSTOMER_RECORDS, RECORD_SCHEMA)


def request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, SCORE_REQUESTS, REQUEST_SCHEMA)


def csv_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, CUSTOMER_CSV_LINES, CSV_LINE_SCHEMA)


def score_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_stream(spark, data_dir, SCORE_LOG, SCORE_LOG_SCHEMA)
