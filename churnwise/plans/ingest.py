"""Getting customer data in and out: landed CSV, the current customer table and
CSV export."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from churnwise.plans.common import CURRENT_CUSTOMERS_SQL, current
from churnwise.schema import CUSTOMER_COLUMNS, SNAPSHOT_COLUMNS
from churnwise.sources import customer_csv as csv
from churnwise.sources.current_table import CurrentCustomerTable
from churnwise.sources.tables import read_csv_lines, read_customer_records
from churnwise.storage import run_dir


def load_customer_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse landed CSV lines: write valid rows as a typed table, quarantine the rest.

    Returns the written customer rows (file_name, line_no, 17 typed columns).
    """
    target = out_dir or run_dir(spark, "load_customer_csv")
    classified = csv.classify_lines(read_csv_lines(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        csv.valid_rows(classified).write.mode("overwrite").parquet(os.path.join(target, "customers"))
        csv.quarantined_rows(classified).write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
    finally:
        classified.unpersist()
    return spark.read.parquet(os.path.join(target, "customers"))


def csv_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, ignored flag, skipped, valid and rejected counts."""
    return csv.rejection_summary(csv.classify_lines(read_csv_lines(spark, data_dir)))


def export_customer_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write current customers as headered CSV and return the files read back."""
    target = out_dir or os.path.join(run_dir(spark, "export_customer_csv"), "csv")
    csv.write_customers_csv(current(spark, data_dir), target)
    return csv.read_customers_csv(spark, target)


def current_customer_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the arriving records into the current customer table and return it.

    The table is versioned under ``table_dir``; each merge writes a complete
    new version, so a stopped run leaves the last committed version intact and
    a rerun merges again to the same result.
    """
    table = CurrentCustomerTable(spark, table_dir or run_dir(spark, "current_customer_table"))
    table.merge(read_customer_records(spark, data_dir))
    return table.read()


CURRENT_CUSTOMER_TABLE_SQL = f"""
SELECT {', '.join(SNAPSHOT_COLUMNS)} FROM customer_records
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, record_id DESC) = 1
"""

EXPORT_CUSTOMER_CSV_SQL = CURRENT_CUSTOMERS_SQL + f"SELECT {', '.join(CUSTOMER_COLUMNS)} FROM current_customers\n"
