"""The customer history as a table that arriving batches are merged into.

Versions alone do not tell how a late snapshot changes them: when a customer was seen with
A, A and A again, a late B splits that version, and where the second A begins depends on
when it was seen. So the table keeps each customer's snapshots, one for each time, by month
of that time, and gives out versions when read.

A merge writes only the months that its batch touches, under a new folder, and then a list
of the folder that holds each month. The list commits the merge: a run that stops earlier
leaves the table as it was, and running it again, or merging a batch twice, changes nothing.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators.history import OBSERVED_COLUMNS, customer_versions, observed_snapshots
from churnwise.operators.quality import utc_date
from churnwise.schema import RECORD_SCHEMA
from churnwise.storage import child_names, ensure_checkpoint_dir, is_directory

OBSERVED_SCHEMA = T.StructType([RECORD_SCHEMA[c] for c in OBSERVED_COLUMNS])
_LIST = "month STRING, folder STRING"


class CustomerHistoryTable:
    """Snapshots by month under ``path``/snapshots, and the lists of valid folders under ``path``/lists."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _months(self) -> tuple[int, dict[str, str]]:
        """The number of the last merge, stopped ones included, and the folder of each month as of the last committed one."""
        lists = os.path.join(self.path, "lists")
        numbers = sorted(map(int, child_names(self.spark, lists)), reverse=True)
        for number in numbers:
            written = os.path.join(lists, str(number))
            if is_directory(self.spark, written) and "_SUCCESS" in child_names(self.spark, written):
                return numbers[0], {r["month"]: r["folder"] for r in self.spark.read.schema(_LIST).json(written).collect()}
        return numbers[0] if numbers else 0, {}

    def snapshots(self, months: list[str] | None = None) -> DataFrame:
        """The snapshots of ``months`` (default: all) that count."""
        held = self._months()[1]
        chosen = [os.path.join(folder, f"month={m}") for m, folder in held.items() if months is None or m in months]
        if not chosen:
            return self.spark.createDataFrame([], OBSERVED_SCHEMA)
        return self.spark.read.schema(OBSERVED_SCHEMA).parquet(*chosen)

    def merge(self, arriving: DataFrame) -> None:
        """Fits ``arriving`` records, late and repeated ones included, in between those of the table."""
        ensure_checkpoint_dir(self.spark)
        month = F.date_format(utc_date("updated_at"), "yyyy-MM").alias("month")
        touched = [r["month"] for r in arriving.select(month).distinct().collect()]  # bounded by the months of the data
        if not touched:
            return
        number, held = self._months()
        rows = arriving.select(OBSERVED_COLUMNS)
        if held.keys() & set(touched):
            rows = rows.unionByName(self.snapshots(touched))
        # Rows are dealt out as they are written, and equal times of a customer meet there: one shuffle does both.
        dealt = rows.withColumns({"month": month, "_part": F.pmod(F.xxhash64("customer_id", "updated_at"), F.lit(16))})
        folder = os.path.join(self.path, "snapshots", uuid.uuid4().hex)
        observed_snapshots(dealt.repartition("month", "_part"), ["month", "_part"]).drop("_part").write.partitionBy("month").parquet(folder)
        held |= dict.fromkeys(touched, folder)
        # A list that another merge wrote meanwhile makes this one fail, so none is lost.
        self.spark.createDataFrame(list(held.items()), _LIST).coalesce(1).write.mode("errorifexists").json(
            os.path.join(self.path, "lists", str(number + 1))
        )

    def read(self) -> DataFrame:
        """All versions of all customers."""
        return customer_versions(self.snapshots())
