"""Versions of each customer with the time for which each held.

A customer's snapshots in order of time form versions: a new one begins where any column
differs from the snapshot before. A window for each customer would hand one task all
snapshots of a very busy account, so snapshots are range-partitioned by customer and time.
Only the few customers that reach over the end of a range, at most one for each range,
need anything from other ranges; that is looked up in tables of as many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.sequence import split_by_order
from churnwise.schema import BEHAVIOUR_COLUMNS

VERSIONED_COLUMNS = [*BEHAVIOUR_COLUMNS, "churned"]
OBSERVED_COLUMNS = ["customer_id", "updated_at", "record_id", *VERSIONED_COLUMNS]
HISTORY_COLUMNS = ["customer_id", "version", *VERSIONED_COLUMNS, "valid_from", "valid_to"]


def observed_snapshots(records: DataFrame, places: Sequence[str] = ()) -> DataFrame:
    """One snapshot for each customer and time: the one with the largest record_id.

    The result does not depend on the order of ``records``, nor on repeated ones, and can
    itself be part of ``records`` again. ``places`` are columns that follow from customer
    and time; they are kept, and ``records`` partitioned by them are not shuffled again.
    """
    newest = F.max(F.struct("record_id", *VERSIONED_COLUMNS)).alias("_newest")
    picked = records.groupBy(*places, "customer_id", "updated_at").agg(newest)
    return picked.select(*places, "customer_id", "updated_at", "_newest.*").select(*OBSERVED_COLUMNS, *places)


def _across_ranges(rows: DataFrame, spanning: DataFrame, value: Column, window_value: Column) -> DataFrame:
    """For customers in several ranges: ``window_value`` over their ranges in order, of ``value`` in each range."""
    by_range = rows.join(F.broadcast(spanning), "customer_id", "left_semi").groupBy("customer_id", "_range").agg(value)
    return by_range.select(F.col("customer_id").alias("_customer"), F.col("_range").alias("_at"), window_value)


def customer_versions(snapshots: DataFrame, ranges: int | None = None) -> DataFrame:
    """The history table from ``observed_snapshots``: versions numbered from 1, without gaps, with valid_from and valid_to."""
    states = snapshots.select("customer_id", "updated_at", F.struct(*VERSIONED_COLUMNS).alias("_state"))
    ranged, spanning = split_by_order(states, "customer_id", ["updated_at"], ranges)
    ranges_of_customer = Window.partitionBy("customer_id").orderBy("_range")
    within = Window.partitionBy("customer_id", "_range").orderBy("updated_at")
    same_range = (F.col("customer_id") == F.col("_customer")) & (F.col("_range") == F.col("_at"))

    carried = _across_ranges(
        ranged, spanning, F.max_by("_state", "updated_at").alias("_last"),
        F.lag("_last").over(ranges_of_customer).alias("_carried"),
    )
    previous = F.when(F.row_number().over(within) == 1, F.lit(None)).otherwise(F.lag("_state").over(within))
    changed = (
        ranged.withColumn("_previous", previous).join(F.broadcast(carried), same_range, "left")
        .where(~F.col("_state").eqNullSafe(F.coalesce("_previous", "_carried")))
        .select("customer_id", "_range", "updated_at", "_state").checkpoint()
    )

    earlier = ranges_of_customer.rowsBetween(Window.unboundedPreceding, -1)
    around = _across_ranges(
        changed, spanning, F.struct(F.count("*").alias("versions"), F.min("updated_at").alias("first")).alias("_of"),
        F.struct(
            F.sum("_of.versions").over(earlier).alias("before"), F.lead("_of.first").over(ranges_of_customer).alias("next")
        ).alias("_around"),
    )
    number = F.row_number().over(within) + F.coalesce("_around.before", F.lit(0))
    valid_to = F.coalesce(F.lead("updated_at").over(within), F.col("_around.next"))
    return changed.join(F.broadcast(around), same_range, "left").select(
        "customer_id", number.cast("int").alias("version"), "_state.*", F.col("updated_at").alias("valid_from"),
        valid_to.alias("valid_to"),
    )
