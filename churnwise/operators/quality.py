"""Data-quality reports over raw customer records.

Counts of copies, snapshots per customer, late arrivals and column
completeness. Exact distinct counts use Spark's distinct-aggregate rewrite:
rows are first reduced per (group, value) with map-side combining, so a hot
customer or value never concentrates in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.profiles import churn_count_columns, rate
from churnwise.operators.sequence import consecutive_pairs

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(col) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def distinct_records(records: DataFrame) -> DataFrame:
    """Each record_id once (copies of a record are equal rows)."""
    return records.dropDuplicates(["record_id"])


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark type name, row and column counts."""
    layout = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), F.lit(dtype).alias("data_type"))
        for i, (name, dtype) in enumerate(df.dtypes)
    ])
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.inline(layout), "row_count", F.lit(len(df.columns)).alias("column_count"))


def column_quality(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, nulls and exact distinct non-null values.

    Each column is counted by value on its own (a one-column scan of the
    columnar source and a partially combined aggregation), then summarised;
    the per-column results are unioned. This avoids expanding every row once
    per column, which one multi-column distinct aggregation would do.
    """
    columns = list(columns or df.columns)
    parts = []
    for c in columns:
        per_value = df.groupBy(F.col(c).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_value.agg(
            F.lit(c).alias("column_name"),
            F.sum("_n").alias("rows"),
            F.sum(F.when(F.col("_value").isNull(), F.col("_n"))).alias("nulls"),
            F.count("_value").alias("distinct_values"),
        ))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select(
        "column_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.col("distinct_values").cast("bigint").alias("distinct_values"),
    )


def duplicate_summary(records: DataFrame) -> DataFrame:
    """Copies, customers with several snapshots and customers with a tied latest snapshot.

    Two aggregations and no join: first per (customer, updated_at) the number
    of distinct records, then per customer the total and the number at its
    latest time.
    """
    per_time = records.groupBy("customer_id", "updated_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("record_id").alias("_records")
    )
    per_customer = per_time.groupBy("customer_id").agg(
        F.sum("_rows").alias("_rows"),
        F.sum("_records").alias("_records"),
        F.max_by("_records", "updated_at").alias("_latest_records"),
    )
    return per_customer.agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_records").cast("bigint").alias("distinct_records"),
        (F.sum("_rows") - F.sum("_records")).cast("bigint").alias("redelivered_rows"),
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("_records") >= 2).alias("multi_snapshot_customers"),
        F.count_if(F.col("_latest_records") >= 2).alias("tied_latest_customers"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
            "rows", "distinct_records", "redelivered_rows", "customers",
            "multi_snapshot_customers", "tied_latest_customers")]
    )


def label_transitions(records: DataFrame, label: str = "churned") -> DataFrame:
    """Label changes between consecutive snapshots of each customer.

    Per (from, to): the number of consecutive pairs and of distinct customers
    with at least one such pair.
    """
    known = distinct_records(records.select("record_id", "customer_id", "updated_at", label)).where(
        F.col(label).isNotNull()
    )
    pairs = consecutive_pairs(known, "customer_id", ["updated_at", "record_id"], [label])
    return pairs.groupBy(F.col(f"prev_{label}").alias(f"from_{label}"), F.col(label).alias(f"to_{label}")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("customer_id").alias("customers")
    )


def late_arrivals(records: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per UTC arrival date: records, those over ``late_after_hours`` late, and the largest delay."""
    delay = F.unix_micros("ingested_at") - F.unix_micros("updated_at")
    unique = distinct_records(records.select("record_id", "updated_at", "ingested_at"))
    return unique.groupBy(utc_date("ingested_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(delay > late_after_hours * MICROS_PER_HOUR).alias("late_records"),
        (F.max(delay) / float(MICROS_PER_HOUR)).alias("max_delay_hours"),
    )


def monthly_trend(records: DataFrame) -> DataFrame:
    """Per UTC month of updated_at: records, labeled, churned, churn_rate, distinct customers."""
    unique = distinct_records(records.select("record_id", "customer_id", "updated_at", "churned"))
    month = F.trunc(utc_date("updated_at"), "month").alias("month")
    counts = unique.groupBy(month).agg(
        *churn_count_columns(), F.count_distinct("customer_id").alias("distinct_customers")
    )
    return counts.select(
        "month", F.col("customers").alias("records"), "labeled", "churned",
        rate("churned", "labeled").alias("churn_rate"), F.col("distinct_customers").alias("customers"),
    )


#: Customers with more than this share of all requests are looked up apart; fewer than 1 / BUSY_SHARE can have it.
BUSY_SHARE = 0.001


def unknown_customers(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Requests whose customer_id has no snapshot at all.

    The records are first reduced to distinct ids (the hot guest account
    becomes one row), then anti-joined. The few customers with a large share of
    the requests are looked up by broadcast, so that no task gets all requests
    of one of them.
    """
    requests = requests.select("request_id", "customer_id", "requested_at")
    known = records.select("customer_id").distinct()
    least = requests.count() * BUSY_SHARE
    counts = requests.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
    busy = counts.where(F.col("count") > least).select("customer_id")
    often = requests.join(F.broadcast(busy.join(known, "customer_id", "left_anti")), "customer_id", "left_semi")
    rest = requests.join(F.broadcast(busy), "customer_id", "left_anti").join(known, "customer_id", "left_anti")
    return often.unionByName(rest).select("request_id", "customer_id", "requested_at")


def population_stability(expected: DataFrame, actual: DataFrame, inputs: dict[str, Column],
                         floor: float = 0.0001) -> DataFrame:
    """PSI per input between two populations; null is a value, missing shares count as ``floor``.

    Both sides are reshaped to (input, value) rows and counted in one
    aggregation; the per-input totals are the side's row counts.
    """
    def long(df: DataFrame, side: str) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(n).alias("input"), c.cast("string").alias("value"))
                          for n, c in inputs.items()])
        return df.select(F.inline(pairs), F.lit(side).alias("side"))

    both = long(expected, "e").unionByName(long(actual, "a"))
    counts = both.groupBy("input", "value").agg(
        F.count_if(F.col("side") == "e").alias("_e"), F.count_if(F.col("side") == "a").alias("_a")
    )
    per_input = Window.partitionBy("input")
    e_share = F.try_divide(F.col("_e").cast("double"), F.sum("_e").over(per_input))
    a_share = F.try_divide(F.col("_a").cast("double"), F.sum("_a").over(per_input))
    shares = counts.select(
        "input",
        F.when(e_share > 0, e_share).otherwise(floor).alias("e"),
        F.when(a_share > 0, a_share).otherwise(floor).alias("a"),
    )
    return shares.groupBy("input").agg(
        F.count(F.lit(1)).alias("values"),
        F.sum((F.col("a") - F.col("e")) * F.log(F.col("a") / F.col("e"))).alias("psi"),
    )
