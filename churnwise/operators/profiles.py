"""Churn profiles: segment aggregates over a customer table.

All aggregates here are algebraic (count, sum, avg, min, max, moments), so
Spark runs them as partial + final hash aggregates: each task pre-aggregates
its rows and only one small row per group and task crosses the shuffle. A hot
segment therefore costs no more than a cold one. Reports over several
dimensions use grouping sets, so the input is scanned once, not once per
dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.features import feature_columns, normalize_text

LABEL = "churned"


def with_normalized_category(df: DataFrame, col: str = "category") -> DataFrame:
    """Category trimmed of surrounding white space and lower-cased (null stays null)."""
    return df.withColumn(col, normalize_text(col))


def churn_count_columns(label: str = LABEL) -> list[Column]:
    """customers, labeled (label known) and churned (label = 1)."""
    return [
        F.count(F.lit(1)).alias("customers"),
        F.count(label).alias("labeled"),
        F.count_if(F.col(label) == 1).alias("churned"),
    ]


def rate(numerator: str, denominator: str) -> Column:
    """Unrounded ratio as a double; null when the denominator is 0 or null."""
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator))


def churn_profile(df: DataFrame, by: Sequence[str | Column], label: str = LABEL) -> DataFrame:
    """Per group of ``by``: customers, labeled, churned and the unrounded churn_rate.

    A null key value forms its own group.
    """
    counts = df.groupBy(*by).agg(*churn_count_columns(label))
    return counts.withColumn("churn_rate", rate("churned", "labeled"))


def churn_rate_summary(df: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: customers, labeled, churned and churn_rate over the whole table."""
    return df.agg(*churn_count_columns(label)).withColumn("churn_rate", rate("churned", "labeled"))


def label_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per label value, null included: ``label``, count."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))


def filter_label(df: DataFrame, label: str = LABEL, value: int = 1) -> DataFrame:
    """Rows whose label equals ``value`` (null is not equal)."""
    return df.where(F.col(label) == value)


def select_measures(df: DataFrame, cols: Sequence[str], key: str = "customer_id") -> DataFrame:
    return df.select(key, *cols)


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Typed describe: one row per column with n, mean, sample stddev, min, max.

    One aggregation computes all statistics of all columns; the result is then
    reshaped to one row per measure.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__stddev"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("measure"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__stddev").alias("stddev"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ])
    return wide.select(F.inline(rows))


def segment_profile(df: DataFrame, by: str, measures: dict[str, tuple[Column, int]],
                    count_as: str | None = "total") -> DataFrame:
    """Group by one column: an optional row count plus rounded means.

    ``measures`` maps an output name to (value column, decimals); each is the
    mean of the non-null values rounded half up, null when there is none.
    """
    aggs = [F.count(F.lit(1)).alias(count_as)] if count_as else []
    aggs += [F.round(F.avg(col), d).alias(name) for name, (col, d) in measures.items()]
    return df.groupBy(by).agg(*aggs)


def churn_by_category(df: DataFrame) -> DataFrame:
    """Per normalised category: total_customers, churn_rate (3), avg_rating (2), avg_purchase (2)."""
    return segment_profile(
        with_normalized_category(df), "category",
        {
            "churn_rate": (F.col("churned"), 3),
            "avg_rating": (F.col("rating"), 2),
            "avg_purchase": (F.col("purchase_amount"), 2),
        },
        count_as="total_customers",
    )


def churn_by_device(df: DataFrame) -> DataFrame:
    return segment_profile(df, "device", {"churn_rate": (F.col("churned"), 3)})


def churn_by_membership(df: DataFrame) -> DataFrame:
    return segment_profile(
        df, "is_member",
        {"churn_rate": (F.col("churned"), 3), "avg_purchase": (F.col("purchase_amount"), 2)},
    )


def churned_vs_retained(df: DataFrame) -> DataFrame:
    """Per known label: mean age (1), days inactive (1) and returns (2)."""
    labeled = df.where(F.col(LABEL).isNotNull())
    return segment_profile(
        labeled, LABEL,
        {
            "avg_age": (F.col("age"), 1),
            "avg_days_inactive": (F.col("days_since_last_purchase"), 1),
            "avg_returns": (F.col("returns"), 2),
        },
        count_as=None,
    )


def top_segments(profile: DataFrame, metric: str, segment: str, k: int = 10) -> DataFrame:
    """First ``k`` rows by ``metric`` descending (nulls last), ties by segment ascending.

    Planned as a top-k (per-task heaps, then one merge), never a full sort.
    """
    order = [F.col(metric).desc_nulls_last(), F.col(segment).asc_nulls_last()]
    top = profile.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *profile.columns)


def segment_report(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Churn profile overall and per dimension, as (dimension, segment) rows.

    One grouping-sets aggregation: ('all', 'all') plus one row per value of
    each dimension; a null value is its own segment with segment null.
    """
    keyed = df.select(*[F.col(d).cast("string").alias(d) for d in dimensions],
                      "churned", "rating", "purchase_amount")
    sets = [[]] + [[d] for d in dimensions]
    agg = keyed.groupingSets(sets, *dimensions).agg(
        *churn_count_columns(),
        F.round(F.avg("rating"), 2).alias("avg_rating"),
        F.round(F.avg("purchase_amount"), 2).alias("avg_purchase"),
        F.grouping_id(*dimensions).alias("_gid"),
    )
    full = (1 << len(dimensions)) - 1
    dimension = F.when(F.col("_gid") == full, F.lit("all"))
    segment = F.when(F.col("_gid") == full, F.lit("all"))
    for i, d in enumerate(dimensions):
        only_d = full ^ (1 << (len(dimensions) - 1 - i))
        dimension = dimension.when(F.col("_gid") == only_d, F.lit(d))
        segment = segment.when(F.col("_gid") == only_d, F.col(d))
    return agg.select(
        dimension.alias("dimension"),
        segment.alias("segment"),
        "customers", "labeled", "churned",
        F.round(rate("churned", "labeled"), 3).alias("churn_rate"),
        "avg_rating", "avg_purchase",
    )


FLAG_COLUMNS = ["is_high_spender", "is_inactive", "is_low_rating", "is_frequent_buyer", "is_high_returner"]


def flag_profile(df: DataFrame, flags: Sequence[str] = FLAG_COLUMNS) -> DataFrame:
    """Churn profile on each side of each 0/1 flag, in one grouping-sets pass."""
    features = feature_columns()
    flagged = df.select(*[features[f].alias(f) for f in flags], "churned")
    agg = flagged.groupingSets([[f] for f in flags], *flags).agg(
        *churn_count_columns(), F.grouping_id(*flags).alias("_gid")
    )
    full = (1 << len(flags)) - 1
    name = F.lit(None).cast("string")
    value = F.lit(None).cast("int")
    for i, f in enumerate(flags):
        only_f = full ^ (1 << (len(flags) - 1 - i))
        name = F.when(F.col("_gid") == only_f, F.lit(f)).otherwise(name)
        value = F.when(F.col("_gid") == only_f, F.col(f)).otherwise(value)
    return agg.select(
        name.alias("flag"), value.alias("value"), "customers", "labeled", "churned",
        rate("churned", "labeled").alias("churn_rate"),
    )


def churn_lift(df: DataFrame, by: str) -> DataFrame:
    """Per value of ``by``: churn profile, the overall rate and their ratio (lift).

    Segment rows and the overall row come out of one grouping-sets
    aggregation, so the input is read once. The aggregated result (one row
    per segment) is kept in memory, the overall rate is read from it as a
    number, and the segment rows get it as a literal: no join, no window.
    """
    agg = df.groupingSets([[by], []], by).agg(*churn_count_columns(), F.grouping_id(by).alias("_gid"))
    agg = agg.withColumn("churn_rate", rate("churned", "labeled")).persist(StorageLevel.MEMORY_AND_DISK)
    overall_row = agg.where(F.col("_gid") == 1).select("churn_rate").first()
    overall = F.lit(overall_row["churn_rate"] if overall_row else None).cast("double")
    lift = F.when(overall != 0, F.try_divide(F.col("churn_rate"), overall))
    return agg.where(F.col("_gid") == 0).select(
        by, "customers", "labeled", "churned", "churn_rate", overall.alias("overall_rate"), lift.alias("lift")
    )
