"""The feature table: customer columns plus the twelve derived features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.features import feature_columns


def engineer_features(df: DataFrame) -> DataFrame:
    """Appends the twelve behavioural features in order; no row is dropped.

    One projection, so the whole derivation is a single codegen stage with no
    shuffle.
    """
    return df.withColumns(feature_columns())


def correlation_with_label(df: DataFrame, inputs: Sequence[str], label: str = "churned") -> DataFrame:
    """Per input: n (rows where input and label are both known) and Pearson correlation.

    All inputs are reduced in one aggregation (sums of moments, combined
    map-side), then reshaped to one row per input.
    """
    y = F.col(label).cast("double")
    aggs = []
    for c in inputs:
        x = F.col(c).cast("double")
        both = F.when(x.isNotNull(), y)
        spread = F.stddev_samp(F.when(y.isNotNull(), x)) * F.stddev_samp(both)
        correlation = F.try_divide(F.covar_samp(x, y), spread)  # null for a constant side
        aggs += [F.count(F.when(y.isNotNull(), x)).alias(f"{c}__n"), correlation.alias(f"{c}__r")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__r").alias("correlation"))
        for c in inputs
    ])
    return wide.select(F.inline(rows))


def means_by_label(df: DataFrame, inputs: Sequence[str], label: str = "churned") -> DataFrame:
    """Per (label value, input): n non-null values and their mean."""
    aggs = []
    for c in inputs:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__n"), F.avg(x).alias(f"{c}__mean")]
    wide = df.where(F.col(label).isNotNull()).groupBy(label).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("n"), F.col(f"{c}__mean").alias("mean"))
        for c in inputs
    ])
    return wide.select(label, F.inline(rows))
