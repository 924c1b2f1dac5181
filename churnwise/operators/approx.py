"""Approximate aggregates with stated error bounds.

Each one is a mergeable sketch or a bounded summary computed as a partial
aggregate, so its memory per group is fixed however many rows the group has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators import metrics as m
from churnwise.operators.sequence import quantile_cuts, with_range_bucket

# HLL sketch size: 2^16 registers give a relative standard error near 0.4 %,
# and small cardinalities are kept as exact lists of hashed coupons.
HLL_LG_CONFIG_K = 16


def approx_distinct(df: DataFrame, by: Sequence[str | Column], col: str, lg_config_k: int = HLL_LG_CONFIG_K,
                    alias: str = "distinct") -> DataFrame:
    """Approximate distinct count of ``col`` per group, from mergeable HLL sketches."""
    sketches = df.groupBy(*by).agg(F.hll_sketch_agg(F.col(col), lg_config_k).alias("_sketch"))
    keys = [c for c in sketches.columns if c != "_sketch"]
    return sketches.select(*keys, F.hll_sketch_estimate("_sketch").alias(alias))


def approx_quantiles(df: DataFrame, by: Sequence[str | Column], col: str, probs: Sequence[float],
                     names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Per group: exact count n of non-null values and approximate quantiles.

    Each quantile is a value of the group whose rank is within n / accuracy of
    the requested rank.
    """
    x = F.col(col)
    agg = df.where(x.isNotNull()).groupBy(*by).agg(
        F.count(x).alias("n"), F.percentile_approx(x, list(probs), accuracy).alias("_q")
    )
    keys = [c for c in agg.columns if c not in ("n", "_q")]
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def binned_roc_auc(scored: DataFrame, label: str, score: str, bins: int = 1000) -> DataFrame:
    """AUC from at most ``bins`` score ranges of about equal row counts.

    Rows in the same range count as ties; with equal-count ranges the share of
    pairs that share a range, and so the error, is at most about 1 / bins.
    """
    known = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    cuts = quantile_cuts(known, score, bins)
    binned = with_range_bucket(known, score, cuts, out="_bin")
    return m.roc_auc(binned, label, "_bin", buckets=bins)


def heavy_hitters(records: DataFrame, key: str, item: str, share: float = 0.01) -> DataFrame:
    """Keys holding more than ``share`` of all distinct items, with their distinct item counts.

    Phase one counts rows per key (a partial aggregate) and keeps keys whose
    row count exceeds ``share`` of the distinct items: since a key's distinct
    items never exceed its rows, every heavy key survives, and at most
    rows / (share * items) keys do, a bound on the candidate table checked
    before it is broadcast. Phase two counts distinct items exactly for the
    candidates only.
    """
    totals = records.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(item).alias("items")).first()
    rows, items = int(totals["rows"]), int(totals["items"])
    if items == 0:
        return records.sparkSession.createDataFrame([], f"{key} string, records bigint")
    threshold = share * items
    candidates = records.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > threshold)
    bound = rows / threshold
    candidates = candidates.select(key)
    if bound <= 100_000:
        candidates = F.broadcast(candidates)
    exact = records.join(candidates, key, "left_semi").groupBy(key).agg(
        F.count_distinct(item).alias("records")
    )
    return exact.where(F.col("records") > threshold)
