"""Ordered running totals without funnelling all rows through one task.

A window ordered over a whole table (no partition key) runs in a single task.
Instead, rows are cut into ranges of the ordering value whose bounds come from
approximate quantiles (a bounded list of cut points, computed by a partial
aggregate). Each range is summed with a window partitioned by range, and the
ranges' own totals, one row per range, give each range's offset. The offsets
table has at most ``buckets + 1`` rows, a proven bound, so it is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.storage import ensure_checkpoint_dir

DEFAULT_BUCKETS = 1000


def quantile_cuts(df: DataFrame, col: str, buckets: int = DEFAULT_BUCKETS) -> list[float]:
    """Distinct finite approximate quantile cut points of ``col`` (at most ``buckets - 1`` values)."""
    probs = [i / buckets for i in range(1, buckets)]
    row = df.agg(F.percentile_approx(F.col(col).cast("double"), probs, 20 * buckets).alias("q")).first()
    cuts = row["q"] if row is not None and row["q"] is not None else []
    return sorted({float(c) for c in cuts if c is not None and math.isfinite(c)})


def with_range_bucket(df: DataFrame, col: str, cuts: Sequence[float], out: str = "_range") -> DataFrame:
    """Adds ``out``: the index of the range of ``col`` among ``cuts`` (monotone in ``col``)."""
    if not cuts:
        return df.withColumn(out, F.lit(0))
    splits = [float("-inf"), *cuts, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_order_value", outputCol=out, handleInvalid="keep")
    casted = df.withColumn("_order_value", F.col(col).cast("double"))
    return bucketizer.transform(casted).drop("_order_value").withColumn(out, F.col(out).cast("int"))


def running_totals(
    df: DataFrame,
    order_col: str,
    values: Sequence[str],
    group_by: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Adds ``before_<v>`` for each value column: the sum of ``v`` over the rows of
    the same ``group_by`` group whose ``order_col`` is strictly smaller.

    ``order_col`` must be non-null and unique within a group (aggregate ties first).
    """
    group_by = list(group_by)
    cuts = quantile_cuts(df, order_col, buckets)
    ranged = with_range_bucket(df, order_col, cuts)

    in_range = Window.partitionBy(*group_by, "_range").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.select(
        "*", *[F.coalesce(F.sum(v).over(in_range), F.lit(0)).alias(f"_local_{v}") for v in values]
    )

    totals = ranged.groupBy(*group_by, "_range").agg(*[F.sum(v).alias(f"_total_{v}") for v in values])
    earlier = Window.partitionBy(*group_by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(g).alias(f"_g_{g}") for g in group_by], F.col("_range").alias("_g_range"),
        *[F.coalesce(F.sum(f"_total_{v}").over(earlier), F.lit(0)).alias(f"_offset_{v}") for v in values],
    )
    # One row per (group, range). Without groups its size is bounded by the
    # number of ranges, so it is broadcast; with groups the planner decides.
    offsets = F.broadcast(offsets) if not group_by else offsets
    on = F.col("_range") == F.col("_g_range")
    for g in group_by:
        on = on & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    joined = local.join(offsets, on)
    return joined.select(
        *df.columns,
        *[(F.col(f"_local_{v}") + F.col(f"_offset_{v}")).alias(f"before_{v}") for v in values],
    )


def exact_percentiles(df: DataFrame, value: str, percents: Sequence[int], by: Sequence[str]) -> DataFrame:
    """Per ``by`` group: for each p of ``percents``, as ``p<p>``, the smallest value that p % of the values do not exceed.

    Rows are first counted per distinct value, and the counts summed range by range,
    so no task holds all values of a group. Null values do not count.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("_n")).checkpoint()
    ordered = running_totals(counts, value, ["_n"], group_by=by)
    sizes = counts.groupBy(*[F.col(g).alias(f"_of_{g}") for g in by]).agg(F.sum("_n").alias("_size"))
    on = [F.col(g).eqNullSafe(F.col(f"_of_{g}")) for g in by]
    reached = (F.col("before__n") + F.col("_n")) * 100
    return ordered.join(sizes, on).groupBy(*by).agg(
        *[F.min(F.when(reached >= F.col("_size") * p, F.col(value))).alias(f"p{p}") for p in percents]
    )


def consecutive_pairs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Each pair of consecutive rows within ``key``, ordered by ``order``.

    Returns ``key``, ``prev_<v>`` and ``<v>`` for every value column. ``order``
    must be unique within a key.

    A window partitioned by ``key`` alone would give one task all rows of a
    hot key. Instead rows are range-partitioned on (key, *order): the range
    bounds come from a sample of the composite key, so a hot key is split over
    several partitions by its ordering columns. Pairs inside a partition come
    from a window over (key, partition); pairs that straddle a boundary come
    from the first and last row of each (key, partition), at most one pair
    per partition a key spans.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [key, *order, *values]
    # An explicit partition count keeps the range partitions as they are
    # (adaptive execution does not coalesce them), so the partition id is a
    # bucket that is monotone in the ordering. Range bounds come from a
    # sample, so the tagged rows are checkpointed once: both branches below
    # then read the same tags, and a lost executor re-reads them instead of
    # re-sampling.
    ensure_checkpoint_dir(spark)
    ranged = (
        df.select(*cols)
        .repartitionByRange(n, key, *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    inside = Window.partitionBy(key, "_part").orderBy(*order)
    within = ranged.select(
        key,
        *[F.lag(v).over(inside).alias(f"prev_{v}") for v in values],
        *values,
        F.row_number().over(inside).alias("_pos"),
    ).where(F.col("_pos") > 1).drop("_pos")

    edges = ranged.groupBy(key, "_part").agg(
        F.min(F.struct(*order, *values)).alias("_first"),
        F.max(F.struct(*order, *values)).alias("_last"),
    )
    across_parts = Window.partitionBy(key).orderBy("_part")
    stitched = edges.select(
        key,
        F.lag("_last").over(across_parts).alias("_prev_last"),
        F.col("_first"),
    ).where(F.col("_prev_last").isNotNull())
    across = stitched.select(
        key,
        *[F.col(f"_prev_last.{v}").alias(f"prev_{v}") for v in values],
        *[F.col(f"_first.{v}").alias(v) for v in values],
    )
    return within.unionByName(across)


def split_by_order(df: DataFrame, key: str, order: Sequence[str], ranges: int | None = None) -> tuple[DataFrame, DataFrame]:
    """``df`` in ranges of ``key`` and ``order`` (column ``_range``), and the keys that lie in several ranges.

    A window over key and range then never holds all rows of a busy key. Such a key is the
    last one of a range and the first of the next, so there are fewer of them than ranges,
    and what they need from other ranges fits into a broadcast table.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(ranges, key, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    ends = ranged.groupBy("_range").agg(F.min(key).alias(key), F.max(key).alias("_last"))
    before = ends.withColumn("_before", F.lag("_last").over(Window.orderBy("_range")))
    return ranged, before.where(F.col(key) == F.col("_before")).select(key).distinct().checkpoint()


def carried_forward(df: DataFrame, key: str, order: Sequence[str], value: str, ranges: int | None = None) -> DataFrame:
    """``df`` with each null ``value`` replaced by the last one before it within ``key``, in the order of ``order``."""
    ranged, spanning = split_by_order(df, key, order, ranges)
    dealt = ranged.repartition(ranges, key, "_range") if ranges else ranged
    so_far = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    known = ranged.where(F.col(value).isNotNull()).join(F.broadcast(spanning), key, "left_semi")
    last = known.groupBy(key, "_range").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    # Ranges without a value need one as well, so every range of these keys is listed.
    listed = ranged.join(F.broadcast(spanning), key, "left_semi").select(key, "_range").distinct().join(last, [key, "_range"], "left")
    carried = listed.select(
        F.col(key).alias("_key"), F.col("_range").alias("_of_range"), F.last("_last", ignorenulls=True).over(earlier).alias("_carried")
    )
    filled = dealt.withColumn(value, F.last(value, ignorenulls=True).over(so_far))
    joined = filled.join(F.broadcast(carried), (F.col(key) == F.col("_key")) & (F.col("_range") == F.col("_of_range")), "left")
    return joined.withColumn(value, F.coalesce(value, "_carried")).select(df.columns)
