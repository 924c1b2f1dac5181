"""Shards of nearly equal size by sampled splitters.

Rows are ordered by a key, a sample weighted by size gives splitters at equal
quantiles of bytes, and the ranges between them are measured over all rows. Ranges
that turn out too full (a text with very many copies, or a poor draw) are divided
again by splitters from their own rows. Whole ranges, in order, then fill the shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.common import durable, lookup, uniform

#: Ranges for each shard; a shard's size is off by about one range.
RANGES_PER_SHARD = 64
#: Size-weighted draws for each range.
DRAWS = 24
#: A range is overfull beyond so many times the mean.
OVERFULL = 2.0
_ROUNDS = 4
_TIE_BITS = 24


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def _place(text: str, *ties: str) -> Column:
    """A 64-bit sort key: copies of a text lie side by side, in an order of their own."""
    text_part = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.col(text)), _TIE_BITS), _TIE_BITS)
    return text_part.bitwiseOR(F.shiftrightunsigned(F.xxhash64(*ties), 64 - _TIE_BITS))


def _splitters(rows: DataFrame, total: int, ranges: int, whole_texts: bool) -> np.ndarray:
    """Places that cut ``rows`` of ``total`` bytes into about ``ranges`` ranges, from at most about DRAWS * ranges rows."""
    drawn = (
        rows.where(uniform(3, "_place") * total < F.col("size") * (DRAWS * ranges))
        .select("_place", F.greatest(F.col("size") * (DRAWS * ranges) / total, F.lit(1.0)).alias("weight"))
        .toPandas().sort_values("_place")
    )
    if drawn.empty or ranges < 2:
        return np.empty(0, np.int64)
    reached = drawn["weight"].cumsum().to_numpy()
    cuts = np.searchsorted(reached, reached[-1] * np.arange(1, ranges) / ranges)
    places = drawn["_place"].to_numpy(np.int64)[np.minimum(cuts, len(drawn) - 1)]
    return np.unique(places >> _TIE_BITS << _TIE_BITS if whole_texts else places)


def _range_of(splitters: np.ndarray) -> Column:
    @F.pandas_udf("int")
    def find(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splitters, place.to_numpy(np.int64), side="right").astype("int32"))

    return find("_place")


def assign_shards(docs: DataFrame, shards: int = 24, size: str = "size") -> DataFrame:
    """``docs`` with ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    ``docs`` needs doc_id, text and a positive whole number ``size``; all columns are
    kept. The bytes of the shards are nearly equal. Copies of a text share a shard
    unless they lie across one of the borders. Null texts count as copies of each
    other. Fewer rows than shards leave shards empty; no rows give no rows. Columns
    named shard or slot are replaced.
    """
    docs = docs.drop("shard", "slot")
    placed = docs.withColumn("_place", _place("text", "doc_id", size))
    rows = durable(placed.select("_place", F.col(size).alias("size")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    wanted = shards * RANGES_PER_SHARD
    splitters = _splitters(rows, total, wanted, whole_texts=True)
    for _ in range(_ROUNDS):
        measured = rows.groupBy(_range_of(splitters).alias("_range")).agg(F.sum("size").alias("size")).toPandas()
        full = measured[measured["size"] > OVERFULL * max(total / wanted, 1)]
        if full.empty:
            break
        inside = rows.withColumn("_range", _range_of(splitters)).where(F.col("_range").isin(full["_range"].tolist()))
        weight = int(full["size"].sum())
        more = _splitters(inside, weight, int(np.ceil(2 * weight * wanted / total)), whole_texts=False)
        if not len(np.setdiff1d(more, splitters)):
            break  # single rows larger than a range
        splitters = np.union1d(splitters, more)

    # The ranges are few (a bounded number for each shard); each goes to the shard that its middle falls into.
    ranged = placed.withColumn("_range", _range_of(splitters))
    sums = rows.groupBy(_range_of(splitters).alias("_r")).agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows"))
    in_order = Window.partitionBy(F.lit(0)).orderBy("_r")
    middle = F.sum("_bytes").over(in_order) - F.col("_bytes") / 2
    shard = F.least(F.floor(middle * shards / max(total, 1)), F.lit(shards - 1)).cast("int")
    earlier = Window.partitionBy("shard").orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lookup(
        sums.withColumn("shard", shard).select(
            F.col("_r"), "shard", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_first")
        )
    )
    position = F.row_number().over(Window.partitionBy("_range").orderBy("_place"))
    return (
        ranged.withColumn("_position", position).join(ranges, F.col("_range") == F.col("_r"))
        .select(*docs.columns, "shard", (F.col("_first") + F.col("_position") - 1).cast("long").alias("slot"))
    )
