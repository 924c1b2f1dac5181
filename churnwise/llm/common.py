"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.storage import ensure_checkpoint_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Tables of up to this many rows, counted first, are broadcast.
BROADCAST_ROWS = 50_000

_HASH_STEPS = 1 << 52


def durable(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that lost executors cost no recomputation."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def lookup(df: DataFrame) -> DataFrame:
    """A durable table for the small side of a join, broadcast only if it is counted to be small."""
    kept = durable(df)
    return F.broadcast(kept) if kept.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else kept


def perhaps_among(df: DataFrame, rows: DataFrame, column: str, count: int) -> DataFrame:
    """Rows of ``df`` whose ``column`` occurs in ``rows``, about ``count`` of them, and at most about one in eight others.

    Goes before a join that would shuffle large rows. The values are known by one bit
    for each hash, of one or two bytes a value, which are broadcast.
    """
    def place(values: Column) -> Column:  # the bitmap functions count from 1
        return F.pmod(F.xxhash64(values), F.lit(1 << (8 * count).bit_length())) + 1

    bits = rows.groupBy(F.bitmap_bucket_number(place(rows[column])).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place(rows[column]))).alias("_bits"))
    bit = F.bitmap_bit_position(place(df[column]))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    held = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return df.join(F.broadcast(bits), (F.bitmap_bucket_number(place(df[column])) == F.col("_part")) & held, "left_semi")


def uniform(seed: int, *columns: str | Column) -> Column:
    """A reproducible number strictly between 0 and 1 from a hash of ``columns``."""
    steps = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12)
    return (steps.cast("double") + 0.5) / F.lit(float(_HASH_STEPS))


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: a split that depends on the id alone."""
    return F.coalesce(F.crc32(F.col(column).cast("string")), F.lit(0)) % divisor


def labelled_sample(df: DataFrame, label: str, per_label: int, seed: int = 7) -> DataFrame:
    """About ``per_label`` rows of each value of ``label`` (all, where there are fewer), chosen by a hash of doc_id.

    The result bounds what a model is fitted on in memory: its rows are at most
    about ``per_label`` times the number of values.
    """
    counts = lookup(
        df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_rows"))
    )
    joined = df.join(counts, F.col(label) == F.col("_label"))
    return joined.where(uniform(seed, "doc_id") * F.col("_rows") < per_label).drop("_label", "_rows")
