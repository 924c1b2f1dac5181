"""Latest-snapshot-per-customer operators.

The current state of a customer is the snapshot with the latest ``updated_at``,
ties going to the larger ``record_id``. We compute it with one aggregation,
``max(struct(updated_at, record_id, ...))`` per customer, not a window:

* the aggregate combines map-side, so a hot key (the shared guest account may
  hold a third of all rows) is reduced to one row per input partition before
  the shuffle instead of landing whole in one task;
* redelivered copies (equal ``record_id``, equal rows) need no separate
  de-duplication pass: the max of identical rows is that row;
* ``max`` is associative, commutative and idempotent, so merging arriving
  batches into the table in any grouping, order or repetition gives the same
  result (the upsert laws of the current customer table).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.schema import CUSTOMER_COLUMNS, SNAPSHOT_COLUMNS

_ORDER = ("updated_at", "record_id")


_FIXED_WIDTH = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
                T.DoubleType, T.DateType, T.TimestampType)


def _snapshot_order_key() -> Column:
    """(updated_at, record_id) packed into one exact, order-preserving DECIMAL(38,0).

    Microseconds since the epoch times 10^20, plus record_id shifted into
    [0, 2^64): the shift is below 10^20, so the packed value orders exactly
    as the pair does, and it fits 38 digits for any timestamp Spark holds.
    """
    micros = F.unix_micros(F.col("updated_at")).cast("decimal(38,0)")
    shifted = F.col("record_id").cast("decimal(38,0)") + F.expr("CAST('9223372036854775808' AS DECIMAL(38,0))")
    return micros * F.expr("CAST('100000000000000000000' AS DECIMAL(38,0))") + shifted


def latest_per_key(df: DataFrame, key: str = "customer_id", order: tuple[str, ...] = _ORDER,
                   columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row that is largest by ``order``, with ``columns``.

    ``order`` must identify a row within its key (copies may repeat).

    When every carried column is fixed-width and the order is the snapshot
    order, each column is taken with ``max_by`` on a packed order key: all
    aggregation buffers are then fixed-width and Spark runs a hash aggregate.
    Otherwise the row travels as one struct under ``max``, which Spark runs as
    a sort-based aggregate. Both combine map-side.
    """
    columns = columns if columns is not None else [c for c in df.columns if c != key]
    carried = [c for c in columns if c not in order and c != key]
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    if tuple(order) == _ORDER and all(isinstance(types[c], _FIXED_WIDTH) for c in columns if c != key):
        keyed = df.withColumn("_order_key", _snapshot_order_key())
        return keyed.groupBy(key).agg(*[F.max_by(F.col(c), F.col("_order_key")).alias(c)
                                        for c in columns if c != key])
    best = F.max(F.struct(*order, *carried)).alias("_best")
    picked = df.groupBy(key).agg(best)
    return picked.select(key, *[F.col(f"_best.{c}").alias(c) for c in columns if c != key])


def current_snapshots(records: DataFrame) -> DataFrame:
    """The current customer table: record_id, the 17 customer columns, updated_at."""
    latest = latest_per_key(records.select(*SNAPSHOT_COLUMNS), columns=SNAPSHOT_COLUMNS)
    return latest.select(*SNAPSHOT_COLUMNS)


def current_customers(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current customers: customer_id plus ``columns`` (default: all 17 customer columns).

    Only the named columns travel through the aggregation, so the Parquet scan
    and the shuffle carry just what the caller needs (the optimizer cannot
    prune fields inside an aggregated struct by itself).
    """
    if columns is None:
        return current_snapshots(records).select(*CUSTOMER_COLUMNS)
    wanted = [c for c in CUSTOMER_COLUMNS if c != "customer_id" and c in set(columns)]
    latest = latest_per_key(records.select("customer_id", *_ORDER, *wanted), columns=wanted)
    return latest.select("customer_id", *wanted)


def with_first_purchase(records: DataFrame) -> DataFrame:
    """Per customer: first_purchase over all its records, and updated_at and churned of its current snapshot."""
    keyed = records.withColumn("_order_key", _snapshot_order_key())
    return keyed.groupBy("customer_id").agg(
        F.min("purchase_date").alias("first_purchase"), F.max("updated_at").alias("updated_at"),
        F.max_by("churned", "_order_key").alias("churned"),
    )


def customers_as_of(records: DataFrame, as_of: dt.datetime | str | Column) -> DataFrame:
    """The current customer table as it stood at ``as_of`` (snapshots taken at or before it)."""
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    return current_snapshots(records.where(F.col("updated_at") <= bound))


def merge_snapshots(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Upsert ``arriving`` snapshots into the ``current`` table by customer_id.

    A newer snapshot replaces an older one; an older or repeated one changes
    nothing. Both inputs carry the snapshot columns.
    """
    both = current.select(*SNAPSHOT_COLUMNS).unionByName(arriving.select(*SNAPSHOT_COLUMNS))
    return current_snapshots(both)
