"""Continuous jobs over the raw tables with Structured Streaming.

Every job writes through a checkpoint, so a stopped job restarts where it
left off. Sinks are exactly-once: either Spark's file sink (its commit log
records which files belong to which batch) or ``foreachBatch`` writes keyed
by the batch id into ``.../batch=<id>`` folders, overwritten when a batch is
replayed after a failure. Readers take only folders whose write committed.

Copies of a record can arrive any time apart. They repeat the whole row, event time
included, so the jobs that must drop them look for a record only among those written
earlier for the same event week, and keep no state that grows with the stream.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from churnwise.functions.features import normalize_text
from churnwise.operators.models import score_requests
from churnwise.operators.profiles import churn_count_columns, rate
from churnwise.operators.quality import MICROS_PER_HOUR, utc_date, utc_hour
from churnwise.operators.snapshots import current_snapshots
from churnwise.schema import CUSTOMER_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA, SNAPSHOT_COLUMNS
from churnwise.sources import customer_csv as csv
from churnwise.sources.current_table import SNAPSHOT_SCHEMA
from churnwise.storage import child_names, is_directory

BATCH_PREFIX = "batch="
#: Readers merge at most about so many change sets with the base.
COMPACT_EVERY = 50


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 minute")


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH_PREFIX}{batch_id:012d}")


def committed_batch_ids(spark: SparkSession, root: str, after: int = -1) -> list[tuple[int, str]]:
    """(batch id, folder) of each ``root/batch=<id>`` above ``after`` whose write committed, in batch order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(BATCH_PREFIX) and int(name[len(BATCH_PREFIX):]) > after:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append((int(name[len(BATCH_PREFIX):]), str(status.getPath())))
    return sorted(found)


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Folders ``root/batch=<id>`` whose write committed (have ``_SUCCESS``), in batch order."""
    return [p for _, p in committed_batch_ids(spark, root)]


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed batch folders under ``root`` as one table (empty if none)."""
    paths = committed_batches(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _parts(spark: SparkSession, out_dir: str, upto: int | None = None) -> list[str]:
    """The newest folder of ``out_dir/base`` and all later ones of ``out_dir/changes``; with ``upto``, as after that batch.

    The base that the batch ``upto`` wrote itself is left out: a replayed batch must not build on its own first attempt.
    """
    bases = committed_batch_ids(spark, os.path.join(out_dir, "base"))
    base = [(b, path) for b, path in bases if upto is None or b < upto][-1:]
    changes = committed_batch_ids(spark, os.path.join(out_dir, "changes"), after=base[0][0] if base else -1)
    return [path for _, path in base] + [path for b, path in changes if upto is None or b <= upto]


# ------------------------------------------------------------------ dedup


def _seen_in_week(spark: SparkSession, out_dir: str, week: str, batch_id: int) -> list[str]:
    """Folders with the record ids that batches before ``batch_id`` wrote for an event week.

    Once ``COMPACT_EVERY`` batches have added to the week, their ids are merged into one
    folder, so that a batch never reads more than that, however long the stream runs.
    """
    records, merged = os.path.join(out_dir, week), os.path.join(out_dir, "_ids", week)
    base = [(b, path) for b, path in committed_batch_ids(spark, merged) if b < batch_id][-1:]
    after = base[0][0] if base else -1
    names = {int(n[len(BATCH_PREFIX):]): n for n in child_names(spark, records) if n.startswith(BATCH_PREFIX)}
    later = [os.path.join(records, names[b]) for b in sorted(names) if after < b < batch_id]
    paths = [path for _, path in base] + later
    if len(later) < COMPACT_EVERY:
        return paths
    target = _batch_path(merged, batch_id - 1)
    spark.read.schema("record_id BIGINT").parquet(*paths).hint("rebalance").write.mode("overwrite").parquet(target)
    return [target]


def _write_unseen(batch: DataFrame, batch_id: int, out_dir: str) -> DataFrame:
    """Append the records of ``batch`` that no earlier batch held to ``out_dir/event_week=<monday>/batch=<id>``.

    Only the weeks that the batch touches are read. A replayed batch ignores and
    overwrites what its first attempt wrote. Returns the appended records as written.
    """
    spark = batch.sparkSession
    week = F.coalesce(F.trunc(utc_date("updated_at"), "week").cast("string"), F.lit("none"))
    unseen = batch.dropDuplicates(["record_id"]).withColumn("event_week", week)
    touched = sorted(f"event_week={row[0]}" for row in batch.select(week).distinct().collect())
    written = child_names(spark, out_dir)
    if paths := [path for w in touched if w in written for path in _seen_in_week(spark, out_dir, w, batch_id)]:
        earlier = spark.read.schema("record_id BIGINT").parquet(*paths).select(F.col("record_id").alias("_seen"))
        unseen = unseen.join(earlier, F.col("record_id").eqNullSafe(F.col("_seen")), "left_anti")
    (
        unseen.withColumn("batch", F.lit(batch_id)).hint("rebalance", "event_week")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_week", "batch").parquet(out_dir)
    )
    added = [os.path.join(out_dir, w, f"{BATCH_PREFIX}{batch_id}") for w in touched]
    added = [path for path in added if is_directory(spark, path)]
    return spark.read.schema(batch.schema).parquet(*added) if added else spark.createDataFrame([], batch.schema)


def read_unseen(spark: SparkSession, out_dir: str, schema: StructType) -> DataFrame:
    """All records written by ``_write_unseen``."""
    if not child_names(spark, out_dir):
        return spark.createDataFrame([], schema)
    layout = StructType([*schema.fields, StructField("event_week", StringType()), StructField("batch", LongType())])
    return spark.read.schema(layout).parquet(out_dir).select(*schema.names)


def dedup_records(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Append each distinct record_id once, all 20 columns, to Parquet at ``out_dir``, by event week."""

    def append(batch: DataFrame, batch_id: int) -> None:
        _write_unseen(batch, batch_id, out_dir)

    writer = records.select(*RECORD_COLUMNS).writeStream.foreachBatch(append)
    return _start(writer, checkpoint, available_now, processing_time).start()


# ------------------------------------------------------------------ latest snapshot


def latest_snapshots(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                     processing_time: str | None = None) -> StreamingQuery:
    """Keep the current customer table from the record stream.

    Each micro-batch is reduced to its newest snapshot per customer and
    written as that batch's change set; the table is the newest snapshot per
    customer over all change sets (``read_latest_snapshots``). Taking the
    newest is order-free and idempotent, so a late, older snapshot never wins
    and a replayed batch changes nothing. Batch cost is proportional to the
    batch, not to the table, but for every ``COMPACT_EVERY``-th batch, which
    folds the change sets into a new base.
    """
    spark, changes = records.sparkSession, os.path.join(out_dir, "changes")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        current_snapshots(batch).write.mode("overwrite").parquet(_batch_path(changes, batch_id))
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compact_latest_snapshots(spark, out_dir)

    writer = records.select(*SNAPSHOT_COLUMNS).writeStream.foreachBatch(upsert)
    return _start(writer, checkpoint, available_now, processing_time).start()


def read_latest_snapshots(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current table: the newest compacted base merged with later change sets."""
    bases = committed_batch_ids(spark, os.path.join(out_dir, "base"))
    upto = bases[-1][0] if bases else -1
    later = [p for _, p in committed_batch_ids(spark, os.path.join(out_dir, "changes"), after=upto)]
    parts = ([bases[-1][1]] if bases else []) + later
    if not parts:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return current_snapshots(spark.read.schema(SNAPSHOT_SCHEMA).parquet(*parts))


def compact_latest_snapshots(spark: SparkSession, out_dir: str) -> int | None:
    """Fold all committed change sets into a new base; returns the last batch it covers.

    Readers then merge only the base and newer change sets, so read cost stays
    proportional to the table, not to the stream's history. Nothing is deleted.
    """
    bases = committed_batch_ids(spark, os.path.join(out_dir, "base"))
    covered = bases[-1][0] if bases else -1
    changes = committed_batch_ids(spark, os.path.join(out_dir, "changes"), after=covered)
    if not changes:
        return covered if bases else None
    upto = changes[-1][0]
    table = read_latest_snapshots(spark, out_dir)
    table.write.mode("overwrite").parquet(_batch_path(os.path.join(out_dir, "base"), upto))
    return upto


# ------------------------------------------------------------------ churn by category


CATEGORY_INPUTS = StructType([f for f in RECORD_SCHEMA.fields if f.name in ("record_id", "category", "churned")])
CATEGORY_COUNTS = "category STRING, records BIGINT, labeled BIGINT, churned BIGINT, churn_rate DOUBLE"


def churn_by_category(records: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Running per-category counts of distinct records, labeled and churned.

    Each batch adds the counts of its unseen records to the result of the batch
    before, and writes the full result table, a few rows, as a new committed version.
    """
    spark = records.sparkSession
    seen, results = os.path.join(out_dir, "seen"), os.path.join(out_dir, "results")

    def publish(batch: DataFrame, batch_id: int) -> None:
        unseen = _write_unseen(batch, batch_id, seen)
        new = unseen.groupBy(normalize_text("category").alias("category")).agg(*churn_count_columns())
        new = new.withColumnRenamed("customers", "records")
        before = _batch_path(results, batch_id - 1)
        if batch_id > 0:
            new = new.unionByName(spark.read.schema(CATEGORY_COUNTS).parquet(before).select(new.columns))
        counts = new.groupBy("category").agg(*[F.sum(c).alias(c) for c in ("records", "labeled", "churned")])
        table = counts.withColumn("churn_rate", rate("churned", "labeled"))
        table.coalesce(1).write.mode("overwrite").parquet(_batch_path(results, batch_id))

    writer = records.select(*CATEGORY_INPUTS.names, "updated_at").writeStream.foreachBatch(publish)
    return _start(writer, checkpoint, available_now, processing_time).start()


def read_churn_by_category(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest committed counts."""
    paths = committed_batches(spark, os.path.join(out_dir, "results"))
    if not paths:
        return spark.createDataFrame([], CATEGORY_COUNTS)
    return spark.read.schema(CATEGORY_COUNTS).parquet(paths[-1])


# ------------------------------------------------------------------ arrivals per hour


def arrivals_per_hour(records: DataFrame, out_dir: str, checkpoint: str, late_after_hours: int = 24,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Per UTC event-time hour: on-time and late record counts.

    Copies of a record can arrive in any order and any time apart, so a batch first
    drops the records that earlier ones held for the same event week, then writes how
    many are left in each hour. ``read_arrivals`` adds these counts up; every
    ``COMPACT_EVERY``-th batch folds them into a new base. No record is dropped for
    being late; lateness only decides which column counts it.
    """
    spark, seen = records.sparkSession, os.path.join(out_dir, "seen")
    delay = F.unix_micros("ingested_at") - F.unix_micros("updated_at")

    def count(batch: DataFrame, batch_id: int) -> None:
        unseen = _write_unseen(batch, batch_id, seen)
        hours = unseen.groupBy(utc_hour("updated_at").alias("window_start")).agg(
            F.count_if(~F.col("late")).alias("records"), F.count_if("late").alias("late_records"))
        hours.write.mode("overwrite").parquet(_batch_path(os.path.join(out_dir, "changes"), batch_id))
        if (batch_id + 1) % COMPACT_EVERY == 0:
            read_arrivals(spark, out_dir, batch_id).write.mode("overwrite").parquet(
                _batch_path(os.path.join(out_dir, "base"), batch_id))

    late = (delay > late_after_hours * MICROS_PER_HOUR).alias("late")
    writer = records.select("record_id", "updated_at", late).writeStream.foreachBatch(count)
    return _start(writer, checkpoint, available_now, processing_time).start()


def read_arrivals(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """On-time and late records of each hour over all committed batches, or those up to ``upto``."""
    schema, paths = "window_start TIMESTAMP, records BIGINT, late_records BIGINT", _parts(spark, out_dir, upto)
    counts = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return counts.groupBy("window_start").agg(*[F.sum(c).alias(c) for c in ("records", "late_records")])


# ------------------------------------------------------------------ CSV ingest


def csv_ingest(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None) -> StreamingQuery:
    """Parse landed CSV lines continuously: typed rows, quarantine, file register.

    A batch holds whole landed files. Retried files are ignored when their
    original landed in an earlier batch (the register of landed file names)
    or in the same one. Every ``COMPACT_EVERY``-th batch merges the register.
    """
    spark = lines.sparkSession
    files_root = os.path.join(out_dir, "files")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        earlier = _parts(spark, files_root, batch_id - 1)
        landed_before = spark.read.schema("file_name STRING").parquet(*earlier) if earlier else None
        classified = csv.classify_lines(batch, landed_before).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            csv.valid_rows(classified).write.mode("overwrite").parquet(
                _batch_path(os.path.join(out_dir, "customers"), batch_id))
            csv.quarantined_rows(classified).write.mode("overwrite").parquet(
                _batch_path(os.path.join(out_dir, "quarantine"), batch_id))
            classified.select("file_name").distinct().write.mode("overwrite").parquet(
                _batch_path(os.path.join(files_root, "changes"), batch_id))
            if (batch_id + 1) % COMPACT_EVERY == 0:
                register = spark.read.schema("file_name STRING").parquet(*_parts(spark, files_root, batch_id))
                register.distinct().write.mode("overwrite").parquet(
                    _batch_path(os.path.join(files_root, "base"), batch_id))
        finally:
            classified.unpersist()

    writer = lines.writeStream.foreachBatch(ingest)
    return _start(writer, checkpoint, available_now, processing_time).start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "file_name STRING, line_no INT, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in CUSTOMER_SCHEMA.fields)
    return read_batches(spark, os.path.join(out_dir, "customers"), schema)


# ------------------------------------------------------------------ scoring


def churn_scoring(requests: DataFrame, model: PipelineModel, out_dir: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Score each request once with a fitted model; exactly-once Parquet file sink."""
    scores = score_requests(model, requests)
    writer = scores.writeStream.format("parquet").outputMode("append").option("path", out_dir)
    return _start(writer, checkpoint, available_now, processing_time).start()


# ------------------------------------------------------------------ requests without a score


WAITS = "request_id BIGINT, customer_id STRING, requested_at TIMESTAMP, scored_at TIMESTAMP, latest TIMESTAMP"
SCORED_WITHIN_MINUTES = 60


def _in_time(minutes: int):
    wait = F.unix_micros("scored_at") - F.unix_micros("requested_at")
    return F.coalesce(wait <= minutes * MICROS_PER_HOUR // 60, F.lit(False))


def _merge_waits(entries: DataFrame) -> DataFrame:
    """One row for each request: when it was made, when it was first scored, and the latest time seen with it."""
    return entries.groupBy("request_id").agg(
        F.max("customer_id").alias("customer_id"), F.min("requested_at").alias("requested_at"),
        F.min("scored_at").alias("scored_at"), F.max("latest").alias("latest"),
    )


def unscored_requests(requests: DataFrame, score_log: DataFrame, out_dir: str, checkpoint: str,
                      minutes: int = SCORED_WITHIN_MINUTES, available_now: bool = True,
                      processing_time: str | None = None, compact_every: int = COMPACT_EVERY) -> StreamingQuery:
    """Follow requests and their scores, in whatever order the two streams deliver them.

    Each batch writes what it says about each request as a change set; ``read_overdue``
    merges them. Every ``compact_every``-th batch folds the change sets into a new base
    without the requests that were scored in time, of which only the latest time is
    kept, so the table grows with the open requests and not with the streams. A request
    is expected once: one that is delivered again after that counts as new.
    """
    spark, changes, bases = requests.sparkSession, os.path.join(out_dir, "changes"), os.path.join(out_dir, "base")

    def follow(batch: DataFrame, batch_id: int) -> None:
        _merge_waits(batch).write.mode("overwrite").parquet(_batch_path(changes, batch_id))
        if (batch_id + 1) % compact_every == 0:
            open_id = F.when(~_in_time(minutes), F.col("request_id"))
            rest = [F.when(open_id.isNotNull(), F.col(c)).alias(c) for c in ("customer_id", "requested_at", "scored_at")]
            still_open = _read_waits(spark, out_dir, batch_id).select(open_id.alias("request_id"), *rest, "latest")
            _merge_waits(still_open).write.mode("overwrite").parquet(_batch_path(bases, batch_id))

    no_time, no_text = F.lit(None).cast("timestamp"), F.lit(None).cast("string")
    made = requests.select("request_id", "customer_id", "requested_at", no_time.alias("scored_at"),
                           F.col("requested_at").alias("latest"))
    scored = score_log.select("request_id", no_text.alias("customer_id"), no_time.alias("requested_at"), "scored_at",
                              F.col("scored_at").alias("latest"))
    writer = made.unionByName(scored).writeStream.foreachBatch(follow)
    return _start(writer, checkpoint, available_now, processing_time).start()


def _read_waits(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """The newest base merged with later change sets; with ``upto``, as after that batch."""
    paths = _parts(spark, out_dir, upto)
    return _merge_waits(spark.read.schema(WAITS).parquet(*paths)) if paths else spark.createDataFrame([], WAITS)


def read_overdue(spark: SparkSession, out_dir: str, minutes: int = SCORED_WITHIN_MINUTES) -> DataFrame:
    """Requests that had no score ``minutes`` after they were made, each once, with the time of a later score if any.

    The present is the latest time that either stream has told of.
    """
    waits = _read_waits(spark, out_dir)
    present = waits.agg(F.max(F.unix_micros("latest"))).first()[0] or 0
    due = F.unix_micros("requested_at") + minutes * MICROS_PER_HOUR // 60 < present
    return waits.where(F.col("request_id").isNotNull() & ~_in_time(minutes) & due).drop("latest")
