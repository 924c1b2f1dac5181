"""The customer history: its SQL, batches in any order, splits and merges of versions, and past states."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnwise.operators.history import customer_versions, observed_snapshots
from churnwise.operators.sequence import carried_forward
from churnwise.operators.snapshots import customers_as_of
from churnwise.plans import history
from churnwise.schema import CUSTOMER_COLUMNS, RECORD_SCHEMA
from churnwise.sources.history_table import CustomerHistoryTable
from churnwise.sources.tables import read_customer_records
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_sql(spark, scale):
    assert_same_rows(history.customer_history(spark, data_dir(scale)), duck(scale), history.CUSTOMER_HISTORY_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_request_gaps_match_sql(spark, scale):
    assert_same_rows(history.request_snapshot_gap(spark, data_dir(scale)), duck(scale), history.REQUEST_SNAPSHOT_GAP_SQL)


def test_values_are_carried_over_ranges(spark):
    """One busy key with few values, so that some ranges hold none."""
    rows = spark.range(1000).selectExpr("IF(id % 10 = 0, 'b', 'a') AS k", "id AS t", "IF(id % 401 = 200, id, NULL) AS v")
    found = carried_forward(rows, "k", ["t"], "v", ranges=20).where("k = 'a'").orderBy("t").collect()
    last = None
    for r in found:
        last = r.t if r.t % 401 == 200 else last
        assert r.v == last


def test_batches_in_any_order_and_twice(spark, tmp_path):
    """Each batch holds a share of all months, so most of its records are late."""
    records = read_customer_records(spark, data_dir("sf0.001"))
    batches = [records.where(F.pmod(F.hash("record_id"), F.lit(3)) == i) for i in range(3)]
    tables = []
    for name, order in (("a", [0, 1, 2]), ("b", [2, 0, 2, 1, 0])):
        table = CustomerHistoryTable(spark, str(tmp_path / name))
        for i in order:
            table.merge(batches[i])
        tables.append(rows_of(table.read().collect()))
    assert tables[0] == tables[1] == rows_of(customer_versions(observed_snapshots(records)).collect())


def test_a_stopped_merge_leaves_the_table(spark, tmp_path, monkeypatch):
    records = read_customer_records(spark, data_dir("sf0.001"))
    table = CustomerHistoryTable(spark, str(tmp_path))
    assert table.read().count() == 0
    table.merge(records.where("record_id % 2 = 0"))
    before = rows_of(table.read().collect())
    with monkeypatch.context() as m:
        m.setattr(spark, "createDataFrame", None)  # the merge stops before its list is written
        with pytest.raises(TypeError):
            table.merge(records)
    assert rows_of(table.read().collect()) == before
    table.merge(records)
    table.merge(records.limit(0))
    assert rows_of(table.read().collect()) == rows_of(customer_versions(observed_snapshots(records)).collect())


def _records(spark, rows):
    """Made-up records of (record_id, customer_id, age, day)."""
    blank = dict.fromkeys(RECORD_SCHEMA.fieldNames())
    return spark.createDataFrame(
        [tuple((blank | {"record_id": r, "customer_id": c, "age": a, "updated_at": dt.datetime(2024, 1, d)}).values()) for r, c, a, d in rows],
        RECORD_SCHEMA,
    )


def test_a_late_snapshot_splits_and_merges_versions(spark, tmp_path):
    table = CustomerHistoryTable(spark, str(tmp_path))

    def versions():
        rows = table.read().orderBy("version").collect()
        return [(r.version, r.age, r.valid_from.day, r.valid_to and r.valid_to.day) for r in rows]

    table.merge(_records(spark, [(1, "a", 30, 1), (2, "a", 30, 5), (3, "a", 30, 9)]))
    assert versions() == [(1, 30, 1, None)]
    table.merge(_records(spark, [(4, "a", None, 3)]))
    assert versions() == [(1, 30, 1, 3), (2, None, 3, 5), (3, 30, 5, None)]
    table.merge(_records(spark, [(5, "a", 30, 3)]))  # a later record of the same time corrects it
    assert versions() == [(1, 30, 1, None)]


@pytest.mark.parametrize("at", ["2024-03-05 12:00:00", "2025-01-01 00:00:00", "2025-12-30 00:00:00"])
def test_open_versions_are_the_customers_of_that_time(spark, sf001, at):
    records = read_customer_records(spark, sf001)
    table = customer_versions(observed_snapshots(records))
    held = table.where(f"valid_from <= '{at}' AND (valid_to IS NULL OR valid_to > '{at}')").select(CUSTOMER_COLUMNS)
    assert rows_of(held.collect()) == rows_of(customers_as_of(records, at).select(CUSTOMER_COLUMNS).collect())


def test_a_busy_customer_is_split_over_tasks(spark):
    """One customer with nearly all snapshots, whose versions are as long as several ranges."""
    rows = spark.range(4000).select(
        F.col("id").alias("record_id"), F.when(F.col("id") % 50 == 0, F.concat(F.lit("z"), "id")).otherwise("guest").alias("customer_id"),
        F.timestamp_seconds(F.col("id")).alias("updated_at"), F.floor(F.col("id") / 900).cast("int").alias("age"),
    )
    records = rows.select([F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RECORD_SCHEMA])
    found = customer_versions(observed_snapshots(records), ranges=16).where("customer_id = 'guest'").orderBy("version").collect()
    assert [(r.version, r.age) for r in found] == [(i + 1, i) for i in range(5)]
    assert [r.valid_to for r in found] == [*[r.valid_from for r in found[1:]], None]


def test_snapshots_dealt_out_by_place_are_shuffled_once(spark, sf001):
    placed = read_customer_records(spark, sf001).withColumn("place", F.pmod(F.xxhash64("customer_id", "updated_at"), F.lit(4)))
    found = observed_snapshots(placed.repartition("place"), ["place"])
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    same = observed_snapshots(placed)
    assert found.drop("place").exceptAll(same).count() == 0 and found.count() == same.count()


def test_request_gaps_match_sql_in_many_ranges(spark, monkeypatch):
    """A busy customer reaches over several ranges; only the short list of such customers is joined by customer."""
    monkeypatch.setattr(history, "ROWS_A_RANGE", 1_000)
    found = history.request_snapshot_gap(spark, data_dir("sf0.01"))
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftSemi" in line]
    assert joins and all("strategy=broadcast" in join for join in joins)
    assert_same_rows(found, duck("sf0.01"), history.REQUEST_SNAPSHOT_GAP_SQL)
