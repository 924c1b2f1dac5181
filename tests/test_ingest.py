"""Landed CSV parsing against a line-by-line Python parser, CSV export round
trips and the upsert laws of the current customer table."""

from __future__ import annotations

import csv as pycsv
import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from churnwise.operators.snapshots import current_customers, current_snapshots
from churnwise.plans import ingest
from churnwise.schema import CUSTOMER_COLUMNS, CUSTOMER_FIELDS
from churnwise.sources import customer_csv as c
from churnwise.sources.current_table import CurrentCustomerTable
from churnwise.sources.tables import read_csv_lines, read_customer_records
from pyspark.sql import types as T
from tests.conftest import data_dir

HEADER = ",".join(CUSTOMER_COLUMNS)


def parse_line(text: str):
    """Python csv-module parse: typed values of one cleaned, non-skipped line, or None."""
    try:
        fields = next(pycsv.reader([text], quotechar='"', doublequote=True, strict=True))
    except pycsv.Error:
        return None
    if len(fields) != 17:
        return None
    raw = [f if f != "" else None for f in fields]
    if raw[0] is None:
        return None
    out = []
    for (name, dtype), v in zip(CUSTOMER_FIELDS, raw):
        if v is None or isinstance(dtype, T.StringType):
            out.append(v)
        elif isinstance(dtype, T.IntegerType):
            if not re.fullmatch(r"-?[0-9]+", v) or not -2**31 <= int(v) < 2**31:
                return None
            out.append(int(v))
        elif isinstance(dtype, T.DoubleType):
            if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
                return None
            out.append(float(v))
        else:
            if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
                return None
            try:
                out.append(dt.date.fromisoformat(v))
            except ValueError:
                return None
    return tuple(out)


def python_classification(rows):
    files = {r.file_name for r in rows}
    result = {}
    for r in rows:
        ignored = r.file_name.endswith("_retry.csv") and r.file_name[: -len("_retry.csv")] + ".csv" in files
        text = r.line
        if text.endswith("\r"):
            text = text[:-1]
        if text.startswith("﻿"):
            text = text[1:]
        if ignored:
            status, values = "ignored", None
        elif re.fullmatch(r"[ \t\n\x0b\f\r]*", text) or text == HEADER:
            status, values = "skipped", None
        else:
            values = parse_line(text)
            status = "valid" if values is not None else "rejected"
        result[(r.file_name, r.line_no)] = (status, values)
    return result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_classification_matches_python_csv(spark, scale):
    lines = read_csv_lines(spark, data_dir(scale))
    expected = python_classification(lines.collect())
    got = c.classify_lines(lines).collect()
    assert len(got) == len(expected)
    for r in got:
        status, values = expected[(r.file_name, r.line_no)]
        assert r.status == status, (r.file_name, r.line_no, r.line, r.reason)
        if status == "valid":
            assert tuple(r[n] for n in CUSTOMER_COLUMNS) == values
        if status == "rejected":
            assert r.reason


def test_load_and_summary_agree(spark, sf001):
    loaded = ingest.load_customer_csv(spark, sf001)
    summary = ingest.csv_rejection_summary(spark, sf001).collect()
    assert sum(r.valid for r in summary) == loaded.count()
    for r in summary:
        assert r.lines == r.skipped + r.valid + r.rejected
        if r.ignored:
            assert r.valid == 0 and r.rejected == 0
    assert loaded.select("file_name", "line_no").distinct().count() == loaded.count()


def test_tokenizer_edge_cases(spark):
    # Made-up CSV lines exercising quoting, BOM, carriage returns and bad fields.
    good = 'CUST_1,30,F,"Home, Garden ""Deluxe""",10.5,1,,0,5,3,1,0,"",Mobile,1,2024-02-29,'
    rows = [
        ("f.csv", 1, "﻿" + HEADER + "\r"),
        ("f.csv", 2, good + "\r"),
        ("f.csv", 3, "   "),
        ("f.csv", 4, good.replace("2024-02-29", "2023-02-29")),
        ("f.csv", 5, good.replace(",30,", ",NA,")),
        ("f.csv", 6, good.replace('"Home', '"Home"x')),
        ("f.csv", 7, good + ",extra"),
        ("f.csv", 8, "," + good[len("CUST_1,"):] + ","[:0]),
        ("f_retry.csv", 1, good),
        ("g_retry.csv", 1, good),
    ]
    df = spark.createDataFrame(rows, "file_name STRING, line_no INT, line STRING")
    got = {(r.file_name, r.line_no): r for r in c.classify_lines(df).collect()}
    assert got[("f.csv", 1)].status == "skipped"
    row = got[("f.csv", 2)]
    assert row.status == "valid"
    assert row.category == 'Home, Garden "Deluxe"' and row.rating is None and row.payment_method is None
    assert row.churned is None and row.purchase_date == dt.date(2024, 2, 29)
    assert got[("f.csv", 3)].status == "skipped"
    assert got[("f.csv", 4)].reason == "bad_purchase_date"
    assert got[("f.csv", 5)].reason == "bad_age"
    assert got[("f.csv", 6)].status == "rejected"
    assert got[("f.csv", 7)].reason == "field_count"
    assert got[("f.csv", 8)].reason == "missing_customer_id"
    assert got[("f_retry.csv", 1)].status == "ignored"
    assert got[("g_retry.csv", 1)].status == "valid"


def test_export_round_trip(spark, sf001, tmp_path):
    back = ingest.export_customer_csv(spark, sf001, str(tmp_path / "out"))
    original = current_snapshots(read_customer_records(spark, sf001)).select(*CUSTOMER_COLUMNS)
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_export_round_trip_odd_text(spark, tmp_path):
    # Made-up customers whose text needs quoting, plus nulls and empty text.
    base = [30, None, 12.345678901234567, 1, 5, 0, 1, 2, 3, 0, 1]
    texts = ["  spaced  ", "a,b", 'say "hi"', "", None, "multi\nline", "back\\slash", "x" * 5000]
    rows = []
    for i, t in enumerate(texts):
        rows.append((f"CUST_{i}", base[0], t, t, base[2], *base[3:10], t, t, 1, dt.date(2024, 1, i + 1), None))
    schema = T.StructType([T.StructField(n, d) for n, d in CUSTOMER_FIELDS])
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "csv")
    c.write_customers_csv(df, path)
    back = c.read_customers_csv(spark, path)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_current_table_upsert_laws(spark, sf001, tmp_path):
    records = read_customer_records(spark, sf001)
    expected = current_snapshots(records)
    days = F.dayofmonth("ingested_at") % 3
    batches = [records.where(days == k) for k in (2, 0, 1)]
    table = CurrentCustomerTable(spark, str(tmp_path / "t"))
    for b in batches:
        table.merge(b)
    table.merge(batches[0])
    got = table.read()
    assert got.count() == records.select("customer_id").distinct().count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert table.versions() == [1, 2, 3, 4]
    # An uncommitted folder (a stopped write) is ignored.
    os.makedirs(os.path.join(str(tmp_path / "t"), "version=00000009"))
    assert table.versions()[-1] == 4


def test_read_with_inferred_types(spark, sf001, tmp_path):
    path = str(tmp_path / "csv")
    ingest.export_customer_csv(spark, sf001, path)
    inferred = c.read_customers_csv(spark, path, schema=None)
    types = dict(inferred.dtypes)
    assert inferred.columns == CUSTOMER_COLUMNS
    assert types["age"] == "int" and types["purchase_amount"] == "double" and types["purchase_date"] == "date"
    assert inferred.count() == c.read_customers_csv(spark, path).count()


def test_a_file_without_line_breaks_in_fields_is_split(spark, sf001, tmp_path):
    customers = current_customers(read_customer_records(spark, sf001)).withColumn("category", F.lit("Books"))
    path = str(tmp_path / "csv")
    c.write_customers_csv(customers.coalesce(1), path)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        split = c.read_customers_csv(spark, path, line_breaks=False)
        whole = c.read_customers_csv(spark, path)
        assert split.rdd.getNumPartitions() > 3 and whole.rdd.getNumPartitions() == 1
        assert split.count() == whole.count() and split.exceptAll(whole).count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
