"""Ingest, split, index and streaming results against their SQL statements."""

from __future__ import annotations

import pytest

from churnwise.plans import ingest, modeling, streams
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duck

CASES = [
    (ingest.current_customer_table, ingest.CURRENT_CUSTOMER_TABLE_SQL),
    (ingest.export_customer_csv, ingest.EXPORT_CUSTOMER_CSV_SQL),
    (modeling.train_test_split, modeling.TRAIN_TEST_SPLIT_SQL),
    (modeling.index_categories, modeling.INDEX_CATEGORIES_SQL),
    (streams.streaming_dedup_records, streams.STREAMING_DEDUP_RECORDS_SQL),
    (streams.streaming_latest_snapshot, streams.STREAMING_LATEST_SNAPSHOT_SQL),
    (streams.streaming_churn_by_category, streams.STREAMING_CHURN_BY_CATEGORY_SQL),
    (streams.streaming_arrivals_per_hour, streams.STREAMING_ARRIVALS_PER_HOUR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, query, sql):
    assert_same_rows(query(spark, data_dir(scale)), duck(scale), sql)
