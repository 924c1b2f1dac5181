"""Latest snapshot per customer: the packed-key hash path, the struct path and
a brute-force pick agree, including ties, copies, nulls and extreme keys."""

from __future__ import annotations

import datetime as dt

from churnwise.operators.snapshots import latest_per_key

UTC = dt.timezone.utc


def test_paths_agree_with_brute_force(spark):
    # Made-up snapshots: equal times decided by record_id, copies, null values,
    # negative ids, times before 1970 and far in the future.
    t = lambda *a: dt.datetime(*a, tzinfo=UTC)
    rows = [
        ("a", 1, t(2024, 1, 1), 10, "x"), ("a", 2, t(2024, 1, 1), None, "y"), ("a", 2, t(2024, 1, 1), None, "y"),
        ("b", -5, t(1960, 5, 1), 1, None), ("b", -9, t(1960, 5, 1), 2, "z"),
        ("c", 7, t(2999, 12, 31), 3, "w"), ("c", 8, t(2024, 6, 1), 4, "v"),
        ("d", 9_000_000_000_000_000_000, t(2025, 1, 1), 5, "u"),
        ("d", -9_000_000_000_000_000_000, t(2025, 1, 1), 6, "s"),
    ]
    df = spark.createDataFrame(rows, "customer_id STRING, record_id BIGINT, updated_at TIMESTAMP, v INT, s STRING")
    best = {}
    for cust, rid, ts, v, s in rows:
        if cust not in best or (ts, rid) > (best[cust][0], best[cust][1]):
            best[cust] = (ts, rid, v, s)
    fast = {r.customer_id: (r.record_id, r.v) for r in latest_per_key(df, columns=["record_id", "v"]).collect()}
    struct = {r.customer_id: (r.record_id, r.v, r.s)
              for r in latest_per_key(df, columns=["record_id", "v", "s"]).collect()}
    for cust, (ts, rid, v, s) in best.items():
        assert fast[cust] == (rid, v), cust
        assert struct[cust] == (rid, v, s), cust
