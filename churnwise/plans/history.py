"""Past and present states of customers, and requests held against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.features import normalize_text
from churnwise.operators.history import VERSIONED_COLUMNS
from churnwise.operators.sequence import carried_forward
from churnwise.schema import BEHAVIOUR_COLUMNS
from churnwise.sources.history_table import CustomerHistoryTable
from churnwise.sources.tables import read_customer_records, read_score_requests
from churnwise.storage import run_dir


def customer_history(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merges the delivered records into the history table and returns every version of every customer.

    With ``table_dir`` the table lives on: later deliveries are merged into the earlier ones.
    """
    table = CustomerHistoryTable(spark, table_dir or run_dir(spark, "customer_history"))
    table.merge(read_customer_records(spark, data_dir))
    return table.read()


_STATE = f"struct_pack({', '.join(f'{c} := {c}' for c in VERSIONED_COLUMNS)})"

CUSTOMER_HISTORY_SQL = f"""
WITH observed AS (
    SELECT * FROM customer_records
    QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY record_id DESC) = 1
),
compared AS (
    SELECT *, lag({_STATE}) OVER each_customer IS NOT DISTINCT FROM {_STATE}
              AND row_number() OVER each_customer > 1 AS same
    FROM observed WINDOW each_customer AS (PARTITION BY customer_id ORDER BY updated_at)
)
SELECT customer_id, row_number() OVER each_customer::INT AS version, {', '.join(VERSIONED_COLUMNS)},
       updated_at AS valid_from, lead(updated_at) OVER each_customer AS valid_to
FROM compared WHERE NOT same
WINDOW each_customer AS (PARTITION BY customer_id ORDER BY updated_at)
"""


#: Records and requests that one task puts in order, about.
ROWS_A_RANGE = 500_000


def request_snapshot_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which inputs of each score request differ from the customer's recorded state at that moment.

    Requests and records are put in one order of customer and time, and each request takes
    the last record before it. Nothing is joined by customer, which would give one task all
    records of a very busy account.
    """
    requests, records = read_score_requests(spark, data_dir), read_customer_records(spark, data_dir)
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (requests.count() + records.count()) // ROWS_A_RANGE)
    inputs = F.struct([normalize_text(c).alias(c) if c == "category" else F.col(c) for c in BEHAVIOUR_COLUMNS])
    seen = records.select(
        "customer_id", F.col("updated_at").alias("_at"), F.col("record_id").alias("_tie"), F.lit(None).cast("long").alias("request_id"),
        F.lit(None).cast(requests.select(inputs.alias("x")).schema["x"].dataType).alias("_asked"),
        F.struct("record_id", inputs.alias("inputs")).alias("_snapshot"),
    )
    asked = requests.select(
        "customer_id", F.col("requested_at").alias("_at"), F.lit(None).cast("long").alias("_tie"), "request_id",
        inputs.alias("_asked"), F.lit(None).cast(seen.schema["_snapshot"].dataType).alias("_snapshot"),
    )
    # At equal times, records come before requests, the largest record_id last.
    events = seen.unionAll(asked).withColumn("_kind", F.col("request_id").isNotNull())
    found = carried_forward(events, "customer_id", ["_at", "_kind", "_tie", "request_id"], "_snapshot", ranges).where("_kind")
    differing = F.array_compact(
        F.array([F.when(~F.col(f"_asked.{c}").eqNullSafe(F.col(f"_snapshot.inputs.{c}")), F.lit(c)) for c in BEHAVIOUR_COLUMNS])
    )
    return found.select(
        "request_id", "customer_id", F.col("_snapshot.record_id").alias("record_id"),
        F.when(F.col("_snapshot").isNotNull(), differing).alias("differing"),
    )


def _differs(column: str) -> str:
    asked, held = f"q.{column}", f"r.{column}"
    if column == "category":
        asked, held = (f"lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))" for x in (asked, held))
    return f"CASE WHEN {asked} IS DISTINCT FROM {held} THEN '{column}' END"


REQUEST_SNAPSHOT_GAP_SQL = f"""
SELECT q.request_id, q.customer_id, r.record_id,
       CASE WHEN r.record_id IS NOT NULL
            THEN list_filter([{', '.join(map(_differs, BEHAVIOUR_COLUMNS))}], lambda x: x IS NOT NULL) END AS differing
FROM score_requests q LEFT JOIN customer_records r ON r.customer_id = q.customer_id AND r.updated_at <= q.requested_at
QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY r.updated_at DESC NULLS LAST, r.record_id DESC) = 1
"""
