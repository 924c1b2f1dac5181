"""Declared schemas and column lists of the customer data model.

Inputs are always read with these schemas, never inferred: inference costs a
full extra pass and silently changes types when a file is dirty.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17-column customer layout, in file order.
CUSTOMER_FIELDS: list[tuple[str, T.DataType]] = [
    ("customer_id", T.StringType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("category", T.StringType()),
    ("purchase_amount", T.DoubleType()),
    ("quantity", T.IntegerType()),
    ("rating", T.IntegerType()),
    ("review_length", T.IntegerType()),
    ("days_since_last_purchase", T.IntegerType()),
    ("total_past_purchases", T.IntegerType()),
    ("returns", T.IntegerType()),
    ("discount_used", T.IntegerType()),
    ("payment_method", T.StringType()),
    ("device", T.StringType()),
    ("is_member", T.IntegerType()),
    ("purchase_date", T.DateType()),
    ("churned", T.IntegerType()),
]

CUSTOMER_COLUMNS: list[str] = [name for name, _ in CUSTOMER_FIELDS]

# The 15 behaviour columns: everything but the id and the label.
BEHAVIOUR_COLUMNS: list[str] = CUSTOMER_COLUMNS[1:-1]

INTEGER_COLUMNS: list[str] = [n for n, t in CUSTOMER_FIELDS if isinstance(t, T.IntegerType)]
TEXT_COLUMNS: list[str] = [n for n, t in CUSTOMER_FIELDS[1:] if isinstance(t, T.StringType)]

CUSTOMER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in CUSTOMER_FIELDS])

# Customer snapshots as delivered: one row per delivered snapshot.
RECORD_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType(), True)]
    + list(CUSTOMER_SCHEMA.fields)
    + [
        T.StructField("updated_at", T.TimestampType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
)
RECORD_COLUMNS: list[str] = RECORD_SCHEMA.fieldNames()

# The current customer table: latest snapshot per customer.
SNAPSHOT_COLUMNS: list[str] = ["record_id", *CUSTOMER_COLUMNS, "updated_at"]

# Scoring requests: the behaviour columns without a label.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("customer_id", T.StringType(), True),
    ]
    + [f for f in CUSTOMER_SCHEMA.fields if f.name in BEHAVIOUR_COLUMNS]
    + [T.StructField("requested_at", T.TimestampType(), True)]
)

# Entries of the scoring job's log, one per score written.
SCORE_LOG_SCHEMA = "score_id BIGINT, request_id BIGINT, scored_at TIMESTAMP"

# Account openings; a customer can sign up again.
SIGNUP_SCHEMA = "signup_id BIGINT, customer_id STRING, signed_up_at TIMESTAMP"

# Landed CSV files, one row per physical line.
CSV_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The twelve derived behavioural features, in the order they are appended.
FEATURE_COLUMNS: list[str] = [
    "spend_per_item",
    "return_rate",
    "is_high_spender",
    "is_inactive",
    "is_low_rating",
    "is_frequent_buyer",
    "is_high_returner",
    "engagement_score",
    "purchase_year",
    "purchase_month",
    "purchase_day",
    "log_purchase",
]

# The 21 numeric model inputs, in vector order.
NUMERIC_INPUTS: list[str] = [
    "age",
    "purchase_amount",
    "quantity",
    "rating",
    "review_length",
    "days_since_last_purchase",
    "total_past_purchases",
    "returns",
    "discount_used",
    "is_member",
    "spend_per_item",
    "return_rate",
    "is_high_spender",
    "is_inactive",
    "is_low_rating",
    "is_frequent_buyer",
    "is_high_returner",
    "engagement_score",
    "purchase_month",
    "purchase_day",
    "log_purchase",
]

# The four categorical model inputs, indexed after the numeric ones.
CATEGORICAL_INPUTS: list[str] = ["category", "gender", "device", "payment_method"]

# Names of all 25 vector positions; indexes are reported under their source column.
MODEL_INPUT_NAMES: list[str] = NUMERIC_INPUTS + CATEGORICAL_INPUTS

# The six descriptive measures profiled by describe_measures.
MEASURE_COLUMNS: list[str] = [
    "age",
    "purchase_amount",
    "quantity",
    "rating",
    "review_length",
    "total_past_purchases",
]
