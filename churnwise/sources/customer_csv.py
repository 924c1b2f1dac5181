"""Landed customer CSV: parse raw lines into typed rows, quarantine the rest.

The landing table holds one row per physical line (file_name, line_no, line).
Parsing runs as JVM-side column expressions, line by line, so it spreads over
all tasks with no Python per row:

* a retried file (``..._retry.csv``) is ignored when its original landed;
* one trailing carriage return and a leading byte-order mark are dropped;
* blank lines and repeated header lines are skipped;
* the rest is split with a CSV tokenizer (double-quote quoting, ``""`` for a
  quote inside quotes) written as a regular expression with possessive
  quantifiers, so quoted fields thousands of characters long need no
  backtracking;
* a line is valid with exactly 17 fields, a customer_id, integer fields of
  an optional minus and digits, an amount of digits with an optional
  fraction, and an existing yyyy-mm-dd date; empty fields are null.

Every other line is quarantined with its text and the first rule it broke.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.schema import CUSTOMER_COLUMNS, CUSTOMER_FIELDS, CUSTOMER_SCHEMA

HEADER = ",".join(CUSTOMER_COLUMNS)
RETRY_SUFFIX = "_retry.csv"

# One field after a leading comma: a quoted field or a run of non-commas.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'
_INTEGER = r"^-?[0-9]+$"
_AMOUNT = r"^-?[0-9]+(\.[0-9]+)?$"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

STATUS_IGNORED = "ignored"
STATUS_SKIPPED = "skipped"
STATUS_VALID = "valid"
STATUS_REJECTED = "rejected"


def ignored_files(lines: DataFrame, landed_before: DataFrame | None = None) -> DataFrame:
    """file_name of every retried file whose original is present too.

    The original may be among ``lines`` or among the names in
    ``landed_before`` (files that landed earlier). Works on the distinct file
    names only (one row per file, not per line).
    """
    files = lines.select("file_name").distinct()
    retries = files.where(F.col("file_name").endswith(RETRY_SUFFIX)).select(
        "file_name",
        F.concat(F.expr(f"left(file_name, length(file_name) - {len(RETRY_SUFFIX)})"), F.lit(".csv")).alias("_base"),
    )
    known = files if landed_before is None else files.unionByName(landed_before.select("file_name"))
    originals = known.select(F.col("file_name").alias("_base"))
    return retries.join(originals, "_base", "left_semi").select("file_name")


def clean_line(line: Column) -> Column:
    """The line without one trailing carriage return and a leading byte-order mark."""
    no_cr = F.regexp_replace(line, r"\r\z", "")
    return F.regexp_replace(no_cr, r"\A\x{FEFF}", "")


def split_fields(text: Column) -> Column:
    """Raw CSV fields of a line (quotes still on), as an array of strings."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))


def _typed(raw: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.IntegerType):
        return F.when(raw.rlike(_INTEGER), raw.try_cast("int"))
    if isinstance(dtype, T.DoubleType):
        return F.when(raw.rlike(_AMOUNT), raw.try_cast("double"))
    if isinstance(dtype, T.DateType):
        return F.when(raw.rlike(_DATE), raw.try_cast("date"))
    return raw


def classify_lines(lines: DataFrame, landed_before: DataFrame | None = None) -> DataFrame:
    """Every landed line with its status, rejection reason and typed columns.

    Columns: file_name, line_no, line, status (ignored, skipped, valid,
    rejected), reason (rejected lines only) and the 17 customer columns
    (valid lines only).
    """
    ignored = ignored_files(lines, landed_before).withColumn("_ignored", F.lit(True))
    tagged = lines.join(ignored, "file_name", "left")
    text = clean_line(F.col("line"))
    staged = tagged.select(
        "file_name", "line_no", "line", F.coalesce("_ignored", F.lit(False)).alias("_ignored"),
        text.alias("_text"), split_fields(text).alias("_raw"),
    )
    with_fields = staged.withColumn("_fields", F.transform("_raw", unquote))
    # Stage the work so each field is split, unquoted, checked and cast once:
    # raw values, then typed values, then the verdict that reads both.
    values = with_fields.select(
        "file_name", "line_no", "line", "_ignored", "_text", "_raw",
        *[F.get(F.col("_fields"), i).alias(f"_v_{name}") for i, name in enumerate(CUSTOMER_COLUMNS)],
    )
    typed = values.select(
        "*", *[_typed(F.col(f"_v_{name}"), dtype).alias(f"_t_{name}") for name, dtype in CUSTOMER_FIELDS]
    )

    reason = F.when(F.concat_ws(",", "_raw") != F.col("_text"), F.lit("unbalanced_quotes"))
    reason = reason.when(F.size("_raw") != len(CUSTOMER_COLUMNS), F.lit("field_count"))
    reason = reason.when(F.col("_v_customer_id").isNull(), F.lit("missing_customer_id"))
    for name, dtype in CUSTOMER_FIELDS[1:]:
        if not isinstance(dtype, T.StringType):
            reason = reason.when(F.col(f"_v_{name}").isNotNull() & F.col(f"_t_{name}").isNull(), F.lit(f"bad_{name}"))
    with_reason = typed.withColumn("_reason", reason)

    skipped = F.col("_text").rlike(r"^\s*$") | (F.col("_text") == HEADER)
    status = (
        F.when(F.col("_ignored"), F.lit(STATUS_IGNORED))
        .when(skipped, F.lit(STATUS_SKIPPED))
        .when(F.col("_reason").isNull(), F.lit(STATUS_VALID))
        .otherwise(F.lit(STATUS_REJECTED))
    )
    classified = with_reason.withColumn("status", status)
    is_valid = F.col("status") == STATUS_VALID
    return classified.select(
        "file_name", "line_no", "line", "status",
        F.when(F.col("status") == STATUS_REJECTED, F.col("_reason")).alias("reason"),
        *[F.when(is_valid, F.col(f"_t_{n}")).alias(n) for n in CUSTOMER_COLUMNS],
    )


def unquote(field: Column) -> Column:
    """Field value: quotes removed and doubled quotes undone; empty means null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None)).otherwise(value)


def valid_rows(classified: DataFrame) -> DataFrame:
    """Typed customer rows of the valid lines: file_name, line_no, 17 columns."""
    return classified.where(F.col("status") == STATUS_VALID).select("file_name", "line_no", *CUSTOMER_COLUMNS)


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """Rejected lines with file, line number, text and reason."""
    return classified.where(F.col("status") == STATUS_REJECTED).select("file_name", "line_no", "line", "reason")


def rejection_summary(classified: DataFrame) -> DataFrame:
    """Per file: lines, ignored flag, skipped, valid and rejected counts."""
    status = F.col("status")
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(status == STATUS_IGNORED).alias("ignored"),
        F.count_if(status.isin(STATUS_IGNORED, STATUS_SKIPPED)).alias("skipped"),
        F.count_if(status == STATUS_VALID).alias("valid"),
        F.count_if(status == STATUS_REJECTED).alias("rejected"),
    )


# Options that make written CSV read back to exactly the same typed rows:
# surrounding spaces kept, null written as an empty field and empty text as
# "", quotes doubled inside quotes, and records allowed to span lines.
ROUND_TRIP_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


_NULL_MARK = "\u0000no value\u0000"  # stands for an unquoted empty field while reading; no text is taken for it


def write_customers_csv(df: DataFrame, path: str, max_records_per_file: int = 1_000_000) -> None:
    """Write the 17 customer columns in layout order as headered CSV files."""
    (
        df.select(*CUSTOMER_COLUMNS)
        .write.mode("overwrite")
        .options(**ROUND_TRIP_OPTIONS)
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(path)
    )


def read_customers_csv(spark, path: str, schema: T.StructType | None = CUSTOMER_SCHEMA,
                       line_breaks: bool = True) -> DataFrame:
    """Read headered customer CSV with a declared schema (the customer layout by default).

    ``schema=None`` infers column types instead, which costs an extra pass
    over the files. An unquoted empty field is null and a quoted empty one is
    empty text: the parser reports the former as ``nullValue``, set here to a
    mark that is never a value, and the latter as "".

    A file whose fields may hold line breaks is read by one task. Say
    ``line_breaks=False`` for files without any, and large ones are split.
    """
    options = {k: v for k, v in ROUND_TRIP_OPTIONS.items() if k not in ("emptyValue", "nullValue")}
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("inferSchema", "true")
    return (
        reader
        .options(**options)
        .option("nullValue", _NULL_MARK)
        .option("emptyValue", "")
        .option("multiLine", line_breaks)
        .option("mode", "FAILFAST")
        .csv(path)
    )
