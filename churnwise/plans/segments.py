"""Segment reports over current customers: who churns, by what.

Every query reads the raw customer records, reduces them to current customers
(one aggregation) and runs one more aggregation on top. Each has a SQL
statement of the same result for independent checking.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions import features as fx
from churnwise.operators import profiles
from churnwise.operators.features import engineer_features
from churnwise.operators.profiles import with_normalized_category
from churnwise.operators.quality import utc_date
from churnwise.operators.snapshots import with_first_purchase
from churnwise.operators.subgroups import high_churn_groups
from churnwise.plans.common import CURRENT_CUSTOMERS_SQL, current, labeled, records, round_half_up_sql
from churnwise.schema import CUSTOMER_COLUMNS, MEASURE_COLUMNS
from churnwise.storage import run_dir

_NORM_CATEGORY_SQL = "lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))"


def _counts_sql(label: str = "churned") -> str:
    return (f"count(*)::BIGINT AS customers, count({label})::BIGINT AS labeled, "
            f"count(*) FILTER (WHERE {label} = 1)::BIGINT AS churned, "
            f"(count(*) FILTER (WHERE {label} = 1))::DOUBLE / nullif(count({label}), 0) AS churn_rate")


_CATEGORY_PROFILE = ["category", "churned", "rating", "purchase_amount"]


def churned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers whose known outcome is churned, all 17 columns."""
    return profiles.filter_label(current(spark, data_dir))


CHURNED_CUSTOMERS_SQL = CURRENT_CUSTOMERS_SQL + f"""
SELECT {', '.join(CUSTOMER_COLUMNS)} FROM current_customers WHERE churned = 1
"""


def select_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id and the six descriptive measures of every current customer."""
    return profiles.select_measures(current(spark, data_dir, MEASURE_COLUMNS), MEASURE_COLUMNS)


SELECT_MEASURES_SQL = CURRENT_CUSTOMERS_SQL + f"""
SELECT customer_id, {', '.join(MEASURE_COLUMNS)} FROM current_customers
"""


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean, sample stddev, min and max of the six measures."""
    return profiles.describe_numeric(current(spark, data_dir, MEASURE_COLUMNS), MEASURE_COLUMNS)


DESCRIBE_MEASURES_SQL = CURRENT_CUSTOMERS_SQL + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS measure, count({m})::BIGINT AS n, avg({m})::DOUBLE AS mean, "
    f"stddev_samp({m})::DOUBLE AS stddev, min({m})::DOUBLE AS min, max({m})::DOUBLE AS max "
    f"FROM current_customers\n"
    for m in MEASURE_COLUMNS
)


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers per churn label value, null included."""
    return profiles.label_distribution(current(spark, data_dir, ["churned"]))


CHURN_DISTRIBUTION_SQL = CURRENT_CUSTOMERS_SQL + """
SELECT churned, count(*)::BIGINT AS count FROM current_customers GROUP BY churned
"""


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall churn rate of current customers with a known outcome."""
    return profiles.churn_rate_summary(current(spark, data_dir, ["churned"]))


CHURN_RATE_SQL = CURRENT_CUSTOMERS_SQL + f"""
SELECT {_counts_sql()} FROM current_customers
"""


def churn_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised category: customers, rounded churn rate, rating and purchase."""
    return profiles.churn_by_category(current(spark, data_dir, _CATEGORY_PROFILE))


CHURN_BY_CATEGORY_SQL = CURRENT_CUSTOMERS_SQL + f"""
SELECT {_NORM_CATEGORY_SQL} AS category, count(*)::BIGINT AS total_customers,
       {round_half_up_sql('avg(churned)', 3)} AS churn_rate,
       {round_half_up_sql('avg(rating)', 2)} AS avg_rating,
       {round_half_up_sql('avg(purchase_amount)', 2)} AS avg_purchase
FROM current_customers GROUP BY 1
"""


def top_churn_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the highest rounded churn rate, ties by name."""
    by_category = profiles.churn_by_category(current(spark, data_dir, _CATEGORY_PROFILE))
    ranked = profiles.top_segments(by_category, "churn_rate", "category", k=10)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


TOP_CHURN_CATEGORIES_SQL = f"""
WITH by_category AS ({CHURN_BY_CATEGORY_SQL})
SELECT (row_number() OVER (ORDER BY churn_rate DESC NULLS LAST, category ASC NULLS LAST))::INT AS rank,
       category, total_customers, churn_rate, avg_rating, avg_purchase
FROM by_category
ORDER BY churn_rate DESC NULLS LAST, category ASC NULLS LAST
LIMIT 10
"""


def churn_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.churn_by_device(current(spark, data_dir, ["device", "churned"]))


CHURN_BY_DEVICE_SQL = CURRENT_CUSTOMERS_SQL + f"""
SELECT device, count(*)::BIGINT AS total, {round_half_up_sql('avg(churned)', 3)} AS churn_rate
FROM current_customers GROUP BY device
"""


def churn_by_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.churn_by_membership(current(spark, data_dir, ["is_member", "churned", "purchase_amount"]))


CHURN_BY_MEMBERSHIP_SQL = CURRENT_CUSTOMERS_SQL + f"""
SELECT is_member, count(*)::BIGINT AS total, {round_half_up_sql('avg(churned)', 3)} AS churn_rate,
       {round_half_up_sql('avg(purchase_amount)', 2)} AS avg_purchase
FROM current_customers GROUP BY is_member
"""


def churned_vs_retained(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.churned_vs_retained(
        current(spark, data_dir, ["churned", "age", "days_since_last_purchase", "returns"]))


CHURNED_VS_RETAINED_SQL = CURRENT_CUSTOMERS_SQL + f"""
SELECT churned, {round_half_up_sql('avg(age)', 1)} AS avg_age,
       {round_half_up_sql('avg(days_since_last_purchase)', 1)} AS avg_days_inactive,
       {round_half_up_sql('avg(returns)', 2)} AS avg_returns
FROM labeled_customers GROUP BY churned
"""


SEGMENT_DIMENSIONS = ["category", "device", "is_member"]


def churn_segment_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Churn overall and by category, device and membership, written as one table.

    The report is written as Parquet (to ``out_dir`` or a fresh folder under the
    session's shared folder) and the written table is returned.
    """
    customers = profiles.with_normalized_category(
        current(spark, data_dir, [*SEGMENT_DIMENSIONS, "churned", "rating", "purchase_amount"]))
    report = profiles.segment_report(customers, SEGMENT_DIMENSIONS)
    target = out_dir or os.path.join(run_dir(spark, "churn_segment_report"), "report")
    report.coalesce(1).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


CHURN_SEGMENT_REPORT_SQL = CURRENT_CUSTOMERS_SQL + f"""
, normalized AS (
    SELECT * REPLACE ({_NORM_CATEGORY_SQL} AS category) FROM current_customers
)
SELECT CASE WHEN grouping(category, device, is_member) = 7 THEN 'all'
            WHEN grouping(category) = 0 THEN 'category'
            WHEN grouping(device) = 0 THEN 'device' ELSE 'is_member' END AS dimension,
       CASE WHEN grouping(category, device, is_member) = 7 THEN 'all'
            WHEN grouping(category) = 0 THEN category
            WHEN grouping(device) = 0 THEN device ELSE is_member::VARCHAR END AS segment,
       count(*)::BIGINT AS customers, count(churned)::BIGINT AS labeled,
       (count(*) FILTER (WHERE churned = 1))::BIGINT AS churned,
       {round_half_up_sql("(count(*) FILTER (WHERE churned = 1))::DOUBLE / nullif(count(churned), 0)", 3)} AS churn_rate,
       {round_half_up_sql('avg(rating)', 2)} AS avg_rating,
       {round_half_up_sql('avg(purchase_amount)', 2)} AS avg_purchase
FROM normalized
GROUP BY GROUPING SETS ((), (category), (device), (is_member))
"""


def _profile(spark: SparkSession, data_dir: str, source: list[str], *by) -> DataFrame:
    return profiles.churn_profile(current(spark, data_dir, [*source, "churned"]), list(by))


def churn_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir, ["payment_method"], "payment_method")


def churn_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir, ["rating"], "rating")


def member_discount_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir, ["is_member", "discount_used"], "is_member", "discount_used")


def churn_by_category_device(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = profiles.with_normalized_category(current(spark, data_dir, ["category", "device", "churned"]))
    return profiles.churn_profile(customers, ["category", "device"])


def churn_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-year age bands; out-of-range ages keep their band."""
    band = (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band")
    return _profile(spark, data_dir, ["age"], band)


def churn_by_purchase_month(spark: SparkSession, data_dir: str) -> DataFrame:
    month = F.trunc("purchase_date", "month").alias("purchase_month")
    return _profile(spark, data_dir, ["purchase_date"], month)


def churn_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profile(spark, data_dir, ["purchase_date"], fx.purchase_day().alias("purchase_day"))


def inactivity_churn_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn against days since the last purchase, in 30-day steps."""
    step = (F.floor(F.col("days_since_last_purchase") / 30) * 30).cast("int").alias("days_from")
    return _profile(spark, data_dir, ["days_since_last_purchase"], step)


def _profile_sql(key_exprs: dict[str, str], source: str = "current_customers") -> str:
    keys = ", ".join(f"{expr} AS {name}" for name, expr in key_exprs.items())
    group = ", ".join(str(i + 1) for i in range(len(key_exprs)))
    return CURRENT_CUSTOMERS_SQL + f"SELECT {keys}, {_counts_sql()} FROM {source} GROUP BY {group}\n"


CHURN_BY_PAYMENT_METHOD_SQL = _profile_sql({"payment_method": "payment_method"})
CHURN_BY_RATING_SQL = _profile_sql({"rating": "rating"})
MEMBER_DISCOUNT_CHURN_SQL = _profile_sql({"is_member": "is_member", "discount_used": "discount_used"})
CHURN_BY_CATEGORY_DEVICE_SQL = _profile_sql({"category": _NORM_CATEGORY_SQL, "device": "device"})
CHURN_BY_AGE_BAND_SQL = _profile_sql({"age_band": "(10 * floor(age / 10))::INT"})
CHURN_BY_PURCHASE_MONTH_SQL = _profile_sql({"purchase_month": "date_trunc('month', purchase_date)::DATE"})
CHURN_BY_WEEKDAY_SQL = _profile_sql({"purchase_day": "(dayofweek(purchase_date) + 1)::INT"})
INACTIVITY_CHURN_CURVE_SQL = _profile_sql({"days_from": "(30 * floor(days_since_last_purchase / 30))::INT"})


def churn_flag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn on each side of the five behavioural flags."""
    flag_inputs = ["purchase_amount", "days_since_last_purchase", "rating", "total_past_purchases", "returns"]
    return profiles.flag_profile(current(spark, data_dir, [*flag_inputs, "churned"]))


_FLAG_SQL = {
    "is_high_spender": "purchase_amount > 100",
    "is_inactive": "days_since_last_purchase > 90",
    "is_low_rating": "rating <= 2",
    "is_frequent_buyer": "total_past_purchases > 20",
    "is_high_returner": "returns > 5",
}

CHURN_FLAG_PROFILE_SQL = CURRENT_CUSTOMERS_SQL + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS flag, (CASE WHEN {cond} THEN 1 ELSE 0 END)::INT AS value, {_counts_sql()} "
    f"FROM current_customers GROUP BY 2\n"
    for name, cond in _FLAG_SQL.items()
)


def segment_churn_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's churn rate relative to the overall rate."""
    customers = profiles.with_normalized_category(current(spark, data_dir, ["category", "churned"]))
    return profiles.churn_lift(customers, "category")


SEGMENT_CHURN_LIFT_SQL = CURRENT_CUSTOMERS_SQL + f"""
, by_category AS (
    SELECT {_NORM_CATEGORY_SQL} AS category, {_counts_sql()} FROM current_customers GROUP BY 1
), overall AS (
    SELECT (count(*) FILTER (WHERE churned = 1))::DOUBLE / nullif(count(churned), 0) AS overall_rate
    FROM current_customers
)
SELECT category, customers, labeled, churned, churn_rate, overall_rate,
       CASE WHEN overall_rate <> 0 THEN churn_rate / overall_rate END AS lift
FROM by_category, overall
"""


def churn_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn by month of first recorded purchase and of the current snapshot: do newer cohorts churn faster?"""
    customers = with_first_purchase(records(spark, data_dir))
    months = [F.trunc("first_purchase", "month").alias("cohort_month"),
              F.trunc(utc_date("updated_at"), "month").alias("snapshot_month")]
    counts = customers.groupBy(*months).agg(*profiles.churn_count_columns())
    return counts.withColumn("churn_rate", profiles.rate("churned", "labeled"))


CHURN_COHORTS_SQL = CURRENT_CUSTOMERS_SQL + f"""
, first_purchases AS (
    SELECT customer_id, min(purchase_date) AS first_purchase FROM customer_records GROUP BY customer_id
)
SELECT date_trunc('month', first_purchase)::DATE AS cohort_month,
       date_trunc('month', (updated_at AT TIME ZONE 'UTC'))::DATE AS snapshot_month, {_counts_sql()}
FROM current_snapshots JOIN first_purchases USING (customer_id) GROUP BY 1, 2
"""


#: Columns whose values make up the traits of a customer, in the order in which a group lists them.
TRAITS = [
    "category", "gender", "device", "payment_method", "is_member", "discount_used", "is_high_spender", "is_inactive",
    "is_low_rating", "is_frequent_buyer", "is_high_returner",
]


def churn_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of two or three customer traits with unusually high churn."""
    customers = engineer_features(with_normalized_category(labeled(spark, data_dir)))
    return high_churn_groups(customers, TRAITS)
