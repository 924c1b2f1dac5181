"""Customer value and tenure, screening of impossible records, and delays of the scoring job."""

from __future__ import annotations

import math
import os
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnwise.operators.features import engineer_features
from churnwise.operators.quality import MICROS_PER_DAY, distinct_records, utc_date, utc_hour
from churnwise.operators.sequence import exact_percentiles
from churnwise.operators.snapshots import latest_per_key
from churnwise.plans.common import CURRENT_CUSTOMERS_SQL, current, records
from churnwise.schema import RECORD_COLUMNS, RECORD_SCHEMA
from churnwise.sources.tables import read_customer_signups, read_score_log, read_score_requests
from churnwise.storage import ensure_checkpoint_dir, run_dir

# ---------------------------------------------------------------- customer value

#: Each score and its measure, turned so that a larger number is a better customer.
VALUE_MEASURES = {
    "recency_score": "-CAST(days_since_last_purchase AS DOUBLE)",
    "frequency_score": "CAST(total_past_purchases AS DOUBLE)",
    "monetary_score": "nanvl(purchase_amount, CAST(NULL AS DOUBLE))",
}


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and spend of every current customer, each scored from 1 to 5 by fifths.

    A score is one more than the number of fifth bounds (four for each measure) that the
    customer's value exceeds, so after the bounds are known no customer is compared with another.
    """
    customers = current(spark, data_dir, ["days_since_last_purchase", "total_past_purchases", "purchase_amount"])
    measures = F.array(*[F.struct(F.lit(n).alias("score"), F.expr(v).alias("value")) for n, v in VALUE_MEASURES.items()])
    bounds = exact_percentiles(customers.select(F.inline(measures)), "value", [20, 40, 60, 80], ["score"])
    fifths = {row["score"]: row[1:] for row in bounds.collect()}  # a row for each of the three measures

    def score(name: str, measure: str) -> Column:
        value = F.expr(measure)
        above = [(value > F.lit(bound)).cast("int") for bound in fifths.get(name, ())]
        return F.when(value.isNotNull(), sum(above, F.lit(1))).alias(name)

    return customers.select("customer_id", *[score(n, v) for n, v in VALUE_MEASURES.items()])


def _rfm_sql(name: str, value: str) -> str:
    return (f"CASE WHEN {value} IS NOT NULL THEN 1 + (5 * (rank() OVER (PARTITION BY {value} IS NULL "
            f"ORDER BY {value}) - 1)) // count({value}) OVER () END::INT AS {name}")


RFM_SCORES_SQL = CURRENT_CUSTOMERS_SQL + f"""
SELECT customer_id, {_rfm_sql('recency_score', '(-days_since_last_purchase)')},
       {_rfm_sql('frequency_score', 'total_past_purchases')},
       {_rfm_sql('monetary_score', "(CASE WHEN NOT isnan(purchase_amount) THEN purchase_amount END)")}
FROM current_customers
"""

# ---------------------------------------------------------------- tenure

TENURE_MONTH_DAYS = 30


def _tenures(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """tenure_month, churned and ``columns`` of customers with a known outcome that were last seen after their sign-up."""
    seen = latest_per_key(
        records(spark, data_dir).select("customer_id", "updated_at", "record_id", "churned", *columns),
        columns=["updated_at", "churned", *columns],
    ).where("churned IS NOT NULL")
    starts = read_customer_signups(spark, data_dir).groupBy("customer_id").agg(F.min("signed_up_at").alias("start"))
    tenure = F.unix_micros("updated_at") - F.unix_micros("start")
    month = F.floor(tenure / (TENURE_MONTH_DAYS * MICROS_PER_DAY)).cast("int").alias("tenure_month")
    return seen.join(starts, "customer_id").where(tenure >= 0).select(month, "churned", *columns)



def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of customers retained by months of 30 days since their first sign-up (Kaplan-Meier).

    Customers with an unknown outcome, without a dated sign-up, or last seen before it are left out.
    """
    months = _tenures(spark, data_dir, []).groupBy("tenure_month").agg(
        F.count("*").alias("_customers"), F.count_if(F.col("churned") == 1).alias("churned")
    )
    # One row for each month from here on, so windows over all of them are small.
    onwards = Window.orderBy("tenure_month").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = Window.orderBy("tenure_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = months.withColumn("at_risk", F.sum("_customers").over(onwards))
    retained = F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far)
    return at_risk.select("tenure_month", "at_risk", "churned", retained.alias("retained_share"))


CHURN_SURVIVAL_CURVE_SQL = CURRENT_CUSTOMERS_SQL + f"""
, starts AS (SELECT customer_id, min(signed_up_at) AS start FROM customer_signups GROUP BY customer_id),
months AS (
    SELECT ((epoch_us(updated_at) - epoch_us(start)) // {TENURE_MONTH_DAYS * MICROS_PER_DAY})::INT AS tenure_month,
           count(*) AS customers, count(*) FILTER (WHERE churned = 1) AS churned
    FROM current_snapshots JOIN starts USING (customer_id) WHERE churned IS NOT NULL AND updated_at >= start GROUP BY 1
), risk AS (
    SELECT tenure_month, (sum(customers) OVER (ORDER BY tenure_month DESC))::BIGINT AS at_risk, churned FROM months
)
SELECT tenure_month, at_risk, churned, product(1 - churned / at_risk) OVER (ORDER BY tenure_month) AS retained_share
FROM risk
"""

#: Traits that last, unlike what a customer buys.
LASTING_TRAITS = ["age", "is_member", "gender", "device", "payment_method"]


def churn_hazard_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How lasting traits change the odds of churning within a month, among customers of equal tenure.

    A logistic model over customer months in which every month has a level of its own.
    Customers are counted by tenure and traits first, so the model is fitted on one row
    for each month and combination of traits, however many customers there are.
    """
    ensure_checkpoint_dir(spark)
    customers = _tenures(spark, data_dir, LASTING_TRAITS).dropna(subset=LASTING_TRAITS)
    counts = customers.groupBy("tenure_month", *LASTING_TRAITS).agg(
        F.count("*").alias("customers"), F.count_if(F.col("churned") == 1).alias("churned")
    ).checkpoint()

    traits, unchurned = {"age": F.col("age") / 10, "is_member": F.col("is_member").cast("double")}, []
    for column in ("gender", "device", "payment_method"):
        values = counts.groupBy(column).agg(F.sum("customers").alias("n"), F.sum("churned").alias("churned"))
        for row in values.orderBy(F.col("n").desc(), column).collect()[1:]:  # a few values; the first is compared with
            if row["churned"]:
                traits[f"{column}={row[column]}"] = (F.col(column) == row[column]).cast("double")
            else:  # nothing is learned from customers who are certain to stay
                unchurned.append((f"{column}={row[column]}", 0.0))
                counts = counts.where(F.col(column) != row[column])

    months = counts.select(
        F.explode(F.sequence(F.lit(0), "tenure_month")).alias("month"), "customers",
        F.when(F.col("month") == F.col("tenure_month"), F.col("churned")).otherwise(0).alias("churned"), *LASTING_TRAITS,
    ).groupBy("month", *LASTING_TRAITS).agg(F.sum("customers").alias("at_risk"), F.sum("churned").alias("churned"))
    # A month in which nobody or everybody churned fits any odds.
    telling = months.groupBy("month").agg(F.sum("churned").alias("_churned"), F.sum("at_risk").alias("_at_risk")).where(
        "_churned > 0 AND _churned < _at_risk"
    )
    names = [f"trait_{i}" for i in range(len(traits))]
    rows = months.join(telling, "month").select(
        F.col("month").cast("string").alias("month"), F.col("at_risk").cast("double").alias("at_risk"),
        (F.col("churned") / F.col("at_risk")).alias("share"), *[c.alias(n) for n, c in zip(names, traits.values())],
    ).checkpoint()
    if rows.isEmpty():
        return spark.createDataFrame([(t, None) for t in traits] + unchurned, "trait STRING, odds_ratio DOUBLE")
    stages = [
        StringIndexer(inputCol="month", outputCol="level"),
        OneHotEncoder(inputCol="level", outputCol="levels"),
        VectorAssembler(inputCols=[*names, "levels"], outputCol="inputs"),
        GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="inputs", labelCol="share",
                                    weightCol="at_risk", regParam=0.0, maxIter=100, tol=1e-10),
    ]
    weights = Pipeline(stages=stages).fit(rows).stages[-1].coefficients.toArray()
    ratios = [(trait, math.exp(w)) for trait, w in zip(traits, weights)]
    return spark.createDataFrame(ratios + unchurned, "trait STRING, odds_ratio DOUBLE")


# ---------------------------------------------------------------- impossible values


def _impossible() -> dict[str, Column]:
    """For each column, when its value cannot be; a null compares as neither."""
    c = F.col
    amount, infinite = c("purchase_amount"), float("inf")
    return {
        "age": (c("age") < 2) | (c("age") > 110),
        "purchase_amount": (amount < 0) | F.isnan(amount) | (amount == infinite),
        "quantity": c("quantity") < 1,
        "rating": ~c("rating").between(1, 5),
        "review_length": c("review_length") < 0,
        "days_since_last_purchase": c("days_since_last_purchase") < 0,
        "total_past_purchases": c("total_past_purchases") < 0,
        "returns": (c("returns") < 0) | (c("returns") > c("total_past_purchases")),
        "discount_used": ~c("discount_used").isin(0, 1),
        "is_member": ~c("is_member").isin(0, 1),
        "purchase_date": c("purchase_date") > utc_date("updated_at"),
        "churned": ~c("churned").isin(0, 1),
    }


def screen_customer_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write usable records as one table and quarantine those with impossible values, with the columns at fault.

    Returns record_id, customer_id and reasons of the quarantined records.
    """
    target = out_dir or run_dir(spark, "screen_customer_records")
    reasons = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in _impossible().items()]))
    screened = distinct_records(records(spark, data_dir)).withColumn("reasons", reasons)
    screened = screened.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        usable = screened.where(F.size("reasons") == 0).select(*RECORD_COLUMNS)
        usable.write.mode("overwrite").parquet(os.path.join(target, "usable"))
        screened.where(F.size("reasons") > 0).write.mode("overwrite").parquet(os.path.join(target, "quarantine"))
    finally:
        screened.unpersist()
    return spark.read.parquet(os.path.join(target, "quarantine")).select("record_id", "customer_id", "reasons")


SCREEN_CUSTOMER_RECORDS_SQL = """
WITH faults AS (
    SELECT DISTINCT record_id, customer_id, list_filter([
        CASE WHEN age < 2 OR age > 110 THEN 'age' END,
        CASE WHEN purchase_amount < 0 OR NOT isfinite(purchase_amount) THEN 'purchase_amount' END,
        CASE WHEN quantity < 1 THEN 'quantity' END,
        CASE WHEN rating < 1 OR rating > 5 THEN 'rating' END,
        CASE WHEN review_length < 0 THEN 'review_length' END,
        CASE WHEN days_since_last_purchase < 0 THEN 'days_since_last_purchase' END,
        CASE WHEN total_past_purchases < 0 THEN 'total_past_purchases' END,
        CASE WHEN returns < 0 OR returns > total_past_purchases THEN 'returns' END,
        CASE WHEN discount_used NOT IN (0, 1) THEN 'discount_used' END,
        CASE WHEN is_member NOT IN (0, 1) THEN 'is_member' END,
        CASE WHEN purchase_date > (updated_at AT TIME ZONE 'UTC')::DATE THEN 'purchase_date' END,
        CASE WHEN churned NOT IN (0, 1) THEN 'churned' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM customer_records
)
SELECT * FROM faults WHERE len(reasons) > 0
"""

# ---------------------------------------------------------------- scoring delays


def score_request_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request hour: requests, how many were scored, and the delay from request to first score."""
    first_scores = read_score_log(spark, data_dir).groupBy("request_id").agg(F.min("scored_at").alias("scored_at"))
    requests = read_score_requests(spark, data_dir).select("request_id", "requested_at")
    delays = requests.join(first_scores, "request_id", "left").select(
        utc_hour("requested_at").alias("request_hour"),
        (F.unix_micros("scored_at") - F.unix_micros("requested_at")).alias("delay"),
    )
    hours = delays.groupBy("request_hour").agg(
        F.count("*").alias("requests"), F.count("delay").alias("scored"),
        F.avg("delay").alias("_mean"), F.max("delay").alias("_max"),
    )
    slow = exact_percentiles(delays, "delay", [95], ["request_hour"]).withColumnRenamed("request_hour", "_hour")
    return hours.join(slow, F.col("request_hour").eqNullSafe(F.col("_hour")), "left").select(
        "request_hour", "requests", "scored", (F.col("_mean") / 1e6).alias("mean_delay_seconds"),
        (F.col("p95") / 1e6).alias("p95_delay_seconds"), (F.col("_max") / 1e6).alias("max_delay_seconds"),
    )


SCORE_REQUEST_LATENCY_SQL = """
WITH first_scores AS (SELECT request_id, min(scored_at) AS scored_at FROM score_log GROUP BY request_id),
delays AS (
    SELECT date_trunc('hour', requested_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS request_hour,
           epoch_us(scored_at) - epoch_us(requested_at) AS delay
    FROM score_requests LEFT JOIN first_scores USING (request_id)
)
SELECT request_hour, count(*) AS requests, count(delay) AS scored, avg(delay) / 1e6 AS mean_delay_seconds,
       quantile_disc(delay, 0.95) / 1e6 AS p95_delay_seconds, max(delay) / 1e6 AS max_delay_seconds
FROM delays GROUP BY 1
"""

# ---------------------------------------------------------------- segments

#: What customers of a segment have in common.
SEGMENT_INPUTS = ["days_since_last_purchase", "total_past_purchases", "returns", "rating", "log_purchase"]


#: Customers whose inputs all lie in the same steps of so many standard deviations count together in the search.
CELL = 0.25


def _nearest(centers: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """Number of the centre, from 1, that is nearest to ``SEGMENT_INPUTS`` in columns x0, x1, ..., and its squared distance."""
    gaps = [[F.col(f"x{i}") - F.lit(float(c)) for i, c in enumerate(center)] for center in centers]
    distances = F.array(*[reduce(add, [gap * gap for gap in own]) for own in gaps])
    return F.array_position(distances, F.array_min(distances)).cast("int"), F.array_min(distances)


def _search_centers(points: DataFrame, segments: int, starts: int) -> list[list[float]]:
    """Centres of the closest grouping that k-means finds from several starts.

    Neighbouring customers are taken together with their number and mean, so that a start
    costs the same for any number of customers.
    """
    names = [f"x{i}" for i in range(len(SEGMENT_INPUTS))]
    cells = points.groupBy(*[F.floor(F.col(x) / CELL).alias(f"_{x}") for x in names]).agg(
        *[F.avg(x).alias(x) for x in names], F.count("*").cast("double").alias("customers")
    )
    cells = VectorAssembler(inputCols=names, outputCol="inputs").transform(cells).select("inputs", "customers")
    cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
    search = KMeans(featuresCol="inputs", weightCol="customers", k=segments, maxIter=100, tol=1e-4)
    found = [search.copy({search.seed: seed}).fit(cells) for seed in range(starts)]
    cells.unpersist()
    best = min(found, key=lambda model: model.summary.trainingCost)
    return [center.tolist() for center in best.clusterCenters()]


def _settle_centers(points: DataFrame, centers: list[list[float]], passes: int = 100) -> list[list[float]]:
    """Moves each centre to the mean of its customers until that brings them less than 0.01 % closer."""
    names, before = [f"x{i}" for i in range(len(SEGMENT_INPUTS))], math.inf
    for _ in range(passes):
        segment, distance = _nearest(centers)
        found = points.select(*names, segment.alias("segment"), distance.alias("distance")).groupBy("segment").agg(
            F.sum("distance").alias("distance"), *[F.avg(x).alias(x) for x in names]
        ).collect()  # a row for each segment
        total = sum(row["distance"] for row in found)
        if not total < before * (1 - 1e-4):
            break
        before, centers = total, list(centers)
        for row in found:
            centers[row["segment"] - 1] = [row[x] for x in names]
    return centers


def customer_segments(spark: SparkSession, data_dir: str, segments: int = 5, starts: int = 10,
                      out_dir: str | None = None) -> DataFrame:
    """Current customers grouped into ``segments`` of similar behaviour, by k-means on standardised inputs.

    The closest grouping of several starts is taken, and settled on all customers. Customers
    with a missing input or an impossible value have no segment. A profile of the segments
    (customers, means, churn rate) is written to ``out_dir``/profile, the segments to
    ``out_dir``/customers.
    """
    out = out_dir or run_dir(spark, "customer_segments")
    ensure_checkpoint_dir(spark)
    known = ~F.coalesce(F.greatest(*_impossible().values()), F.lit(False))
    for name in SEGMENT_INPUTS:
        known = known & F.col(name).isNotNull()
    fixed = [f.name for f in RECORD_SCHEMA if f.name != "ingested_at" and not isinstance(f.dataType, StringType)]
    latest = latest_per_key(records(spark, data_dir).select("customer_id", *fixed), columns=fixed)
    customers = engineer_features(latest).select("customer_id", "churned", *SEGMENT_INPUTS, known.alias("known")).checkpoint()

    grouped = customers.where("known")
    means = grouped.agg(*[F.avg(c) for c in SEGMENT_INPUTS]).first()
    segment = F.lit(None).cast("int")
    if means[0] is not None:
        spreads = grouped.agg(*[F.stddev(c) for c in SEGMENT_INPUTS]).first()
        # An input that is the same for all customers tells none apart.
        scaled = [(F.col(c) - m) / s if s else F.lit(0.0) for c, m, s in zip(SEGMENT_INPUTS, means, spreads)]
        standardised = {f"x{i}": x for i, x in enumerate(scaled)}
        points = grouped.select(*[x.alias(n) for n, x in standardised.items()]).persist(StorageLevel.MEMORY_AND_DISK)
        centers = _settle_centers(points, _search_centers(points, segments, starts))
        points.unpersist()
        customers = customers.withColumns(standardised)
        segment = F.when(F.col("known"), _nearest(centers)[0])
    path = os.path.join(out, "customers")
    customers.select("customer_id", segment.alias("segment"), "churned", *SEGMENT_INPUTS).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    written.where("segment IS NOT NULL").groupBy("segment").agg(
        F.count("*").alias("customers"), *[F.avg(c).alias(c) for c in SEGMENT_INPUTS],
        F.avg(F.col("churned").cast("double")).alias("churn_rate"),
    ).write.mode("overwrite").parquet(os.path.join(out, "profile"))
    return written.select("customer_id", "segment")
