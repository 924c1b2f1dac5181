"""Rule-based churn risk: the score, a drawn stand-in label, and how well the
rule separates churned from retained customers.

The rule adds 0.3 for more than 90 days inactive, 0.3 for a rating of at most
2, 0.2 for more than 5 returns and 0.2 for fewer than 5 past purchases. Its
prediction is 1 when the risk exceeds 0.5.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.functions import features as fx
from churnwise.functions.rules import churn_risk as risk_col
from churnwise.functions.rules import draw_label as draw_col
from churnwise.operators import metrics as m
from churnwise.operators.profiles import churn_count_columns, rate, with_normalized_category
from churnwise.plans.common import (
    CURRENT_CUSTOMERS_SQL,
    ENGAGEMENT_INPUTS,
    RISK_INPUTS,
    RISK_SQL,
    current,
    labeled,
)

PREDICTION_THRESHOLD = 0.5


def _scored(df: DataFrame) -> DataFrame:
    scored = df.withColumn("churn_risk", risk_col())
    return scored.withColumn("prediction", (F.col("churn_risk") > PREDICTION_THRESHOLD).cast("int"))


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_id and rule-based churn_risk of every current customer."""
    return current(spark, data_dir, RISK_INPUTS).select("customer_id", risk_col().alias("churn_risk"))


CHURN_RISK_SQL = CURRENT_CUSTOMERS_SQL + f"""
SELECT customer_id, {RISK_SQL} AS churn_risk FROM current_customers
"""


def draw_label(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible 0/1 stand-in label per current customer, 1 with probability churn_risk."""
    risk = current(spark, data_dir, RISK_INPUTS).select("customer_id", risk_col().alias("churn_risk"))
    return risk.withColumn("churned", draw_col("churn_risk", "customer_id", seed=seed))


DRAW_LABEL_SQL = CURRENT_CUSTOMERS_SQL + f"""
, risk AS (SELECT customer_id, {RISK_SQL} AS churn_risk FROM current_customers)
SELECT customer_id, churn_risk,
       ((CAST(concat('0x', substr(md5('42:churned:' || customer_id), 1, 8)) AS BIGINT) + 0.5)
         / 4294967296.0 < churn_risk)::INT AS churned
FROM risk
"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """positives, negatives and the exact AUC of the rule's risk against the label."""
    return m.roc_auc(_scored(labeled(spark, data_dir, RISK_INPUTS)), "churned", "churn_risk")


def _auc_sql(score_sql: str, source: str, by: list[str] = ()) -> str:
    keys = ", ".join(by)
    sel = f"{keys}, " if by else ""
    part = f"PARTITION BY {keys}" if by else ""
    group = f"GROUP BY {keys}" if by else ""
    return f"""
, scored AS (SELECT {sel}{score_sql} AS score, churned FROM {source}),
counts AS (
    SELECT {sel}score, count(*) FILTER (WHERE churned = 1) AS pos, count(*) FILTER (WHERE churned = 0) AS neg
    FROM scored GROUP BY {sel}score
), ordered AS (
    SELECT *, coalesce(sum(neg) OVER ({part} ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS before_neg
    FROM counts
)
SELECT {sel}sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos::DOUBLE * (before_neg::DOUBLE + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS auc
FROM ordered {group}
"""


ROC_AUC_SQL = CURRENT_CUSTOMERS_SQL + _auc_sql(RISK_SQL, "labeled_customers")


def _confusion_sql(source: str = "labeled_customers", by: str = "") -> str:
    sel = f"{by}, " if by else ""
    group = f"GROUP BY {by}" if by else ""
    return f"""
, predicted AS (SELECT {sel}churned, ({RISK_SQL} > 0.5)::INT AS prediction FROM {source}),
confusion AS (
    SELECT {sel}count(*) FILTER (WHERE prediction = 1 AND churned = 1) AS tp,
           count(*) FILTER (WHERE prediction = 1 AND churned = 0) AS fp,
           count(*) FILTER (WHERE prediction = 0 AND churned = 0) AS tn,
           count(*) FILTER (WHERE prediction = 0 AND churned = 1) AS fn
    FROM predicted {group}
), rated AS (
    SELECT *, tp + fp + tn + fn AS n,
           CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0.0 END AS p1,
           CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE ELSE 0.0 END AS r1,
           CASE WHEN tn + fn > 0 THEN tn / (tn + fn)::DOUBLE ELSE 0.0 END AS p0,
           CASE WHEN tn + fp > 0 THEN tn / (tn + fp)::DOUBLE ELSE 0.0 END AS r0
    FROM confusion
), metrics AS (
    SELECT *, n::BIGINT AS rows,
           CASE WHEN n > 0 THEN (tp + tn) / n::DOUBLE END AS accuracy,
           CASE WHEN n > 0 THEN
               ((tp + fn) / n::DOUBLE) * (CASE WHEN p1 + r1 > 0 THEN 2.0 * p1 * r1 / (p1 + r1) ELSE 0.0 END)
             + ((tn + fp) / n::DOUBLE) * (CASE WHEN p0 + r0 > 0 THEN 2.0 * p0 * r0 / (p0 + r0) ELSE 0.0 END)
           END AS weighted_f1
    FROM rated
)
"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """rows and the share of labeled current customers the rule predicts right."""
    return m.classification_metrics(_scored(labeled(spark, data_dir, RISK_INPUTS)), "churned", "prediction").select(
        "rows", "accuracy"
    )


ACCURACY_SQL = CURRENT_CUSTOMERS_SQL + _confusion_sql() + "SELECT rows, accuracy FROM metrics\n"


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """rows and the support-weighted F1 over both classes of the rule's prediction."""
    return m.classification_metrics(_scored(labeled(spark, data_dir, RISK_INPUTS)), "churned", "prediction").select(
        "rows", "weighted_f1"
    )


WEIGHTED_F1_SQL = CURRENT_CUSTOMERS_SQL + _confusion_sql() + "SELECT rows, weighted_f1 FROM metrics\n"


def rule_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, tn, fn of the rule's prediction against the known label."""
    return m.confusion_counts(_scored(labeled(spark, data_dir, RISK_INPUTS)), "churned", "prediction")


RULE_CONFUSION_MATRIX_SQL = CURRENT_CUSTOMERS_SQL + _confusion_sql() + (
    "SELECT tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn FROM metrics\n"
)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and false positive rates at every distinct risk threshold."""
    return m.roc_points(_scored(labeled(spark, data_dir, RISK_INPUTS)), "churned", "churn_risk")


ROC_CURVE_POINTS_SQL = CURRENT_CUSTOMERS_SQL + f"""
, scored AS (SELECT {RISK_SQL} AS score, churned FROM labeled_customers),
totals AS (SELECT count(*) FILTER (WHERE churned = 1) AS P, count(*) FILTER (WHERE churned = 0) AS N FROM scored)
SELECT t.score AS threshold,
       CASE WHEN P > 0 THEN (SELECT count(*) FROM scored s WHERE s.churned = 1 AND s.score >= t.score) / P::DOUBLE END AS tpr,
       CASE WHEN N > 0 THEN (SELECT count(*) FROM scored s WHERE s.churned = 0 AND s.score >= t.score) / N::DOUBLE END AS fpr
FROM (SELECT DISTINCT score FROM scored) t, totals
"""


def risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn at each value of the risk score, over all current customers."""
    scored = current(spark, data_dir, [*RISK_INPUTS, "churned"]).withColumn("churn_risk", risk_col())
    counts = scored.groupBy("churn_risk").agg(*churn_count_columns())
    return counts.withColumn("churn_rate", rate("churned", "labeled"))


RISK_CALIBRATION_SQL = CURRENT_CUSTOMERS_SQL + f"""
SELECT {RISK_SQL} AS churn_risk, count(*)::BIGINT AS customers, count(churned)::BIGINT AS labeled,
       (count(*) FILTER (WHERE churned = 1))::BIGINT AS churned,
       (count(*) FILTER (WHERE churned = 1))::DOUBLE / nullif(count(churned), 0) AS churn_rate
FROM current_customers GROUP BY 1
"""


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC, accuracy and weighted F1 of the rule within each normalised category."""
    scored = _scored(with_normalized_category(labeled(spark, data_dir, [*RISK_INPUTS, "category"])))
    summary = m.threshold_summary(scored, "churned", "churn_risk", PREDICTION_THRESHOLD, by=["category"])
    return summary.select("category", "rows", "auc", "accuracy", "weighted_f1")


_CATEGORY_SQL = "lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g'))"

METRICS_BY_CATEGORY_SQL = CURRENT_CUSTOMERS_SQL + f"""
, normalized AS (SELECT * REPLACE ({_CATEGORY_SQL} AS category) FROM labeled_customers)
, scored AS (SELECT category, {RISK_SQL} AS score, churned FROM normalized)
, counts AS (
    SELECT category, score, count(*) FILTER (WHERE churned = 1) AS pos, count(*) FILTER (WHERE churned = 0) AS neg
    FROM scored GROUP BY category, score
), ordered AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY category ORDER BY score
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before_neg
    FROM counts
), aucs AS (
    SELECT category,
           CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                THEN sum(pos::DOUBLE * (before_neg::DOUBLE + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE)
           END AS auc
    FROM ordered GROUP BY category
)
{_confusion_sql("normalized", "category")}
SELECT m.category, m.rows, a.auc, m.accuracy, m.weighted_f1
FROM metrics m LEFT JOIN aucs a ON m.category IS NOT DISTINCT FROM a.category
"""


def top_risk_customers(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` current customers most at risk, least engaged first among equals.

    Planned as a top-k: each task keeps its best ``k`` rows, then one merge.
    """
    scored = current(spark, data_dir, sorted({*RISK_INPUTS, *ENGAGEMENT_INPUTS})).select(
        "customer_id", risk_col().alias("churn_risk"), fx.engagement_score().alias("engagement_score")
    )
    order = [F.col("churn_risk").desc(), F.col("engagement_score").asc_nulls_last(), F.col("customer_id").asc()]
    top = scored.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer_id", "churn_risk", "engagement_score")


_ENGAGEMENT_SQL = (
    "round((total_past_purchases * 0.3::DOUBLE + rating * 0.3::DOUBLE + (365 - days_since_last_purchase::BIGINT)"
    " * 0.01::DOUBLE + review_length * 0.01::DOUBLE - returns * 0.5::DOUBLE)::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE"
)

TOP_RISK_CUSTOMERS_SQL = CURRENT_CUSTOMERS_SQL + f"""
, scored AS (SELECT customer_id, {RISK_SQL} AS churn_risk, {_ENGAGEMENT_SQL} AS engagement_score FROM current_customers)
SELECT (row_number() OVER (ORDER BY churn_risk DESC, engagement_score ASC NULLS LAST, customer_id))::INT AS rank,
       customer_id, churn_risk, engagement_score
FROM scored
ORDER BY rank
LIMIT 100
"""
