"""Evaluation of a scored table: AUC, ROC points, accuracy, weighted F1,
confusion counts and calibration.

Every metric is an aggregation of the scored rows, so a model is scored once
and all metrics come from that one table. Metrics accept ``by`` columns to
evaluate within groups in the same pass.

AUC is exact, ties counting half. Rows are first reduced to one row per
distinct score (positives and negatives counted), then
``AUC = sum_s pos(s) * (neg_below(s) + neg(s) / 2) / (P * N)``, where
``neg_below`` is a running total computed range by range
(``churnwise.operators.sequence``), never in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators.sequence import DEFAULT_BUCKETS, running_totals
from churnwise.storage import ensure_checkpoint_dir


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def score_counts(scored: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per (group, distinct score), rows with a null label or score left out."""
    known = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    return known.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate once in the shared folder (cuts lineage too)."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def auc_from_counts(counts: DataFrame, score: str, by: Sequence[str] = (),
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group: positives, negatives and exact AUC from per-(group, score) class counts."""
    by = list(by)
    ordered = running_totals(counts, score, ["neg"], group_by=by, buckets=buckets)
    wins = F.col("pos").cast("double") * (F.col("before_neg").cast("double") + F.col("neg") / 2.0)
    sums = ordered.groupBy(*by).agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"),
        F.sum(wins).alias("_wins"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives")),
    )
    return sums.select(*by, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                       auc.alias("auc"))


def roc_auc(scored: DataFrame, label: str, score: str, by: Sequence[str] = (),
            buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group: positives, negatives and the exact AUC (null when a class is missing)."""
    counts = _checkpointed(score_counts(scored, label, score, by))
    return auc_from_counts(counts, score, by, buckets)


def roc_points(scored: DataFrame, label: str, score: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per distinct score t: threshold, tpr and fpr of predicting 1 when score >= t."""
    counts = _checkpointed(score_counts(scored, label, score))
    ordered = running_totals(counts, score, ["pos", "neg"], buckets=buckets)
    # Class totals are one aggregate row, fetched as two numbers.
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = int(totals["P"] or 0), int(totals["N"] or 0)
    tpr = (F.lit(P) - F.col("before_pos")) / F.lit(float(P)) if P else F.lit(None).cast("double")
    fpr = (F.lit(N) - F.col("before_neg")) / F.lit(float(N)) if N else F.lit(None).cast("double")
    return ordered.select(F.col(score).cast("double").alias("threshold"), tpr.alias("tpr"), fpr.alias("fpr"))


def threshold_summary(scored: DataFrame, label: str, score: str, threshold: float = 0.5,
                      by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group: rows, auc, accuracy and weighted_f1 of predicting 1 when score > threshold.

    One pass over the scored rows reduces them to class counts per
    (group, distinct score); AUC and the confusion counts both come from that
    small table.
    """
    by = list(by)
    if not by:
        # One group: key both one-row results by a constant to line them up.
        keyed = threshold_summary(scored.withColumn("_all", F.lit(1)), label, score, threshold, ["_all"], buckets)
        return keyed.drop("_all")
    counts = _checkpointed(score_counts(scored, label, score, by))
    aucs = auc_from_counts(counts, score, by, buckets)
    above = F.col(score) > threshold
    confusion = counts.groupBy(*by).agg(
        F.sum(F.when(above, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(above, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(~above, F.col("neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(~above, F.col("pos")).otherwise(0)).alias("fn"),
    )
    metrics = confusion.select(
        *[F.col(g).alias(f"_k_{g}") for g in by], rows_col().cast("bigint").alias("rows"),
        accuracy_col().alias("accuracy"), weighted_f1_col().alias("weighted_f1"),
    )
    on = aucs[by[0]].eqNullSafe(metrics[f"_k_{by[0]}"])
    for g in by[1:]:
        on = on & aucs[g].eqNullSafe(metrics[f"_k_{g}"])
    joined = aucs.join(metrics, on, "inner")
    return joined.select(*[aucs[g] for g in by], "rows", "auc", "accuracy", "weighted_f1")


def confusion_counts(scored: DataFrame, label: str, prediction: str | Column,
                     by: Sequence[str | Column] = ()) -> DataFrame:
    """tp, fp, tn, fn per group over rows with a known label."""
    pred = _c(prediction)
    y = F.col(label)
    known = scored.where(y.isNotNull())
    return known.groupBy(*by).agg(
        F.count_if((pred == 1) & (y == 1)).alias("tp"),
        F.count_if((pred == 1) & (y == 0)).alias("fp"),
        F.count_if((pred == 0) & (y == 0)).alias("tn"),
        F.count_if((pred == 0) & (y == 1)).alias("fn"),
    )


def _f1(precision_num: Column, precision_den: Column, recall_den: Column) -> Column:
    """F1 from confusion counts; a zero denominator makes that rate 0, and F1 is 0 when both are."""
    p = F.when(precision_den > 0, precision_num / precision_den.cast("double")).otherwise(0.0)
    r = F.when(recall_den > 0, precision_num / recall_den.cast("double")).otherwise(0.0)
    return F.when((p + r) > 0, 2.0 * p * r / (p + r)).otherwise(0.0)


def rows_col() -> Column:
    return F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")


def accuracy_col() -> Column:
    n = rows_col()
    return F.when(n > 0, (F.col("tp") + F.col("tn")) / n.cast("double"))


def weighted_f1_col() -> Column:
    """Support-weighted mean of the F1 of class 1 and of class 0."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    n = rows_col()
    f1_pos = _f1(tp, tp + fp, tp + fn)
    f1_neg = _f1(tn, tn + fn, tn + fp)
    weighted = ((tp + fn) / n.cast("double")) * f1_pos + ((tn + fp) / n.cast("double")) * f1_neg
    return F.when(n > 0, weighted)


def classification_metrics(scored: DataFrame, label: str, prediction: str | Column,
                           by: Sequence[str | Column] = ()) -> DataFrame:
    """rows, accuracy and weighted_f1 per group, from one confusion aggregation."""
    counts = confusion_counts(scored, label, prediction, by)
    keys = [c for c in counts.columns if c not in ("tp", "fp", "tn", "fn")]
    return counts.select(
        *keys, rows_col().cast("bigint").alias("rows"),
        accuracy_col().alias("accuracy"), weighted_f1_col().alias("weighted_f1"),
    )


def calibration_bins(scored: DataFrame, label: str, probability: str, by: Sequence[str] = (),
                     bins: int = 10) -> DataFrame:
    """Per (group, bin of width 1/bins): rows, mean predicted probability, observed churn rate."""
    p = F.col(probability)
    bin_ = F.least(F.floor(p * bins), F.lit(bins - 1)).cast("int").alias("bin")
    return scored.where(p.isNotNull()).groupBy(*by, bin_).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(p).alias("mean_probability"),
        F.avg((F.col(label) == 1).cast("double")).alias("churn_rate"),
    )
