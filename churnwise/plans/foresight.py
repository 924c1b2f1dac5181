"""Who churns next, and whether a newly fitted scoring model should replace the present one."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import metrics
from churnwise.operators import models as mdl
from churnwise.operators.prepare import model_inputs
from churnwise.operators.quality import distinct_records
from churnwise.operators.snapshots import current_customers, latest_per_key
from churnwise.plans.common import current
from churnwise.plans.modeling import DEFAULT_FITTED_AT, fit_scoring_model
from churnwise.schema import CUSTOMER_COLUMNS
from churnwise.sources.tables import read_customer_records
from churnwise.storage import ensure_checkpoint_dir, run_dir

# ---------------------------------------------------------------- early warning

#: First days of the quarters at which past customer states are taken.
STATE_DATES = [dt.date(2024 + q // 4, 3 * (q % 4) + 1, 1) for q in range(1, 8)]
TESTED_FROM = dt.date(2025, 7, 1)
OUTCOME_DAYS = 90


def _instant(day: str) -> str:
    """SQL for 00:00 UTC of a date column, in any session time zone."""
    return f"timestamp_seconds(unix_date({day}) * 86400L)"


def past_states(records: DataFrame, dates: list[dt.date], days: int = OUTCOME_DAYS) -> DataFrame:
    """What was known of each customer at each of ``dates``, and whether it churned in the ``days`` after.

    Returns as_of, record_id, the customer columns (``churned`` is the state's own) and
    ``outcome``: 1 if any record of those days says churned, 0 if records only say
    retained. Customers without such records have no outcome and are left out. Both
    sides are aggregated before they meet, so a customer with very many records is no
    heavier than others.
    """
    all_dates = F.array(*[F.lit(d) for d in dates])
    dated = records.withColumn("as_of", F.explode(all_dates))
    known = dated.where(f"ingested_at <= {_instant('as_of')}").withColumn("seen", F.struct("as_of", "customer_id"))
    newest = latest_per_key(known.select("seen", "updated_at", "record_id"), "seen", columns=["record_id"])
    ahead = F.unix_micros("updated_at") - F.expr(f"unix_micros({_instant('as_of')})")
    outcomes = dated.where(F.col("churned").isNotNull() & (ahead > 0) & (ahead <= days * 86_400_000_000)).groupBy(
        "as_of", "customer_id"
    ).agg(F.max((F.col("churned") == 1).cast("int")).alias("outcome"))
    picked = newest.select("seen.*", "record_id").join(outcomes, ["as_of", "customer_id"]).drop("customer_id")
    # Whole records are looked up once their numbers are known, so they are not shuffled for every date.
    states = records.select("record_id", *CUSTOMER_COLUMNS).join(picked, "record_id").dropDuplicates(["record_id", "as_of"])
    return states.select("as_of", "customer_id", "record_id", *[c for c in CUSTOMER_COLUMNS if c != "customer_id"], "outcome")


def early_churn_warning(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chance that a retained customer churns within 90 days, learned from past states and tested on later ones.

    Writes under ``out_dir`` the fitted model with its preparation, the scored states,
    the AUC at each later date (``later_auc``) and today's retained customers with their
    chance to churn (``today``).
    """
    out = out_dir or run_dir(spark, "early_churn_warning")
    ensure_checkpoint_dir(spark)
    states = past_states(read_customer_records(spark, data_dir), STATE_DATES).where("churned = 0")
    rows = states.drop("churned").withColumn("churned", F.col("outcome")).checkpoint()
    model = PipelineModel.load(fit_scoring_model(rows.where(F.col("as_of") < F.lit(TESTED_FROM)), out, max_iter=200))

    path = os.path.join(out, "states")
    scored = mdl.score_rows(model, rows, ["as_of", "customer_id", "record_id", "outcome"])
    scored.where("churn_probability IS NOT NULL").drop("prediction").write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)
    later = scored.where(F.col("as_of") >= F.lit(TESTED_FROM))
    metrics.roc_auc(later, "outcome", "churn_probability", by=["as_of"]).write.mode("overwrite").parquet(
        os.path.join(out, "later_auc")
    )
    retained = mdl.score_rows(model, current(spark, data_dir).where("churned = 0"), ["customer_id"])
    retained.drop("prediction").write.mode("overwrite").parquet(os.path.join(out, "today"))
    return scored


# ---------------------------------------------------------------- renewal of the scoring model

DEFAULT_REFIT_AT = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def scoring_model_refresh(spark: SparkSession, data_dir: str, fitted_at: dt.datetime = DEFAULT_FITTED_AT,
                          refit_at: dt.datetime = DEFAULT_REFIT_AT, out_dir: str | None = None) -> DataFrame:
    """The present scoring model against one fitted on newer records, on records that neither has seen.

    Both models are saved under ``out_dir``; the result, written to ``out_dir``/refresh,
    says which of them is in use, and ``model_in_use`` loads it.
    """
    out = out_dir or run_dir(spark, "scoring_model_refresh")
    ensure_checkpoint_dir(spark)
    delivered = read_customer_records(spark, data_dir)
    unseen = delivered.where((F.col("ingested_at") > F.lit(refit_at)) & F.col("churned").isNotNull())
    tested = model_inputs(distinct_records(unseen)).select(*CUSTOMER_COLUMNS).checkpoint()

    train_rows, scores = {}, []
    for name, instant in (("present", fitted_at), ("new", refit_at)):
        customers = current_customers(delivered.where(F.col("ingested_at") <= F.lit(instant))).checkpoint()
        train_rows[name] = model_inputs(customers, require_label=True).count()
        model = PipelineModel.load(fit_scoring_model(customers, os.path.join(out, name)))
        scores.append(mdl.score_rows(model, tested, ["churned"]).withColumn("model", F.lit(name)))
    found = metrics.roc_auc(scores[0].unionByName(scores[1]), "churned", "churn_probability", by=["model"])
    aucs = {r["model"]: r["auc"] for r in found.collect()}
    better = (aucs.get("new") or 0.0) > (aucs.get("present") or 0.0)
    test_rows = tested.count()
    rows = [(n, train_rows[n], test_rows, aucs.get(n), better == (n == "new")) for n in ("present", "new")]
    result = spark.createDataFrame(rows, "model STRING, train_rows BIGINT, test_rows BIGINT, auc DOUBLE, in_use BOOLEAN")
    result.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, "refresh"))
    return spark.read.parquet(os.path.join(out, "refresh"))


def model_in_use(spark: SparkSession, out_dir: str) -> PipelineModel:
    """The model that the last refresh under ``out_dir`` put into use, for batch and streaming scoring."""
    chosen = spark.read.parquet(os.path.join(out_dir, "refresh")).where("in_use").first()["model"]
    return PipelineModel.load(os.path.join(out_dir, chosen, "scoring_model"))
