"""Model preparation: category indexes, the 25-input vector, standardisation
and a reproducible keyed train/test split.

The split is drawn per customer from a keyed hash, so it does not depend on
partitioning and is the same on every rerun. It is taken *before* anything is
fitted; indexing and scaling are fitted on the training side only and then
applied unchanged to any later rows (test side, scoring requests).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.features import normalize_text
from churnwise.functions.rules import keyed_uniform
from churnwise.operators.features import engineer_features
from churnwise.schema import CATEGORICAL_INPUTS, NUMERIC_INPUTS

INDEX_SUFFIX = "_index"
RAW_VECTOR = "features_raw"
VECTOR = "features"


def model_inputs(df: DataFrame, require_label: bool = False, label: str = "churned") -> DataFrame:
    """Rows with the 12 features added and category normalised, keeping only rows
    whose 21 numeric inputs are all known (and the label, if required)."""
    featured = engineer_features(df).withColumn("category", normalize_text("category"))
    complete = F.lit(True)
    for c in NUMERIC_INPUTS:
        complete = complete & F.col(c).isNotNull()
    if require_label:
        complete = complete & F.col(label).isNotNull()
    return featured.where(complete)


def split_sides(df: DataFrame, key: str = "customer_id", train_fraction: float = 0.8, seed: int = 42,
                out: str = "split") -> DataFrame:
    """Adds ``out``: 'train' with probability ``train_fraction``, else 'test', keyed by ``key``."""
    side = F.when(keyed_uniform(key, "split", seed) < train_fraction, F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn(out, side)


def category_index_table(df: DataFrame, cols: Sequence[str] = CATEGORICAL_INPUTS) -> DataFrame:
    """Frequency-ranked codes of each categorical column.

    One row per (input_column, distinct non-null value): frequency and index
    (most frequent 0, ties by value); plus one row with value null whose index
    is the number of distinct non-null values and whose frequency counts nulls.
    Values are counted in one pass (all columns reshaped to (column, value)
    pairs and partially aggregated); only the distinct values are ranked.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("input_column"), F.col(c).alias("value")) for c in cols])
    counts = df.select(F.inline(pairs)).groupBy("input_column", "value").agg(
        F.count(F.lit(1)).alias("frequency")
    )
    known = counts.where(F.col("value").isNotNull())
    rank = Window.partitionBy("input_column").orderBy(F.col("frequency").desc(), F.col("value").asc())
    ranked = known.withColumn("index", (F.row_number().over(rank) - 1).cast("double"))
    per_column = counts.groupBy("input_column").agg(
        F.count("value").cast("double").alias("index"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("frequency"))), F.lit(0)).cast("bigint").alias(
            "frequency"),
    )
    nulls = per_column.select("input_column", F.lit(None).cast("string").alias("value"), "frequency", "index")
    return ranked.select("input_column", "value", "frequency", "index").unionByName(nulls)


def preparation_pipeline(categorical: Sequence[str] = CATEGORICAL_INPUTS,
                         numeric: Sequence[str] = NUMERIC_INPUTS, scale: bool = True) -> Pipeline:
    """Index categories (unseen and null get the last index), assemble 25 inputs, standardise."""
    indexed = [f"{c}{INDEX_SUFFIX}" for c in categorical]
    indexer = StringIndexer(
        inputCols=list(categorical), outputCols=indexed, handleInvalid="keep", stringOrderType="frequencyDesc"
    )
    assembler = VectorAssembler(inputCols=[*numeric, *indexed], outputCol=RAW_VECTOR, handleInvalid="error")
    stages = [indexer, assembler]
    if scale:
        stages.append(StandardScaler(inputCol=RAW_VECTOR, outputCol=VECTOR, withMean=True, withStd=True))
    return Pipeline(stages=stages)


def fit_preparation(df: DataFrame, scale: bool = True) -> PipelineModel:
    """Fit indexing (and standardisation) on ``df``, which must come from ``model_inputs``."""
    return preparation_pipeline(scale=scale).fit(df)

