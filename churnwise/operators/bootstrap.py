"""How certain the AUC of several models on the same rows is.

Redraws of a large table would each visit all of its rows. An AUC only needs to know
how high each score ranks, so the rows are first counted by label and by the hundredth
of each model's scores that they lie in. A redraw with replacement then draws these
counts, which is the same as drawing the rows, and costs the same whatever the table
holds. Within a hundredth all scores tie; the difference that this makes to a model's
own AUC is added back to its redraws.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.sequence import exact_percentiles
from churnwise.storage import ensure_checkpoint_dir

REDRAWS = 4_000


def counted_ranks(scored: DataFrame, models: Sequence[str], key: str, label: str) -> DataFrame:
    """Rows of each label and each combination of the models' hundredths (columns r0, r1, ... in order of ``models``).

    ``scored`` has a row for each ``key`` and model with its probability. There are at
    most 2 * 100 ** len(models) combinations, and far fewer as models mostly agree.
    """
    bounds = {r["model"]: r[1:] for r in exact_percentiles(scored, "probability", range(1, 100), ["model"]).collect()}
    ranks = []
    for i, model in enumerate(models):
        cuts = F.array([F.lit(b) for b in sorted(set(bounds[model]))])
        rank = F.size(F.filter(cuts, lambda cut: cut < F.col("probability")))
        ranks.append(F.max(F.when(F.col("model") == model, rank)).alias(f"r{i}"))
    wide = scored.groupBy(key).agg(F.max(label).alias("label"), *ranks)
    return wide.groupBy("label", *[f"r{i}" for i in range(len(models))]).agg(F.count("*").alias("n"))


def _auc(ranks: np.ndarray, positive: np.ndarray, counts: np.ndarray) -> float:
    """Chance that a positive row ranks above a negative one, ties counting half."""
    above = np.bincount(ranks, counts * positive, 100)
    below = np.bincount(ranks, counts * ~positive, 100)
    pairs = above.sum() * below.sum()
    return float(above @ (np.cumsum(below) - below / 2) / pairs) if pairs else float("nan")


def redrawn_aucs(counts: DataFrame, models: int, redraws: int = REDRAWS) -> DataFrame:
    """``aucs`` of the models in each redraw, and once (``redraw`` -1) on the rows themselves.

    Redraws that lack a class are left out. The same counts give the same redraws.
    """
    names = [f"r{i}" for i in range(models)]
    table = counts.toPandas().sort_values(["label", *names])  # a bounded number of combinations
    ranks, positive = table[names].to_numpy(np.int64).T, table["label"].to_numpy() == 1
    rows = table["n"].to_numpy(np.int64)

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for number in batch["id"]:
                drawn = rows
                if number >= 0:
                    drawn = np.random.default_rng(number).multinomial(rows.sum(), rows / rows.sum())
                found.append([_auc(r, positive, drawn) for r in ranks])
            kept = [not np.isnan(aucs[0]) for aucs in found]
            yield pd.DataFrame({"redraw": batch["id"], "aucs": found})[kept]

    return counts.sparkSession.range(-1, redraws).mapInPandas(draw, "redraw long, aucs array<double>")


def auc_intervals(scored: DataFrame, aucs: dict[str, float | None], key: str = "customer_id", label: str = "churned",
                  redraws: int = REDRAWS) -> DataFrame:
    """95 % intervals of each model's AUC, and of how far it lies below that of the best model.

    ``aucs`` holds each model's exact AUC on ``scored``. The best model is the one with
    the highest, the first in the alphabet among equals. Without both classes all
    numbers are null.
    """
    schema = "model STRING, auc DOUBLE, auc_low DOUBLE, auc_high DOUBLE, gap DOUBLE, gap_low DOUBLE, gap_high DOUBLE"
    spark, models = scored.sparkSession, sorted(aucs)
    if not models or None in aucs.values():
        return spark.createDataFrame([(m, *[None] * 6) for m in models], schema)
    ensure_checkpoint_dir(spark)
    found = redrawn_aucs(counted_ranks(scored, models, key, label), len(models), redraws).toPandas()
    drawn = np.stack(found["aucs"])
    own = found["redraw"].to_numpy() == -1
    exact = np.array([aucs[m] for m in models])
    drawn = drawn[~own] - drawn[own] + exact
    best = int(exact.argmax())
    gaps = drawn[:, [best]] - drawn
    ends = [np.quantile(x, [0.025, 0.975], axis=0) for x in (drawn, gaps)]
    rows = [
        (m, *map(float, (exact[i], *ends[0][:, i], exact[best] - exact[i], *ends[1][:, i]))) for i, m in enumerate(models)
    ]
    return spark.createDataFrame(rows, schema)
