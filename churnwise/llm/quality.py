"""Quality of texts by pairwise ranking (Bradley-Terry).

A text's strength is a weighted sum of its statistics. The weights are learned from all
pairs of a good and a bad text: the odds that the good one is preferred are the
exponential of the difference of their strengths. The cut between good and bad is the
quantile of the strengths that matches the share of bad texts.

The pairs are never listed. Texts of nearly equal strength meet the others alike, so a step
adds up the texts of each label by narrow ranges of strength, and pairs the ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from churnwise.llm.common import durable, lookup
from churnwise.llm.words import Text, byte_table, slices, span_hashes, split, sums_by_text

#: A text at the cut between bad and good has this score.
GOOD_SCORE = 0.7

_STEPS, _SETTLED, _RIDGE = 40, 1e-3, 1e-3
#: Ranges of strength in which texts are added up.
_RANGES = 1_000
#: The cut may be off by one in so many texts.
_CUT_ACCURACY = 100_000
_WORDS, _LINES = ~byte_table(" \t\n\v\f\r"), ~byte_table("\n")
_KINDS = [
    byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), byte_table("0123456789"), byte_table("#*$%&<>@^~=+"), byte_table("|"),
    byte_table("!?"), byte_table(".,;:"), byte_table("", high=True),
]


class Model(NamedTuple):
    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float
    scale: float


def _repeats(hashes: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """For each text, how many of its hashes are equal to another one before."""
    keys = np.sort(text.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24))
    same = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(40)
    return np.bincount(same.astype(np.int64), minlength=texts).astype(float)


def _statistics(text: Text) -> np.ndarray:
    words = split(text, _WORDS)
    texts, counts = len(text.starts), np.diff(np.append(words.firsts, len(words.starts)))
    most = np.maximum(counts, 1)
    hashes = span_hashes(text.data, words.starts, words.ends)
    neighbours = np.zeros(len(hashes))
    neighbours[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
    lines = split(text, _LINES)
    line_hashes = span_hashes(text.data, lines.starts, lines.ends)
    line_counts = np.maximum(np.diff(np.append(lines.firsts, len(lines.starts))), 1)
    size = np.maximum(text.ends - text.starts, 1)
    columns = [
        np.log1p(counts), np.log(size / most),
        _repeats(hashes, words.text, texts) / most, sums_by_text(neighbours, words.firsts) / most,
        _repeats(line_hashes, lines.text, texts) / line_counts, np.log1p(size / line_counts),
    ]
    for kind in _KINDS:
        totals = np.concatenate([[0], np.cumsum(kind[text.data])])
        columns.append(np.log1p(20 * (totals[text.ends] - totals[text.starts]) / size))
    return np.stack(columns, axis=1)


@F.pandas_udf(ArrayType(DoubleType()))
def statistics(texts: pd.Series) -> pd.Series:
    """The statistics of each whole text."""
    return pd.Series([row for text in slices(texts.tolist()) for row in _statistics(text)], index=texts.index, dtype=object)


_INPUTS = [f"input_{i}" for i in range(2 * (6 + len(_KINDS)))]


def _inputs(values: pd.Series) -> np.ndarray:
    """A row for each text: its statistics, then their squares."""
    plain = np.stack(values.tolist())
    return np.concatenate([plain, plain**2], axis=1)


def _standardised(values: pd.Series, center: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.clip((_inputs(values) - center) / spread, -10, 10)


def _loss(texts: DataFrame, center: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean logistic loss over all pairs of a good and a bad text, and its slope."""
    widest = 10 * float(np.abs(weights).sum()) + 1e-9

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            inputs = _standardised(batch["values"], center, spread)
            place = ((inputs @ weights / widest + 1) * (_RANGES / 2)).astype(np.int64)
            sums = pd.DataFrame(inputs, columns=_INPUTS).assign(texts=1.0, quality=batch["quality"].to_numpy(), place=place)
            yield sums.groupby(["quality", "place"], as_index=False).sum()

    columns = ["texts", *_INPUTS]
    parts = texts.mapInPandas(add_up, f"quality int, place long, {', '.join(f'{c} double' for c in columns)}")
    sums = parts.groupBy("quality", "place").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    (good, good_sums), (bad, bad_sums) = (
        (own["texts"].to_numpy(), own[_INPUTS].to_numpy()) for own in (sums[sums["quality"] == q] for q in (1, 0))
    )
    lead = (good_sums @ weights / good)[:, None] - (bad_sums @ weights / bad)[None]
    pairs = good.sum() * bad.sum()
    surprise = 1 / (1 + np.exp(np.clip(lead, -500, 500)))
    slope = ((good @ surprise) @ bad_sums - (surprise @ bad) @ good_sums) / pairs
    loss = good @ np.logaddexp(0, -lead) @ bad / pairs
    return loss + _RIDGE / 2 * weights @ weights, slope + _RIDGE * weights


def _best_weights(texts: DataFrame, center: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Weights of the least loss, by the BFGS method: a pass over the texts for each step."""
    size = len(center)
    weights, curvature = np.zeros(size), np.eye(size)
    loss, slope = _loss(texts, center, spread, weights)
    step = 1.0
    for _ in range(_STEPS):
        if np.abs(slope).max() < _SETTLED:
            break
        change = -step * curvature @ slope
        new_loss, new_slope = _loss(texts, center, spread, weights + change)
        if new_loss > loss + 1e-4 * slope @ change:
            step /= 4
            continue
        turn = new_slope - slope
        if (along := turn @ change) > 1e-12:
            away = np.eye(size) - np.outer(change, turn) / along
            curvature = away @ curvature @ away.T + np.outer(change, change) / along
        weights, loss, slope, step = weights + change, new_loss, new_slope, 1.0
    return weights


def _strength(center: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> Callable[[str], Column]:
    @F.pandas_udf("double")
    def strength(values: pd.Series) -> pd.Series:
        return pd.Series(_standardised(values, center, spread) @ weights if len(values) else [], dtype=float)

    return strength


def fit(texts: DataFrame) -> Model | None:
    """Learns from all rows of ``texts``: values, as from ``statistics``, and quality (0 or 1). None without both values."""
    texts = texts.select("quality", "values").persist(StorageLevel.MEMORY_AND_DISK)
    count, bad = texts.agg(F.count("*"), F.count_if(F.col("quality") == 0)).first()
    if bad in (0, count):
        texts.unpersist()
        return None
    plain = [F.col("values")[i] for i in range(len(_INPUTS) // 2)]
    inputs = plain + [x * x for x in plain]
    center = np.array(texts.agg(*[F.avg(x) for x in inputs]).first())
    spread = np.array(texts.agg(*[F.stddev_pop(x) for x in inputs]).first()) + 1e-3
    weights = _best_weights(texts, center, spread)
    strengths = texts.select(_strength(center, spread, weights)("values").alias("strength"))
    # The cut lies between the neighbours of the quantile that holds as many texts as are bad.
    sides = [(bad - 0.5) / count, (bad + 0.5) / count]
    (below, above), scale = strengths.agg(F.percentile_approx("strength", sides, _CUT_ACCURACY), F.stddev_pop("strength")).first()
    texts.unpersist()
    return Model(center, spread, weights, (below + above) / 2, scale + 1e-9)


def score(model: Model, values: str) -> Column:
    """Scores from 0 to 1 of texts with the statistics ``values``; ``GOOD_SCORE`` at the cut."""
    strength = _strength(model.center, model.spread, model.weights)(values)
    above = 4 * (strength - model.cut) / model.scale + float(np.log(GOOD_SCORE / (1 - GOOD_SCORE)))
    return 1 / (1 + F.exp(-F.greatest(F.least(above, F.lit(30.0)), F.lit(-30.0))))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of each row of ``docs`` (doc_id, text): doc_id, score (0 to 1) and predicted (1 from 0.7 on).

    ``labels`` has doc_id and quality (0 or 1); the ranking is fitted on all of them that
    name a text. The score depends on the text alone. A null text counts as
    empty; an empty text has a score like any other. Without both labels to learn
    from, every score is 1. Other columns are ignored.
    """
    measured = durable(docs.select("doc_id", statistics("text").alias("values")))
    known = lookup(labels.where("quality in (0, 1)").select("doc_id", "quality"))
    model = fit(measured.join(known, "doc_id"))
    scored = measured.select("doc_id", (score(model, "values") if model else F.lit(1.0)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
