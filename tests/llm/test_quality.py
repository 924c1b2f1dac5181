"""The quality ranking learns from every labelled text."""

from __future__ import annotations

import numpy as np
import pytest

from churnwise.llm import quality


def test_every_good_text_meets_every_bad_one(spark):
    """Texts made up for the test: at the least loss over all pairs, counted one by one, the slope is zero."""
    random = np.random.default_rng(1)
    rows = []
    for i in range(5_400):
        good = i % 2
        words = [f"w{n}" for n in random.integers(0, 40 + 20 * good, random.integers(5, 40))]
        rows.append((" ".join(words) + "!" * int(random.integers(0, 4 - 2 * good)), good))
    texts = spark.createDataFrame(rows, "text string, quality int").select("quality", quality.statistics("text").alias("values"))
    texts = texts.localCheckpoint()
    model = quality.fit(texts)
    found = texts.toPandas()
    plain = np.stack(found["values"])
    values = np.clip((np.concatenate([plain, plain**2], axis=1) - model.center) / model.spread, -10, 10)
    is_good = found["quality"].to_numpy() == 1
    strengths = values @ model.weights
    surprise = 1 / (1 + np.exp(strengths[is_good][:, None] - strengths[~is_good][None]))
    gain = surprise.sum(axis=1) @ values[is_good] - surprise.sum(axis=0) @ values[~is_good]
    assert np.abs(gain / surprise.size - 1e-3 * model.weights).max() < 2e-3
    assert model.cut == pytest.approx(np.sort(strengths)[2_699:2_701].mean(), abs=1e-6)
    scores = np.array([r[0] for r in texts.select(quality.score(model, "values")).collect()])
    clear = np.abs(strengths - model.cut) > 1e-9
    assert np.array_equal((scores >= quality.GOOD_SCORE)[clear], (strengths >= model.cut)[clear])
