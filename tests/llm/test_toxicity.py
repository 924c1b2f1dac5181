"""Toxic texts are found and clean ones left alone, on labels that the classifier has not seen."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from churnwise.llm import toxicity
from churnwise.llm.common import perhaps_among
from tests.conftest import data_dir


def test_toxic_texts_are_told_from_clean_ones(spark):
    """Most texts are clean, so the share of right answers alone would say little."""
    docs, labels = (spark.read.parquet(os.path.join(data_dir("sf0.1"), f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.col("doc_id") % 3 == 0
    found = toxicity.score_toxicity(docs.join(labels, "doc_id", "left_semi"), labels.where(~held)).join(labels, "doc_id").where(held)
    flagged = {r["toxic"]: r["share"] for r in found.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert flagged[1] > 0.83 and flagged[0] < 0.05


def test_every_labelled_text_is_learned_from(spark, monkeypatch):
    """In parts as well: each part of some 500 texts holds few toxic ones, all together enough."""
    monkeypatch.setattr(toxicity, "FEW_TEXTS", 500)
    monkeypatch.setattr(toxicity, "PART_TEXTS", 500)
    learned = []
    monkeypatch.setattr(toxicity, "fit_in_parts", lambda texts, count, fit=toxicity.fit_in_parts: learned.append(texts.count()) or fit(texts, count))
    docs, labels = (spark.read.parquet(os.path.join(data_dir("sf0.1"), f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.col("doc_id") % 3 == 0
    found = toxicity.score_toxicity(docs.join(labels, "doc_id", "left_semi"), labels.where(~held)).join(labels, "doc_id").where(held)
    flagged = {r["toxic"]: r["share"] for r in found.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert learned == [labels.where(~held).count()]
    assert flagged[1] > 0.83 and flagged[0] < 0.05


def test_parts_may_hold_odd_texts(spark, monkeypatch):
    """Texts made up for the test, a few in each part, some without words or language."""
    monkeypatch.setattr(toxicity, "FEW_TEXTS", 1)
    monkeypatch.setattr(toxicity, "PART_TEXTS", 6)
    for few in (50_000, 1):
        monkeypatch.setattr(toxicity, "BROADCAST_ROWS", few)
        texts = [(i, [None, "", "zurk blorf", "en fr en"][i % 4], [None, "en"][i % 2], int(i % 4 == 2)) for i in range(24)]
        docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, toxic int")
        found = toxicity.score_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic")).collect()
        assert len(found) == 24 and all(0 <= r["score"] <= 1 for r in found)


def test_work_on_many_texts_takes_few_at_once():
    """Words made up for the test. What is counted of all texts is the same as of some at a time."""
    texts = pd.DataFrame({"doc_id": range(1200), "text": "en1 en2 en2", "lang": "en", "toxic": 0, "held": False})
    hashed = list(toxicity._hashed(iter([texts])))
    assert [len(b) for b in hashed] == [500, 500, 200] and (pd.concat(hashed)["size"] == 3).all()
    counted = list(toxicity._counted(iter([pd.concat(hashed)])))
    assert len(counted) == 3
    total = pd.concat(counted).groupby("bucket")[["texts", "clean", "toxic", "uses"]].sum()
    assert (total["texts"] == 1200).all() and (total["clean"] == 1200).all() and total["uses"].sum() == 3600


def test_long_texts_make_more_parts(spark, monkeypatch):
    """Texts made up for the test."""
    monkeypatch.setattr(toxicity, "PART_WORDS", 3_000)
    parts = []
    monkeypatch.setattr(toxicity, "_turn", lambda mixed, places, values, turn: parts.append(mixed.rdd.getNumPartitions()) or values)
    texts = _made_up_texts("en", ["zurk"], 200, np.random.default_rng(6))
    toxicity.fit_in_parts(spark.createDataFrame(texts.assign(doc_id=range(200))), 200)
    assert parts == [4, 4]


def test_rows_without_a_partner_stay_away_from_a_join(spark):
    known, others = spark.range(0, 3000, 3, 3).toDF("doc_id"), spark.range(3000).toDF("doc_id")
    left = {r[0] for r in perhaps_among(others, known, "doc_id", 1000).collect()}
    assert left >= set(range(0, 3000, 3)) and len(left) < 1000 + 2000 / 6


def _made_up_texts(lang: str, insults: list[str], count: int, random: np.random.Generator) -> pd.DataFrame:
    """Texts made up for the test: one in five holds three words that start like an insult."""
    words = np.array([f"{lang}{i}" for i in range(300)])
    rows = []
    for i in range(count):
        text = list(random.choice(words, 60))
        if i % 5 == 0:
            text[10:40:10] = [f"{random.choice(insults)}{random.integers(1000)}" for _ in range(3)]
        rows.append((" ".join(text), lang, int(i % 5 == 0)))
    return pd.DataFrame(rows, columns=["text", "lang", "toxic"]).sample(frac=1, random_state=0).reset_index(drop=True)


def _scores(model: toxicity.Model, texts: pd.DataFrame) -> np.ndarray:
    logits, languages = toxicity._logits(model, texts["text"].tolist())
    return logits >= model.thresholds[languages]


def test_few_examples_and_unseen_forms_of_insults_suffice():
    """Forty toxic texts; nearly every insult in the new texts has an ending that was never seen."""
    random = np.random.default_rng(3)
    model = toxicity.fit(_made_up_texts("en", ["zurk", "blorf"], 200, random))
    new = _made_up_texts("en", ["zurk", "blorf"], 300, random)
    flagged, toxic = _scores(model, new), new["toxic"] == 1
    assert flagged[toxic].mean() > 0.9 and flagged[~toxic].mean() < 0.02


def test_each_language_has_its_own_threshold():
    """A language with many examples departs from the common threshold, one without toxic texts keeps it."""
    random = np.random.default_rng(4)
    parts = [_made_up_texts("en", ["zurk"], 600, random), _made_up_texts("fr", ["blorf"], 600, random)]
    clean = _made_up_texts("de", ["zurk"], 100, random).query("toxic == 0")
    model = toxicity.fit(pd.concat([*parts, clean]).sample(frac=1, random_state=0).reset_index(drop=True))
    german, english, french = model.thresholds
    assert len({german, english, french}) > 1
    for texts in (_made_up_texts("en", ["zurk"], 100, random), _made_up_texts("fr", ["blorf"], 100, random)):
        assert (_scores(model, texts) == (texts["toxic"] == 1)).mean() > 0.95


def test_null_empty_and_repeated_texts_have_scores():
    random = np.random.default_rng(5)
    model = toxicity.fit(_made_up_texts("en", ["zurk"], 200, random))
    odd = pd.DataFrame({"text": [None, "", " \n", "en1 en2", "en1 en2", "zurk1 zurk2 zurk3", "en1 " * 300_000]})
    assert _scores(model, odd).tolist() == [False] * 5 + [True, False]
