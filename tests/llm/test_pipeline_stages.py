"""Each stage of the corpus pipeline by itself, on given documents and odd rows made up for the test."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from churnwise.llm import mixing, simhash
from tests.conftest import data_dir

ODD = [(-1, None, None, None, None), (-2, "", "en", "web", 0), (-3, " \n\t", "en", None, 3), (-4, "12 34 !?", None, "web", 8)]


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def docs(spark, folder):
    given = spark.read.parquet(os.path.join(folder, "documents.parquet")).select(pipeline.COLUMNS)
    odd = spark.createDataFrame(ODD, given.schema)
    return given.union(odd).withColumn("_label", F.lit("clash")).checkpoint()


def ids(df):
    return Counter(r["doc_id"] for r in df.select("doc_id").collect())


def test_toxicity_stage_keeps_clean_documents(spark, docs, folder):
    kept = pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == pipeline.COLUMNS
    clean = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("toxic = 0")
    clean = ids(docs.join(clean.select("doc_id"), "doc_id", "left_semi"))
    assert sum((clean & ids(kept)).values()) > 0.95 * sum(clean.values())


def test_language_stage_drops_texts_without_letters(spark, docs, folder):
    kept = pipeline.drop_unknown_languages(spark, docs, folder)
    assert kept.columns == pipeline.COLUMNS
    found = ids(kept)
    assert not {-1, -2, -3, -4} & set(found) and sum(found.values()) > 0.95 * (docs.count() - len(ODD))


def test_near_duplicate_stage_keeps_one_of_each_group(spark, docs, folder):
    kept = pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == pipeline.COLUMNS
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    found = ids(kept)
    assert set(found.values()) == {1} and sorted(groups[i] for i in found) == sorted(set(groups.values()))


def test_mixing_stage_repeats_documents_as_the_mix_says(spark, docs, folder):
    mixed = pipeline.mix_sources(spark, docs, folder)
    assert mixed.columns == pipeline.COLUMNS
    want = {r["doc_id"]: r["copies"] for r in mixing.mix_sources(docs).collect() if r["copies"]}
    assert ids(mixed) == want


def test_packing_stage_places_every_piece(spark, docs, folder):
    pieces = pipeline.pack(spark, docs.limit(200).union(docs.where("doc_id < 0")), folder).drop("ids").toPandas()
    for _, own in pieces.groupby("doc_id"):
        assert own["length"].sum() >= own["doc_tokens"].iloc[0] and own["start"].min() == 0
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window["offset"].tolist() == (window["length"].cumsum() - window["length"]).tolist()
        assert window["length"].sum() <= 4096
