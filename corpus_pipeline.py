"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents that go on, or at
the end the pieces of the packed sequences. ``data_dir`` also holds labels.parquet,
from which toxicity is learned.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnwise.llm import language, mixing, packing, simhash, toxicity
from churnwise.llm.queries import PACKED_END, PACKED_TOKENIZER, read_documents, read_labels, tokenizer_file
from churnwise.storage import run_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

#: A text is dropped if no language has this share of its words.
LEAST_SHARE = 0.4


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier calls clean."""
    score = toxicity.toxicity_scorer(docs, read_labels(spark, data_dir))
    return docs.select(COLUMNS).where(score("text") < 0.5)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with letters, most of whose words are in one known language."""
    found = language.language_finder(docs.select("doc_id", "text", "lang"))("text")
    return docs.select(COLUMNS).where((found["lang_pred"] != language.UNKNOWN) & (found["score"] >= LEAST_SHARE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return simhash.one_of_each(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_rows(docs).select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of at most 4096 token ids, and the sequence and offset of each."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file(PACKED_TOKENIZER), PACKED_END))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over documents.parquet, each written to the shared folder and read again."""
    docs, folder = read_documents(spark, data_dir), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
