"""The corpus operators with production settings, over the tables in a data folder.

Each function takes (spark, data_dir), where ``data_dir`` holds documents.parquet,
labels.parquet and embeddings.parquet, and returns a digest of its operator's output:
ids, sizes, checksums and decisions for every row of the table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm import (
    best_fit,
    collocations,
    language,
    mixing,
    outliers,
    packing,
    quality,
    resampling,
    sharding,
    simhash,
    token_files,
    toxicity,
    vector_duplicates,
)
from churnwise.llm.common import id_remainder
from churnwise.storage import run_dir

PACKED_TOKENIZER, PACKED_END = "word_bpe_49k.json", 2
FILED_TOKENIZER, FILED_END, FILED_VOCABULARY = "byte_bpe_50k.json", 0, 50_257


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources with the weights 1, 2 and 3 in turn."""
    mixed = mixing.mix_sources(read_documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in 24 shards with nearly equal bytes; a row takes 8 bytes beside its text."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", (sharding.text_bytes(F.col("text")) + 8).alias("size"),
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
    )
    return sharding.assign_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    pieces = packing.token_pieces(read_documents(spark, data_dir), tokenizer_file(PACKED_TOKENIZER), PACKED_END)
    packed = packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def filed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the corpus as compressed token files, reads them back and returns each document's place and checksum."""
    path = run_dir(spark, "token_files")
    docs = read_documents(spark, data_dir)
    token_files.write_token_files(docs, path, tokenizer_file(FILED_TOKENIZER), FILED_END, FILED_VOCABULARY)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; one in five is held out of the training."""
    docs = read_documents(spark, data_dir)
    held_out = id_remainder("doc_id", 5) == 0
    found = language.identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.98 or more within their label."""
    return vector_duplicates.vector_duplicates(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_documents(spark, data_dir))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "labels.parquet"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document; the labels of one in four are held out of the training."""
    held_out = id_remainder("doc_id", 4) == 2
    found = quality.score_quality(read_documents(spark, data_dir), read_labels(spark, data_dir).where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; the labels of one in five are held out of the training."""
    held_out = id_remainder("doc_id", 5) == 0
    found = toxicity.score_toxicity(read_documents(spark, data_dir), read_labels(spark, data_dir).where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def judged_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document, and whether they are ordinary for its language and source."""
    return outliers.judge_statistics(read_documents(spark, data_dir))


def mined_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best collocations of two to four words in each language."""
    return collocations.mine_phrases(read_documents(spark, data_dir))


def tightly_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document, or piece of a long one, lies in sequences of 1024 tokens."""
    pieces = best_fit.document_pieces(read_documents(spark, data_dir), tokenizer_file(FILED_TOKENIZER), PACKED_END)
    packed = best_fit.pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five in a hundred documents, drawn for their likeness to the benchmark texts."""
    benchmark = spark.read.parquet(os.path.join(data_dir, "benchmark.parquet"))
    found = resampling.resample(read_documents(spark, data_dir), benchmark)
    return found.select("doc_id", "n_features", "weight", "score", "rank")
