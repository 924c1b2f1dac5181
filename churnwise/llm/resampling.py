"""Resampling documents towards a target corpus by importance weights of hashed word runs.

A 256-byte table lower-cases a text and blanks everything but words in its UTF-8 bytes.
The crc32 of a run of words continues from that of the run without its last word, so all
runs of one to three words cost one short checksum each. Counters add them up by bucket,
first for each task and then over the corpus. A document's weight is the sum, over its
runs, of how much likelier their buckets are in the target texts than in the corpus; with
Gumbel noise added, the documents of highest score are a sample without replacement.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.common import durable, lookup

BUCKETS = 10_000
LONGEST_RUN = 3

#: ASCII letters in lower case, digits and all bytes of other characters; the rest is blank.
WORD_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()

_SLICE_BYTES = 1 << 20


def run_hashes(text: bytes | None) -> Iterator[list[int]]:
    """The crc32 of every run of one to three words, joined by spaces, slice by slice of the text.

    A slice begins with the words' own checksums. The last words of a slice are carried
    into the next one, so that no run is lost and a very long text needs little memory.
    """
    data, at = (text or b"").translate(WORD_BYTES), 0
    carried: list[list[int]] = [[] for _ in range(LONGEST_RUN - 1)]
    while at < len(data):
        end = data.find(b" ", at + _SLICE_BYTES)
        end = len(data) if end < 0 else end
        words = data[at:end].split()
        at = end
        if not words:
            continue
        runs = list(map(crc32, words))
        yield runs
        spaced = [b" " + w for w in words]
        for i, before in enumerate(carried):
            seeds = before + runs
            carried[i] = seeds[-1:]
            # Without a run before the first words, these end no longer one.
            runs = list(map(crc32, spaced[len(spaced) - len(seeds) + 1 :], seeds))
            yield runs


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> Counter[int]:
    """How many runs of words in ``texts`` (column text) fall into each bucket: at most ``buckets`` entries."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[int] = Counter()
        for batch in batches:
            for text in batch["text"]:
                for hashes in run_hashes(text):
                    counts.update((np.array(hashes, np.int64) % buckets).tolist())
        yield pd.DataFrame({"bucket": list(counts.keys()), "runs": list(counts.values())}, dtype="int64")

    found = texts.select(F.col("text").cast("binary")).mapInPandas(count, "bucket long, runs long")
    return Counter({r["bucket"]: r["runs"] for r in found.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect()})


def bucket_gains(corpus: Counter[int], target: Counter[int], buckets: int = BUCKETS) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, each count taken one higher; rounded down."""
    all_corpus, all_target = corpus.total() + buckets, target.total() + buckets
    return np.array(
        [math.floor(1000 * math.log((target[b] + 1) * all_corpus / ((corpus[b] + 1) * all_target))) for b in range(buckets)],
        np.int64,
    )


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features (runs of words) and weight (their gains added up) of each row of ``docs``."""

    def weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = runs = weight = 0
                for i, hashes in enumerate(run_hashes(text)):
                    words += len(hashes) if i % LONGEST_RUN == 0 else 0
                    runs += len(hashes)
                    weight += int(gains[np.array(hashes, np.int64) % len(gains)].sum())
                rows.append((words, runs, weight))
            out = pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")
            yield out.assign(doc_id=batch["doc_id"].array)[["doc_id", "n_words", "n_features", "weight"]]

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long"
    return docs.select("doc_id", F.col("text").cast("binary")).mapInPandas(weights, schema)


def noise(doc_id: str, seed: int) -> Column:
    """A thousand times a standard Gumbel draw, rounded down, from the SHA-256 of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Weight and score of every document, and the rank of those that are drawn.

    ``docs`` needs doc_id and text, ``target`` text. Returns doc_id, n_words, n_features,
    weight, score and rank: of the documents with ``least_words`` words or more, ``percent``
    in a hundred are drawn, by score and then by the smaller doc_id. A null or empty text
    has no words and the weight 0. Rows with equal doc_id have equal noise and are drawn
    one by one. No rows give no rows; without target texts all buckets count alike there.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = durable(weigh(docs, gains).withColumn("score", F.col("weight") + noise("doc_id", seed)))
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100

    # All documents in one order, range by range: a range's first place comes from the sizes of those before it.
    order = [F.when(eligible, F.col("score")).desc_nulls_last(), F.col("doc_id").asc()]
    ranged = durable(scored.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(F.lit(0)).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(F.col("_range").alias("_of")).count()  # a row for each range
    firsts = lookup(sizes.select("_of", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first")))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    place = F.col("_first") + F.col("_within")
    return ranged.withColumn("_within", within).join(firsts, F.col("_range") == F.col("_of")).select(
        *scored.columns, F.when(eligible & (place <= drawn), place).cast("long").alias("rank")
    )
