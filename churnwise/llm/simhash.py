"""Near-duplicate texts by SimHash fingerprints, compared bit-sliced.

Fingerprints that differ in at most two of 64 bits agree on two of four 16-bit parts.
For each choice of two parts, fingerprints with equal parts are brought together and
compared in blocks of 64: one machine word holds the same bit of 64 fingerprints, and
two words of counters add up the differences of all 64 at once. A pair of blocks is
abandoned as soon as all its distances exceed the radius.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import durable, lookup
from churnwise.llm.components import Forest, connected

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
FINGERPRINTS = "doc_id long, fingerprint long"

_PARTS = [0xFFFF << shift for shift in (0, 16, 32, 48)]
_MASKS = [a | b for a, b in itertools.combinations(_PARTS, 2)]
#: More fingerprints than this with equal parts are linked by their neighbours instead of in one task.
_MOST_EQUAL = 8192
_ROWS_A_TASK = 50_000
_PAIRS_A_STEP = 2048


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if it is in over half of the XXH64 hashes of the shingles; as a signed number."""
    import xxhash

    words = (text or "").encode().lower().split()  # both treat only ASCII letters and spaces
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    last = max(len(words) - shingle_words + 1, 1)
    starts = [0, *(spaces + 1).tolist()][:last]
    ends = [*spaces.tolist(), len(joined)][-last:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)], ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint of each whole text; zero for a text without words or null."""

    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [fingerprint(text, shingle_words) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": np.array(found, np.int64)})

    return docs.select("doc_id", "text").mapInPandas(compute, FINGERPRINTS)


def close_groups(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Links fingerprints ``values`` (unsigned 64-bit), sorted by ``keys``, that share a key and lie within the radius.

    Returns the first place of each one's group. Neighbours with different keys may be
    linked too, if they are close.
    """
    n, blocks = len(values), -(-len(values) // 64)
    padded = np.zeros(64 * blocks, np.uint64)
    padded[:n] = values
    bits = np.unpackbits(padded.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).reshape(blocks, 64, 64)
    packed = np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")
    planes = np.ascontiguousarray(packed).view("<u8")[..., 0]  # block, bit
    own = np.where(bits.transpose(0, 2, 1) == 1, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))  # block, bit, query
    # A block meets those after it as far as its last key goes on.
    ends = np.searchsorted(keys, keys[np.minimum(64 * np.arange(blocks) + 63, n - 1)], side="right") - 1
    reach = ends // 64 - np.arange(blocks) + 1
    left = np.repeat(np.arange(blocks), reach)
    right = left + np.arange(len(left)) - np.repeat(np.cumsum(reach) - reach, reach)
    groups = Forest(n)
    for at in range(0, len(left), _PAIRS_A_STEP):
        a, b = left[at : at + _PAIRS_A_STEP], right[at : at + _PAIRS_A_STEP]
        ones = np.zeros((len(a), 64), np.uint64)
        twos, over = ones.copy(), ones.copy()
        for bit in range(64):
            differs = own[a, bit] ^ planes[b, bit][:, None]
            carry = ones & differs
            ones ^= differs
            over |= twos & carry
            twos ^= carry
            if bit % 8 == 7:
                alive = ((over | ones & twos) != np.uint64(0xFFFFFFFFFFFFFFFF)).any(axis=1)
                if not alive.all():
                    a, b, ones, twos, over = a[alive], b[alive], ones[alive], twos[alive], over[alive]
        near = ~(over | ones & twos)
        pair, query = np.nonzero(near)
        lanes = np.unpackbits(near[pair, query].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        found, lane = np.nonzero(lanes)
        first, second = 64 * a[pair[found]] + query[found], 64 * b[pair[found]] + lane
        inside = (first < second) & (second < n)
        groups.join(first[inside], second[inside])
    return groups.roots


def _links(distinct: DataFrame) -> DataFrame:
    """Pairs (a, b) that connect every two fingerprints within the radius, directly or through others within it."""
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in _MASKS])
    keyed = distinct.select("fingerprint", F.posexplode(masks).alias("mask", "bits")).select(
        "fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("key")
    )
    sizes = keyed.groupBy(F.col("mask").alias("_mask"), F.col("key").alias("_key")).count()
    common = lookup(sizes.where(F.col("count") > _MOST_EQUAL))
    same = (F.col("mask") == F.col("_mask")) & (F.col("key") == F.col("_key"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["mask", "key", "fingerprint"], ignore_index=True)
        groups = rows.groupby(["mask", "key"], sort=False).ngroup().to_numpy()
        values = rows["fingerprint"].to_numpy()
        roots = close_groups(groups, values.view(np.uint64))
        linked = roots != np.arange(len(roots))
        return pd.DataFrame({"a": values[linked], "b": values[roots[linked]]}).drop_duplicates()

    tasks = max(1, -(-len(_MASKS) * distinct.count() // _ROWS_A_TASK))
    task = F.pmod(F.xxhash64("mask", "key"), F.lit(tasks))
    usual = keyed.join(common, same, "left_anti").groupBy(task.alias("task")).applyInPandas(compare, "a long, b long")

    # Two fingerprints are within two bits just if some number is within one bit of both.
    around = F.expr("explode(concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i))))")
    crowded = keyed.join(common, same, "left_semi").select("fingerprint").distinct().select("fingerprint", around.alias("near"))
    least = crowded.groupBy(F.col("near").alias("_near")).agg(F.min("fingerprint").alias("b"))
    return usual.union(
        crowded.join(least, F.col("near") == F.col("_near")).select(F.col("fingerprint").alias("a"), "b").distinct()
    )


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs``, all columns, but only one of each group of near-duplicates.

    Rows are told apart by a hash of all their columns, so that a repeated doc_id does no harm.
    """
    rows = docs.withColumn("_row", F.xxhash64(*docs.columns))
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Groups of texts whose fingerprints are linked by steps of at most two bits.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest
    doc_id of the group, for each row of ``docs`` (doc_id, text). Null and wordless
    texts form one group. A group without any doc_id has a null component_id. Other
    columns are ignored; rows may repeat.
    """
    rows = durable(fingerprints(docs, shingle_words))
    distinct = durable(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    components = durable(connected(_links(distinct)))
    grouped = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("_fingerprint"), "least_id", F.coalesce("component", "fingerprint").alias("_group")
    )
    least = grouped.groupBy(F.col("_group").alias("_g")).agg(F.min("least_id").alias("component_id"))
    named = grouped.join(least, F.col("_group") == F.col("_g")).select("_fingerprint", "component_id")
    return rows.join(named, F.col("fingerprint") == F.col("_fingerprint")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
