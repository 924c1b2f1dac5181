"""Packing token ids into fixed windows by minimum bin slack.

Documents are encoded and cut into pieces of at most one window. Which pieces share
a window is decided on the number of pieces of each length, a table of at most
``capacity`` rows whatever the corpus holds: the longest remaining length is joined by
the multiset of remaining lengths that fills the window best, found by a subset-sum
over bitsets and read back from its steps, and the same filling is used again as long
as the pieces last. The pieces then look up their window by length and rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.common import durable
from churnwise.llm.tokens import ID_BYTES, tokenizer

CAPACITY = 4096
_TEXTS_A_CALL = 500
#: Pieces of one length are ranked in so many parts.
_RANK_PARTS = 512

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """The ids of each whole text and ``end_id`` after them, cut into pieces of at most ``capacity`` ids.

    Returns doc_id, start (ids of the document before the piece), length, doc_tokens
    and ids (little-endian unsigned 32-bit). A null or empty text is its end id alone.
    """
    end, width = np.array([end_id], ID_BYTES).tobytes(), 4 * capacity

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_A_CALL):
                some = batch.iloc[at : at + _TEXTS_A_CALL]
                rows = []
                for doc_id, ids in zip(some["doc_id"], words.encode(some["text"].tolist()), strict=True):
                    ids += end
                    rows += [
                        (doc_id, i // 4, len(ids[i : i + width]) // 4, len(ids) // 4, ids[i : i + width])
                        for i in range(0, len(ids), width)
                    ]
                pieces = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids"])
                yield pieces.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(encode, PIECES)


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths, with how often each is used, that fill ``capacity`` best beside the longest one left.

    ``counts`` holds the lengths in descending order. Bit n of ``reached`` says that
    some multiset has the sum n; a length that occurs c times takes part in groups of
    1, 2, 4, ... so that every number up to c can be formed.
    """
    longest = next(iter(counts))
    space = capacity - longest
    mask, reached, steps = (1 << (space + 1)) - 1, 1, []
    for length, count in counts.items():
        count -= length == longest
        group = 1
        while count > 0 and group * length <= space and not reached >> space & 1:
            group = min(group, count)
            steps.append((length, group, reached))
            reached |= reached << (group * length) & mask
            count -= group
            group *= 2
        if reached >> space & 1:
            break
    used = {longest: 1}
    total = reached.bit_length() - 1
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + group
            total -= group * length
    return used


def plan_windows(lengths: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, first window, pieces a window, offset), ordered by length and first rank."""
    left = dict(sorted(((k, n) for k, n in lengths.items() if n), reverse=True))
    ranks, window, plan = dict.fromkeys(left, 0), 0, []
    while left:
        used = fullest_window(left, capacity)
        times, offset = min(left[k] // n for k, n in used.items()), 0
        for length, n in used.items():
            plan.append((length, ranks[length], window, n, offset))
            ranks[length] += n * times
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        window += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` (from 0) and ``offset``, the place of each in its window.

    Needs doc_id, start and ``length`` between 1 and ``capacity``; all columns are kept
    but earlier ones of the two new names. No rows give no rows.
    """
    pieces = durable(pieces.drop("sequence_id", "offset"))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = plan_windows(counts, capacity)
    # Length and rank in one number; a length has fewer than 2**48 pieces.
    keys = (plan[:, 0] << 48) + plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, nth = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        row = plan[np.searchsorted(keys, (size << 48) + nth, side="right") - 1]
        nth = nth - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 2] + nth // row[:, 3], "offset": row[:, 4] + nth % row[:, 3] * size})

    # A rank among all pieces of a length, some lengths being very common: first by part, then within the part.
    parted = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(_RANK_PARTS)))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = parted.groupBy("length", "_part").count().select(
        F.col("length").alias("_length"), F.col("_part").alias("_p"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_first"),
    )
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "start"))
    ranked = parted.withColumn("_rank", within - 1).join(
        firsts, (F.col("length") == F.col("_length")) & (F.col("_part") == F.col("_p"))
    )
    placed = ranked.withColumn("_at", place("length", F.col("_rank") + F.col("_first")))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset")
