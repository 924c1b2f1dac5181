"""Packing whole documents into sequences by hierarchical best fit.

Documents are encoded, and only those longer than a sequence are cut. The pieces are
dealt at random into groups of bounded size; each group is packed by itself, largest
first, every piece into the fullest sequence that still has room for it. Sequences that
are nearly full, or have no room even for the smallest one left, are done. The others
become items themselves: groups merge, eight into one, and their underfull sequences are
packed again by best fit, until one group is left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import durable
from churnwise.llm.tokens import ID_BYTES, tokenizer

CAPACITY = 1024
#: A group holds about so many pieces, or sequences in later rounds.
GROUP = 50_000
#: So many groups merge into one for the next round.
MERGED_GROUPS = 8
#: A sequence with at most this share of its room left is nearly full.
NEARLY_FULL = 1 / 512

PIECES = "doc_id long, piece int, start long, length long, ids binary"

_TEXTS_A_CALL = 500


def document_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """The ids of each whole text and ``end_id`` after them; only those of more than ``capacity`` ids are cut.

    Returns doc_id, piece (from 0), start (ids of the document before the piece), length
    and ids (little-endian unsigned 32-bit). All pieces but the first of a document have
    ``capacity`` ids. A null or empty text is its end id alone.
    """
    end, width = np.array([end_id], ID_BYTES).tobytes(), 4 * capacity

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_A_CALL):
                some, rows = batch.iloc[at : at + _TEXTS_A_CALL], []
                for doc_id, ids in zip(some["doc_id"], words.encode(some["text"].tolist()), strict=True):
                    ids += end
                    cuts = [0, *range(len(ids) % width or width, len(ids) + 1, width)]
                    rows += [(doc_id, n, a // 4, (b - a) // 4, ids[a:b]) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(encode, PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item, from 0, and its place there: the largest first, each into the fullest bin with room."""
    bins, places = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0  # bit n of ``rooms``: some bin has room for n
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins[item], places[item] = chosen, capacity - room
        with_room[room - size].append(chosen)
        rooms |= 1 << room - size
    return bins, places


def _pack_groups(items: DataFrame, groups: int, round_: int, capacity: int) -> DataFrame:
    """Best fit within each of ``groups`` random groups of ``items``: sizes with the pieces they hold."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("sequence_id")  # rows arrive in any order
        sizes = rows["size"].to_numpy(np.int64)
        bins, places = best_fit(sizes, capacity)
        held = [len(x) for x in rows["keys"]]
        owners = np.repeat(bins, held)
        order = np.argsort(owners, kind="stable")
        cuts = np.flatnonzero(np.diff(owners[order])) + 1
        keys = np.split(np.concatenate(rows["keys"].to_list())[order], cuts)
        offsets = np.split((np.concatenate(rows["offsets"].to_list()) + np.repeat(places, held))[order], cuts)
        size = np.bincount(bins, sizes).astype(np.int64)
        return pd.DataFrame({"sequence_id": [k[0] for k in keys], "size": size, "keys": keys, "offsets": offsets})

    group = F.pmod(F.xxhash64(F.lit(round_), "sequence_id"), F.lit(groups))
    return items.groupBy(group).applyInPandas(pack, items.schema)


def pack_best_fit(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    Needs ``length`` between 1 and ``capacity``; all columns are kept but earlier ones of
    the two new names. Sequence ids are unique but have gaps. Equal rows are pieces of
    their own. No rows give no rows.
    """
    pieces = durable(pieces.drop("sequence_id", "offset").withColumn("_key", F.monotonically_increasing_id()))
    whole = F.col("length") == capacity
    done = [pieces.where(whole).select("_key", F.col("_key").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))]
    items = pieces.where(~whole).select(
        F.col("_key").alias("sequence_id"), F.col("length").cast("long").alias("size"),
        F.array("_key").alias("keys"), F.array(F.lit(0).cast("long")).alias("offsets"),
    )
    left, round_ = items.count(), 0
    groups = math.ceil(left / group)
    while left:
        packed = durable(_pack_groups(items, groups, round_, capacity))
        before, bins = left, packed.agg(F.count("*").alias("rows"), F.min("size").alias("least")).first()
        room = capacity - F.col("size")
        finished = (room <= int(capacity * NEARLY_FULL)) | (room < bins["least"])
        if groups == 1 or bins["rows"] > 0.999 * before:  # one group has seen all, or hardly any two fit together
            finished = F.lit(True)
        placed = packed.where(finished).select("sequence_id", F.explode(F.arrays_zip("keys", "offsets")).alias("_at"))
        done.append(placed.select(F.col("_at.keys").alias("_key"), "sequence_id", F.col("_at.offsets").alias("offset")))
        items = packed.where(~finished)
        left, round_ = items.count(), round_ + 1
        groups = max(math.ceil(groups / MERGED_GROUPS), math.ceil(left / group))

    placed = done[0]
    for more in done[1:]:
        placed = placed.unionAll(more)
    return pieces.join(placed, "_key").drop("_key")
