"""Token ids in files, compressed by grammar.

Documents are encoded in the order of their ids and written as blocks, rows of a
Parquet table. Within a block, frequent pairs of neighbouring ids are replaced by new
symbols, again and again (Re-Pair). A block holds its rules, the length to which each
symbol expands and its documents' starts, so that any document can be decoded alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise.llm.common import lookup
from churnwise.llm.tokens import ID_BYTES, tokenizer

#: A block is closed when it holds so many ids; a longer document has a block of its own.
BLOCK_IDS = 1 << 20
#: Symbols stay below this number, so that they take two bytes, unless the vocabulary is larger.
SYMBOLS = 1 << 16
ROUNDS = 5
#: A pair is replaced if it occurs so often in a block.
LEAST_PAIRS = 16

BLOCKS = """shard int, block int, first long, n_ids long, vocabulary int, rules binary, expansions binary, symbols binary,
    width int, doc_ids array<long>, starts array<long>"""
DOCUMENTS = "doc_id long, shard int, start long, n_tokens long, ids binary"

_TEXTS_A_CALL = 500


_SLOT_BITS = 20


def _slot(pairs: np.ndarray) -> np.ndarray:
    """A place for each pair in a table of 2**_SLOT_BITS, by multiplicative hashing."""
    width = 8 * pairs.itemsize
    return pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - width)) >> (width - _SLOT_BITS)


def compress(ids: np.ndarray, vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols that stand for ``ids``, and the rules: row i holds the pair that symbol vocabulary + i replaces."""
    symbol_limit = SYMBOLS if vocabulary < SYMBOLS else 2 * vocabulary
    # A pair is one number, of 32 bits if its symbols take two bytes each.
    kind, bits = (np.uint32, 16) if symbol_limit <= SYMBOLS else (np.uint64, 32)
    symbols, rules = ids.astype(kind), np.empty((0, 2), np.int64)
    for rounds_left in range(ROUNDS, 0, -1):
        room = (symbol_limit - vocabulary - len(rules)) // min(rounds_left, 2)
        pairs = symbols[:-1] << bits | symbols[1:]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.empty(0, int)
        counts = np.diff(np.append(edges, len(ordered)))
        frequent = np.flatnonzero(counts >= LEAST_PAIRS)
        if len(frequent) > room:
            frequent = np.sort(frequent[np.argsort(-counts[frequent], kind="stable")[:room]])
        if not len(frequent):
            break
        replaced = ordered[edges[frequent]]
        slots = np.zeros(1 << _SLOT_BITS, np.int32)  # of two pairs in one slot, the other waits for the next round
        slots[_slot(replaced)] = np.arange(len(replaced))
        found = slots[_slot(pairs)]
        at = np.flatnonzero(replaced[found] == pairs)
        # Pairs that overlap in a row of neighbours: every other one is replaced.
        row_starts = np.concatenate([[True], np.diff(at) > 1])
        nth = np.arange(len(at)) - np.maximum.accumulate(np.where(row_starts, np.arange(len(at)), 0))
        at = at[nth % 2 == 0]
        symbols[at] = vocabulary + len(rules) + found[at]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols = symbols[kept]
        rules = np.concatenate([rules, np.stack([replaced >> bits, replaced & ((1 << bits) - 1)], axis=1).astype(np.int64)])
    return symbols, rules


def expansion_lengths(rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """Number of ids that each rule's symbol stands for."""
    lengths = np.ones(len(rules), np.int64)
    for i, (left, right) in enumerate(rules.tolist()):
        lengths[i] = (lengths[left - vocabulary] if left >= vocabulary else 1) + (
            lengths[right - vocabulary] if right >= vocabulary else 1
        )
    return lengths


def expand(symbols: np.ndarray, rules: np.ndarray, vocabulary: int) -> np.ndarray:
    """The ids that ``symbols`` stand for."""
    while len(at := np.flatnonzero(symbols >= vocabulary)):
        pairs = rules[symbols[at] - vocabulary]
        times = np.ones(len(symbols), np.int64)
        times[at] = 2
        ends = np.cumsum(times)
        symbols = np.repeat(symbols, times)
        symbols[ends[at] - 2], symbols[ends[at] - 1] = pairs[:, 0], pairs[:, 1]
    return symbols


class Block:
    """One row of the table, open for reading."""

    def __init__(self, row: pd.Series):
        self.vocabulary = row["vocabulary"]
        self.rules = np.frombuffer(row["rules"], ID_BYTES).astype(np.int64).reshape(-1, 2)
        self.symbols = np.frombuffer(row["symbols"], f"<u{row['width']}").astype(np.int64)
        lengths = np.frombuffer(row["expansions"], ID_BYTES).astype(np.int64)
        self.lengths = np.concatenate([np.ones(self.vocabulary, np.int64), lengths])
        self.ends = np.cumsum(self.lengths[self.symbols])
        self.starts = np.append(np.asarray(row["starts"], np.int64), self.ends[-1] if len(self.ends) else 0)

    def document(self, i: int) -> np.ndarray:
        """The ids of the i-th document: only the symbols that reach into it are expanded."""
        start, end = self.starts[i], self.starts[i + 1]
        first, last = np.searchsorted(self.ends, [start, end - 1], side="right")
        before = self.ends[first - 1] if first else 0
        return expand(self.symbols[first : last + 1], self.rules, self.vocabulary)[start - before : end - before]

    def documents(self) -> list[np.ndarray]:
        """The ids of all documents; each rule is expanded once, and its ids are copied to where its symbol stands."""
        ids = expand(np.arange(len(self.lengths)), self.rules, self.vocabulary)
        sizes = self.lengths[self.symbols]
        shifts = (np.cumsum(self.lengths) - self.lengths)[self.symbols] - (self.ends - sizes)
        places = np.repeat(shifts, sizes)
        places += np.arange(len(places))
        return np.split(ids[places], self.starts[1:-1])


def _block(shard: int, number: int, first: int, vocabulary: int, doc_ids: list, parts: list[bytes]) -> tuple:
    symbols, rules = compress(np.frombuffer(b"".join(parts), ID_BYTES), vocabulary)
    width = 2 if vocabulary + len(rules) <= 1 << 16 else 4
    lengths = expansion_lengths(rules, vocabulary)
    starts = np.cumsum([0, *(len(p) // 4 for p in parts[:-1])])
    return (
        shard, number, first, sum(map(len, parts)) // 4, vocabulary, rules.astype(ID_BYTES).tobytes(), lengths.astype(ID_BYTES).tobytes(),
        symbols.astype(f"<u{width}").tobytes(), width, doc_ids, starts.tolist(),
    )


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, vocabulary: int) -> None:
    """Writes the ids of every whole text, each followed by ``end_id``, to ``path`` in ascending order of doc_id.

    Needs doc_id and text. A null text is empty, a null doc_id comes first, and equal
    ids are ordered by a hash of their texts. ``vocabulary`` is above every id.
    """
    end = np.array([end_id], ID_BYTES).tobytes()
    names = [column.split()[0] for column in BLOCKS.split(",")]

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, shard = tokenizer(tokenizer_path), TaskContext.get().partitionId()
        number, first, held, doc_ids, parts = 0, 0, 0, [], []
        for batch in batches:
            for at in range(0, len(batch), _TEXTS_A_CALL):
                some = batch.iloc[at : at + _TEXTS_A_CALL]
                for doc_id, ids in zip(some["doc_id"], words.encode(some["text"].tolist()), strict=True):
                    doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                    parts.append(ids + end)
                    held += len(parts[-1]) // 4
                    if held >= BLOCK_IDS:
                        yield pd.DataFrame([_block(shard, number, first, vocabulary, doc_ids, parts)], columns=names)
                        number, first, held, doc_ids, parts = number + 1, first + held, 0, [], []
        if parts:
            yield pd.DataFrame([_block(shard, number, first, vocabulary, doc_ids, parts)], columns=names)

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInPandas(blocks, BLOCKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document in the files at ``path``: doc_id, start (ids of all documents before it), n_tokens and ids."""
    stored = spark.read.schema(BLOCKS).parquet(path)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                block = Block(row)
                texts = block.documents()
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array(row["doc_ids"], "Int64"), "shard": row["shard"],
                        "start": row["first"] + block.starts[:-1], "n_tokens": [len(x) for x in texts],
                        "ids": [x.astype(ID_BYTES).tobytes() for x in texts],
                    }
                )

    earlier = Window.partitionBy(F.lit(0)).orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored.groupBy(F.col("shard").alias("_shard")).agg(F.sum("n_ids").alias("_ids"))  # a row for each task
    bases = lookup(shards.select("_shard", F.coalesce(F.sum("_ids").over(earlier), F.lit(0)).alias("_base")))
    return stored.mapInPandas(decode, DOCUMENTS).join(bases, F.col("shard") == F.col("_shard")).select(
        "doc_id", (F.col("_base") + F.col("start")).alias("start"), "n_tokens", "ids"
    )
