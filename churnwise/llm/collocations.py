"""Collocations: words that occur together more often than apart, by set-oriented mining (SETM).

Occurrences are kept as relations in files, sorted by piece of text and position; words
are numbers there, in blocks of bounded length. A relation is merge-joined with itself on
the piece and the adjacent position, which turns two phrases that overlap in all but one
word into a longer one. The longer phrases are counted by group over the whole corpus, and
a semi-join leaves only frequent ones in the relation before it is extended again. The
distinct phrases of a block travel to their groups in packed arrays, so a phrase costs a few
bytes a block, however common it is.
"""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.common import durable, lookup
from churnwise.llm.words import mixed
from churnwise.storage import discard, run_dir

LONGEST = 4
LEAST_COUNT = 30
#: A phrase gives way to a longer one that holds it and has this percentage of its occurrences.
ABSORBED = 80
TOP = 2000

#: Words of a block; the next ones follow it, so that phrases across its end are found.
BLOCK_WORDS = 1 << 20
_AHEAD = LONGEST - 1

_PIECE_END = b"\n"
#: Lower case for ASCII letters, a line feed for what ends a piece, a space for what parts words.
_BYTES = bytes(range(256)).lower().translate(bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n "))
_SLICE_BYTES = 1 << 20
_BETWEEN_WORDS = re.compile(rb"[ \n]")

#: About so many phrases of blocks are counted by one task at a time.
BUCKET_ENTRIES = 1 << 20

_RELATION = "lang string, block long, bucket int, words long, codes binary, numbers binary, lefts binary, rights binary, counts binary"
_GROUPS = "lang string, block long, numbers binary, ids binary, id array<long>, left array<{key}>, right array<long>, a array<long>"


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers in few bytes: all lowest bytes come first, then all second ones, which compresses well."""
    return zstandard.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 5)


def unpack(raw: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(8, -1).T.copy().view("<i8")[:, 0]


def piece_words(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text, slice by slice, with a line feed after each piece."""
    data, at = (text or b"").translate(_BYTES) + _PIECE_END, 0
    while at < len(data):
        cut = _BETWEEN_WORDS.search(data, at + _SLICE_BYTES)
        end = cut.start() if cut else len(data)
        yield list(filter(None, data[at:end].replace(_PIECE_END, b" \n ").split(b" ")))
        at = end


def _block_rows(
    lang: str, block: int, codes: np.ndarray, own: int, buckets: np.ndarray, lefts: np.ndarray, rights: np.ndarray | None
) -> pd.DataFrame:
    """A block of a relation: a row with the number of the phrase at each position, and rows of its distinct phrases by bucket.

    Phrases have numbers from 1 and are counted over the block's ``own`` positions. A
    single word is its own left side.
    """
    counts = np.bincount(codes[:own], minlength=len(lefts) + 1)[1:]
    order = np.argsort(buckets, kind="stable")
    parts = np.split(order, np.flatnonzero(np.diff(buckets[order])) + 1) if len(order) else []
    rows = [(lang, block, -1, counts.sum(), pack(codes), None, None, None, None)]
    for part in parts:
        if rights is None:
            sides = zstandard.compress(b"\n".join(lefts[part].tolist()), 1), None
        else:
            sides = pack(lefts[part]), pack(rights[part])
        rows.append((lang, block, buckets[part[0]], None, None, pack(np.diff(part, prepend=-1)), *sides, pack(counts[part])))
    columns = ["lang", "block", "bucket", "words", "codes", "numbers", "lefts", "rights", "counts"]
    return pd.DataFrame(rows, columns=columns).astype({"words": "Int64"})


def _word_block(lang: str, block: int, words: list[bytes], buckets: int) -> pd.DataFrame:
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    numbers[_PIECE_END] = 0
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    distinct = list(numbers)[1:]
    hashes = np.fromiter(map(crc32, distinct), np.int64, len(distinct))
    return _block_rows(lang, block, codes, len(codes) - _AHEAD, hashes % buckets, np.array(distinct, object), None)


def word_occurrences(docs: DataFrame, buckets: int) -> DataFrame:
    """The relation of single words, in blocks of one language each."""

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: defaultdict[str, list[bytes]] = defaultdict(list)
        block, total = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                words = held[lang]
                for some in piece_words(text):
                    words += some
                    total += len(some)
                    while len(words) >= BLOCK_WORDS + _AHEAD:
                        yield _word_block(lang, block := block + 1, words[: BLOCK_WORDS + _AHEAD], buckets)
                        del words[:BLOCK_WORDS]
                        total -= BLOCK_WORDS
                if total > 3 * BLOCK_WORDS:  # many languages at once
                    for other, rest in held.items():
                        yield _word_block(other, block := block + 1, rest + [_PIECE_END] * _AHEAD, buckets)
                    held.clear()
                    total = 0
        for lang, words in held.items():
            yield _word_block(lang, block := block + 1, words + [_PIECE_END] * _AHEAD, buckets)

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary"))
    return texts.mapInPandas(blocks, _RELATION)


def merge_adjacent(codes: np.ndarray, found: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Joins a block's relation with itself on adjacent positions.

    ``codes`` has the number of the phrase that begins at each position, 0 for none, and
    ``ids`` the corpus-wide ids of those phrases, numbered ``found``, that are frequent.
    Returns the new numbers, and for each of them the ids of the phrases joined.
    """
    renumbered = np.zeros(int(codes.max(initial=0)) + 1, np.uint64)
    renumbered[found] = np.arange(1, len(found) + 1)
    here = renumbered[codes]
    both = np.flatnonzero((here[:-1] > 0) & (here[1:] > 0))
    pairs, numbers = np.unique(here[both] << np.uint64(32) | here[both + 1], return_inverse=True)
    joined = np.zeros(len(codes) - 1, np.int64)
    joined[both] = numbers + 1
    return joined, ids[(pairs >> np.uint64(32)).astype(np.int64) - 1], ids[(pairs & np.uint64(0xFFFFFFFF)).astype(np.int64) - 1]


def longer_occurrences(relation: DataFrame, groups: DataFrame, length: int, buckets: int) -> DataFrame:
    """The relation of phrases of ``length`` words, from that of phrases one word shorter and their frequent ones."""

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, block, raw, numbers, ids in batch.itertuples(index=False):
                found, known = (np.concatenate([unpack(x) for x in parts]) for parts in (numbers, ids))
                codes, lefts, rights = merge_adjacent(unpack(raw), found, known)
                hashes = mixed(mixed(lefts.astype(np.uint64)) + rights.astype(np.uint64))
                own = len(codes) - (LONGEST - length)  # what begins later is counted in the next block
                yield _block_rows(lang, block, codes, own, (hashes % np.uint64(buckets)).astype(np.int64), lefts, rights)

    found = groups.where("block IS NOT NULL").groupBy(F.col("block").alias("_block")).agg(
        F.collect_list("numbers").alias("found"), F.collect_list("ids").alias("ids")
    )
    joined = relation.where("bucket < 0").select("lang", "block", "codes").join(found, F.col("block") == F.col("_block"))
    return joined.drop("_block").mapInPandas(extend, _RELATION)


def frequent_groups(relation: DataFrame, least: int, single_words: bool) -> DataFrame:
    """Counts each phrase over all blocks and gives those with ``least`` occurrences an id within their language.

    Returns, for each block and bucket, the numbers and ids of its frequent phrases, and
    for each bucket a row without block that has the phrases themselves and their counts.
    """

    def count(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        numbers = [np.cumsum(unpack(x)) for x in rows["numbers"]]  # stored as steps
        if single_words:
            sides = {"left": np.array([w for x in rows["lefts"] for w in zstandard.decompress(x).split(b"\n")], object)}
        else:
            sides = {c: np.concatenate([unpack(x) for x in rows[f"{c}s"]]) for c in ("left", "right")}
        group = pd.DataFrame(sides).groupby(list(sides), sort=False).ngroup().to_numpy()
        totals = np.bincount(group, np.concatenate([unpack(x) for x in rows["counts"]])).astype(np.int64)
        frequent = np.flatnonzero(totals >= least)
        ids = np.full(len(totals), -1)
        ids[frequent] = (int(key[1]) << 32) + np.arange(len(frequent))
        out = []
        ends = np.cumsum([len(x) for x in numbers])
        for block, own, known in zip(rows["block"], numbers, np.split(ids[group], ends[:-1]), strict=True):
            if (kept := known >= 0).any():
                out.append((key[0], block, pack(own[kept]), pack(known[kept]), None, None, None, None))
        examples = np.zeros(len(totals), np.int64)
        examples[group] = np.arange(len(group))
        left, right = (sides[c][examples[frequent]] if c in sides else None for c in ("left", "right"))
        left = [w.decode("utf-8", "replace") for w in left] if single_words else left
        out.append((key[0], None, None, None, ids[frequent], left, right, totals[frequent]))
        found = pd.DataFrame(out, columns=["lang", "block", "numbers", "ids", "id", "left", "right", "a"])
        return found.astype({"block": "Int64"})

    schema = _GROUPS.format(key="string" if single_words else "long")
    return durable(relation.where("bucket >= 0").groupBy("lang", "bucket").applyInPandas(count, schema))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _phrases(groups: DataFrame, shorter: DataFrame | None) -> DataFrame:
    """Frequent phrases with their text and the counts of all phrases that they begin or end with, by length."""
    entries = F.arrays_zip("id", "a", "left", *([] if shorter is None else ["right"]))
    found = groups.where("block IS NULL").select("lang", F.inline(entries))
    if shorter is None:
        none, word = F.array().cast("array<bigint>"), F.col("left")
        return found.select("lang", "id", "a", word.alias("phrase"), word.alias("last"), none.alias("begins"), none.alias("ends"))
    left = shorter.select(
        "lang", F.col("id").alias("left"), F.col("phrase").alias("_first"), F.array_append("begins", F.col("a")).alias("begins")
    )
    right = shorter.select("lang", F.col("id").alias("right"), "last", F.array_append("ends", F.col("a")).alias("ends"))
    return durable(
        found.join(left, ["lang", "left"]).join(right, ["lang", "right"]).select(
            "lang", "id", "a", F.concat_ws(" ", "_first", "last").alias("phrase"), "last", "begins", "ends", "left", "right"
        )
    )


def _weakest_cut(length: int) -> Column:
    """score, cut, l and r of the cut that holds a phrase of ``length`` words together least."""
    cuts = []
    for cut in range(1, length):
        whole, first, rest = "CAST(a AS DECIMAL(20, 0))", f"begins[{cut - 1}]", f"ends[{length - cut - 1}]"
        score = F.expr(f"(2000000 * {whole}) DIV CAST({first} + {rest} AS DECIMAL(20, 0))")
        cuts.append(F.struct(score.alias("score"), F.lit(cut).alias("cut"), F.expr(first).alias("l"), F.expr(rest).alias("r")))
    return F.array_min(F.array(*cuts))


def mine_phrases(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to four words of each language, by how well they hold together.

    ``docs`` needs text and lang; a null language is ``und`` and a null text empty. Pieces
    end at line breaks and ``.,;:!?``. A phrase with ``a`` occurrences, ``least`` or more, is
    cut in two where that gives the lowest score, 2,000,000 * a / (l + r) rounded down, with
    the occurrences l and r of the parts. Returns lang, rank, phrase, a, l, r, n (words of
    the language) and score. Equal rows count as often as they come. No rows, or no frequent
    phrases, give no rows.
    """
    folder = run_dir(docs.sparkSession, "phrases")
    # The texts of one task bring about one bucket of distinct words; later, the number of occurrences is known.
    relation = _stored(word_occurrences(docs, max(docs.rdd.getNumPartitions(), 1)), os.path.join(folder, "1"))
    sizes = lookup(relation.where("bucket < 0").groupBy("lang").agg(F.sum("words").alias("n")))
    groups = frequent_groups(relation, least, single_words=True)
    phrases = [durable(_phrases(groups, None))]
    for length in range(2, LONGEST + 1):
        buckets = math.ceil((phrases[-1].agg(F.sum("a")).first()[0] or 1) / BUCKET_ENTRIES)
        longer = longer_occurrences(relation, groups, length, buckets)
        relation = _stored(longer if length < LONGEST else longer.where("bucket >= 0"), os.path.join(folder, str(length)))
        discard(docs.sparkSession, os.path.join(folder, str(length - 1)))  # all that follows comes from the longer phrases
        groups = frequent_groups(relation, least, single_words=False)
        phrases.append(_phrases(groups, phrases[-1]))
    discard(docs.sparkSession, folder)

    scored = None
    for length, found in enumerate(phrases[1:], 2):
        if length < LONGEST:
            longer = phrases[length]
            holders = longer.select("lang", F.explode(F.array("left", "right")).alias("id"), F.col("a").alias("_longer"))
            most = holders.groupBy("lang", "id").agg(F.max("_longer").alias("_longer"))
            kept = F.col("_longer").isNull() | (100 * F.col("_longer") < ABSORBED * F.col("a"))
            found = found.join(most, ["lang", "id"], "left").where(kept)
        found = found.select("lang", "phrase", "a", _weakest_cut(length).alias("_cut"))
        scored = found if scored is None else scored.unionAll(found)
    best = Window.partitionBy("lang").orderBy(F.col("_cut.score").desc(), F.col("a").desc(), F.col("phrase"))
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score"
    )
