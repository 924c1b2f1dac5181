"""Phrase mining, best-fit packing and resampling against brute force on small rows built here, odd ones among them."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from churnwise.llm import best_fit, collocations, resampling

SCHEMA = "doc_id long, text string, lang string, source string, length string, rank string, _key string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: common phrases, nulls, blanks, copies, a repeated row, one long text and odd characters."""
    random = np.random.default_rng(5)
    words = ["New", "york", "City", "hall", "a", "Ünï", "of", "the", "x\x01y", *[f"w{i}" for i in range(30)]]
    texts = []
    for n in random.integers(1, 120, 80):
        parts = random.choice(words, n).tolist()
        parts[n // 2 : n // 2] = ["new York city Hall" if n % 2 else "of the"]
        texts.append("".join(w + random.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for w in parts))
    texts += [texts[1]] * 30 + ["", " \n ", None, "one", "of the. of the, OF THE; of the", "new york " * 4000, "É <|endoftext|> É"]
    out = [(i, t, (None, "en", "de")[i % 3], "s", "9", "9", "9") for i, t in enumerate(texts)]
    return [*out, out[3], (None, "a row without id " * 9, "en", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_phrases(rows, least, top):
    counts, sizes = {}, Counter()
    for _, text, lang, *_ in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            found.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            inside = [b for q, b in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(4))]
            if any(100 * b >= 80 * a for b in inside):
                continue
            cuts = [(found[p[:k]], found[p[k:]]) for k in range(1, len(p))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(cuts))
            scored.append((-score, -a, " ".join(p).encode(), *cuts[k]))
        out += [
            (lang, n, phrase.decode(), -a, left, right, sizes[lang], -score)
            for n, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)
        ]
    return sorted(out)


@pytest.mark.parametrize(("block", "top"), [(1 << 19, 2000), (50, 20)])
def test_phrases_equal_brute_force(docs, rows, none, monkeypatch, block, top):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    monkeypatch.setattr(collocations, "_SLICE_BYTES", 100)
    found = sorted(tuple(r) for r in collocations.mine_phrases(docs, 8, top).collect())
    assert found == brute_phrases(rows, 8, top) and any(r[2] == "new york city hall" for r in found)
    assert collocations.mine_phrases(none).count() == 0


def test_adjacent_positions_are_joined():
    codes = np.array([1, 2, 0, 1, 2, 3])
    joined, lefts, rights = collocations.merge_adjacent(codes, np.array([2, 1]), np.array([70, 80]))
    assert joined.tolist() == [1, 0, 0, 1, 0] and lefts.tolist() == [80] and rights.tolist() == [70]


@pytest.mark.parametrize("numbers", [[], [0], [1, 256, 2**40, 3, -1]])
def test_packed_numbers_come_back(numbers):
    assert collocations.unpack(collocations.pack(np.array(numbers, np.int64))).tolist() == numbers


def test_best_fit_by_hand():
    bins, places = best_fit.best_fit(np.array([2, 6, 5, 4, 3]), 10)
    assert bins.tolist() == [1, 0, 1, 0, 1] and places.tolist() == [8, 0, 0, 6, 5]


@pytest.mark.parametrize("group", [20, 50_000])
def test_whole_documents_are_packed(docs, rows, none, group):
    pieces = best_fit.document_pieces(docs, TOKENIZER, 2, 64)
    packed = best_fit.pack_best_fit(pieces, 64, group).toPandas()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 64
    assert (packed["length"][packed["piece"] > 0] == 64).all() and packed["length"].between(1, 64).all()
    whole = Tokenizer.from_file(TOKENIZER)
    want = Counter(np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for _, t, *_ in rows)
    packed["doc_id"] = packed["doc_id"].fillna(-1)
    once = packed[packed["doc_id"] != 3].sort_values("piece").groupby("doc_id")
    assert Counter(once["ids"].apply(b"".join)) + Counter({x: 2 for x in want if x == plain(whole, rows[3][1])}) == want
    assert all((x["start"] == x["length"].cumsum() - x["length"]).all() for _, x in once)
    least = math.ceil(packed["length"].sum() / 64)
    assert packed["sequence_id"].nunique() <= 1.03 * least + 1
    assert best_fit.pack_best_fit(best_fit.document_pieces(none, TOKENIZER, 2)).count() == 0


def plain(whole, text):
    return np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()


def test_pieces_without_company(spark):
    """Nothing fits beside pieces of more than half a sequence, and one group after another finds that out."""
    pieces = spark.range(1000).selectExpr("id AS doc_id", "600 AS length")
    assert best_fit.pack_best_fit(pieces, 1024, 100).select("sequence_id").distinct().count() == 1000


def features(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text))
    return len(words), [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


@pytest.mark.parametrize("slice_bytes", [1 << 20, 3])
def test_drawn_documents_equal_brute_force(spark, docs, rows, none, monkeypatch, slice_bytes):
    monkeypatch.setattr(resampling, "_SLICE_BYTES", slice_bytes)
    targets = ["New York city hall of the W1", None, "ünï w2 w2"]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(targets)], "item_id long, text string")
    found = resampling.resample(docs, benchmark, percent=40)

    def buckets(texts):
        return Counter(zlib.crc32(f.encode()) % 10_000 for t in texts for f in features(t)[1])

    s, t = buckets(r[1] for r in rows), buckets(targets)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    want = []
    for doc_id, text, *_ in rows:
        n, runs = features(text)
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[zlib.crc32(f.encode()) % 10_000] for f in runs)
        want.append([doc_id, n, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    long_enough = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], -1 if r[0] is None else r[0]))
    for rank, row in enumerate(long_enough[: 40 * len(long_enough) // 100], 1):
        row[5] = rank
    assert sorted(map(str, want)) == sorted(str(list(r)) for r in found.collect())
    assert resampling.resample(none, benchmark).count() == 0
