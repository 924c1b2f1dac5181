"""Corpus operators against brute force and exact round trips, on small rows built here, odd ones among them."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm import language, mixing, outliers, packing, quality, sharding, simhash, token_files, toxicity
from churnwise.llm.components import Forest, connected
from churnwise.llm.vector_duplicates import vector_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string, _row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: nulls, blanks, copies, a repeated row, one very long text and odd spaces."""
    random = np.random.default_rng(1)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(random.choice(words, random.integers(1, 90))) for _ in range(60)]
    texts += [texts[0]] * 5 + ["", "  \n\t ", None, "a  b\n\n c", "Été déjà, vu. <|endoftext|>", "x " * 30_000, "Ab cd", "ab  CD"]
    extra = ("clash",) * 3
    out = [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", *extra) for i, t in enumerate(texts)]
    return [*out, out[3], (None, "no id", None, "s1", *extra)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_mix_meets_targets_and_repeats(docs, rows, none):
    found = mixing.mix_sources(docs.drop("size")).collect()
    assert sorted(r["size"] for r in found) == sorted(len(WORD.findall(t or "")) for _, t, *_ in rows)
    assert all(r["taken"] <= 3 * r["size"] for r in found)
    largest = max(r["size"] for r in found)
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= largest / 2 + 1
    assert sorted(found, key=str) == sorted(mixing.mix_sources(docs.drop("size")).collect(), key=str)
    assert mixing.mix_sources(none).count() == 0


def level_targets(sizes, weights, most):
    """All words shared by weight; sources at their limit are set aside, one after another."""
    left, open_, out = sum(sizes.values()), dict(zip(sorted(sizes, key=lambda s: (s is None, s)), weights * len(sizes), strict=False)), {}
    while open_:
        level = left / sum(open_.values())
        full = [s for s, w in open_.items() if level * w > most * sizes[s]]
        for source in full or list(open_):
            out[source] = most * sizes[source] if full else level * open_[source]
            left -= out[source] if full else 0
            del open_[source]
    return out


def test_mix_targets_equal_a_plain_calculation(docs, none):
    found = mixing.mix_sources(docs.drop("size")).collect()
    sizes = {s: sum(r["size"] for r in found if r["source"] == s) for s in {r["source"] for r in found}}
    want = level_targets(sizes, [1, 2, 3], 3)
    assert all(r["target"] == pytest.approx(want[r["source"]]) and r["source_size"] == sizes[r["source"]] for r in found)


def test_documents_are_sampled_at_their_own_rates(spark):
    """The same documents under many sources' names are as many samples of one source."""
    lengths = [20, 50, 100, 200, 400, 1000] * 20
    docs = spark.range(600 * len(lengths)).select(
        "id", F.concat(F.lit("s"), F.lpad((F.col("id") / len(lengths)).cast("int").cast("string"), 4, "0")).alias("source"),
        F.element_at(F.array([F.lit(n) for n in lengths]), (F.col("id") % len(lengths) + 1).cast("int")).alias("n"),
    )
    texts = docs.select(F.col("id").alias("doc_id"), "source", F.repeat(F.lit("x "), F.col("n")).alias("text"))
    found = mixing.mix_sources(texts, weights=(3, 4, 5)).toPandas()
    mean = sum(n * n / (n + mixing.MIDDLE_WORDS) for n in lengths) / sum(lengths)
    seen = set()
    for (target, size), rows in found.groupby(["target", "size"]):
        whole, wanted = divmod(target / sum(lengths), 1)
        shorter = (mean - size / (size + mixing.MIDDLE_WORDS)) * (1 if wanted < 0.5 else -1)
        assert rows["copies"].mean() == pytest.approx(whole + wanted + wanted * (1 - wanted) * shorter, abs=0.03)
        seen.add((whole, round(wanted, 2)))
    assert seen == {(0, 0.75), (1, 0.0), (1, 0.25)}
    off = found.groupby("source")["taken"].sum() - found.groupby("source")["target"].first()
    assert off.abs().max() <= 500


def test_shards_are_gapless_and_even(spark, none):
    sized = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("t"), "id")).alias("text"),
        (F.col("id") % 50 + 8).alias("size"), F.lit("old").alias("shard"),
    )  # a third of all rows are copies of a null text
    found = sharding.assign_shards(sized, 6).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == 3000 and len(sizes) == 6 and sizes.max() < 1.1 * sizes.min()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.assign_shards(none.withColumn("size", F.lit(8)), 6).count() == 0


def test_packing_keeps_every_id(docs, rows, none):
    packed = packing.pack_pieces(packing.token_pieces(docs, TOKENIZER, 0, 64), 64).toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 64
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all()
    assert packed["length"].sum() > 0.97 * 64 * packed["sequence_id"].nunique()
    texts = Counter(plain_ids(t) for i, t, *_ in rows if i != 3 and i is not None)
    joined = packed[packed["doc_id"] != 3].sort_values("start").dropna(subset="doc_id").groupby("doc_id")["ids"].apply(b"".join)
    assert Counter(joined) == texts
    assert packing.pack_pieces(packing.token_pieces(none, TOKENIZER, 0)).count() == 0


def plain_ids(text):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    return np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()


def test_fullest_window_is_the_best_subset():
    random = np.random.default_rng(2)
    for _ in range(50):
        counts = dict(sorted(Counter(random.integers(1, 40, 7).tolist()).items(), reverse=True))
        used = packing.fullest_window(dict(counts), 60)
        sums = {max(counts)}
        rest = list(Counter(counts).elements())
        rest.remove(max(counts))
        for length in rest:
            sums |= {s + length for s in sums if s + length <= 60}
        assert sum(k * n for k, n in used.items()) == max(sums)
        assert all(n <= counts[k] for k, n in used.items())


def test_token_files_round_trip(spark, docs, rows, none, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "a"), TOKENIZER, 0, 50_257)
    found = token_files.read_token_files(spark, str(tmp_path / "a")).toPandas().sort_values("start")
    want = Counter((-1 if i is None else i, zlib.crc32(plain_ids(t))) for i, t, *_ in rows)
    assert Counter(zip(found["doc_id"].fillna(-1).astype(int), found["ids"].map(zlib.crc32), strict=True)) == want
    assert (found["start"] == found["n_tokens"].cumsum() - found["n_tokens"]).all()
    assert found["doc_id"].fillna(-1).is_monotonic_increasing
    for _, row in spark.read.parquet(str(tmp_path / "a")).toPandas().iterrows():
        block = token_files.Block(row)
        alone = [block.document(i) for i in range(len(row["doc_ids"]))]
        assert all(np.array_equal(a, b) for a, b in zip(alone, block.documents(), strict=True))
    token_files.write_token_files(none, str(tmp_path / "b"), TOKENIZER, 0, 50_257)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_grammar_expands_to_its_ids():
    ids = np.random.default_rng(3).integers(0, 9, 20_000).astype("<u4")
    symbols, rules = token_files.compress(ids, 9)
    assert len(symbols) == len(ids) / 2  # every pair is frequent once, and then none is
    assert (token_files.expand(symbols, rules, 9) == ids).all()


def test_near_duplicates_equal_brute_force(docs, rows, none):
    prints = np.array([simhash.fingerprint(t) for _, t, *_ in rows], np.int64).view(np.uint64)
    groups = Forest(len(rows))
    groups.join(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2))
    ids = np.array([10**9 if i is None else i for i, *_ in rows])
    want = Counter((int(i), int(ids[groups.roots == r].min())) for i, r in zip(ids, groups.roots, strict=True))
    found = simhash.near_duplicates(docs).fillna(10**9).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == want
    assert simhash.one_of_each(docs).count() == len(set(groups.roots))
    assert simhash.near_duplicates(none).count() == 0


def test_crowded_fingerprints_are_linked_too(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_MOST_EQUAL", 3)
    values = [0, 1, 3, 7, 15, 1 << 40, 255 << 20]
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r["node"]: r["component"] for r in connected(simhash._links(distinct)).collect()}
    assert {found.get(v, v) for v in values} == {0, 255 << 20}


def test_vector_links_equal_brute_force(spark):
    random = np.random.default_rng(4)
    centers = random.normal(size=(12, 8))
    vectors = [(centers[i % 12] + 0.06 * random.normal(size=8)).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, vectors[0], [2 * v for v in vectors[0]]]
    data = [(i, v, None if i == 7 else i % 2) for i, v in enumerate(vectors + odd)]
    found = vector_duplicates(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")).collect()
    usable = [x is not None and len(x) == 8 and None not in x and np.linalg.norm(x) > 0 for _, x, _ in data]
    units = np.array([np.array(x) / np.linalg.norm(x) if ok else np.full(8, np.nan) for (_, x, _), ok in zip(data, usable, strict=True)])
    labels = np.array([-i - 1 if k is None else k for i, _, k in data])
    links = (units @ units.T >= 0.98) & (labels[:, None] == labels[None])
    np.fill_diagonal(links, False)
    groups = Forest(len(data))
    groups.join(*np.nonzero(links))
    want = [(i, int(links[i].sum()), int(groups.roots[i]), bool(groups.roots[i] == i)) for i in range(len(data))]
    assert sorted(tuple(r) for r in found) == want and links.any()


def test_counts_and_outliers(docs, rows, none):
    found = Counter(tuple(r)[1:6] for r in outliers.judge_statistics(docs).collect())
    assert found == Counter(brute_counts(t or "") for _, t, *_ in rows)
    assert outliers.judge_statistics(none).count() == 0


def brute_counts(text):
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_classifiers_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    held = F.col("doc_id") % 3 == 0
    found = language.identify_languages(docs, docs.where(~held)).join(docs, "doc_id").where(held)
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    good = quality.score_quality(docs, labels.where(~held)).join(labels, "doc_id").where(held)
    assert good.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
    bad = toxicity.score_toxicity(docs, labels.where(~held)).join(labels, "doc_id").where(held)
    flagged = {r["toxic"]: r["share"] for r in bad.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert flagged[1] > 0.3 and flagged[0] < 0.02  # 38 toxic examples in four languages


def test_classifiers_with_nothing_to_learn(docs, rows, none):
    labels = none.select("doc_id", F.lit(1).alias("toxic"), F.lit(1).alias("quality"))
    assert {r["lang_pred"] for r in language.identify_languages(docs, none).collect()} == {"und"}
    assert {r["predicted"] for r in toxicity.score_toxicity(docs, labels).collect()} == {0}
    assert {r["predicted"] for r in quality.score_quality(docs, labels).collect()} == {1}
    assert language.identify_languages(none, docs).count() == 0
