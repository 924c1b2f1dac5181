"""Texts whose statistics lie far from those of their language and source.

Center and covariance of the transformed statistics are minimum-covariance-determinant
estimates: starting from medians, the half of the texts that lies closest is taken, its
mean and covariance give new distances, and so on. Junk, however much of it, then does
not widen the limits by which it is judged. A source with few texts in a language says little by
itself, so its estimates are blended with those of the whole language, each weighing as
much as its texts. Every step aggregates groups; the small matrices are solved in column
expressions.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import WORD, durable, lookup

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

#: Share of a group that its center and covariance come from.
CORE_SHARE = 0.6
STEPS = 4
#: A squared distance beyond this is an outlier; the median text has ``_MEDIAN``, that of the chi-squared distribution.
LIMIT = 60.0
#: The estimates of a language weigh as much as so many texts of the source.
LANGUAGE_WEIGHT = 200

#: Each transformed statistic with the least standard deviation it is given, for groups in which it hardly varies.
_VALUES = {"length": 0.02, "symbols": 0.05, "lines": 0.15, "repeats": 0.1}
_MEDIAN = 3.357
_NAMES = list(_VALUES)
_PAIRS = list(combinations_with_replacement(range(len(_NAMES)), 2))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang and source with the counts below, over each whole text; a null text has none of anything.

    n_words, word_chars (characters in words), n_symbols (characters of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line) and n_repeat_words
    (words in eight-word windows that occur twice or more, the first time included).
    """
    text = F.coalesce("text", F.lit(""))
    spaces, symbols = F.lit(r"[\x20\x09-\x0D]+"), F.lit(r"[#*$%&|<>]+")
    words = docs.select(
        "doc_id", "lang", "source",
        F.length(F.regexp_replace(text, spaces, F.lit(""))).alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, symbols, F.lit("")))).alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("words"),
    )
    starts = F.slice("words", F.lit(1), F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(0)))
    windows = words.select(
        "doc_id", "lang", "source", "word_chars", "n_symbols", F.size("words").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.transform(starts, lambda _, i: F.xxhash64(F.slice("words", i + 1, WINDOW_WORDS))).alias("windows"),
    )
    # Only texts in which some window repeats have their windows sorted, so that equal ones are neighbours.
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    ordered = windows.withColumn("sorted", F.when(repeats, F.sort_array(placed))).drop("windows")
    same = lambda x, i: F.coalesce(F.get("sorted", i)["hash"] == x["hash"], F.lit(False))
    twice = F.filter("sorted", lambda x, i: same(x, i - 1) | same(x, i + 1))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["place"])),
        F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).alias("words")),
        lambda seen, place: F.struct(
            place.alias("last"), (seen["words"] + F.least(F.lit(WINDOW_WORDS), place - seen["last"])).alias("words")
        ),
        lambda seen: seen["words"],
    )
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    return ordered.select(
        "doc_id", "lang", "source", *[F.col(c).cast("long").alias(c) for c in counts],
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _transformed() -> list[Column]:
    """Statistics on scales on which ordinary texts of any length vary alike."""
    words = F.greatest("n_words", F.lit(1))
    return [
        # A hundred words of six letters more keep the mean of a short text near the others.
        F.log((F.col("word_chars") + 600) / (words + 100)).alias("length"),
        F.sqrt(F.col("n_symbols") / (words + 20)).alias("symbols"),
        F.sqrt(F.col("n_dup_lines") * 10 / (words + 100)).alias("lines"),
        F.sqrt(F.col("n_repeat_words") / (words + 20)).alias("repeats"),
    ]


def with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with ``distance``, the squared Mahalanobis distance from the center of their group.

    The columns m_i of ``estimates`` are the center, c_i_j the Cholesky factor of the covariance.
    """
    joined = rows.join(estimates, "group")
    for i, name in enumerate(_NAMES):
        rest = F.col(name) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"c_{i}_{j}") * F.col(f"y_{j}")
        joined = joined.withColumn(f"y_{i}", rest / F.col(f"c_{i}_{i}"))
    return joined.withColumn("distance", sum(F.col(f"y_{i}") * F.col(f"y_{i}") for i in range(len(_NAMES)))).select(
        *rows.columns, "distance"
    )


def _start(rows: DataFrame) -> DataFrame:
    """Medians, and as spread the distance between quartiles, of each language, for each of its groups."""
    quartiles = rows.groupBy("language").agg(
        *[F.percentile_approx(n, [0.25, 0.5, 0.75]).alias(f"q_{i}") for i, n in enumerate(_NAMES)]
    )
    columns = [F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(len(_NAMES))]
    for j, i in _PAIRS:
        spread = F.greatest((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.35, F.lit(_VALUES[_NAMES[i]]))
        columns.append((spread if i == j else F.lit(0.0)).alias(f"c_{i}_{j}"))
    return rows.select("language", "group").distinct().join(quartiles, "language").select("group", *columns)


def _percentiles(measured: DataFrame, share: float) -> DataFrame:
    """language, group, its number of texts, and the distance that ``share`` of the texts of each do not exceed."""
    own = measured.groupBy("language", "group").agg(
        F.count("*").alias("texts"), F.percentile_approx("distance", share).alias("own")
    )
    shared = measured.groupBy("language").agg(F.percentile_approx("distance", share).alias("shared"))
    return own.join(shared, "language")


def _moments(core: DataFrame, key: str, prefix: str) -> DataFrame:
    return core.groupBy(key).agg(
        *[F.avg(n).alias(f"{prefix}m_{i}") for i, n in enumerate(_NAMES)],
        *[F.covar_pop(_NAMES[i], _NAMES[j]).alias(f"{prefix}v_{i}_{j}") for j, i in _PAIRS],
    )


def _estimate(measured: DataFrame, borders: DataFrame) -> DataFrame:
    """Mean and Cholesky factor of the covariance of each group, from its core and that of its language."""
    near = measured.join(borders.drop("language"), "group")
    own = _moments(near.where("distance <= own"), "group", "own_")
    shared = _moments(near.where("distance <= shared"), "language", "all_")
    weight = F.col("texts") / (F.col("texts") + LANGUAGE_WEIGHT)
    names = [f"m_{i}" for i in range(len(_NAMES))] + [f"v_{i}_{j}" for j, i in _PAIRS]
    sums = borders.join(own, "group").join(shared, "language").select(
        "group", *[(weight * F.col(f"own_{n}") + (1 - weight) * F.col(f"all_{n}")).alias(n) for n in names]
    )
    for j, i in _PAIRS:  # column by column
        rest = F.col(f"v_{i}_{j}")
        for k in range(j):
            rest = rest - F.col(f"c_{i}_{k}") * F.col(f"c_{j}_{k}")
        least = _VALUES[_NAMES[i]]
        factor = F.sqrt(F.greatest(rest, F.lit(0.0)) + least**2) if i == j else rest / F.col(f"c_{j}_{j}")
        sums = sums.withColumn(f"c_{i}_{j}", factor)
    return sums.drop(*[f"v_{i}_{j}" for j, i in _PAIRS])


def judge_statistics(docs: DataFrame, limit: float = LIMIT) -> DataFrame:
    """Counts of each text, and whether it is kept.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (too few words, or too many in repeated windows), kept (false if
    base_failed, else whether the text is no outlier) and distance (squared; null where
    base_failed). ``docs`` has doc_id, text, lang and source; null is a language or
    source of its own. Other columns are ignored; rows may repeat.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")
    )
    counted = durable(text_statistics(docs).withColumn("base_failed", failed))
    texts = counted.where("not base_failed")
    language = [F.isnull("lang"), F.col("lang")]
    group = F.xxhash64(*language, F.isnull("source"), "source").alias("group")
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    rows = durable(texts.select(*counts, F.xxhash64(*language).alias("language"), group, *_transformed()))

    estimates = lookup(_start(rows))
    for _ in range(STEPS):
        measured = with_distance(rows, estimates)
        estimates = lookup(_estimate(measured, lookup(_percentiles(measured, CORE_SHARE))))
    measured = with_distance(rows, estimates)
    # The core varies less than the whole group; distances are scaled to the median of ordinary ones.
    weight = F.col("texts") / (F.col("texts") + LANGUAGE_WEIGHT)
    tiny = F.lit(1e-9)
    middle = F.pow(F.greatest("own", tiny), weight) * F.pow(F.greatest("shared", tiny), 1 - weight)
    scales = lookup(_percentiles(measured, 0.5).select("group", middle.alias("middle")))
    distance = F.col("distance") / F.greatest(F.col("middle") / _MEDIAN, F.lit(1.0))
    judged = measured.join(scales, "group").select(*counts, distance.alias("distance"))
    rejected = counted.where("base_failed").select(*counts, F.lit(None).cast("double").alias("distance"))
    return judged.union(rejected).select(*counts, F.coalesce(F.col("distance") <= limit, F.lit(False)).alias("kept"), "distance")
