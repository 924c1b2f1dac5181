"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. A source whose target exceeds its size
first takes every document a whole number of times; what is left of the target is a
sample without replacement, in which documents have odds of their own. Long documents
are moved towards the nearer whole number of copies: they are sampled less often where
less than half of the source is wanted once more, and more often elsewhere. So the words
of a sample depend less on a few long documents. The sample's order is the Pareto order: a
document's random odds divided by its odds of inclusion, smallest first. It ends where its
words come nearest to the target, so its size is fixed, unlike that of independent draws.
What is then missing or too much, less than the document at the end, is evened out by one
document of about that length, taken or left against the order.

The random numbers come from hashes of the rows: reruns agree, and the whole mix is
one small row of limits for each source, applied to the documents in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.llm.common import WORD, durable, lookup, uniform

SEED = 20_240

#: A document of so many words lies half-way between the shortest and the longest in what its length changes.
MIDDLE_WORDS = 300

#: Ranges of the Pareto order in which words are summed before the exact cut is sought in one of them.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Target words of each source: all words shared by weight, at most ``max_repeats`` times a source's size.

    ``sizes`` has one row (source, source_size) for each source. Sources in order of
    code points, null last, take the weights in turn. The shares are level * weight
    with one level for all sources below their limit; with sources ordered by
    limit / weight, that level is the largest of those that arise when the first 0,
    1, 2, ... sources are held at their limits.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    earlier, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sizes.select(
        "source", "source_size",
        F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1).alias("_weight"),
        (F.col("source_size") * float(max_repeats)).alias("_cap"),
    )
    held = weighted.select(
        "*",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(earlier), F.lit(0.0))).alias("_left"),
        (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))).alias("_weights"),
    )
    level = F.max(F.try_divide("_left", "_weights")).over(everything)
    return held.select("source", "source_size", F.least("_cap", level * F.col("_weight")).alias("target"))


def _length_share(size: Column) -> Column:
    """From 0 for an empty document towards 1 for a very long one."""
    return size / (size + MIDDLE_WORDS)


def inclusion(size: Column, wanted: Column, mean_share: Column) -> Column:
    """A document's chance to be in the sample, between 0 and 1.

    ``wanted`` is the share of the source's words that the sample takes and ``mean_share``
    the mean length share of its words, so the chances times the sizes add up to the target.
    """
    shorter = mean_share - _length_share(size)
    return wanted + wanted * (1 - wanted) * F.when(wanted < 0.5, shorter).otherwise(-shorter)


def _place() -> Column:
    """A document's place in the Pareto order, between 0 and 1; null for a source from which nothing is sampled."""
    chance = inclusion(F.col("size"), F.col("wanted"), F.col("mean_share"))
    order = F.try_divide(F.col("random") / (1 - F.col("random")), chance / (1 - chance))
    return F.when((F.col("size") > 0) & (F.col("wanted") > 0), order / (1 + order))


def mixing_limits(rows: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3) -> DataFrame:
    """What each source takes: ``copies`` of all its documents, and those up to ``cut`` in Pareto order once more.

    ``rows`` has source, size and random. ``exception`` is the random number of the one
    document that is taken beyond the cut, or left before it.
    """
    sizes = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * _length_share(F.col("size"))).alias("_shares")
    ).checkpoint()
    targets = source_targets(sizes.drop("_shares"), weights, max_repeats)
    copies = F.when(F.col("source_size") > 0, F.floor(F.try_divide("target", "source_size"))).otherwise(F.lit(0))
    rest = F.col("target") - F.col("copies") * F.col("source_size")
    means = sizes.select(F.col("source").alias("_s"), F.coalesce(F.try_divide("_shares", "source_size"), F.lit(0.0)).alias("mean_share"))
    shares = lookup(
        targets.withColumn("copies", copies.cast("int")).join(means, F.col("source").eqNullSafe(F.col("_s"))).select(
            F.col("source").alias("_source"), "source_size", "target", "copies", rest.alias("_rest"),
            F.coalesce(F.try_divide(rest, F.col("source_size")), F.lit(0.0)).alias("wanted"), "mean_share",
        )
    )
    same = F.col("source").eqNullSafe(F.col("_source"))
    sampled = (
        rows.join(shares, same).withColumn("_place", _place()).where(F.col("_place").isNotNull())
        .select("source", "size", "random", "_rest", "_place", F.floor(F.col("_place") * RANGES).alias("_range"))
    )

    # Sums over ranges of the order find the range in which the target is reached ...
    in_order = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = sampled.groupBy("source", "_range").agg(F.sum("size").alias("_words"), F.first("_rest").alias("_rest"))
    before = ranges.withColumn("_before", F.coalesce(F.sum("_words").over(in_order), F.lit(0)))
    cut_ranges = lookup(
        before.where((F.col("_before") <= F.col("_rest")) & (F.col("_before") + F.col("_words") > F.col("_rest")))
        .select(F.col("source").alias("_source"), F.col("_range").alias("_cut_range"), "_before")
    )
    # ... and only that range, one of thousands, is put in order. Equal rows have one place and go together.
    reached = F.col("_before") + F.sum("size").over(Window.partitionBy("source").orderBy("_place"))
    near = sampled.join(cut_ranges, same & (F.col("_range") == F.col("_cut_range"))).withColumn("_gap", F.col("_rest") - reached)
    nearest = near.groupBy("source").agg(
        F.min(F.struct(F.abs("_gap").alias("miss"), "_place", "_gap")).alias("_best"),
        F.first(F.col("_rest") - F.col("_before")).alias("_gap_without"),
        F.first("_range").alias("_range"),
    )
    at_start = F.col("_gap_without") <= F.col("_best.miss")
    cuts = lookup(nearest.select(
        F.col("source").alias("_c"),
        # Nothing in the range may be nearest, and then the cut lies just below it.
        F.when(at_start, F.col("_range") / RANGES - 1e-12).otherwise(F.col("_best._place")).alias("cut"),
        F.when(at_start, F.col("_gap_without")).otherwise(F.col("_best._gap")).alias("_gap"),
    ))
    # Words are missing where the gap is positive, and a document beyond the cut can bring them.
    movable = sampled.join(cuts, F.col("source").eqNullSafe(F.col("_c"))).where((F.col("_place") > F.col("cut")) == (F.col("_gap") > 0))
    left_over = F.abs(F.col("size") - F.abs("_gap"))
    moved = movable.where(left_over < F.abs("_gap")).groupBy(F.col("source").alias("_m")).agg(
        F.min(F.struct(left_over.alias("left_over"), "random")).alias("_moved")
    )
    return (
        shares.join(cuts, F.col("_source").eqNullSafe(F.col("_c")), "left")
        .join(moved, F.col("_source").eqNullSafe(F.col("_m")) & F.col("_c").eqNullSafe(F.col("_m")), "left")
        .withColumn("exception", F.col("_moved.random")).drop("_c", "_m", "_gap", "_rest", "_moved")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """How often a mix of all sources takes each document.

    Returns doc_id, source, size (words), source_size, target (words of the source),
    copies (times the document is taken) and taken (copies * size), one row for each
    input row. Other columns are ignored. A null text has no words and is a document
    like any other; a null source is a source of its own, last in order. Equal rows
    share their fate. A source without words has the target 0. No rows give no rows.
    """
    rows = durable(with_randoms(docs).select("doc_id", "source", "size", "random"))
    return apply_limits(rows, lookup(mixing_limits(rows, weights, max_repeats)))


def mixed_rows(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with their doc_id, text, lang, source and n_chars."""
    rows = with_randoms(docs)
    limits = lookup(mixing_limits(durable(rows.select("source", "size", "random")), weights, max_repeats))
    kept = [c for c in rows.columns if c not in ("size", "random")]
    taken = apply_limits(rows, limits).where("copies > 0")
    return taken.select(*kept, F.explode(F.sequence(F.lit(1), "copies")).alias("_copy")).drop("_copy")


def with_randoms(docs: DataFrame) -> DataFrame:
    """doc_id, text, source, lang and n_chars as they are, where present, with ``size`` and ``random``."""
    kept = [c for c in ("doc_id", "text", "lang", "source", "n_chars") if c in docs.columns]
    return docs.select(*kept, word_count(F.col("text")).alias("size")).withColumn(
        "random", uniform(SEED, "doc_id", "source", "size")
    )


def apply_limits(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """``rows`` with source_size, target, copies and taken by the limits of their source."""
    joined = rows.join(limits, F.col("source").eqNullSafe(F.col("_source")), "left")
    excepted = F.col("random").eqNullSafe(F.col("exception"))
    once_more = F.when(F.coalesce(_place() <= F.col("cut"), F.lit(False)) != excepted, 1).otherwise(0)
    return joined.select(
        *[c for c in rows.columns if c != "random"], "source_size", "target", (F.col("copies") + once_more).alias("copies")
    ).withColumn("taken", F.col("copies") * F.col("size"))
