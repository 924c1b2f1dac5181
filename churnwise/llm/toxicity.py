"""Toxicity of texts with a small convolutional network over hashed words.

Every word has an embedding, the sum of those of the whole word and of its first letters, each
found by a hash, so that compounds and inflected forms of an insult resemble it. Filters over one, two and three
neighbouring words look for toxic phrases; the strongest response of each filter in the
whole text goes into a logistic output. A table of the same words' languages, also
learned, tells a text's language, and each language has its own threshold, the closer to
that of all languages the fewer examples it has. A score of 0.5 is the border between
toxic and clean in any language.

Many labelled texts are learned from in parts, side by side: each part goes on from the same
network, and the mean of what they come to is the network that the next turn starts from.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import BROADCAST_ROWS, durable, lookup, perhaps_among, uniform
from churnwise.llm.words import byte_table, slices, span_hashes, split, sums_by_text

#: Up to so many labelled texts are learned from in one go, more of them in parts.
FEW_TEXTS = 4_000
#: A part has at most about so many texts and words, in the memory of one task.
PART_TEXTS = 16_000
PART_WORDS = 8_000_000
#: Times that the parts' networks are brought together.
_TURNS = 2

_LETTERS = byte_table("abcdefghijklmnopqrstuvwxyz0123456789", high=True)
_BUCKETS = 1 << 20
#: So many texts are hashed, counted or judged together.
_TEXTS_AT_ONCE = 500
_ROWS_AT_ONCE = 10_000
#: A word is seen whole and by its first bytes, so many of them.
_STEM = 4
#: A bucket of words has an embedding if it occurs in so many of the texts; others say nothing.
_LEAST_TEXTS = 4
_DIMENSIONS = 12
_FILTERS = 6
_WIDTHS = (1, 2, 3)
_SHIFTS = [(width, k) for width in _WIDTHS for k in range(width)]
_EPOCHS, _BATCH, _RATE = 8, 64, 0.005
_DECAY = 1e-5
_LEAST_STEPS = 200  # few texts are gone through more often
_PRIOR_TEXTS = 5.0
_HELD = 4  # one text in so many sets the thresholds
#: A language's own threshold counts as much as that of all languages with so many held texts of its rarer label.
_SHARED_TEXTS = 20
#: A clean text called toxic weighs as much as so many toxic texts missed.
_FALSE_ALARM = 10.0


class Model(NamedTuple):
    places: np.ndarray  # row of each bucket in the tables below; 0 for those without
    words: np.ndarray  # embeddings
    filters: np.ndarray  # (width, place in the filter) x dimensions x filters
    bias: np.ndarray
    output: np.ndarray
    constant: float
    languages: np.ndarray  # words x languages: log likelihoods
    thresholds: np.ndarray


def _words(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of each word and of its stem, and the first word of each text, for texts taken together."""
    for text in slices([(t or "").lower() for t in texts]):
        words = split(text, _LETTERS)
        whole = span_hashes(text.data, words.starts, words.ends)
        stems = span_hashes(text.data, words.starts, np.minimum(words.ends, words.starts + _STEM)) + np.uint64(1)
        yield (np.stack([whole, stems], axis=1) % np.uint64(_BUCKETS)).astype(np.int64), words.firsts


def _padded(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with two empty places after each text, so that no filter sees two texts and none is without a place."""
    counts = np.diff(np.append(firsts, len(words)))
    starts = firsts + 2 * np.arange(len(firsts))
    out = np.zeros((len(words) + 2 * len(firsts), words.shape[1]), np.int64)
    out[np.arange(len(words)) + 2 * np.repeat(np.arange(len(firsts)), counts)] = words
    return out, starts


def _respond(responses: np.ndarray, words: np.ndarray, empty: int = 0) -> np.ndarray:
    """Each filter's response at each place; the last two places of a text only meet emptiness."""
    count = len(words)
    responses = np.pad(responses, ((0, 0), (0, 0), (0, -_FILTERS % 8)))  # rows of 32 bytes are copied fastest
    parts = [np.append(part, [empty, empty]) for part in words.T]
    out = np.empty((count, len(_WIDTHS) * _FILTERS), responses.dtype)
    total, own = np.empty((2, count, responses.shape[2]), responses.dtype)
    for i, width in enumerate(_WIDTHS):
        total[:] = 0
        for k in range(width):
            for part in parts:
                total += responses[_SHIFTS.index((width, k))].take(part[k : k + count], axis=0, out=own, mode="clip")
        out[:, i * _FILTERS : (i + 1) * _FILTERS] = total[:, :_FILTERS]
    return out


def _distinct(words: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of ``words``, numbers below ``rows``, in order, and the place of each word among them."""
    found = np.zeros(rows, bool)
    found[words] = True
    known = np.flatnonzero(found)
    place = np.empty(rows, np.intp)
    place[known] = np.arange(len(known))
    return known, place[words]


def _logits(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Output before the thresholds, and the language, of each text."""
    found = [_judged(model, model.places[buckets], firsts) for buckets, firsts in _words(texts)]
    return np.concatenate([logits for logits, _ in found]), np.concatenate([languages for _, languages in found])


def _judged(model: Model, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    padded, starts = _padded(words, firsts)
    known, place = _distinct(padded, len(model.words))  # the first is emptiness, which follows every text
    response = _respond(model.words[known] @ model.filters, place)
    strongest = np.maximum.reduceat(response, starts, axis=0)
    logits = np.maximum(strongest + model.bias, 0) @ model.output + model.constant
    return logits, sums_by_text(model.languages[words[:, 0]], firsts).argmax(axis=1)


def _start(texts_with: np.ndarray, share: float, random: np.random.Generator) -> dict[str, np.ndarray]:
    """The network before it learns. ``texts_with`` counts the clean and toxic texts with each word; ``share`` is toxic.

    The first dimension of a word starts as the log odds that a text with it is toxic,
    and the first filter of each width looks at it: of the hundreds of words in a text
    only the strongest learns, so that random starts would rarely meet a toxic one.
    No output weight is negative: phrases can only speak for toxicity, so that a text
    with few words or none is not toxic for want of harmless ones.
    """
    rows = texts_with.shape[1]
    shape = {"words": (rows, _DIMENSIONS), "filters": (len(_SHIFTS), _DIMENSIONS, _FILTERS)}
    values = {k: random.normal(0, 0.3, s).astype(np.float32) for k, s in shape.items()}
    odds = (texts_with[1] + _PRIOR_TEXTS * share) / (texts_with[0] + _PRIOR_TEXTS * (1 - share)) * (1 - share) / share
    values["words"] *= 0.3
    values["words"][:, 0] = np.log(odds) / 2
    values["words"][0] = 0
    values["filters"][:, 0, 0] = [1 / width for width, _ in _SHIFTS]
    columns = _FILTERS * len(_WIDTHS)
    values |= {"bias": np.zeros(columns, np.float32), "output": abs(random.normal(0, 0.3, columns)).astype(np.float32)}
    values["output"][::_FILTERS] = 1 / len(_WIDTHS)
    values["constant"] = np.zeros(1, np.float32)
    return values


def _epochs(texts: int) -> int:
    return max(_EPOCHS, -(-_LEAST_STEPS * _BATCH // texts))


def _learn(values: dict[str, np.ndarray], texts: list[np.ndarray], toxic: np.ndarray, epochs: int, random: np.random.Generator) -> None:
    """Improves the network in place by Adam on the logistic loss."""
    first = {k: np.zeros_like(v) for k, v in values.items()}
    second = {k: np.zeros_like(v) for k, v in values.items()}
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for at in range(0, len(order), _BATCH):
            chosen = order[at : at + _BATCH]
            sizes = np.array([len(texts[i]) for i in chosen])
            words, starts = _padded(np.concatenate([texts[i] for i in chosen]), np.cumsum(sizes) - sizes)
            known, place = _distinct(words, len(values["words"]))  # the first is emptiness
            embedded = values["words"][known]
            response = _respond(embedded @ values["filters"], place)
            ends = np.append(starts[1:], len(words))
            peaks = np.array([response[a:b].argmax(axis=0) + a for a, b in zip(starts, ends, strict=True)])
            strongest = np.take_along_axis(response, peaks, axis=0)
            hidden = np.maximum(strongest + values["bias"], 0)
            error = 1 / (1 + np.exp(-(hidden @ values["output"] + values["constant"][0]))) - toxic[chosen]
            error = (error / len(chosen)).astype(np.float32)
            behind = error[:, None] * values["output"] * (hidden > 0)
            slopes = {k: np.zeros_like(v) for k, v in values.items() if k != "words"}
            slopes["output"], slopes["constant"] = error @ hidden, error.sum(keepdims=True)
            slopes["bias"] = behind.sum(axis=0)
            touched = np.zeros((len(known), _DIMENSIONS), np.float32)
            ahead = np.pad(place, ((0, 2), (0, 0)))
            for s, (width, k) in enumerate(_SHIFTS):
                own = slice(_WIDTHS.index(width) * _FILTERS, (_WIDTHS.index(width) + 1) * _FILTERS)
                seen = ahead[peaks[:, own] + k]
                slopes["filters"][s] = np.einsum("tfpd,tf->df", embedded[seen], behind[:, own])
                np.add.at(touched, seen, (behind[:, own, None] * values["filters"][s].T[None])[:, :, None])
            step += 1
            scale = _RATE * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            touched[0] = 0
            slopes["words"] = touched + _DECAY * embedded
            for k, slope in slopes.items():
                rows = known if k == "words" else slice(None)
                mean = first[k][rows] = 0.9 * first[k][rows] + 0.1 * slope
                square = second[k][rows] = 0.999 * second[k][rows] + 0.001 * slope**2
                values[k][rows] -= scale * mean / (np.sqrt(square) + 1e-8)
            np.maximum(values["output"], 0, out=values["output"])


def _threshold(logits: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> float:
    """The cut that finds most toxic texts for the fewest false alarms, in the middle of the gap where it lies.

    ``toxic`` and ``clean`` count the texts with each of ``logits``.
    """
    order = np.argsort(logits)
    logits, toxic, clean = logits[order], toxic[order], clean[order]
    missed = np.concatenate([[0], np.cumsum(toxic)]) / max(toxic.sum(), 1)
    alarms = 1 - np.concatenate([[0], np.cumsum(clean)]) / max(clean.sum(), 1)
    cut = int(np.argmin(missed + _FALSE_ALARM * alarms))
    return float((logits[max(cut - 1, 0)] + logits[min(cut, len(logits) - 1)]) / 2)


def _thresholds(logits: np.ndarray, languages: np.ndarray, toxic: np.ndarray, clean: np.ndarray, count: int) -> np.ndarray:
    overall = _threshold(logits, toxic, clean)
    thresholds = np.full(count, overall)
    for i in range(count):
        own = languages == i
        rarer = min(toxic[own].sum(), clean[own].sum())
        if rarer:
            share = rarer / (rarer + _SHARED_TEXTS)
            thresholds[i] += share * (_threshold(logits[own], toxic[own], clean[own]) - overall)
    return thresholds


def _likely(counts: np.ndarray) -> np.ndarray:
    """Log likelihood of each word in each language, from languages x words."""
    likely = np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)
    likely[0] = 0
    return likely


def _places(common: np.ndarray) -> np.ndarray:
    return np.where(common, np.cumsum(common), 0).astype(np.int32)


def _model(places: np.ndarray, values: dict[str, np.ndarray], likely: np.ndarray) -> Model:
    network = (values[k] for k in ("words", "filters", "bias", "output"))
    return Model(places, *network, float(values["constant"][0]), likely, np.zeros(likely.shape[1]))


def fit(texts: pd.DataFrame) -> Model:
    """Learns from columns text, lang (may be null) and toxic (0 or 1), all at once."""
    words = [np.split(w, firsts[1:]) for w, firsts in _words(texts["text"].tolist())]
    words = [x for group in words for x in group]
    texts_with = np.zeros(_BUCKETS, np.int64)
    for own in words:
        texts_with[np.unique(own)] += 1
    places = _places(texts_with >= _LEAST_TEXTS)
    rows = int(places.max()) + 1
    words = [places[own] for own in words]
    toxic = texts["toxic"].to_numpy(np.float32)
    held = np.arange(len(words)) % _HELD == 0
    kept = np.flatnonzero(~held)
    if len(kept) == 0:
        kept, held = np.arange(len(words)), np.ones(len(words), bool)
    with_label = np.zeros((2, rows))
    for i in kept:
        with_label[int(toxic[i]), np.unique(words[i])] += 1
    random = np.random.default_rng(0)
    values = _start(with_label, toxic[kept].mean(), random)
    _learn(values, [words[i] for i in kept], toxic[kept], _epochs(len(kept)), random)

    names = sorted(texts["lang"].dropna().unique())
    counts = np.full((max(len(names), 1), rows), 0.1)
    for name, own in zip(texts["lang"], words, strict=True):
        if name in names:
            counts[names.index(name)] += np.minimum(np.bincount(own[:, 0], minlength=rows), 5)
    model = _model(places, values, _likely(counts))
    logits, languages = _logits(model, texts["text"][held].tolist())
    return model._replace(thresholds=_thresholds(logits, languages, toxic[held], 1 - toxic[held], len(counts)))


# ---------------------------------------------------------------- many texts


_NUMBERS = [f"number_{i}" for i in range(_DIMENSIONS)]
_SHARED = ("filters", "bias", "output", "constant")


def _few_at_once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows in smaller batches, since what is made of a text takes many times its memory."""
    for batch in batches:
        for at in range(0, len(batch), _TEXTS_AT_ONCE):
            yield batch[at : at + _TEXTS_AT_ONCE]


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The buckets of each text's words in place of the text, and how many words it has."""
    for batch in _few_at_once(batches):
        texts = [x for words, firsts in _words(batch["text"].tolist()) for x in np.split(words.astype(np.int32), firsts[1:])]
        yield batch.drop(columns="text").assign(size=[len(x) for x in texts], words=[zlib.compress(x, 1) for x in texts])


def _unpacked(words: Iterable) -> list[np.ndarray]:
    return [np.frombuffer(zlib.decompress(x), np.int32).reshape(-1, 2) for x in words]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts with each bucket, those among them to learn from by label, and how often it is a word of each language."""
    for batch in _few_at_once(batches):
        own = _unpacked(batch["words"])
        distinct = [np.unique(x) for x in own]
        text = np.repeat(np.arange(len(own)), [len(x) for x in distinct])
        learned, toxic = ~batch["held"].to_numpy(bool)[text], batch["toxic"].to_numpy()[text]
        rows = pd.DataFrame({
            "bucket": np.concatenate(distinct), "lang": batch["lang"].to_numpy()[text], "texts": 1,
            "clean": (learned & (toxic == 0)).astype(int), "toxic": (learned & (toxic == 1)).astype(int),
            "uses": np.concatenate([np.minimum(np.bincount(np.searchsorted(d, x[:, 0]), minlength=len(d)), 5)
                                    for d, x in zip(distinct, own, strict=True)]),
        })
        yield rows.groupby(["bucket", "lang"], as_index=False, dropna=False).sum()


def _turn(parts: DataFrame, places: np.ndarray, values: dict[str, np.ndarray], turn: int) -> dict[str, np.ndarray]:
    """Each part learns on its own from ``values``; the mean of the networks, for a word of those that met it."""
    rows = len(values["words"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, toxic, words = [], [], []
        for batch in batches:  # only the words' places stay in memory
            ids += batch["doc_id"].to_pylist()
            toxic += batch["toxic"].to_pylist()
            words += [places[x] for x in _unpacked(text.as_buffer() for text in batch["words"])]
        if not words:
            return
        order = pd.Series(ids).argsort(kind="stable")
        found = np.zeros(rows, bool)
        found[0] = True
        for x in words:
            found[x] = True
        met, place = np.flatnonzero(found), _places(found) - 1
        for i, x in enumerate(words):
            words[i] = place[x]
        own = {k: v[met] if k == "words" else v.copy() for k, v in values.items()}
        _learn(own, [words[i] for i in order], np.array(toxic, np.float32)[order], -(-_epochs(len(words)) // _TURNS), np.random.default_rng(turn))
        shared = np.concatenate([own[k].ravel() for k in _SHARED])
        shared = np.pad(shared, (0, -len(shared) % _DIMENSIONS)).reshape(-1, _DIMENSIONS)
        numbers = np.concatenate([own["words"], shared])
        at = np.concatenate([met, rows + np.arange(len(shared))]).astype(np.int32)
        for i in range(0, len(at), _ROWS_AT_ONCE):
            some = slice(i, i + _ROWS_AT_ONCE)
            yield pa.RecordBatch.from_arrays([*map(pa.array, numbers[some].T), pa.array(at[some])], [*_NUMBERS, "place"])

    learned = parts.where("not held").select("doc_id", "toxic", "words").mapInArrow(learn, f"{', '.join(f'{c} float' for c in _NUMBERS)}, place int")
    sums = learned.groupBy("place").agg(F.count("*").alias("parts"), *[F.sum(c).alias(c) for c in _NUMBERS])
    means = sums.select("place", *[(F.col(c) / F.col("parts")).cast("float").alias(c) for c in _NUMBERS]).toArrow()
    order = np.argsort(means["place"].to_numpy())
    place, numbers = means["place"].to_numpy()[order], np.stack([means[c].to_numpy()[order] for c in _NUMBERS], axis=1)
    words, shared, at = values["words"].copy(), numbers[place >= rows].ravel(), 0
    words[place[place < rows]] = numbers[place < rows]
    found = {"words": words}
    for k in _SHARED:
        found[k] = shared[at : at + values[k].size].reshape(values[k].shape)
        at += values[k].size
    return found


def fit_in_parts(texts: DataFrame, count: int) -> Model | None:
    """Learns from all of the about ``count`` rows of ``texts``: doc_id, text, lang (may be null) and toxic (0 or 1).

    None without both labels.
    """
    held = (uniform(11, "doc_id") < 1 / _HELD).alias("held")
    kinds = {f.name: f.dataType.simpleString() for f in texts.schema.fields}
    hashed = texts.select("doc_id", "text", "lang", F.col("toxic").cast("int").alias("toxic"), held).mapInPandas(
        _hashed, f"doc_id {kinds['doc_id']}, lang string, toxic int, held boolean, size int, words binary")
    hashed = durable(hashed)
    found = hashed.groupBy("held", "toxic").agg(F.count("*").alias("texts"), F.sum("size").alias("words")).collect()
    sides = {(r["held"], r["toxic"]): r["texts"] for r in found}
    if len(sides) < 4:
        return None
    parts = max(-(-count // PART_TEXTS), -(-sum(r["words"] for r in found) // PART_WORDS))
    # More labels than can be broadcast have mixed the texts already, in the join with them.
    mixed = hashed.repartition(parts, "doc_id") if count <= BROADCAST_ROWS else hashed.coalesce(parts)
    counts = durable(hashed.mapInPandas(_counted, "bucket int, lang string, texts long, clean long, toxic long, uses long")
                     .groupBy("bucket", "lang").agg(*[F.sum(c).alias(c) for c in ("texts", "clean", "toxic", "uses")]))
    common = counts.groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ("texts", "clean", "toxic")]).where(F.col("texts") >= _LEAST_TEXTS)
    known = common.toArrow().to_pandas().sort_values("bucket")
    places = _places(np.isin(np.arange(_BUCKETS), known["bucket"]))
    with_label = np.concatenate([np.zeros((2, 1)), known[["clean", "toxic"]].to_numpy(float).T], axis=1)
    values = _start(with_label, sides[False, 1] / (sides[False, 0] + sides[False, 1]), np.random.default_rng(0))
    for turn in range(_TURNS):
        values = _turn(mixed, places, values, turn)

    uses = counts.where("lang is not null and uses > 0").join(common.select("bucket"), "bucket").select("bucket", "lang", "uses").toArrow().to_pandas()
    names, language = np.unique(uses["lang"].to_numpy(str), return_inverse=True)
    by_language = np.full((max(len(names), 1), len(known) + 1), 0.1)
    by_language[language, places[uses["bucket"]]] += uses["uses"]
    model = _model(places, values, _likely(by_language))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _few_at_once(batches):
            words = _unpacked(batch["words"])
            sizes = np.array([len(x) for x in words])
            logits, languages = _judged(model, places[np.concatenate(words)], np.cumsum(sizes) - sizes)
            yield pd.DataFrame({"level": np.round(logits * 1000).astype(np.int64), "language": languages, "toxic": batch["toxic"].to_numpy()})

    levels = hashed.where("held").mapInPandas(judge, "level long, language int, toxic int").groupBy("level", "language").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toPandas()
    columns = (levels[c].to_numpy() for c in ("language", "toxic", "clean"))
    return model._replace(thresholds=_thresholds(levels["level"].to_numpy() / 1000, *columns, len(by_language)))


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[str], Column]:
    """Learns toxicity and returns a column function from a text to its score, 0 to 1, toxic from 0.5 on.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id and toxic (0 or 1); the network is
    fitted on all of them that name a text. The score depends on the text alone.
    A null text counts as empty; an empty text has a score like any other. Without
    both labels to learn from, every score is 0.
    """
    known = lookup(labels.where("toxic in (0, 1)").select("doc_id", "toxic"))
    count = known.count()
    some = docs
    if count > BROADCAST_ROWS and docs.schema["doc_id"].dataType == known.schema["doc_id"].dataType:
        some = perhaps_among(docs, known, "doc_id", count)  # texts without a label need not travel to the join
    texts = some.select("doc_id", "text", "lang").join(known, "doc_id")
    if count > FEW_TEXTS:
        model = fit_in_parts(texts, count)
    else:
        few = texts.select("text", "lang", "toxic").toPandas()
        model = fit(few) if few["toxic"].nunique() == 2 else None

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if model is None or texts.empty:
            return pd.Series(0.0, index=texts.index)
        logits, languages = _logits(model, texts.tolist())
        return pd.Series(1 / (1 + np.exp(-np.clip(logits - model.thresholds[languages], -30, 30))))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of each row of ``docs`` (doc_id, text, lang): doc_id, score (0 to 1) and predicted (1 from 0.5 on).

    See ``toxicity_scorer``. Other columns are ignored; rows may repeat.
    """
    scored = docs.select("doc_id", toxicity_scorer(docs, labels)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
