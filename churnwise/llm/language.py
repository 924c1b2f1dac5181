"""Language of texts, word by word, with a linear-chain conditional random field.

Each word's features are its beginning, its end, the byte triples it contains and the
word itself. Learned transitions between the languages of neighbouring words keep
single ambiguous words in the language around them while a passage in another language
is still seen as such. Forward-backward gives each word's probabilities; a text's
language is the one with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.common import labelled_sample
from churnwise.llm.words import Text, byte_table, mixed, slices, span_hashes, split, sums_by_text

#: Whole texts of each language that the model is fitted on.
TEXTS_PER_LANGUAGE = 150
UNKNOWN = "und"

_LETTERS = byte_table("abcdefghijklmnopqrstuvwxyz'", high=True)
_FEATURES = 1 << 17
_CHAIN = 4  # texts that follow each other in a training sequence
_STEPS = 15
_CHAIN_BYTES = 4_000_000  # texts whose chains are run side by side
_FLOOR = 1e-30

PREDICTION = "lang_pred string, score double"


class Model(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # features x languages
    transitions: np.ndarray  # log weight from a language to the next word's


class _Features(NamedTuple):
    triples: np.ndarray  # one for each byte of a word
    triple_starts: np.ndarray
    others: np.ndarray  # words x (beginning, end, word)
    firsts: np.ndarray
    sizes: np.ndarray


def _features(text: Text) -> _Features:
    words = split(text, _LETTERS)
    data = np.where(_LETTERS[text.data], text.data, 32).astype(np.uint64)
    padded = np.concatenate([[32], data, [32]]).astype(np.uint64)
    codes = padded[:-2] | padded[1:-1] << np.uint64(8) | padded[2:] << np.uint64(16)
    inside = _LETTERS[text.data]
    place = lambda x, kind: (mixed(x + np.uint64(kind << 40)) % np.uint64(_FEATURES)).astype(np.int32)
    sizes = words.ends - words.starts
    if len(sizes):
        beginning = codes[np.minimum(words.starts + 1, words.ends - 1)]
        end = codes[np.maximum(words.ends - 2, words.starts)]
        whole = span_hashes(text.data, words.starts, words.ends)
        others = np.stack([place(beginning, 1), place(end, 2), place(whole, 3)], axis=1)
    else:
        others = np.empty((0, 3), np.int32)
    counts = np.diff(np.append(words.firsts, len(sizes)))
    return _Features(place(codes[inside], 0), np.cumsum(sizes) - sizes, others, words.firsts, counts)


def _emissions(features: _Features, weights: np.ndarray) -> np.ndarray:
    if not len(features.others):
        return np.empty((0, weights.shape[1]), np.float32)
    found = np.add.reduceat(weights[features.triples], features.triple_starts, axis=0)
    for column in features.others.T:
        found += weights[column]
    return found


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, firsts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward weights, word weights times backward weights, and probabilities of all words of all chains."""
    order = np.argsort(-sizes, kind="stable")
    firsts, sizes = firsts[order], sizes[order]
    local = np.exp(emissions - emissions.max(axis=1, keepdims=True)) + np.float32(_FLOOR)
    step = np.exp(transitions).astype(np.float32)
    forward, behind = np.empty_like(local), np.ones_like(local)
    longest = int(sizes[0]) if len(sizes) else 0
    running = np.searchsorted(-sizes, -np.arange(longest), side="left")  # chains with more than t words
    state = np.ones((running[0] if longest else 0, local.shape[1]), np.float32)
    for t in range(longest):
        rows = firsts[: running[t]] + t
        state = local[rows] * (state[: running[t]] @ step if t else state)
        state /= state.sum(axis=1, keepdims=True)
        forward[rows] = state
    state = np.ones((len(sizes), local.shape[1]), np.float32)
    for t in range(longest - 1, 0, -1):
        k = running[t]
        rows = firsts[:k] + t
        after = (local[rows] * state[:k]) @ step.T
        state[:k] = after / after.sum(axis=1, keepdims=True)
        behind[rows - 1] = state[:k]
    joint = forward * behind
    return forward, local * behind, joint / joint.sum(axis=1, keepdims=True)


def fit(texts: pd.DataFrame) -> Model:
    """Learns from columns text and lang. Texts follow each other in chains, so that languages change in them."""
    languages = sorted(texts["lang"].unique())
    shuffled = texts.sample(frac=1, random_state=0)
    lower = [x.lower() for x in shuffled["text"]]
    features = _features(next(slices(lower, most=1 << 40)))
    label = np.repeat([languages.index(x) for x in shuffled["lang"]], features.sizes)
    if not len(label):
        return Model([], np.empty((0, 0), np.float32), np.empty((0, 0), np.float32))
    wanted = np.eye(len(languages), dtype=np.float32)[label]
    triples_of = np.repeat(np.arange(len(label)), np.diff(np.append(features.triple_starts, len(features.triples))))

    def gather(values: np.ndarray) -> np.ndarray:
        """Sum of the words' values for each feature."""
        columns = []
        for v in values.T:
            total = np.bincount(features.triples, v[triples_of], _FEATURES)
            columns.append(total + sum(np.bincount(c, v, _FEATURES) for c in features.others.T))
        return np.stack(columns, axis=1).astype(np.float32)

    # Start from how much more often a feature occurs in one language than on average.
    seen = np.log(gather(wanted) + 0.5)
    seen -= np.log(wanted.sum(axis=0) + 1)
    weights = (0.3 * (seen - seen.mean(axis=1, keepdims=True))).astype(np.float32)
    transitions = np.log(np.full((len(languages),) * 2, 0.02) + 0.98 * np.eye(len(languages)))

    chains = np.arange(0, len(features.firsts), _CHAIN)
    firsts = features.firsts[chains]
    sizes = np.add.reduceat(features.sizes, chains)
    follows = np.ones(len(label), bool)
    follows[firsts[firsts < len(label)]] = False
    at = np.flatnonzero(follows)
    switches = np.zeros_like(transitions)
    np.add.at(switches, (label[at - 1], label[at]), 1)
    squares, transition_squares = np.full_like(weights, 1e-3), np.full_like(transitions, 1e-3)
    for _ in range(_STEPS):
        forward, back, found = _forward_backward(_emissions(features, weights), transitions, firsts, sizes)
        slope = gather(wanted - found) - 0.01 * weights
        squares += slope**2
        weights += 0.1 * slope / np.sqrt(squares)
        pairs = forward[at - 1, :, None] * np.exp(transitions)[None] * back[at, None, :]
        expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        slope = switches - expected - transitions
        transition_squares += slope**2
        transitions = transitions + 0.2 * slope / np.sqrt(transition_squares)
    return Model(languages, weights, transitions.astype(np.float32))


def predict(model: Model, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Share of each language in the words of each lower-case text, and the number of words."""
    shares, counts = [], []
    for group in slices(texts, _CHAIN_BYTES):
        parts = [_features(part) for part in _divide(group)]
        emissions = np.concatenate([_emissions(part, model.weights) for part in parts])
        sizes = np.concatenate([part.sizes for part in parts])
        firsts = np.cumsum(sizes) - sizes
        if len(emissions):
            emissions = _forward_backward(emissions, model.transitions, firsts, sizes)[2]
        shares.append(sums_by_text(emissions, firsts) / np.maximum(sizes, 1)[:, None])
        counts.append(sizes)
    return np.concatenate(shares), np.concatenate(counts)


def _divide(text: Text, most: int = 500_000) -> Iterator[Text]:
    """The same texts in smaller slices, so that arrays with a row for each byte stay small."""
    group = text.ends // most
    for first in np.flatnonzero(np.diff(group, prepend=-1)):
        last = np.searchsorted(group, group[first], side="right")
        start, end = text.starts[first], text.ends[last - 1] + 1
        yield Text(text.data[start:end], text.starts[first:last] - start, text.ends[first:last] - start)


def language_finder(training: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> Callable[[str], Column]:
    """Learns languages and returns a column function from a text to (lang_pred, score), score being its share of the words.

    ``training`` has doc_id, text and lang; the model is fitted on about
    ``per_language`` whole texts of each language. The prediction depends on the text
    alone. A text that is null or without a letter gets ``und`` and 0, and so do all
    texts if no language was learned.
    """
    sample = labelled_sample(training.where("text is not null").select("doc_id", "text", "lang"), "lang", per_language)
    texts = sample.select("text", "lang").toPandas()
    model = fit(texts) if len(texts) else Model([], np.empty((0, 0)), np.empty((0, 0)))

    @F.pandas_udf(PREDICTION)
    def label(texts: pd.Series, lettered: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0}, index=texts.index)
        if model.languages and len(texts):
            shares, counts = predict(model, texts.tolist())
            known = (counts > 0) & lettered.to_numpy(bool)
            out["lang_pred"] = np.where(known, np.array(model.languages, object)[shares.argmax(axis=1)], UNKNOWN)
            out["score"] = np.where(known, np.minimum(shares.max(axis=1), 1), 0.0)
        return out

    return lambda text: label(F.lower(text), F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))


def identify_languages(docs: DataFrame, training: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """The language of each row of ``docs`` (doc_id, text): doc_id, lang_pred and score.

    See ``language_finder``. Other columns are ignored; rows may repeat.
    """
    found = language_finder(training, per_language)("text")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.lang_pred", "found.score")
