"""Words of many texts as numpy arrays, for text classifiers that run over whole corpora."""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

#: Texts are taken together up to so many bytes; a longer text comes alone.
SLICE_BYTES = 500_000

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
#: Powers of the factors are kept for spans in up to so many bytes.
_KEPT_POWERS = 1 << 20


class Text(NamedTuple):
    """UTF-8 bytes of several texts, one after another with a line feed between, and where each starts."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Words(NamedTuple):
    """Places of all words in ``Text.data``, the text of each, and the first word of each text."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    firsts: np.ndarray


def slices(texts: Sequence[str | None], most: int = SLICE_BYTES) -> Iterator[Text]:
    """``texts`` in order, whole; a null text is empty."""
    held, size = [], 0
    for text in texts:
        raw = (text or "").encode("utf-8", "replace")
        if held and size + len(raw) > most:
            yield _join(held)
            held, size = [], 0
        held.append(raw)
        size += len(raw) + 1
    if held:
        yield _join(held)


def _join(parts: list[bytes]) -> Text:
    sizes = np.array([len(p) for p in parts], np.int64)
    ends = np.cumsum(sizes + 1) - 1
    return Text(np.frombuffer(b"\n".join(parts) + b"\n", np.uint8), ends - sizes, ends)


def split(text: Text, letters: np.ndarray) -> Words:
    """Runs of the bytes that ``letters``, a table of 256 truth values, names."""
    inside = letters[text.data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))  # the last byte is a line feed, so runs are closed
    starts, ends = edges[::2], edges[1::2]
    firsts = np.searchsorted(starts, text.starts)
    counts = np.diff(np.append(firsts, len(starts)))
    return Words(starts, ends, np.repeat(np.arange(len(counts)), counts), firsts)


def _powers(factor: int, count: int) -> np.ndarray:
    powers = np.full(count, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_kept_powers = functools.lru_cache(_powers)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, wherever it lies."""
    count = len(data) + 1
    powers, back = (
        _kept_powers(f, _KEPT_POWERS)[:count] if count <= _KEPT_POWERS else _powers(f, count) for f in (_FACTOR, _INVERSE)
    )
    sums = np.zeros(count, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * back[starts])


def mixed(numbers: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit numbers over all their bits."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return numbers ^ (numbers >> np.uint64(32))


def sums_by_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each first place up to the next; 0 for an empty stretch."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[np.append(firsts[1:], len(values))] - total[firsts]


def byte_table(characters: str, high: bool = False) -> np.ndarray:
    """A table of 256 truth values: ASCII ``characters``, and with ``high`` all bytes of other characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    table[128:] = high
    return table
