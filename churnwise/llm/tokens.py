"""Whole-text token ids from a ``tokenizers`` file, with a bounded cache of words.

A tokenizer splits a text at white space before it merges bytes, so the ids of a text
are the ids of its words in order, each taken with the space or line feed before it.
Words repeat: numpy finds the words of many texts at once, looks them up by a 64-bit
hash and copies their ids; only words that are not in the cache are encoded. The ids are
those of ``Tokenizer.encode(text, add_special_tokens=False)`` on the whole text.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import string
from collections.abc import Iterator

import numpy as np

from churnwise.llm.words import byte_table, span_hashes

ID_BYTES = "<u4"
#: The cache starts anew when its words have so many ids.
CACHED_IDS = 1 << 22

#: Texts are taken together up to so many bytes, and longer ones are cut between words.
_SLICE_BYTES = 1 << 19
_BETWEEN_WORDS = re.compile(rb"[ \n](?=[!-~])")

_SLOT_BITS = 20
_COUNT_BITS = 28

_LETTERS = byte_table("".join(chr(b) for b in range(128) if chr(b).isalpha()))
#: Bytes that cannot begin white space: ASCII marks, digits and letters, and most bytes of other characters.
_SOLID = np.array([0x20 < b < 0x7F or b > 0x7F and b not in (0xC2, 0xE1, 0xE2, 0xE3) for b in range(256)])
#: Letters of the Latin alphabets come before this character.
_AFTER_LATIN = "\u0250"


def _slices(texts: list[str | None]) -> Iterator[tuple[list[int], list[bytes]]]:
    """Parts of the texts in order, up to a slice together, and the text that each belongs to."""
    owners, parts, size = [], [], 0
    for owner, text in enumerate(texts):
        raw, at = (text or "").encode("utf-8", "replace"), 0
        while at < len(raw):
            end = len(raw)
            if end - at > _SLICE_BYTES and (cut := _BETWEEN_WORDS.search(raw, at + _SLICE_BYTES)):
                end = cut.start()
            if parts and size + end - at > _SLICE_BYTES:
                yield owners, parts
                owners, parts, size = [], [], 0
            owners.append(owner)
            parts.append(raw[at:end])
            size += end - at
            at = end
    if parts:
        yield owners, parts


class WordCachedTokenizer:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str, cached_ids: int = CACHED_IDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks side by side
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        special = "".join(t.content for t in self._tokenizer.get_added_tokens_decoder().values())
        self._marks = byte_table("".join(c for c in string.punctuation if c != "'" and c not in special))

        # What the model sees of each Latin letter: its bytes, one character for each; nothing if it is no letter then.
        to_bytes, normalizer = ByteLevel(add_prefix_space=False, use_regex=False), self._tokenizer.normalizer
        self._latin = {}
        for letter in filter(str.isalpha, map(chr, range(ord(_AFTER_LATIN)))):
            normal = normalizer.normalize_str(letter) if normalizer else letter
            self._latin[ord(letter)] = to_bytes.pre_tokenize_str(normal)[0][0] if normal.isalpha() else "\0"
        first = self._tokenizer.encode(" a", add_special_tokens=False).tokens[0]
        self._space = to_bytes.pre_tokenize_str(" ")[0][0] if not first.startswith("a") else ""

        self._limit = cached_ids
        self._clear()

    def _clear(self) -> None:
        """An empty cache: a hashed table of words, and where in ``_ids`` those of each word lie."""
        self._keys = np.zeros(1 << _SLOT_BITS, np.uint64)
        self._values = np.zeros(1 << _SLOT_BITS, np.int64)
        self._ids, self._used = np.empty(1 << 16, ID_BYTES), 0

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        found: list[list[bytes]] = [[] for _ in texts]
        for owners, parts in _slices(texts):
            ids, ends = self._encode_parts(parts)
            raw, start = ids.tobytes(), 0
            for owner, end in zip(owners, (4 * ends).tolist(), strict=True):
                found[owner].append(raw[start:end])
                start = end
        return [b"".join(x) for x in found]

    def _encode_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, one after another, and how many there are up to the end of each part."""
        if self._used > self._limit:
            self._clear()
        raw = b"".join(parts)
        data = np.frombuffer(raw, np.uint8)
        part_ends = np.cumsum([len(p) for p in parts])
        # White space goes with what follows it, but for a line feed; letters and marks part from each other.
        feeds, solid, letters, marks = data == 0x0A, _SOLID[data], _LETTERS[data], self._marks[data]
        begins = np.zeros(len(data), bool)
        begins[:-1] = ((data == 0x20) | feeds)[:-1] & solid[1:]
        begins[part_ends - 1] = False
        begins[1:] |= feeds[:-1] & solid[1:] | letters[:-1] & marks[1:] | marks[:-1] & letters[1:]
        begins[part_ends[:-1]] = True
        begins[0] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        keys = np.maximum(span_hashes(data, starts, ends), np.uint64(1))  # 0 marks a free slot

        slots = [(keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64), (keys & np.uint64((1 << _SLOT_BITS) - 1)).astype(np.int64)]
        slot = np.where(self._keys[slots[0]] == keys, *slots)
        values = self._values[slot]
        missing = np.flatnonzero(self._keys[slot] != keys)
        if len(missing):
            new, firsts, copies = np.unique(keys[missing], return_index=True, return_inverse=True)
            firsts = missing[firsts]
            words = [raw[a:b].decode() for a, b in zip(starts[firsts].tolist(), ends[firsts].tolist(), strict=True)]
            added = self._encode_words(words)
            self._keep(new, added, [s[firsts] for s in slots])
            values[missing] = added[copies]

        counts = values & ((1 << _COUNT_BITS) - 1)
        totals = np.cumsum(counts)
        places = np.repeat((values >> _COUNT_BITS) - (totals - counts), counts)
        places += np.arange(len(places))
        return self._ids[places], totals[np.searchsorted(starts, part_ends) - 1]

    def _keep(self, keys: np.ndarray, values: np.ndarray, slots: list[np.ndarray]) -> None:
        """Puts words into the first free one of their two slots; a word that finds none is encoded again next time."""
        for places in slots:
            free = self._keys[places] == 0
            self._keys[places[free]] = keys[free]
            placed = self._keys[places] == keys
            self._values[places[placed]] = values[placed]
            keys, values, slots[1] = keys[~placed], values[~placed], slots[1][~placed]

    def _encode_words(self, words: list[str]) -> np.ndarray:
        """Encodes each word and returns where in ``_ids`` its ids begin and how many there are, in one number."""
        encoded, rest = [()] * len(words), []
        for i, word in enumerate(words):
            letters = word[1:] if word[0] == " " else word
            if letters.isalpha() and (letters.isascii() or max(letters) < _AFTER_LATIN):
                # The library merges letters several times faster without its search for words.
                seen = letters.translate(self._latin)
                if "\0" not in seen:
                    encoded[i] = [t.id for t in self._model.tokenize(seen if letters is word else self._space + seen)]
                    continue
            rest.append(i)
        others = self._tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)
        for i, encoding in zip(rest, others, strict=True):
            encoded[i] = encoding.ids

        counts = np.array([len(x) for x in encoded], np.int64)
        ends = np.cumsum(counts)
        first, self._used = self._used, self._used + int(ends[-1])
        if self._used > len(self._ids):
            self._ids = np.concatenate([self._ids[:first], np.empty(self._used, ID_BYTES)])
        self._ids[first : self._used] = np.fromiter(itertools.chain.from_iterable(encoded), ID_BYTES, ends[-1])
        return (first + ends - counts) << _COUNT_BITS | counts


@functools.lru_cache(maxsize=2)
def tokenizer(path: str) -> WordCachedTokenizer:
    """One tokenizer for each file and Python worker."""
    return WordCachedTokenizer(path)
