"""Ids from the word cache equal those of an untouched tokenizer on whole texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from churnwise.llm import tokens
from churnwise.llm.tokens import WordCachedTokenizer

# Texts made up for the test: odd and doubled white space, marks, control characters, names of special tokens.
TEXTS = [
    None, "", " ", ".", "a.", "\n.", "\na.", " a, b.", "x,\ny, .", "é. b", "a\n", "a \n b", "a.b. c., d,.", "İ. İ, ıİ.",
    "<|endoftext|> a", "a <|endoftext|> b", "x\n<|startoftext|>y <|ENDOFTEXT|>  z", "it's 1,000.5 ***", "a\tb c", "ﬁ, Straße. ß",
    "one two, one. two, one", "a\x01 \x01 b\x01c", "a  b  c　d  \n\n e", " ́x ́", "a \x1c b\x85 c", "\r\n a\r b",
]
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def plain(name):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return lambda text: np.array(whole.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("cached_ids", [0, 30, 1000])
def test_ids_equal_those_of_whole_texts(name, cached_ids, monkeypatch):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 40)  # so that texts are cut and joined
    texts = [*TEXTS, " ".join(t or "" for t in TEXTS)]
    expected = [plain(name)(t) for t in texts]
    cached = WordCachedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name), cached_ids)
    assert cached.encode(texts) == expected
    assert cached.encode(texts[::-1]) == expected[::-1]  # now with words in the cache


@pytest.mark.parametrize("name", FILES)
def test_ids_of_any_text(name):
    cached = WordCachedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name), 5000)
    whole = plain(name)
    characters = st.sampled_from("ab 'st1\n\t\r\x01.,éİΣ中  　́")

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.text(characters, max_size=12) | st.text(max_size=8), max_size=4))
    def check(texts):
        assert cached.encode(texts) == [whole(t) for t in texts]

    check()
