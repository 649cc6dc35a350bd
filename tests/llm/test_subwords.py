"""Cached tokenization equals the library's own."""

from __future__ import annotations

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from growthlens.llm.subwords import encoder

PIECES = st.sampled_from(["the", " the", "It's", "'s", " '", ".", ",", " ", "\n", "  ", "é", "É", "—", " 2024", "x1", "</s>", "<|endoftext|>", "'", "日本", " ", "\x1c", "́", "A", "ſ", "😀"])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.none() | st.text(max_size=12) | st.lists(PIECES, max_size=9).map("".join), max_size=6))
def test_ids_equal_the_library(name, texts):
    own = encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    got = [ids[a:b].tolist() for _, ids, cuts in own.encode(pa.array(texts, pa.string())) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    assert got == [own.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
