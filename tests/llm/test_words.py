"""Word and window hashes against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from growthlens.llm import words

PATTERNS = {
    words.ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    words.UNSPACED: r"[^\x20\x09-\x0D]+",
}
TEXTS = st.lists(st.none() | st.text(alphabet="aAbZ zé\n\t.,9\x00 日", max_size=30), max_size=8)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@settings(max_examples=200, deadline=None)
@given(TEXTS, st.sampled_from(sorted(PATTERNS)), st.integers(0, 2))
def test_words_and_hashes_match_the_patterns(texts, alphabet, skip):
    column = pa.array([*["x y"] * skip, *texts], pa.string()).slice(skip)
    found, hashes = [], {}
    for first, run in words.split_words(column, alphabet):
        assert first == len(found)
        h = run.hashes()
        for d in range(len(run.first) - 1):
            own = [run.text(i, i + 1).decode().replace(" ", "\x00") for i in range(run.first[d], run.first[d + 1])]
            found.append(own)
            for w, x in zip(own, h[run.first[d] : run.first[d + 1]], strict=True):
                assert hashes.setdefault(w, x) == x
    assert found == [re.findall(PATTERNS[alphabet], _lower(t)) for t in texts]
    assert len(set(hashes.values())) == len(hashes)


def test_window_hashes_depend_on_their_words_and_order_only():
    h = np.arange(1, 60, dtype=np.uint64) * np.uint64(0x1234567)
    h[40:53] = h[3:16]
    for size in (1, 2, 3, 5, 13):
        w = words.window_hashes(h, size)
        assert len(w) == len(h) - size + 1
        assert w[3] == w[40] and len(set(w)) >= len(set(h[: len(w)])) - 13
        assert w[7] == words.window_hashes(h[7 : 7 + size], size)[0]
    assert words.window_hashes(h[:2], 3).size == 0


def test_a_very_long_word_and_text():
    column = pa.array(["x" * 400_000 + " y", "a b " * 300_000], pa.string())
    runs = [r for _, r in words.split_words(column, words.UNSPACED)]
    assert sum(len(r.start) for r in runs) == 2 + 600_000
    h = np.concatenate([r.hashes() for r in runs])
    assert h[2] == h[4] and h[3] == h[5] and len(set(h)) == 4
