"""Word and window hashes of whole Arrow text columns, computed with numpy.

Texts are read as UTF-8 bytes. Every byte of a non-ASCII character is a word byte,
so the words found here are those a character pattern finds. Hashes are 64 bits of
a polynomial over the bytes, mixed at the end: equal words have equal hashes
everywhere, on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = 0xC2B2AE3D27D4EB4F
_BLOCK = 1 << 17
SEGMENT_BYTES = 1 << 21


def _alphabet(is_word) -> bytes:
    """Translation table: separators to 0, A-Z to a-z, other word bytes to themselves, NUL to a space."""
    return bytes(0 if not is_word(b) else b + 32 if 65 <= b <= 90 else b or 0x20 for b in range(256))


#: Words of letters, digits and non-ASCII characters.
ALPHANUMERIC = _alphabet(lambda b: b >= 0x80 or chr(b).isalnum())
#: Words of anything but ASCII white space.
UNSPACED = _alphabet(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)


class _Powers:
    """Powers of the hash base and of its inverse, made as far as needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def need(self, n: int) -> None:
        if n > len(self.up):
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))


_POWERS = _Powers()


@dataclass
class Words:
    """Words of consecutive documents: word ``i`` spans bytes ``start[i]:end[i]`` of ``data``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    #: Document ``d`` holds the words ``first[d]:first[d + 1]``.
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        out = np.empty(len(self.start), np.uint64)
        i = 0
        while i < len(out):
            base = self.start[i]
            j = max(i + 1, int(np.searchsorted(self.end, base + _BLOCK, side="right")))
            piece = self.data[base : self.end[j - 1]]
            _POWERS.need(len(piece) + 1)
            sums = np.zeros(len(piece) + 1, np.uint64)
            np.cumsum(piece * _POWERS.up[: len(piece)], out=sums[1:])
            start = self.start[i:j] - base
            out[i:j] = (sums[self.end[i:j] - base] - sums[start]) * _POWERS.down[start]
            i = j
        return mixed(out)

    def window_starts(self, size: int) -> np.ndarray:
        """Whether ``size`` words of one document begin at each word."""
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.start))
        return left >= size

    def text(self, i: int, j: int) -> bytes:
        """The words ``i:j``, one space between them."""
        return b" ".join(self.data[a:b].tobytes() for a, b in zip(self.start[i:j], self.end[i:j], strict=True))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each value's information over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(n: int) -> np.uint64:
    return np.uint64(pow(_STEP, n, 1 << 64))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; one value for each full window of the array."""
    if len(hashes) < size:
        return np.empty(0, np.uint64)
    out, done, doubled, width = None, 0, hashes, 1
    while True:
        if size & width:
            part = doubled[done : done + len(hashes) - size + 1]
            out = part.copy() if out is None else out + part * _power(done)
            done += width
        width *= 2
        if width > size:
            return mixed(out + np.uint64(size))
        doubled = doubled[: len(doubled) - width // 2] + doubled[width // 2 :] * _power(width // 2)


def split_words(texts: pa.Array, alphabet: bytes) -> Iterator[tuple[int, Words]]:
    """Yield (first document, words) for runs of documents of a few megabytes; NULL has no words."""
    texts = plain(texts)
    offsets = text_offsets(texts)
    whole = texts.buffers()[2]
    n, i = len(texts), 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SEGMENT_BYTES, side="right")) - 1)
        low, high = int(offsets[i]), int(offsets[j])
        raw = whole.slice(low, high - low).to_pybytes() if high > low else b""
        yield i, _words(np.frombuffer(raw.translate(alphabet), np.uint8), offsets[i : j + 1] - low)
        i = j


def plain(texts: pa.Array) -> pa.Array:
    """The column with NULL as the empty text."""
    return texts.fill_null("") if texts.null_count else texts


def text_offsets(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)


def _words(data: np.ndarray, bounds: np.ndarray) -> Words:
    flags = np.zeros(len(data) + 2, np.int8)
    flags[1:-1] = data != 0
    turns = np.diff(flags)
    start, end = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    inner = np.unique(bounds[(bounds > 0) & (bounds < len(data))])
    cut = inner[(flags[inner] == 1) & (flags[inner + 1] == 1)]  # a word may not run on into the next document
    if len(cut):
        start = np.insert(start, np.searchsorted(start, cut), cut)
        end = np.insert(end, np.searchsorted(end, cut), cut)
    return Words(data, start, end, np.searchsorted(start, bounds))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``starts[i], starts[i] + 1, ...``, ``sizes[i]`` numbers each, in a row."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
