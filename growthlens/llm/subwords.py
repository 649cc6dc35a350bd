"""Token ids of whole Arrow text columns, each different piece of text tokenized once.

Texts are cut where the tokenizer cuts them anyway: before a space, around a line
break, and between letters and other characters. Pieces are recognised by a hash,
known ones are looked up for a whole column at a time, and only new ones go to the
``tokenizers`` library. A text with a piece for which the cuts aren't certain is
tokenized whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from growthlens.llm.words import Words, plain, text_offsets

#: Pieces remembered at most; then the memory starts anew.
REMEMBERED = 1_500_000
_SEGMENT_BYTES = 1 << 21
_SPACE, _BREAK, _LETTER, _OTHER = 1, 2, 3, 4


def _kind(b: int) -> int:
    if b == 0x20:
        return _SPACE
    if 0x09 <= b <= 0x0D:
        return _BREAK
    return _LETTER if b >= 0x80 or b == 0x27 or chr(b).isalpha() else _OTHER


_KINDS = np.array([_kind(b) for b in range(256)], np.uint8)
_ENCODERS: dict[tuple[str, int], TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file, with all it has learnt so far."""
    key = path, os.getpid()
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(Tokenizer.from_file(path))
    return _ENCODERS[key]


class TextEncoder:
    """Tokenizes texts without special tokens; their strings in a text are ordinary text.

    The tokenizer must split text at spaces and between letters and other
    characters before it merges, as byte-level and word-end BPE vocabularies do.
    """

    def __init__(self, tokenizer: Tokenizer):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer.encode_special_tokens = True
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self._lower = bool(tokenizer.normalizer) and tokenizer.normalizer.normalize_str("A") == "a"
        self._space = self._first_part(" a")[:-1]
        self._forget()

    def _first_part(self, text: str) -> str:
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

    def _forget(self) -> None:
        self.keys, self.slots = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat, self.unsure = np.zeros(0, np.uint32), np.zeros(0, bool)

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first text, ids, bounds): text ``i`` of a run has ``ids[bounds[i]:bounds[i + 1]]``."""
        texts = plain(texts)
        offsets, whole, i = text_offsets(texts), texts.buffers()[2], 0
        while i < len(texts):
            j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _SEGMENT_BYTES, side="right")) - 1)
            low, high = int(offsets[i]), int(offsets[j])
            raw = whole.slice(low, high - low).to_pybytes() if high > low else b""
            yield i, *self._run(raw, offsets[i : j + 1] - low)
            i = j

    def _run(self, raw: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not raw:
            return np.empty(0, np.uint32), np.zeros(len(bounds), np.int64)
        pieces, doubled = _pieces(np.frombuffer(raw, np.uint8), bounds)
        hashes, at, which = np.unique(pieces.hashes(), return_index=True, return_inverse=True)
        slots = self._slots(hashes, at, pieces, raw)[which]
        sizes = self.sizes[slots]
        ends = np.cumsum(sizes)
        ids = self.flat[np.repeat(self.starts[slots] - (ends - sizes), sizes) + np.arange(ends[-1])]
        cuts = np.concatenate([[0], ends])[pieces.first]
        unsure = np.searchsorted(pieces.first, np.flatnonzero(self.unsure[slots]), side="right") - 1
        odd = np.unique(np.concatenate([unsure, np.searchsorted(bounds, doubled, side="right") - 1]))
        return self._replaced(ids, cuts, odd, raw, bounds) if len(odd) else (ids, cuts)

    def _replaced(self, ids, cuts, odd, raw, bounds):
        """The run with the texts ``odd`` tokenized whole."""
        parts, sizes, done = [], np.diff(cuts), 0
        for d in odd:
            own = self.tokenizer.encode(raw[bounds[d] : bounds[d + 1]].decode(), add_special_tokens=False).ids
            parts += [ids[cuts[done] : cuts[d]], np.array(own, np.uint32)]
            sizes[d], done = len(own), d + 1
        return np.concatenate([*parts, ids[cuts[done] :]]), np.concatenate([[0], np.cumsum(sizes)])

    def _slots(self, hashes: np.ndarray, at: np.ndarray, pieces: Words, raw: bytes) -> np.ndarray:
        if len(self.keys) > REMEMBERED:
            self._forget()
        place = np.searchsorted(self.keys, hashes)
        known = np.zeros(len(hashes), bool)
        if len(self.keys):
            known = self.keys[np.minimum(place, len(self.keys) - 1)] == hashes
        if not known.all():
            new = ~known
            texts = [raw[a:b].decode() for a, b in zip(pieces.start[at[new]].tolist(), pieces.end[at[new]].tolist(), strict=True)]
            slots = np.arange(len(self.starts), len(self.starts) + len(texts))
            self._learn(texts)
            self.slots = np.insert(self.slots, place[new], slots)
            self.keys = np.insert(self.keys, place[new], hashes[new])
            place = np.searchsorted(self.keys, hashes)
        return self.slots[place]

    def _learn(self, texts: list[str]) -> None:
        """Append the ids of new pieces. Plain words are one part for the model and skip the splitting."""
        ids, hard = [()] * len(texts), []
        for i, text in enumerate(texts):
            word = text[1:] if text[0] == " " else text
            if word.isascii() and word.isalpha():
                part = (self._space if word is not text and len(word) < len(text) else "") + (word.lower() if self._lower else word)
                ids[i] = [t.id for t in self.model.tokenize(part)]
            else:
                hard.append(i)
        for i, found in zip(hard, self.tokenizer.encode_batch_fast([texts[i] for i in hard], add_special_tokens=False), strict=True):
            ids[i] = found.ids
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((x for own in ids for x in own), np.uint32, int(sizes.sum()))
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes, self.flat = np.concatenate([self.sizes, sizes]), np.concatenate([self.flat, flat])
        unsure = np.zeros(len(texts), bool)
        unsure[hard] = [_is_unsure(texts[i]) for i in hard]
        self.unsure = np.concatenate([self.unsure, unsure])


def _is_unsure(piece: str) -> bool:
    """Whether a piece of the letter kind may belong together with what stands beside it."""
    word = piece.removeprefix(" ")
    return not (word.isascii() and "'" not in word) and not (word[:1].isalpha() and word[-1:].isalpha() and word.isalpha())


def _pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[Words, np.ndarray]:
    """Pieces of a run of texts, and the places where two white-space characters follow each other."""
    kinds = _KINDS[data]
    before = np.empty_like(kinds)
    before[0], before[1:] = 0, kinds[:-1]
    first = bounds[:-1][bounds[:-1] < bounds[1:]]
    before[first] = 0
    start = np.flatnonzero((kinds <= _BREAK) | ((kinds != before) & (before != _SPACE)))
    doubled = np.flatnonzero((kinds <= _BREAK) & (before <= _BREAK) & (before > 0))
    return Words(data, start, np.append(start[1:], len(data)), np.searchsorted(start, bounds)), doubled
