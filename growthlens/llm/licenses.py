"""Search for short license notices, also misspelt ones.

Phrases are found where their words stand in a row. Notices may differ by a few
characters: a notice with ``k`` allowed edits is split into ``k + 1`` seeds, one of
which any match must hold unchanged. Places of a seed are candidates, and the
``regex`` library's bounded-error matching decides on them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from growthlens.llm.words import ALPHANUMERIC, Words, split_words

#: Phrases whose words must stand in a row, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notices that may be misspelt, as lower-case words, and their labels.
NOTICES = {
    "under the mit license": "mit",
    "permission is hereby granted free of charge to any person": "mit",
    "under the apache license version 2": "apache-2.0",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "reserved",
}

#: Characters of a notice for each edit allowed.
CHARS_PER_EDIT = 12
_MATCHES = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int64())]))
_MATCHES_SQL = "array<struct<label:string,first_word:long,last_word:long,edits:long>>"


@dataclass
class Notice:
    """A notice with its pattern and its seeds by their place in it."""

    text: str
    label: str
    edits: int = field(init=False)

    def __post_init__(self):
        self.edits = len(self.text) // CHARS_PER_EDIT
        cuts = np.linspace(0, len(self.text), self.edits + 2).astype(int).tolist()
        self.seeds = [(a, self.text[a:b].encode()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        words = regex.escape(self.text, special_only=True, literal_spaces=True)
        self.pattern = regex.compile(rf"(?b)\b(?:{words}){{e<={self.edits}}}\b")

    def matches(self, text: bytes, line_of) -> dict[tuple[int, int], int]:
        """Edits of each match by its place in a text of single-spaced words, one line per document."""
        found = {}
        for at, seed in self.seeds:
            i = text.find(seed)
            while i >= 0:
                low, high = line_of(i)
                a, b = max(low, i - at - self.edits - 1), min(high, i - at + len(self.text) + self.edits + 1)
                if m := self.pattern.search(text[a:b].decode("latin-1")):  # a character for each byte
                    found[a + m.start(), a + m.end()] = sum(m.fuzzy_counts)
                i = text.find(seed, i + 1)
        return found


def _spaced(words: Words) -> tuple[bytes, np.ndarray]:
    """The words of a run with one separator after each, a line break after a document's last; and where each starts."""
    sizes = words.end - words.start + 1
    start = np.cumsum(sizes) - sizes
    if not len(start):
        return b"", start
    places = np.repeat(words.start - start, sizes) + np.arange(int(sizes.sum()))
    text = words.data[np.minimum(places, len(words.data) - 1)]
    text[start + sizes - 1] = 0x20
    last = words.first[1:][np.diff(words.first) > 0] - 1
    text[(start + sizes - 1)[last]] = 0x0A
    return text.tobytes(), start


def _phrase_places(words: Words, hashes: np.ndarray, phrase: str) -> np.ndarray:
    parts = phrase.split()
    _, own = next(split_words(pa.array([phrase], pa.string()), ALPHANUMERIC))
    here = words.window_starts(len(parts))
    for k, h in enumerate(own.hashes()):
        here[: len(hashes) - k] &= hashes[k:] == h
    at = np.flatnonzero(here)
    return at[[words.text(i, i + len(parts)) == phrase.encode() for i in at]] if len(at) else at


def _scan(texts: pa.Array, phrases: dict[str, str], notices: list[Notice]):
    """Yield for each document its number of words, phrase places and notice matches."""
    for _, words in split_words(texts, ALPHANUMERIC):
        hashes, n = words.hashes(), len(words.first) - 1
        exact, fuzzy = [[] for _ in range(n)], [[] for _ in range(n)]

        def document(i, first=words.first):
            return int(np.searchsorted(first, i, side="right")) - 1

        for phrase, label in phrases.items():
            for i in _phrase_places(words, hashes, phrase).tolist():
                d = document(i)
                exact[d].append((i - int(words.first[d]), label))
        text, start = _spaced(words)
        ends = np.append(start, len(text))

        def line_of(place, words=words, ends=ends, start=start, document=document):
            d = document(int(np.searchsorted(start, place, side="right")) - 1)
            return int(ends[words.first[d]]), int(ends[words.first[d + 1]]) - 1

        for notice in notices:
            for (a, b), edits in notice.matches(text, line_of).items():
                i, j = (int(np.searchsorted(start, x, side="right")) - 1 for x in (a, b - 1))
                d = document(i)
                base = int(words.first[d])
                fuzzy[d].append({"label": notice.label, "first_word": i - base, "last_word": j - base, "edits": edits, "score": 1 - edits / len(notice.text)})
        yield from zip(np.diff(words.first).tolist(), exact, fuzzy, strict=True)


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the license phrases and notices in its whole text.

    Columns: id, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (smallest and largest place, words from 0, else NULL),
    ``base_labels`` and ``labels`` (of phrases, and of both; sorted, distinct,
    comma-joined), ``score`` (1 for an exact find, less the share of edited
    characters of the best notice otherwise, 0 for none) and ``matches`` (label,
    words and edits of each notice). A NULL text counts as empty.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def scan(batches):
        known = [Notice(text, label) for text, label in notices.items()]
        for batch in batches:
            rows = []
            for n, exact, fuzzy in _scan(batch.column(1), phrases, known):
                places, base = [i for i, _ in exact], {label for _, label in exact}
                score = 1.0 if exact else max([m.pop("score") for m in fuzzy], default=0.0)
                labels = base | {m["label"] for m in fuzzy}
                rows.append((n, len(exact), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score, fuzzy))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), _MATCHES]
            columns = [pa.array([row[k] for row in rows], t) for k, t in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches"])

    schema = f"`{id_col}` {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, matches {_MATCHES_SQL}"
    return docs.select(id_col, text_col).mapInArrow(scan, schema)
