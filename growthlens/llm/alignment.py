"""Alignment of two tokenizers over a corpus: which ids of one stand for which of the other.

Both tokenizers spell the same bytes, so tokens whose byte ranges overlap are linked.
How many documents hold an id pair linked is counted outside of memory. A task gathers
records of pair and document until it holds a few million, deals them out by the first
tokenizer's id and spills each part as a sorted, compressed run. Runs are merged by a
heap, which sums the counts of equal pairs. As pairs are sorted by the first tokenizer's
id, each id's highest count is at hand at once. Counts then meet the runs again and
flow back to the documents.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import operator
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from growthlens.llm.subwords import encoder
from growthlens.llm.words import plain, ranges, text_offsets
from growthlens.session import written

#: Parts by the first tokenizer's id: a pair and its rivals are always in the same one.
RADIXES = 16
#: Links that a task holds before it spills them.
SPILL_LINKS = 2_000_000
#: Runs merged at once, and runs of a part that meet the counts in one task.
FAN_IN, STREAMED = 64, 256
#: Words whose pieces are remembered; then the memory starts anew.
REMEMBERED = 200_000

_TEXT_BYTES, _BLOCK = 1 << 20, 4096
#: Bits of an id and of a document's place in a record.
_ID, _PLACE = 20, 24
_DOCS = [("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string())]
_RUN = [("radix", pa.int32()), ("pairs", pa.binary()), ("docs", pa.binary()), ("times", pa.binary())]


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    printed = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*printed}))}


class ByteLevelSide:
    """Ids of a ``tokenizers`` byte-level vocabulary, and the bytes that each stands for."""

    def __init__(self, path: str):
        self.encoder, alphabet = encoder(path), _byte_alphabet()
        vocabulary = self.encoder.tokenizer.get_vocab()
        self.spelling = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.spelling[i] = bytes(alphabet[c] for c in token) if alphabet.keys() >= {*token} else token.encode()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each has."""
        runs = [(ids, np.diff(bounds)) for _, ids, bounds in self.encoder.encode(texts)]
        return np.concatenate([ids for ids, _ in runs]).astype(np.int64), np.concatenate([sizes for _, sizes in runs])


class PieceSide:
    """The same for a ``sentencepiece`` model whose pieces hold a space at their start only: words can be looked up one by one."""

    def __init__(self, path: str):
        self.processor, self.known = SentencePieceProcessor(model_file=path), {}
        pieces = range(self.processor.get_piece_size())
        self.spelling = [self._spelled(i) for i in pieces]
        self.by_word = all(b" " not in x.lstrip(b" ") for x in self.spelling)

    def _spelled(self, i: int) -> bytes:
        piece = self.processor.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each of which begins with the space that the model adds itself."""
        words = [text[1:].split(" ") for text in texts.to_pylist()]
        if len(self.known) > REMEMBERED:
            self.known = {}
        whole = [i for i, own in enumerate(words) if not self.by_word or "" in own]  # runs of spaces are pieces of their own
        for i in whole:
            words[i] = [" ".join(words[i])]
        new = list(set(itertools.chain.from_iterable(words)) - self.known.keys())
        self.known.update(zip(new, self.processor.encode(new, num_threads=1), strict=True))
        ids = [list(itertools.chain.from_iterable(map(self.known.__getitem__, own))) for own in words]
        for i in whole:
            self.known.pop(words[i][0], None)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(itertools.chain.from_iterable(ids), np.int64, int(sizes.sum())), sizes


@functools.cache
def _sides(byte_file: str, piece_file: str, process: int) -> tuple[ByteLevelSide, PieceSide, list[bytes]]:
    """Both tokenizers, and every id as a decimal before each of the three separators."""
    a, b = ByteLevelSide(byte_file), PieceSide(piece_file)
    return a, b, [b"%d%c" % (i, c) for i in range(max(len(a.spelling), len(b.spelling))) for c in b",|;"]


@dataclass
class Aligned:
    """Tokens of both sides for a run of texts, side ``a`` and side ``b``, without the texts that either side misspells."""

    ids: tuple[np.ndarray, np.ndarray]
    sizes: tuple[np.ndarray, np.ndarray]
    ends: tuple[np.ndarray, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, sides: tuple[ByteLevelSide, PieceSide]) -> Aligned:
        offsets, whole = text_offsets(texts), texts.buffers()[2]
        raw = whole.slice(int(offsets[0]), int(offsets[-1] - offsets[0])).to_pybytes()
        bounds, good = offsets - offsets[0], np.diff(offsets) > 1
        found = [side.encode(texts) for side in sides]
        lengths = [np.fromiter(map(len, side.spelling), np.int64, len(side.spelling))[ids] for side, (ids, _) in zip(sides, found, strict=True)]
        for side, (ids, sizes), size in zip(sides, found, lengths, strict=True):
            spelled = b"".join(map(side.spelling.__getitem__, ids.tolist()))
            if spelled != raw:
                ends = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(sizes)])]
                good &= [spelled[a:b] == raw[c:d] for a, b, c, d in zip(ends, ends[1:], bounds, bounds[1:], strict=False)]
        kept = [np.repeat(good, sizes) for _, sizes in found]
        return cls(
            tuple(ids[keep] for (ids, _), keep in zip(found, kept, strict=True)),
            tuple(sizes * good for _, sizes in found),
            tuple(np.cumsum(size[keep]) for size, keep in zip(lengths, kept, strict=True)),
        )

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of each pair of overlapping tokens, and the text they are in."""
        a, b = self.ends
        first = np.searchsorted(b, np.concatenate([[0], a[:-1]]) if len(a) else a, side="right")
        sizes = np.searchsorted(b, a) - first + 1
        texts = np.repeat(np.arange(len(self.sizes[0])), self.sizes[0])
        return np.repeat(self.ids[0], sizes), self.ids[1][ranges(first, sizes)], np.repeat(texts, sizes)

    def groups(self, decimals: list[bytes]) -> tuple[np.ndarray, list[str]]:
        """Groups of each text between the places where both sides end a token, and the hash of their ids as text."""
        last = [np.isin(own, other, assume_unique=True) for own, other in (self.ends, self.ends[::-1])]
        group = [np.cumsum(x) - x for x in last]
        # Each group's a-tokens, then its b-tokens: a token moves back by those of the other side that come before it.
        places = np.arange(len(group[0])) + np.searchsorted(group[1], group[0]), np.arange(len(group[1])) + np.searchsorted(group[0], group[1], side="right")
        tokens = np.empty(len(group[0]) + len(group[1]), np.int64)
        tokens[places[0]], tokens[places[1]] = 3 * self.ids[0] + last[0], 3 * self.ids[1] + 2 * last[1]
        words = list(map(decimals.__getitem__, tokens.tolist()))
        bounds = np.concatenate([[0], np.cumsum(self.sizes[0] + self.sizes[1])]).tolist()
        hashes = [hashlib.sha256(b"".join(words[i:j])[:-1]).hexdigest() if j > i else "" for i, j in itertools.pairwise(bounds)]
        ends = np.concatenate([[0], np.cumsum(last[0])])
        return np.diff(ends[np.concatenate([[0], np.cumsum(self.sizes[0])])]), hashes


def _squeezed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).tobytes())


def _stretched(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _run(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted pairs with their counts, as steps from pair to pair."""
    return _squeezed(np.stack([np.diff(pairs, prepend=np.uint64(0)), counts.astype(np.uint64)], axis=1))


def _blocks(run: bytes) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A run's pairs and counts, some at a time, and the first pair of each block."""
    base = np.uint64(0)
    with zstandard.ZstdDecompressor().stream_reader(run) as source:
        while data := source.read(16 * _BLOCK):
            steps, counts = np.frombuffer(data, np.uint64).reshape(-1, 2).T
            pairs = np.cumsum(steps) + base
            base = pairs[-1]
            yield int(pairs[0]), pairs, counts


def merged_counts(runs: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of all runs in order, and the sum of each one's counts."""
    waiting, size, done = [], 0, []

    def settle(before: int | None) -> None:
        """Sum what is waiting, up to the pair from which on more may come."""
        nonlocal waiting, size
        pairs, counts = (np.concatenate([w[k] for w in waiting]) for k in (0, 1))
        order = np.argsort(pairs, kind="stable")
        pairs, counts = pairs[order], counts[order]
        first = np.flatnonzero(np.diff(pairs, prepend=pairs[0] + np.uint64(1)))
        pairs, counts = pairs[first], np.add.reduceat(counts, first)
        cut = len(pairs) if before is None else int(np.searchsorted(pairs, np.uint64(before)))
        done.append((pairs[:cut], counts[:cut]))
        waiting = [(pairs[cut:], counts[cut:])]
        size = len(pairs) - cut

    for first, pairs, counts in heapq.merge(*map(_blocks, runs), key=operator.itemgetter(0)):
        if size > 2 * FAN_IN * _BLOCK:
            settle(first)
        waiting.append((pairs, counts))
        size += len(pairs)
    if waiting:
        settle(None)
    return tuple(np.concatenate([d[k] for d in done] or [np.empty(0, np.uint64)]) for k in (0, 1))


def _highest(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each pair has the highest count of its first id."""
    first = pairs >> np.uint64(_ID)
    starts = np.flatnonzero(np.diff(first, prepend=first[0] + np.uint64(1))) if len(first) else np.empty(0, np.int64)
    return counts == np.repeat(np.maximum.reduceat(counts, starts), np.diff(np.append(starts, len(first)))) if len(first) else np.empty(0, bool)


def _records(a: np.ndarray, b: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Radix, rest of the first id, second id and document in one number, so that sorting deals records out."""
    dealt = (a % RADIXES << _ID) // RADIXES + a // RADIXES
    return ((dealt << _ID | b).astype(np.uint64) << np.uint64(_PLACE)) | places.astype(np.uint64)


def first_ids(pairs: np.ndarray) -> np.ndarray:
    dealt, width = pairs.astype(np.int64) >> _ID, (1 << _ID) // RADIXES
    return dealt % width * RADIXES + dealt // width


def _spilled(records: list[np.ndarray]) -> Iterator[dict]:
    """The runs of all records held: for each radix its pairs, and the documents of each pair with the links in them."""
    links = np.sort(np.concatenate(records))
    first = np.flatnonzero(np.diff(links, prepend=links[0] + np.uint64(1)))
    times, links = np.diff(np.append(first, len(links))), links[first]
    pairs, places = links >> np.uint64(_PLACE), links & np.uint64((1 << _PLACE) - 1)
    cuts = np.searchsorted(pairs, np.arange(RADIXES + 1, dtype=np.uint64) << np.uint64(2 * _ID - RADIXES.bit_length() + 1))
    for radix, (i, j) in enumerate(itertools.pairwise(cuts.tolist())):
        if j > i:
            own = np.flatnonzero(np.diff(pairs[i:j], prepend=pairs[i] + np.uint64(1)))
            yield {"radix": radix, "pairs": _run(pairs[i:j][own], np.diff(np.append(own, j - i))), "docs": _squeezed(places[i:j].astype(np.uint32)), "times": _squeezed(times[i:j].astype(np.uint32))}


def _align(docs: DataFrame, id_col: str, text_col: str, files: tuple[str, str]) -> DataFrame:
    """A row for each document and for each run; ``chunk`` and ``place`` tell which documents a run means."""
    kind = docs.select(id_col).schema[0].dataType.simpleString()

    def rows(batches):
        *sides, decimals = _sides(*files, os.getpid())
        chunk, place, held, size = TaskContext.get().partitionId() << 32, 0, [], 0

        def spill():
            found = pa.Table.from_pylist(list(_spilled(held)), pa.schema(_RUN)).combine_chunks()
            fields = [pa.array([chunk] * len(found)), pa.nulls(len(found), pa.int64()), pa.nulls(len(found), keys.type), *(pa.nulls(len(found), t) for _, t in _DOCS), *(c.combine_chunks() for c in found.columns)]
            return pa.RecordBatch.from_arrays(fields, names)

        names = ["chunk", "place", "id", *(n for n, _ in _DOCS), *(n for n, _ in _RUN)]
        for batch in batches:
            texts, keys = plain(batch.column(1)), batch.column(0)
            offsets, i = text_offsets(texts), 0
            while i < len(texts):
                j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + _TEXT_BYTES, side="right")) - 1)
                aligned = Aligned.of(pa.compute.binary_join_element_wise(" ", texts.slice(i, j - i), ""), tuple(sides))
                a, b, where = aligned.links()
                groups, hashes = aligned.groups(decimals)
                values = [*aligned.sizes, groups, np.bincount(where, minlength=j - i), hashes]
                fields = [pa.array([chunk] * (j - i)), pa.array(np.arange(place, place + j - i)), keys.slice(i, j - i), *(pa.array(v, t) for v, (_, t) in zip(values, _DOCS, strict=True)), *(pa.nulls(j - i, t) for _, t in _RUN)]
                yield pa.RecordBatch.from_arrays(fields, names)
                held.append(_records(a, b, where + place))
                i, place, size = j, place + j - i, size + len(a)
                if size > SPILL_LINKS:
                    yield spill()
                    chunk, place, held, size = chunk + 1, 0, [], 0
        if size:
            yield spill()

    schema = f"chunk long, place long, id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, radix int, pairs binary, docs binary, times binary"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(rows, schema)


def _merge_all(runs: DataFrame) -> DataFrame:
    """One run for each radix (``radix``, ``pairs``), merged in as many steps as keep each merge small."""

    def merge(table: pa.Table) -> pa.Table:
        counts = _run(*merged_counts(table["pairs"].to_pylist()))
        return pa.table([table["radix"][:1], pa.array([0], pa.int64()), pa.array([counts], pa.binary())], ["radix", "chunk", "pairs"])

    runs = runs.select("radix", "chunk", "pairs")
    groups = runs.select("chunk").distinct().count()
    while groups > 1:
        groups = -(-groups // FAN_IN)
        part = F.pmod(F.xxhash64("chunk"), F.lit(groups))
        runs = runs.withColumn("chunk", part).groupBy("radix", "chunk").applyInArrow(lambda key, table: merge(table).set_column(1, "chunk", pa.array([key[1].as_py()], pa.int64())), "radix int, chunk long, pairs binary")
    return runs.select("radix", "pairs")


def _contributions(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """Counts of each document's links (``chunk``, ``place``, ``n_best``, ``count_sum``), a row for each radix.

    A task reads a radix's counts first and then streams the runs past them, so it never holds more than one run.
    """
    groups = -(-runs.select("chunk").distinct().count() // STREAMED) or 1
    nothing = F.lit(None).cast("binary")
    streams = runs.select("radix", F.pmod(F.xxhash64("chunk"), F.lit(groups)).alias("stream"), "chunk", "pairs", "docs", "times")
    tables = counts.select("radix", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("stream"), F.lit(None).cast("long").alias("chunk"), "pairs", nothing.alias("docs"), nothing.alias("times"))
    names = ["chunk", "place", "n_best", "count_sum"]

    def add_up(batches):
        pairs = counts = best = None
        for batch in batches:
            for row in range(batch.num_rows):
                _, _, chunk, run, docs, times = (column[row].as_py() for column in batch.columns)
                if chunk is None:
                    pairs, counts = merged_counts([run])
                    best = _highest(pairs, counts)
                    continue
                own, sizes = (np.concatenate(x) for x in zip(*((p, c) for _, p, c in _blocks(run)), strict=True))
                at = np.repeat(np.searchsorted(pairs, own), sizes.astype(np.int64))
                places, times = _stretched(docs, np.uint32), _stretched(times, np.uint32).astype(np.int64)
                sums, hits = np.zeros(int(places.max()) + 1, np.int64), np.zeros(int(places.max()) + 1, np.int64)
                np.add.at(sums, places, times * counts[at].astype(np.int64))
                np.add.at(hits, places, times * best[at])
                used = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), chunk)), pa.array(used), pa.array(hits[used]), pa.array(sums[used])], names)

    dealt = tables.unionByName(streams).repartition("radix", "stream").sortWithinPartitions("radix", "stream", F.col("chunk").asc_nulls_first())
    return dealt.mapInArrow(add_up, "chunk long, place long, n_best long, count_sum long")


@dataclass
class Alignment:
    #: One row per document.
    documents: DataFrame
    #: One row per id pair: ``a``, ``b``, ``n_docs`` (documents that hold it linked) and ``best`` (no other ``b`` has more for this ``a``).
    pairs: DataFrame


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> Alignment:
    """Align the tokens of a byte-level vocabulary with those of a ``sentencepiece`` model over all documents.

    ``documents`` has, for each row of ``docs`` (repeated and NULL ids included): its
    id; ``n_a`` and ``n_b``, the tokens of each side; ``n_groups``, the pieces between
    the places where both sides end a token; ``n_links``, pairs of overlapping tokens;
    ``n_best``, links whose pair is the best for its ``a`` in the corpus; ``count_sum``,
    the documents that hold each link's pair, summed; and ``groups_sha256`` of the ids,
    written ``a1,a2|b1;a3|b2,b3``. Texts that are NULL, empty or not spelled in full by
    both sides have no tokens: zeros and an empty hash. Both sides see the text after a
    space. Vocabularies may hold up to a million ids.
    """
    rows = written(_align(docs, id_col, text_col, (byte_file, piece_file)), "token-runs")
    runs = rows.where("radix is not null")
    counts = written(_merge_all(runs), "pair-counts")
    sums = _contributions(runs, counts).groupBy("chunk", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = rows.where("radix is null").join(sums, ["chunk", "place"], "left")
    zero = F.lit(0).cast("long")
    documents = found.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")

    def listed(batches):
        for batch in batches:
            for run in batch.column(0).to_pylist():
                pairs, n = merged_counts([run])
                second = pairs.astype(np.int64) & ((1 << _ID) - 1)
                yield pa.RecordBatch.from_arrays([pa.array(first_ids(pairs)), pa.array(second), pa.array(n.astype(np.int64)), pa.array(_highest(pairs, n))], ["a", "b", "n_docs", "best"])

    return Alignment(documents, counts.select("pairs").mapInArrow(listed, "a long, b long, n_docs long, best boolean"))
