"""Removal of benchmark passages from training documents.

The windows of consecutive words of all benchmark items form a hash set that every
executor holds. Documents are scanned once for windows of the set; each hit is
verified word by word. A large benchmark is split into blocks of bounded size, one
scan each, so what is broadcast never grows with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.words import ALPHANUMERIC, Words, split_words, window_hashes
from growthlens.session import written

WINDOW_WORDS = 13
#: Bytes of item text whose windows are broadcast at once.
BLOCK_BYTES = 8 << 20
#: Texts of windows that a worker remembers.
_MET = 50_000
RANGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_RANGES_SQL = "array<struct<start:long,end:long>>"


@dataclass
class WindowSet:
    """Windows of one length in a run of items: sorted hashes, a bit table before them, and where each window begins.

    Their texts are not copied but read from the items' words, so a window takes 12 bytes.
    """

    size: int
    hashes: np.ndarray
    starts: np.ndarray
    marks: np.ndarray
    words: Words
    ids: list[str | None]
    #: Items of the windows met so far, by text; None if no item has it.
    met: dict[bytes, tuple[str, ...] | None] = field(default_factory=dict)

    def hits(self, words: Words, hashes: np.ndarray, enough: np.ndarray) -> Iterator[tuple[int, tuple[str, ...]]]:
        """First word and items of each window of the set in the documents."""
        windows = window_hashes(hashes, self.size)
        at = np.flatnonzero(self.marks[windows & np.uint64(len(self.marks) - 1)] & enough[: len(windows)])
        low, high = (np.searchsorted(self.hashes, windows[at], side) for side in ("left", "right"))
        known = high > low
        for i, a, b in zip(at[known].tolist(), low[known], high[known], strict=True):
            text = words.text(i, i + self.size)
            if text not in self.met:
                if len(self.met) >= _MET:
                    self.met.clear()
                self.met[text] = self._items(text, self.starts[a:b])
            if self.met[text] is not None:
                yield i, self.met[text]

    def _items(self, text: bytes, starts: np.ndarray) -> tuple[str, ...] | None:
        same = [k for k in starts.tolist() if self.words.text(k, k + self.size) == text]
        found = {self.ids[d] for d in np.searchsorted(self.words.first, same, side="right") - 1} if same else None
        return None if found is None else tuple(x for x in found if x is not None)


def window_sets(items: list[tuple[str, str]], window_words: int = WINDOW_WORDS) -> list[WindowSet]:
    """The windows of (item id, text) rows; an item of fewer words than a window is one window."""
    sets, ids = [], [item for item, _ in items]
    for first, words in split_words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC):
        own, counts = words.hashes(), np.diff(words.first)
        sizes = np.repeat(np.minimum(counts, window_words), counts)
        for size in np.unique(sizes).tolist():
            starts = np.flatnonzero((sizes == size) & words.window_starts(size))
            hashes = window_hashes(own, size)[starts]
            order = np.argsort(hashes, kind="stable")
            marks = np.zeros(1 << min(22, 4 + len(hashes).bit_length()), bool)
            marks[hashes & np.uint64(len(marks) - 1)] = True
            sets.append(WindowSet(size, hashes[order], starts[order].astype(np.int32), marks, words, ids[first : first + len(counts)]))
    return sets


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    rows = benchmark.select(F.col(id_col).cast("string"), text_col).where(F.col(text_col).isNotNull())
    for item, text in rows.toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size > BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


@dataclass
class Found:
    """What one scan finds in a run of documents."""

    n_words: np.ndarray
    n_hit: np.ndarray
    items: list[list[str]]
    ranges: list[list[dict]]
    spans: list[list[dict]]


def _scan(texts: pa.Array, sets: list[WindowSet], earlier: pa.Array | None = None, items_before: pa.Array | None = None) -> Iterator[Found]:
    for first, words in split_words(texts, ALPHANUMERIC):
        n = len(words.first) - 1
        hashes, cover = words.hashes(), np.zeros(len(words.start) + 1, np.int32)
        items = [set(items_before[first + d].as_py() or ()) if items_before is not None else set() for d in range(n)]
        for d in range(n if earlier is not None else 0):
            for old in earlier[first + d].as_py() or ():
                cover[words.first[d] + old["start"]] += 1
                cover[words.first[d] + old["end"]] -= 1
        for known in sets:
            for i, own in known.hits(words, hashes, words.window_starts(known.size)):
                cover[i] += 1
                cover[i + known.size] -= 1
                items[np.searchsorted(words.first, i, side="right") - 1].update(own)
        hit = np.cumsum(cover)[:-1] > 0
        sums = np.concatenate([[0], np.cumsum(hit)])
        n_hit = sums[words.first[1:]] - sums[words.first[:-1]]
        ranges, spans = [[] for _ in range(n)], [[] for _ in range(n)]
        for d in np.flatnonzero(n_hit):
            low, high = words.first[d], words.first[d + 1]
            turns = np.flatnonzero(np.diff(np.concatenate([[0], hit[low:high], [0]]).astype(np.int8)))
            ranges[d] = [{"start": int(a), "end": int(b)} for a, b in turns.reshape(-1, 2)]
            spans[d] = _characters(words, low, ranges[d], texts, first + int(d))
        yield Found(np.diff(words.first), n_hit, [sorted(x) for x in items], ranges, spans)


def _characters(words: Words, low: int, ranges: list[dict], texts: pa.Array, row: int) -> list[dict]:
    """Word ranges of a document as character positions in its text."""
    raw = texts[row].as_py().encode()
    heads = np.concatenate([[0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)])
    base = _document_start(words, low, raw)
    return [{"start": int(heads[words.start[low + r["start"]] - base]), "end": int(heads[words.end[low + r["end"] - 1] - base])} for r in ranges]


def _document_start(words: Words, low: int, raw: bytes) -> int:
    lead = np.frombuffer(raw.translate(ALPHANUMERIC), np.uint8)
    return int(words.start[low]) - int(np.flatnonzero(lead)[0])


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """One row per document with the benchmark words found in it.

    Columns: id, ``n_words``, ``n_hit`` (words inside an occurring window),
    ``item_ids`` (sorted, distinct), ``spans`` (character ranges of the hit words)
    and ``contaminated``: at least one word in twenty is hit. NULL and wordless
    texts have no words and are clean; items without text or words are not sought,
    and hits of an item without an id count but name no item.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    blocks = _blocks(benchmark, item_col, item_text_col)
    block = next(blocks)
    while True:
        following = next(blocks, None)
        shared, last = spark.sparkContext.broadcast(window_sets(block)), following is None

        def scan(batches, shared=shared, last=last):
            for batch in batches:
                before = batch.columns[2:] or [None, None]
                found = list(_scan(batch.column(1), shared.value, *before))
                items = pa.array([x for f in found for x in f.items], pa.list_(pa.string()))
                if last:
                    n_words, n_hit = (np.concatenate([np.zeros(0, np.int64), *[getattr(f, k) for f in found]]) for k in ("n_words", "n_hit"))
                    spans = pa.array([x for f in found for x in f.spans], RANGES)
                    yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words), pa.array(n_hit), items, spans], ["id", "n_words", "n_hit", "item_ids", "spans"])
                else:
                    ranges = pa.array([x for f in found for x in f.ranges], RANGES)
                    yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), ranges, items], ["id", "text", "ranges", "item_ids"])

        if last:
            found = rows.mapInArrow(scan, f"`{id_col}` {kind}, n_words long, n_hit long, item_ids array<string>, spans {_RANGES_SQL}")
            return found.withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))
        rows = written(rows.mapInArrow(scan, f"id {kind}, text string, ranges {_RANGES_SQL}, item_ids array<string>"), "scanned")
        block = following


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, all columns unchanged, of documents that are not contaminated."""
    marked = find_contamination(docs.withColumn("_row", F.struct(*docs.columns)), benchmark, "_row", text_col)
    return marked.where("not contaminated").select("_row.*")


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row, with the benchmark passages cut out of its text and all else unchanged.

    Each row is judged by its own text, so ids may repeat or be NULL.
    """
    found = find_contamination(docs.withColumn("_row", F.struct(*docs.columns)), benchmark, "_row", text_col)
    text = F.col("_row")[text_col]

    def cut(done, span):
        piece = F.substring(text, done["at"] + 1, span["start"].cast("int") - done["at"])
        return F.struct(F.concat(done["text"], piece).alias("text"), span["end"].cast("int").alias("at"))

    kept = F.aggregate("spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), cut, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return found.select(F.col("_row").withField(text_col, F.when(F.size("spans") > 0, kept).otherwise(text)).alias("_row")).select("_row.*")
