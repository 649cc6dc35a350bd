"""Packing of tokenized documents into sequences of one length.

Sum-of-squares packing: a piece goes where, afterwards, the squared numbers of open
sequences with each free length add up to least. That keeps open sequences of all
free lengths at hand, so later pieces fill them exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from growthlens.llm.subwords import encoder
from growthlens.session import written

SEQUENCE_TOKENS = 4096
#: Pieces that one task packs, all the same at any scale.
TASK_PIECES = 100_000


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenized documents, each closed by ``end_id``, cut every ``capacity`` tokens.

    Columns: id, ``piece`` (from 0), ``start`` (the document's tokens before it),
    ``length`` and ``ids`` (binary, unsigned 32-bit little-endian). A NULL text is
    empty and gives the end token alone; rows that repeat an id are packed each.
    """

    def tokenize(batches):
        own = encoder(tokenizer_file)
        for batch in batches:
            for first, ids, bounds in own.encode(batch.column(1)):
                rows = []
                for d in range(len(bounds) - 1):
                    tokens = np.append(ids[bounds[d] : bounds[d + 1]], np.uint32(end_id)).astype("<u4")
                    rows += [(first + d, k // capacity, k, tokens[k : k + capacity]) for k in range(0, len(tokens), capacity)]
                row, piece, start, tokens = zip(*rows, strict=True)
                columns = [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64())]
                columns += [pa.array(map(len, tokens), pa.int64()), pa.array([x.tobytes() for x in tokens], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(tokenize, f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (place in the sequence, without gaps) to rows of 1 to ``capacity`` tokens.

    All other columns are carried along; a task holds its rows in memory, so join token
    ids to the result instead of carrying them. Rows are dealt evenly over tasks of a
    fixed size, whatever their lengths or keys, and each task packs its own sequences.
    They are written first, so that a task that runs again packs the same rows.
    """
    pieces = written(pieces, "pieces")
    tasks, at = max(1, math.ceil(pieces.count() / TASK_PIECES)), pieces.columns.index(length_col)

    def place(batches):
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is not None:
            sequence, offset = placements(rows.column(at).to_numpy(), capacity)
            sequence += TaskContext.get().partitionId() << 32
            added = rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
            yield from added.to_batches()

    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return pieces.repartition(tasks).mapInArrow(place, schema)


def placements(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces placed first."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    counts = np.zeros(capacity + 1, np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    n = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        gap = _best_gap(counts, size, capacity)
        if gap is None:
            gap, number = capacity, n
            n += 1
        else:
            number = open_by_gap[gap].pop()
            counts[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if gap > size:
            open_by_gap[gap - size].append(number)
            counts[gap - size] += 1
    return sequence, offset


def _best_gap(counts: np.ndarray, size: int, capacity: int) -> int | None:
    """Free length of the open sequence to take; None if none can hold the piece.

    Taking one of gap g turns n(g) into n(g) - 1 and n(g - size) into n(g - size) + 1,
    which changes the sum of squares by 2 (n(g - size) - n(g) + 1); an exact fill only by 1 - 2 n(g).
    """
    before, after = counts[size:], counts[: capacity + 1 - size]
    change = 2 * (after - before + 1)
    change[0] = 1 - 2 * before[0]
    usable = np.flatnonzero(before)
    return int(usable[change[usable].argmin()]) + size if len(usable) else None
