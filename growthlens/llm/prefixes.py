"""Prefix trie of conversations: which openings are shared, by whom, and what sharing them saves.

Conversations become sequences of turn digests and are sorted. Every prefix is then an
interval of neighbours. How many turns each conversation shares with the one before it
is kept in a sparse table of range minima; a prefix finds the left and the right end of
its interval by a binary search each. Blocks of the sorted order are worked on apart;
a prefix that reaches over the edge of a block is put together from its parts.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.words import ranges, text_offsets
from growthlens.session import written

_DIGEST = 16
_PIECES = {
    "prefix": pa.binary(), "parent": pa.binary(), "parent_conv_id": pa.int64(), "block": pa.int64(), "conv_id": pa.int64(), "depth": pa.int64(), "n_convs": pa.int64(),
    "n_children": pa.int64(), "n_leaves": pa.int64(), "shared_words": pa.int64(), "words_before": pa.int64(), "ends": pa.string(),
}
_PIECES_SQL = (
    "prefix binary, parent binary, parent_conv_id long, block long, conv_id long, depth long, n_convs long,"
    " n_children long, n_leaves long, shared_words long, words_before long, ends string"
)


class RangeMinima:
    """Sparse table over the number of turns that neighbours share; ``shared[i]`` lies between rows ``i - 1`` and ``i``."""

    def __init__(self, shared: np.ndarray):
        self.levels, width = [shared], 1
        while 2 * width < len(shared):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def extents(self, rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row that share their first ``depths`` turns with each of ``rows``."""
        left, right = rows.copy(), rows.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level, step = self.levels[k], 1 << k
            at = right + 1
            fits = at < len(level)
            right[fits & (level[np.where(fits, at, 0)] >= depths)] += step
            at = left - step + 1
            fits = at > 0
            left[fits & (level[np.where(fits, at, 0)] >= depths)] -= step
        return left, right


def _shared_turns(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Turns that each row shares with the one before it; row ``i`` has the digests ``keys[first[i]:first[i + 1]]``."""
    sizes = np.diff(first)
    both = np.minimum(sizes[:-1], sizes[1:])
    here = ranges(first[1:-1], both)
    differs = np.flatnonzero((keys[here] != keys[ranges(first[:-2], both)]).any(axis=1))
    rows, at = np.unique(np.repeat(np.arange(len(both)), both)[differs], return_index=True)
    shared = both.copy()
    shared[rows] = here[differs[at]] - first[1:-1][rows]
    return shared


def _digests(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint64).reshape(-1, 2)


def block_nodes(block: int, ids: np.ndarray, keys: np.ndarray, first: np.ndarray, words: np.ndarray, before: int, after: int) -> dict[str, list]:
    """The trie nodes of a block of sorted conversations, or their parts in it.

    ``before`` and ``after`` are the turns shared with the neighbours outside the block,
    -1 at the ends of the whole order. A node that may go on outside has a ``prefix``.
    """
    n, sizes = len(ids), np.diff(first)
    shared = np.concatenate([[before], _shared_turns(keys, first)]) if n > 1 else np.array([before])
    after_each = np.append(shared[1:], after)
    totals = np.concatenate([[0], np.cumsum(words)])

    # Candidates: what a row shares with the one before it, and every longer prefix of it.
    low = np.maximum(shared, 0)
    low[0] = 0
    counts = sizes - low + 1
    rows, depths = np.repeat(np.arange(n), counts), ranges(low, counts)
    left, right = RangeMinima(np.append([-1], shared[1:])).extents(rows, depths)
    own = np.flatnonzero(left == rows)
    node_of = np.cumsum(left == rows) - 1  # right for candidates that are nodes
    place = np.searchsorted(rows * (1 << 32) + depths, left * (1 << 32) + depths)  # each prefix as its first row holds it
    parents = np.where(depths[own] > 0, node_of[place[own - 1]], -1)
    rows, depths, left, right = rows[own], depths[own], left[own], right[own]

    opened = depths > shared[rows]
    common = np.concatenate([[0], np.cumsum(totals[first[:-1] + np.maximum(shared, 0)] - totals[first[:-1]])])
    leaves = np.concatenate([[0], np.cumsum(sizes > after_each)])
    smallest = np.minimum.reduceat(np.append(ids, 0), np.stack([left, right + 1], axis=1).ravel())[::2]
    goes_on = ~opened | ((right == n - 1) & (depths <= after))
    enders = np.concatenate([[0], np.cumsum(np.append(True, (sizes[1:] != sizes[:-1]) | (shared[1:] < sizes[1:])))])  # runs of equal rows
    last_equal = np.searchsorted(enders, enders[left + 1], side="right") - 1
    ends = [",".join(map(str, ids[a:b].tolist())) if sizes[a] == d else "" for a, b, d in zip(left.tolist(), last_equal.tolist(), depths.tolist(), strict=True)]

    names = _prefix_names(keys, first, rows, depths, goes_on)
    return {
        "prefix": names,
        "parent": [names[p] if p >= 0 else None for p in parents.tolist()],
        "parent_conv_id": [None if p < 0 or names[p] else int(smallest[p]) for p in parents.tolist()],
        "block": [block] * len(own),
        "conv_id": smallest,
        "depth": depths,
        "n_convs": right - left + 1,
        "n_children": np.bincount(parents[opened & (parents >= 0)], minlength=len(own)),
        "n_leaves": leaves[right + 1] - leaves[left],
        "shared_words": common[right + 1] - common[left + opened],
        "words_before": totals[first[rows] + np.maximum(depths - 1, 0)] - totals[first[rows]],
        "ends": ends,
    }


def _prefix_names(keys: np.ndarray, first: np.ndarray, rows: np.ndarray, depths: np.ndarray, wanted: np.ndarray) -> list[bytes | None]:
    """A name for each wanted prefix that is the same in every block."""
    names: list[bytes | None] = [None] * len(rows)
    chain, row, done = hashlib.sha256(), -1, 0
    for k in np.flatnonzero(wanted).tolist():
        if rows[k] != row:
            chain, row, done = hashlib.sha256(), rows[k], 0
        chain.update(keys[first[row] + done : first[row] + depths[k]].tobytes())
        done = depths[k]
        names[k] = chain.digest()
    return names


def _sorted_conversations(turns: DataFrame) -> DataFrame:
    """Conversations as turn digests and word counts, sorted, with the block and row where they stand."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * _DIGEST)
    turn = F.when(F.col("position").isNotNull(), F.struct("position", digest.alias("digest"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    rows = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    rows = rows.select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), "")).alias("keys"), F.transform("turns", lambda t: t["words"]).alias("words"))
    ordered = rows.repartitionByRange("keys", "conv_id").sortWithinPartitions("keys", "conv_id")
    return written(ordered.select(F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("row"), "*"), "sorted-conversations")


def _edges(ordered: DataFrame) -> dict[int, tuple[int, int]]:
    """Turns that each block shares with the block before and after it. Reads two rows a block, one block at a time."""
    ends = ordered.groupBy("block").agg(F.min_by("keys", "row").alias("first"), F.max_by("keys", "row").alias("last")).orderBy("block")
    edges, last, previous = {}, b"", None
    for row in ends.toLocalIterator():
        common = -1
        if previous is not None:
            a, b = _digests(bytes(last)), _digests(bytes(row["first"]))
            n = min(len(a), len(b))
            common = int(np.append((a[:n] != b[:n]).any(axis=1), True).argmax())
            edges[previous] = edges[previous][0], common
        edges[row["block"]], last, previous = (common, -1), row["last"], row["block"]
    return edges


def _hashed_ends(pieces: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node which lies in several blocks, read piece by piece in order."""

    def hashes(batches):
        name, state, any_yet = None, hashlib.sha256(), False
        for batch in batches:
            found = []
            for prefix, ends in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if prefix != name:
                    if name is not None:
                        found.append((name, state.hexdigest()))
                    name, state, any_yet = prefix, hashlib.sha256(), False
                if ends:
                    state.update((b"," if any_yet else b"") + ends.encode())
                    any_yet = True
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in found], pa.binary()), pa.array([h for _, h in found], pa.string())], ["prefix", "ends_sha256"])
        if name is not None:
            yield pa.RecordBatch.from_arrays([pa.array([name], pa.binary()), pa.array([state.hexdigest()])], ["prefix", "ends_sha256"])

    return pieces.select("prefix", "block", "ends").repartition("prefix").sortWithinPartitions("prefix", "block").mapInArrow(hashes, "prefix binary, ends_sha256 string")


def conversation_trie(turns: DataFrame) -> DataFrame:
    """One row per node of the trie of all conversations; empty if there are none.

    ``turns`` has ``conv_id`` (an integer), ``position``, ``role`` and ``text``; a
    conversation's turns follow by position, then by content. NULL roles and texts are
    empty, rows without a conversation are left out, and a row without a position says
    only that its conversation exists, so that one without turns can be given.

    A node is a distinct sequence of the first ``depth`` turns; the root has none. It
    has ``conv_id`` (its smallest member, which with ``depth`` names it),
    ``parent_conv_id``, ``n_convs`` (members: conversations that begin with it),
    ``n_children``, ``n_leaves`` (nodes without children below it, itself included),
    ``saved_tokens`` (words of repeated turns in its subtree, which a cache of
    prefixes would save) and ``ends_sha256`` (of the ids of members that end here,
    ascending and joined by commas: equal hashes mean equal members).
    """
    ordered = _sorted_conversations(turns)
    edges = _edges(ordered)

    def nodes(table: pa.Table) -> pa.Table:
        table = table.sort_by("row").combine_chunks()
        block, keys, words = table["block"][0].as_py(), table["keys"].combine_chunks(), table["words"].combine_chunks()
        offsets = text_offsets(keys)
        digests = _digests(keys.buffers()[2].slice(int(offsets[0]), int(offsets[-1] - offsets[0])).to_pybytes() if offsets[-1] > offsets[0] else b"")
        found = block_nodes(block, table["conv_id"].to_numpy(), digests, (offsets - offsets[0]) // _DIGEST, words.flatten().to_numpy().astype(np.int64), *edges[block])
        return pa.table([pa.array(found[name], kind) for name, kind in _PIECES.items()], list(_PIECES))

    pieces = written(ordered.groupBy("block").applyInArrow(nodes, _PIECES_SQL), "trie-pieces")
    measures = ["depth", "n_convs", "n_children", "n_leaves"]
    saved = (F.col("shared_words") - (F.col("n_convs") - 1) * F.col("words_before")).alias("saved_tokens")
    whole = pieces.where("prefix is null").select("parent", "conv_id", "parent_conv_id", *measures, saved, F.sha2("ends", 256).alias("ends_sha256"))
    parts = pieces.where("prefix is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "shared_words")]
    joined = parts.groupBy("prefix", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("words_before").alias("words_before"), *sums)
    joined = written(joined.join(_hashed_ends(parts), "prefix").select("prefix", "parent", "conv_id", *measures, saved, "ends_sha256"), "trie-joined")
    above = joined.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = whole.where("parent is not null").drop("parent_conv_id").unionByName(joined.drop("prefix"))
    found = whole.where("parent is null").unionByName(below.join(above, "parent", "left"))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
