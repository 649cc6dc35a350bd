"""Near-duplicate embeddings by tiled comparison in order of principal components.

Unit vectors are turned so that leading coordinates hold most of their length. Two
tiles of vectors are multiplied over leading coordinates first; what the remaining
ones can still add is bounded by the product of their norms, so most pairs are ruled
out early. Tiles too far apart on the first coordinate are never paired. Both bounds
are exact: no pair at the threshold is lost.

Every vector is stored once. The tasks that compare tiles read them from there, so the
number of comparisons grows with the square of the rows, but the disk space does not.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.operators import connected_components
from growthlens.session import written

SIMILARITY = 0.9
TILE_ROWS = 4096
#: Vectors at most that the principal components are fitted to; they decide speed, not results.
FIT_ROWS = 20_000
#: Share of a tile pair below which the remaining candidates are computed one by one.
_SPARSE = 0.01
#: Rows of a tile that are multiplied with another tile at a time.
_STRIP = 512
_SLACK = 1e-9
#: More than single precision can lose in a product of unit vectors.
_SINGLE_SLACK = 1e-4


def usable(vector: str) -> Column:
    """Whether a vector has a direction: not NULL, all components finite and one not 0."""
    v = F.col(vector)
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return v.isNotNull() & ~bad & F.exists(v, lambda x: x != 0)


def _components(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows in their own precision; shorter ones end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width), flat.dtype if flat.dtype.kind == "f" else np.float64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _units(rows: np.ndarray) -> np.ndarray:
    """Unit vectors in double precision."""
    out = rows.astype(np.float64)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt(np.einsum("ij,ij->i", out, out))[:, None]


def _outline(units: np.ndarray, turn: np.ndarray, lead: int) -> np.ndarray:
    """Leading coordinates and the length of the rest. Products of outlines are never below those of the vectors."""
    turned = units @ turn
    rest = np.sqrt(np.einsum("ij,ij->i", turned[:, lead:], turned[:, lead:]))
    return np.column_stack([turned[:, :lead], rest]).astype(np.float32)


def _leading(sample: np.ndarray, turn: np.ndarray, limit: float) -> int:
    """Number of leading coordinates that rule out nearly all pairs of a sample."""
    width, some = sample.shape[1], sample[:1000]
    for eighths in range(1, 8):
        outline = _outline(some, turn, width * eighths // 8)
        if np.mean(outline @ outline.T >= limit) <= _SPARSE / 20 + 1 / len(some):
            return width * eighths // 8
    return width


def _linked(a: np.ndarray, b: np.ndarray, outline_a: np.ndarray, outline_b: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of the rows of two tiles whose cosine reaches the limit, ordered by the first."""
    found = []
    for start in range(0, len(a), _STRIP):
        near = np.flatnonzero(outline_a[start : start + _STRIP] @ outline_b.T >= limit - _SINGLE_SLACK)
        if len(near) <= _SPARSE * _STRIP * len(b):
            i, j = np.divmod(near, len(b))
            i += start
            keep = np.einsum("ij,ij->i", a[i], b[j]) >= limit
            i, j = i[keep], j[keep]
        else:
            i, j = np.nonzero(a[start : start + _STRIP] @ b.T >= limit)
            i += start
        found.append((i, j))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def _smallest_reachable(i: np.ndarray, j: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give the ids of linked rows, in place, the smallest id that links reach within two tiles."""
    order = np.argsort(j, kind="stable")
    rows, row_at = np.unique(i, return_index=True)
    cols, col_at = np.unique(j[order], return_index=True)
    while True:
        new = np.minimum(left[rows], np.minimum.reduceat(right[j], row_at))
        changed = (new != left[rows]).any()
        left[rows] = new
        new = np.minimum(right[cols], np.minimum.reduceat(left[i[order]], col_at))
        if not changed and (new == right[cols]).all():
            return
        right[cols] = new


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", limit: float = SIMILARITY) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link at a cosine of ``limit`` or more, in double precision. ``n_links``
    counts the other vectors linked directly, ``component_id`` is the smallest id
    reachable over links, ``kept`` marks that vector. Vectors that are NULL, zero or
    hold a NULL or non-finite component link with nothing; shorter vectors count as
    filled up with zeros. Ids are integers; rows that repeat an id each count as a
    vector and get the id's links together.
    """
    spark = vectors.sparkSession
    every = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    rows = every.where(usable("v"))
    n, width = rows.agg(F.count("*"), F.max(F.size("v"))).first()
    result = every.select("id")
    if not n:
        return result.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1, FIT_ROWS / n) * (1 << 30))).select("v").toArrow()["v"].combine_chunks()
    sample = _units(_components(picked, width)) if len(picked) else np.eye(width)
    turn = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    lead = _leading(sample, turn, limit)
    tiles = math.ceil(n / TILE_ROWS)
    bounds = np.quantile(sample @ turn[:, 0], np.arange(1, tiles) / tiles)

    def assign(batches):
        for batch in batches:
            first = _units(_components(batch.column(1), width)) @ turn[:, 0]
            low, high = (np.searchsorted(bounds, first, side) for side in ("left", "right"))
            tile = low + batch.column(0).to_numpy() % (high - low + 1)  # equal values over all tiles they fill
            yield pa.RecordBatch.from_arrays([pa.array(tile), *batch.columns, pa.array(first)], ["tile", "id", "v", "first"])

    def gather(batches):
        tile, held, size = None, [], 0
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                for k in range(a, b, TILE_ROWS):
                    piece = batch.slice(k, min(b - k, TILE_ROWS))
                    if held and (numbers[k] != tile or size + len(piece) > TILE_ROWS):
                        yield _tile_row(held, width)
                        held, size = [], 0
                    tile, size = numbers[k], size + len(piece)
                    held.append(piece)
        if held:
            yield _tile_row(held, width)

    placed = rows.mapInArrow(assign, f"tile long, id long, v {rows.schema['v'].dataType.simpleString()}, first double")
    placed = placed.repartition(tiles, "tile").sortWithinPartitions("tile")
    blocks = written(placed.mapInArrow(gather, "low double, high double, ids binary, data binary").withColumn("block", F.monotonically_increasing_id()), "tiles")
    extent = sorted(blocks.select("low", "high", "block").collect())
    reach = math.sqrt(max(0, 2 - 2 * limit)) + _SLACK
    lows = np.array([x.low for x in extent])
    last = np.searchsorted(lows, [x.high + reach for x in extent], side="right") - 1
    order = spark.createDataFrame([(x.block, k, int(last[k])) for k, x in enumerate(extent)], "block long, place int, last int")
    ordered = blocks.join(F.broadcast(order), "block")
    sides = [ordered.select(F.col("place").alias(s), F.col("last").alias(f"last_{s}"), F.col("ids").alias(f"ids_{s}"), F.col("data").alias(f"data_{s}")) for s in "ab"]
    # Each task reads its two groups of tiles from storage; a join by key would first write a copy of a tile for every pair.
    pairs = sides[0].join(sides[1].hint("shuffle_replicate_nl"), F.expr("a <= b and b <= last_a"))
    pairs = pairs.select("a", "b", "ids_a", "data_a", "ids_b", "data_b")

    def opened(row: dict, side: str) -> tuple[np.ndarray, np.ndarray]:
        ids = np.frombuffer(row[f"ids_{side}"], np.int64)
        data = row[f"data_{side}"]
        units = _units(np.frombuffer(data, f"f{len(data) // (len(ids) * width)}").reshape(-1, width))
        return units, _outline(units, turn, lead)

    def compare(batches):
        place, a, known = None, None, {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["a"] != place:
                    place, a = row["a"], opened(row, "a")
                b = a if row["b"] == place else opened(row, "b")
                i, j = _linked(a[0], b[0], a[1], b[1], limit)
                if row["b"] == place:
                    i, j = i[i != j], j[i != j]
                if not len(i):
                    continue
                for s in "ab":  # ids, the smallest id known to be reachable, and links of each row
                    if row[s] not in known:
                        ids = np.frombuffer(row[f"ids_{s}"], np.int64)
                        known[row[s]] = ids, ids.copy(), np.zeros(len(ids), np.int64)
                touched = {row[s]: known[row[s]] for s in "ab"}
                before = np.concatenate([labels for _, labels, _ in touched.values()])
                _smallest_reachable(i, j, known[row["a"]][1], known[row["b"]][1])
                after = np.concatenate([labels for _, labels, _ in touched.values()])
                known[row["a"]][2][:] += np.bincount(i, minlength=len(a[0]))
                if row["b"] != place:
                    known[row["b"]][2][:] += np.bincount(j, minlength=len(b[0]))
                # A label that gives way to a smaller one stays linked to it.
                moved = np.unique(np.stack([before, after], axis=1)[before != after], axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(moved[:, 0]), pa.array(moved[:, 1]), pa.array(np.zeros(len(moved), np.int64))], ["id", "label", "n"])
        for ids, _, counts in known.values():
            has = counts > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[has]), pa.array(ids[has]), pa.array(counts[has])], ["id", "label", "n"])

    links = written(pairs.mapInArrow(compare, "id long, label long, n long"), "links")
    groups = connected_components(links.select("id", "label")).withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    component = F.coalesce("component", "id")
    joined = result.join(counts, "id", "left").join(groups, "id", "left")
    return joined.select(F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def _tile_row(pieces: list[pa.RecordBatch], width: int) -> pa.RecordBatch:
    rows = pa.Table.from_batches(pieces).combine_chunks()
    ids, first = rows["id"].to_numpy().astype(np.int64), rows["first"].to_numpy()
    data = _components(rows["v"].combine_chunks(), width)
    columns = [pa.array([first.min()]), pa.array([first.max()]), pa.array([ids.tobytes()], pa.binary()), pa.array([data.tobytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["low", "high", "ids", "data"])
