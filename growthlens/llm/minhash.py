"""Near-duplicate documents by b-bit MinHash.

A document's set is its distinct five-word shingles. Minima of some hash functions
give band keys, which bring candidates together. Candidates get a long sketch: the
two lowest bits of the minima of many more functions, packed. Equal values, less
those that agree by chance, estimate similarity. Full sets confirm every link.

Groups of copies are not compared all with all: each member of a bucket is compared
with the bucket's hub, and only members that this leaves in different groups are
compared further.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.llm.words import UNSPACED, mixed, split_words, window_hashes
from growthlens.operators import connected_components
from growthlens.session import written

SHINGLE_WORDS = 5
#: Links hold 75 shared shingles or more per 100 of the union.
SIMILAR_PERCENT = 75
#: A pair at the threshold shares no band with a probability of 5 in a million.
BANDS, ROWS = 45, 5
#: Minima in a sketch; each leaves two bits.
SKETCHED = 1536
BITS = [f"bits{i}" for i in range(2 * SKETCHED // 64)]
_RANDOM = np.random.default_rng(20)
_BAND_FACTORS = _RANDOM.integers(0, 1 << 63, (BANDS, ROWS), np.uint64) | np.uint64(1)


def _functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of ``n`` hash functions."""
    return (_RANDOM.integers(0, 1 << 31, (n, 1), np.uint32) << 1) | 1, _RANDOM.integers(0, 1 << 32, (n, 1), np.uint32)


FOR_BANDS, FOR_SKETCHES = _functions(BANDS * ROWS), _functions(SKETCHED)


def _fewest_equal() -> int:
    """Equal sketch values of a pair at the threshold, a quarter of the others agreeing by chance, less five standard deviations."""
    p = SIMILAR_PERCENT / 100 + (1 - SIMILAR_PERCENT / 100) / 4
    return math.floor(SKETCHED * p - 5 * math.sqrt(SKETCHED * p * (1 - p)))


FEWEST_EQUAL = _fewest_equal()


def shingle_sets(texts: pa.Array):
    """Yield each text's sorted distinct shingle hashes; fewer words than a shingle make one, none make none."""
    for _, words in split_words(texts, UNSPACED):
        hashes = words.hashes()
        for low, high in zip(words.first[:-1], words.first[1:], strict=True):
            size = min(SHINGLE_WORDS, int(high - low))
            yield np.unique(window_hashes(hashes[low:high], size)) if size else np.empty(0, np.uint64)


def minima(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Smallest value of each hash function over a set that isn't empty."""
    factors, shifts = functions
    values = (shingles ^ (shingles >> np.uint64(32))).astype(np.uint32)
    best = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(values), 128):
        np.minimum(best, (values[i : i + 128] * factors + shifts).min(axis=1), out=best)
    return best


def _banded(batches):
    """Size, fingerprint and band keys of each text's set."""
    for batch in batches:
        n = batch.num_rows
        size, digest = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
        least = np.zeros((n, BANDS * ROWS), np.uint32)
        for d, shingles in enumerate(shingle_sets(batch.column(1))):
            size[d] = len(shingles)
            if len(shingles):
                digest[:, d] = shingles.sum(), mixed(shingles).sum()
                least[d] = minima(shingles, FOR_BANDS)
        keys = mixed((least.reshape(n, BANDS, ROWS).astype(np.uint64) * _BAND_FACTORS).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))
        offsets = np.concatenate([[0], np.cumsum(np.where(size > 0, BANDS, 0))]).astype(np.int32)
        keys = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[size > 0].view(np.int64).ravel()))
        columns = [pa.array(x) for x in (size, *digest.view(np.int64))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns, keys], ["id", "n_shingles", "set_a", "set_b", "keys"])


def _sketched(batches):
    """Add the set's size and sketch to each text that has words."""
    for batch in batches:
        size, low = np.zeros(batch.num_rows, np.int64), np.zeros((2, batch.num_rows, SKETCHED), np.uint8)
        for d, shingles in enumerate(shingle_sets(batch.column(1))):
            size[d] = len(shingles)
            if len(shingles):
                least = minima(shingles, FOR_SKETCHES)
                low[:, d] = least & 1, (least >> 1) & 1
        planes = [np.packbits(x, axis=1).view(np.int64) for x in low]
        columns = [pa.array(np.ascontiguousarray(x)) for x in (size, *planes[0].T, *planes[1].T)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["id", "text", "n_shingles", *BITS])


def _confirmed(batches):
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        if not batch.num_rows:
            continue
        left = list(shingle_sets(batch.column(2)))
        _, at, which = np.unique(batch.column(1).to_numpy(zero_copy_only=False), return_index=True, return_inverse=True)
        right = list(shingle_sets(batch.column(3).take(pa.array(at))))
        keep = []
        for a, k in zip(left, which, strict=True):
            b = right[k]
            shared = len(np.intersect1d(a, b, assume_unique=True))
            keep.append(100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared) and shared > 0)
        yield batch.select([0, 1]).filter(pa.array(keep))


def _close(a: str, b: str) -> Column:
    """Whether sizes and sketches of two rows allow the similarity."""
    unlike = [F.col(f"{a}.{x}").bitwiseXOR(F.col(f"{b}.{x}")) for x in BITS]
    half = len(BITS) // 2
    differing = sum((F.bit_count(x.bitwiseOR(y)) for x, y in zip(unlike[:half], unlike[half:], strict=True)), F.lit(0))
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return (100 * F.least(x, y) >= SIMILAR_PERCENT * F.greatest(x, y)) & (differing <= SKETCHED - FEWEST_EQUAL)


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The (a, b) pairs of documents that their whole texts confirm."""
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")
    return written(both.mapInArrow(_confirmed, pairs.schema), "confirmed")


def _seats(members: DataFrame) -> DataFrame:
    """Each member (``id``) with each hub (``hub``) of its buckets, hubs with themselves too.

    The hub is the member that meets most others in all its buckets: in a group of
    edited copies that is the text they come from, to which most of them are close.
    """
    degrees = written(members.groupBy("id").agg(F.sum("n").alias("met")), "degrees")
    hubs = members.join(degrees, "id").groupBy("key").agg(F.max(F.struct("met", "id")).alias("hub"))
    hubs = written(hubs.select("key", F.col("hub.id").alias("hub")), "hubs")
    return written(members.join(hubs, "key").select("hub", "id").distinct(), "seats")


def _with_hubs(seats: DataFrame, facts: DataFrame) -> DataFrame:
    """The pairs of a member and a hub that their sketches allow."""
    both = seats.where("id <> hub").select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct()
    both = both.join(facts.select(F.col("id").alias("a"), F.col("x").alias("xa")), "a")
    both = both.join(facts.select(F.col("id").alias("b"), F.col("x").alias("xb")), "b")
    return written(both.where(_close("xa", "xb")).select("a", "b"), "hub-pairs")


def _between_groups(seats: DataFrame, groups: DataFrame, facts: DataFrame) -> DataFrame:
    """The pairs that share a hub and lie in different groups, but that their sketches allow.

    Only documents outside a hub's largest group look for partners.
    """
    own = seats.join(groups.select(F.col("node").alias("id"), "component"), "id", "left").select("hub", "id", F.coalesce("component", "id").alias("grp"))
    own = written(own, "grouped-seats")
    sizes = own.groupBy("hub", "grp").agg(F.count("*").alias("n"))
    unlike = written(sizes.groupBy("hub").agg(F.max_by("grp", "n").alias("largest"), F.count("*").alias("n")).where("n > 1").drop("n"), "mixed-hubs")
    rows = written(own.join(unlike, "hub").join(facts, "id"), "mixed-members")
    few = rows.where("grp <> largest").select("hub", F.col("id").alias("a"), F.col("grp").alias("ga"), F.col("x").alias("xa"))
    every = rows.select("hub", F.col("id").alias("b"), F.col("grp").alias("gb"), F.col("x").alias("xb"), "largest")
    once = (F.col("a") > F.col("b")) | (F.col("gb") == F.col("largest"))
    pairs = few.join(every, "hub").where((F.col("ga") != F.col("gb")) & once & _close("xa", "xb"))
    return written(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "pairs-between-groups")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links, ``kept`` marks that
    document. NULL and wordless texts have an empty set and link with nothing. Rows
    that repeat an id count as one document that holds all their links. Rows without an
    id link with nothing and are kept; their ``component_id`` is NULL.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    banded = written(texts.mapInArrow(_banded, f"id {kind}, n_shingles long, set_a long, set_b long, keys array<long>"), "bands")

    first = banded.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    first = written(first.where("n > 1").drop("n"), "equal-sets")
    single = written(banded.join(first, ["set_a", "set_b"], "left").select("id", "first_id", F.when(F.coalesce("first_id", "id") == F.col("id"), F.col("keys")).alias("keys")), "singles")
    links = single.where("id <> first_id").select(F.col("id").alias("a"), F.col("first_id").alias("b"))

    keyed = single.select("id", F.explode("keys").alias("key"))
    buckets = written(keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    members = written(keyed.join(buckets.hint("merge"), "key"), "members")
    seats = _seats(members)
    texts = texts.join(seats.select("id").distinct().hint("merge"), "id", "left_semi")
    texts = written(texts.mapInArrow(_sketched, f"id {kind}, text string, n_shingles long, " + ", ".join(f"{x} long" for x in BITS)), "sketches")
    facts = texts.select("id", F.struct("n_shingles", *BITS).alias("x"))

    groups = connected_components(links.unionByName(_confirm(_with_hubs(seats, facts), texts)))
    more = _confirm(_between_groups(seats, groups, facts), texts)
    result = banded.select("id", "n_shingles").join(groups.withColumnRenamed("node", "id"), "id", "left")
    result = result.select("id", "n_shingles", F.coalesce("component", "id").alias("component"))
    if not more.isEmpty():  # groups that turn out to be linked become one
        for end in ("a", "b"):
            own = groups.select(F.col("node").alias(end), "component")
            more = more.join(own, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
        joined = connected_components(more).select(F.col("node").alias("component"), F.col("component").alias("whole"))
        result = result.join(joined, "component", "left").withColumn("component", F.coalesce("whole", "component"))
    component = F.col("component")
    return result.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows, all columns unchanged, of one document of each group of near-duplicates.

    Of rows that repeat an id one stays; rows without an id all stay.
    """
    gone = near_duplicates(docs, id_col, text_col).where("not kept").select(F.col(id_col).alias("_gone"))
    gone = written(gone, "dropped")
    kept = docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")
    repeated = docs.groupBy(F.col(id_col).alias("_again")).agg(F.count("*").alias("_n")).where("_n > 1 and _again is not null").select("_again")
    repeated = written(repeated, "repeated-ids")
    if repeated.isEmpty():
        return kept
    again = kept.join(repeated, kept[id_col] == repeated["_again"], "left_semi")
    one = again.groupBy(F.col(id_col).alias("_again")).agg(F.min_by(F.struct(*again.columns), F.xxhash64(text_col)).alias("_row")).select("_row.*")
    return kept.join(repeated, kept[id_col] == repeated["_again"], "left_anti").unionByName(one)
