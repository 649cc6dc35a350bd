"""Document quality by co-training on two views.

One classifier sees the text: its shape and telling words. The other sees the page's
metadata: source, language and size. Over some rounds each labels, for the other,
all unlabelled documents of the corpus that it is sure of. What these teach is summed
up on Spark, so only sums of a fixed size reach the driver. Both views are then
calibrated together on labelled documents that neither has seen, and the combination
scores every document.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.words import ALPHANUMERIC, plain, split_words, text_offsets
from growthlens.session import written

#: Labelled documents that the classifiers are fitted to at most, about.
FIT_ROWS = 6_000
ROUNDS = 3
#: Probability from which on a view's label is passed to the other view.
SURE = 0.98
BUCKETS, TELLING = 1 << 16, 256
_SHAPES = [np.isin(np.arange(256), list(chars)) for chars in (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:", b"|", b"#$%&*+=@^_~<>{}[]\\/", b"\n", b" ")]
_META = 96
#: Words among which repeated ones are counted.
STRETCH = 1_000


@dataclass
class Linear:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(((x - self.mean) / self.scale) @ self.weights[1:] + self.weights[0], -30, 30)

    def lesson(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """What rows teach these weights: their number, the slope of their likelihood and a bound on its curvature, in a row."""
        z = np.concatenate([np.ones((len(x), 1)), (x - self.mean) / self.scale], axis=1)
        p = 1 / (1 + np.exp(-self.logit(x)))
        return np.concatenate([[len(x)], z.T @ (y - p), (z.T @ z / 4).ravel()])

    def taught(self, own: np.ndarray, other: np.ndarray) -> Linear:
        """One step up the likelihood of labelled rows and of those that the other view labelled, which together weigh no more.

        The curvature is an upper bound, so the step can't overshoot.
        """
        sums, n = own + other * min(1.0, own[0] / max(1.0, other[0])), len(self.weights)
        penalty = _penalty(n)
        step = np.linalg.solve(sums[n + 1 :].reshape(n, n) + np.diag(penalty), sums[1 : n + 1] - penalty * self.weights)
        return Linear(self.mean, self.scale, self.weights + step)


def _penalty(n: int, ridge: float = 3.0) -> np.ndarray:
    return np.concatenate([[1e-3], np.full(n - 1, ridge)])


def fit_linear(x: np.ndarray, y: np.ndarray) -> Linear:
    mean, scale = x.mean(axis=0), x.std(axis=0) + 0.02
    z = np.concatenate([np.ones((len(x), 1)), (x - mean) / scale], axis=1)
    weights, penalty = np.zeros(z.shape[1]), _penalty(z.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(z @ weights, -30, 30)))
        gradient = z.T @ (y - p) - penalty * weights
        curvature = (z * (p * (1 - p) + 1e-4)[:, None]).T @ z + np.diag(penalty)
        weights = weights + np.linalg.solve(curvature, gradient)
    return Linear(mean, scale, weights)


@dataclass
class QualityModel:
    #: Place of each telling word bucket among the text features, else -1.
    places: np.ndarray
    text: Linear
    meta: Linear
    both: Linear

    def score(self, shapes: np.ndarray, telling: np.ndarray, meta: np.ndarray) -> np.ndarray:
        views = np.stack([self.text.logit(np.concatenate([shapes, telling], axis=1)), self.meta.logit(meta)], axis=1)
        return 1 / (1 + np.exp(-self.both.logit(views)))


def _distinct_share(words: np.ndarray) -> float:
    """Share of distinct words in stretches of ``STRETCH`` words, over the whole text, so that long texts compare with short ones."""
    return sum(len(np.unique(words[k : k + STRETCH])) for k in range(0, len(words), STRETCH)) / len(words)


def text_features(texts: pa.Array):
    """Yield (shape features, word buckets, first word of each text) for runs of texts."""
    texts = plain(texts)
    offsets, whole = text_offsets(texts), texts.buffers()[2]
    for first, words in split_words(texts, ALPHANUMERIC):
        n, hashes = len(words.first) - 1, words.hashes()
        shapes = np.zeros((n, len(_SHAPES) + 4))
        for d in range(n):
            low, high = int(offsets[first + d]), int(offsets[first + d + 1])
            own = hashes[words.first[d] : words.first[d + 1]]
            if high > low:
                counts = np.bincount(np.frombuffer(whole.slice(low, high - low).to_pybytes(), np.uint8), minlength=256)
                shapes[d, : len(_SHAPES)] = [counts[s].sum() / (high - low) for s in _SHAPES]
            if len(own):
                repeats = float((own[1:] == own[:-1]).mean()) if len(own) > 1 else 0.0
                shapes[d, len(_SHAPES) :] = np.log1p(len(own)), repeats, _distinct_share(own), (high - low) / len(own) / 10
        yield shapes, (hashes % np.uint64(BUCKETS)).astype(np.int64), words.first


def meta_features(source: list, lang: list, sizes: np.ndarray) -> np.ndarray:
    """Source, language and size class of each page as indicators."""
    out = np.zeros((len(sizes), _META))
    for d, (s, g, n) in enumerate(zip(source, lang, sizes, strict=True)):
        out[d, zlib.crc32(str(s).encode()) % 64] = 1
        out[d, 64 + zlib.crc32(str(g).encode()) % 16] = 1
        out[d, 80 + min(15, int(n).bit_length())] = 1
    return out


def _telling(buckets: np.ndarray, first: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether each text has a word of each telling bucket."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = places[buckets]
    out = np.zeros((len(first) - 1, int(places.max(initial=-1)) + 1))
    out[row[place >= 0], place[place >= 0]] = 1
    return out


def _batch_features(batch: pa.RecordBatch):
    """Features of rows of (text, source, lang), run by run."""
    sizes, at = np.diff(text_offsets(plain(batch.column(0)))), 0
    source, lang = batch.column(1).to_pylist(), batch.column(2).to_pylist()
    for shapes, buckets, first in text_features(batch.column(0)):
        end = at + len(shapes)
        yield shapes, buckets, first, meta_features(source[at:end], lang[at:end], sizes[at:end])
        at = end


def _view(docs: DataFrame, text_col: str, source_col: str, lang_col: str) -> list:
    return [F.col(text_col).alias("text"), F.col(source_col).cast("string").alias("source"), F.col(lang_col).cast("string").alias("lang")]


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> QualityModel | None:
    """Learn from ``labels`` (id, ``good`` 0 or 1), about ``FIT_ROWS`` of them at most, and from every other document.

    A label given twice counts as the worse one; of rows that repeat a labelled id one is
    taken. Returns None, a model that keeps all, if the labels lack one of the two classes.
    """
    known = labels.where(F.col("good").isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.min(F.col("good").cast("int")).alias("good"))
    share = int(min(1, FIT_ROWS / max(1, known.count())) * (1 << 30))
    chosen = F.broadcast(known.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < share))
    rows = docs.select(*_view(docs, text_col, source_col, lang_col), F.col(id_col).alias("_id"))
    labelled = rows.join(chosen, "_id").groupBy("_id", "good").agg(F.min(F.struct("text", "source", "lang")).alias("row")).select("row.*", "good")

    def describe(batches):
        for batch in batches:
            at = 0
            for shapes, buckets, first, meta in _batch_features(batch):
                used = [np.unique(buckets[a:b]).astype(np.uint16).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                columns = [batch.column(3).slice(at, len(used)), pa.array([x.tobytes() for x in shapes]), pa.array(used), pa.array([x.tobytes() for x in meta])]
                yield pa.RecordBatch.from_arrays(columns, ["good", "shapes", "buckets", "meta"])
                at += len(used)

    found = labelled.mapInArrow(describe, "good int, shapes binary, buckets binary, meta binary").toArrow()
    good = np.array(found["good"].to_pylist())
    if not ((good == 1).any() and (good == 0).any()):
        return None
    shapes, meta = (np.array([np.frombuffer(x) for x in found[c].to_pylist()]) for c in ("shapes", "meta"))
    buckets = [np.frombuffer(x, np.uint16) for x in found["buckets"].to_pylist()]
    apart = np.array([zlib.crc32(x) % 5 == 0 for x in found["shapes"].to_pylist()])
    places = _choose_buckets([b for b, g, a in zip(buckets, good, apart, strict=True) if g == 1 and not a], [b for b, g, a in zip(buckets, good, apart, strict=True) if g == 0 and not a])
    telling = np.zeros((len(good), int(places.max()) + 1))
    for d, own in enumerate(buckets):
        hit = places[own]
        telling[d, hit[hit >= 0]] = 1
    views = [np.concatenate([shapes, telling], axis=1), meta]
    others = rows.join(chosen, "_id", "left_anti").select("text", "source", "lang")
    fitted = _co_train([x[~apart] for x in views], good[~apart], written(_packed(others, places), "page-features"))
    logits = np.stack([m.logit(x) for m, x in zip(fitted, views, strict=True)], axis=1)
    own = apart if len(set(good[apart])) == 2 else np.ones(len(good), bool)
    return QualityModel(places, *fitted, fit_linear(logits[own], good[own]))


def _choose_buckets(good: list[np.ndarray], bad: list[np.ndarray]) -> np.ndarray:
    """Places for the word buckets whose shares of good and bad texts differ most surely."""
    seen = [np.bincount(np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64), minlength=BUCKETS) for x in (good, bad)]
    n = [max(1, len(good)), max(1, len(bad))]
    p = (seen[0] + seen[1]) / sum(n)
    surely = np.abs(seen[0] / n[0] - seen[1] / n[1]) / np.sqrt(p * (1 - p) * (1 / n[0] + 1 / n[1]) + 1e-6)
    places = np.full(BUCKETS, -1)
    places[np.argsort(-surely, kind="stable")[:TELLING]] = np.arange(TELLING)
    return places


def _packed(rows: DataFrame, places: np.ndarray) -> DataFrame:
    """Both views of rows of (text, source, lang), under a hundred bytes each."""
    shared = rows.sparkSession.sparkContext.broadcast(places)

    def pack(batches):
        for batch in batches:
            for shapes, buckets, first, meta in _batch_features(batch):
                flags = np.concatenate([_telling(buckets, first, shared.value), meta], axis=1)
                packed = np.concatenate([shapes.astype("<f4").view(np.uint8), np.packbits(flags.astype(bool), axis=1)], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in packed], pa.binary())], ["views"])

    return rows.mapInArrow(pack, "views binary")


def _unpacked(column: pa.Array) -> list[np.ndarray]:
    packed = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    head = 4 * (len(_SHAPES) + 4)
    shapes, flags = np.ascontiguousarray(packed[:, :head]).view("<f4"), np.unpackbits(packed[:, head:], axis=1)
    return [np.concatenate([shapes, flags[:, :-_META]], axis=1, dtype=float), flags[:, -_META:].astype(float)]


def _summed(parts: DataFrame) -> np.ndarray:
    """Sum of rows that each hold an array of the same length; a few tasks add up what all others found."""

    def add(batches):
        total = sum(np.frombuffer(x) for batch in batches for x in batch.column(0).to_pylist())
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    found = parts.repartition(8).mapInArrow(add, "sums binary").toArrow()
    return sum((np.frombuffer(x) for x in found["sums"].to_pylist()), np.zeros(1))


def _lessons(pages: DataFrame, models: list[Linear]) -> list[np.ndarray]:
    """What each view learns from all pages that the other one is sure of."""
    shared = pages.sparkSession.sparkContext.broadcast(models)

    def teach(batches):
        total = [0.0, 0.0]
        for batch in batches:
            views = _unpacked(batch.column(0)) if batch.num_rows else []
            for k, x in enumerate(views):
                p = 1 / (1 + np.exp(-shared.value[k].logit(x)))
                sure = (p >= SURE) | (p <= 1 - SURE)
                total[1 - k] = total[1 - k] + shared.value[1 - k].lesson(views[1 - k][sure], p[sure] > 0.5)
        if np.ndim(total[0]):
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(total).tobytes()], pa.binary())], ["sums"])

    sums, sizes = _summed(pages.mapInArrow(teach, "sums binary")), [1 + n + n * n for n in (len(m.weights) for m in models)]
    sums = sums if len(sums) > 1 else np.zeros(sum(sizes))
    return [sums[: sizes[0]], sums[sizes[0] :]]


def _co_train(views: list[np.ndarray], good: np.ndarray, pages: DataFrame) -> list[Linear]:
    """A classifier per view, fitted to the labelled rows; each round a view learns from what the other is sure of."""
    models = [fit_linear(x, good) for x in views]
    for _ in range(ROUNDS - 1):
        lessons = _lessons(pages, models)
        models = [m.taught(m.lesson(x, good), other) for m, x, other in zip(models, views, lessons, strict=True)]
    return models


def _scores(batch: pa.RecordBatch, model: QualityModel | None) -> np.ndarray:
    if model is None:
        return np.ones(batch.num_rows)
    parts = [model.score(shapes, _telling(buckets, first, model.places), meta) for shapes, buckets, first, meta in _batch_features(batch)]
    return np.concatenate([np.zeros(0), *parts])


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """One row per document: id, ``score`` (probability of good quality) and ``kept`` (it reaches the threshold).

    NULL texts count as empty, NULL metadata as a value of its own. Rows that repeat an
    id are scored each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(3), pa.array(_scores(batch, shared.value))], ["id", "score"])

    rows = docs.select(*_view(docs, text_col, source_col, lang_col), F.col(id_col).alias("id"))
    found = rows.mapInArrow(score, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, score double")
    return found.withColumn("kept", F.col("score") >= threshold)


def keep_good(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5, text_col: str = "text", source_col: str = "source", lang_col: str = "lang") -> DataFrame:
    """The rows, all columns unchanged, of documents that reach the threshold."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), [docs.columns.index(c) for c in (text_col, source_col, lang_col)]

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.select(at), shared.value) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
