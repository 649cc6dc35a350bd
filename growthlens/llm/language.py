"""Language identification by nearest centroid over character n-grams.

A text becomes a unit vector of TF-IDF weights of its hashed three-byte n-grams.
Each language has several centroids, found by spherical k-means, so that one
language may hold unlike kinds of text. The closest centroid by cosine names the
language; a text too far from it is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.words import plain, text_offsets

UNKNOWN = "und"
BUCKETS = 4096
CENTROIDS = 4
#: Labelled texts per language that the clustering reads at most; document frequencies cover all.
FIT_ROWS = 500
#: N-grams from which on the full distance limit holds. Cosines of shorter texts fall with the root of their length, and so does the limit.
ENOUGH_NGRAMS = 256
_GROUP = 64
#: Letters keep their lower-case byte, all else becomes a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0x80 else 32 for b in range(256))


@dataclass
class LanguageModel:
    idf: np.ndarray
    centroids: np.ndarray
    #: Language of each centroid, and the cosine below which a text is rejected.
    names: list[str]
    floors: np.ndarray

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Centroid, cosine and rejection of each row of n-gram counts."""
        cosines = _unit(counts * self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.clip(cosines[np.arange(len(best)), best], 0, 1)
        return best, score, score < self.floors[best] * np.sqrt(np.minimum(1, counts.sum(axis=1) / ENOUGH_NGRAMS))


def _unit(rows: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    return rows / np.where(norms > 0, norms, 1)[:, None]


def ngram_counts(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first text, n-gram counts, whether each text has a letter) for groups of texts."""
    texts = plain(texts)
    offsets, whole = text_offsets(texts), texts.buffers()[2]
    for i in range(0, len(texts), _GROUP):
        bounds = offsets[i : i + _GROUP + 1]
        n = len(bounds) - 1
        counts = np.zeros((n, BUCKETS), np.float32)
        letters = np.zeros(n, bool)
        for d in range(n):
            low, high = int(bounds[d]), int(bounds[d + 1])
            if high > low:
                data = _letters(whole.slice(low, high - low).to_pybytes())
                letters[d] = _has_letter(data, whole, low, high)
                if len(data) < 3:
                    continue
                code = data[:-2].astype(np.uint32)
                code *= np.uint32(0x9E3779B1)
                code ^= data[1:-1] * np.uint32(0x85EBCA6B)
                code += data[2:] * np.uint32(0xC2B2AE35)
                counts[d] = np.bincount((code ^ (code >> np.uint32(15))) % np.uint32(BUCKETS), minlength=BUCKETS)
        yield i, counts, letters


def _letters(text: bytes) -> np.ndarray:
    """Lower-case letters with one space between, before and after words."""
    data = np.frombuffer(b" " + text.translate(_LETTERS) + b" ", np.uint8)
    space = data == 32
    data = data[np.append(~(space[:-1] & space[1:]), True)]
    capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1  # accented capitals of western Europe
    data[capital] += 0x20
    return data


def _has_letter(data: np.ndarray, whole: pa.Buffer, low: int, high: int) -> bool:
    if ((data >= 97) & (data <= 122)).any():
        return True
    return bool((data >= 0x80).any()) and any(map(str.isalpha, whole.slice(low, high - low).to_pybytes().decode()))


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn from texts with a language; rows without either are passed over.

    Document frequencies count every labelled text. The centroids come from up to
    ``FIT_ROWS`` texts per language, chosen by a hash of the id. Without any
    labelled text the model knows no language and predicts ``und`` for all.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where("text is not null and lang is not null")
    frequency = np.zeros(BUCKETS)
    for bucket, n in rows.select("text").mapInArrow(_document_frequency, "bucket int, n long").groupBy("bucket").sum("n").collect():
        frequency[bucket] = n
    sizes = {lang: n for lang, n in rows.groupBy("lang").count().collect()}
    idf = np.log((1 + sum(sizes.values())) / (1 + frequency)).astype(np.float32) + 1
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, FIT_ROWS / n))]) if sizes else F.lit(None)
    picked = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)) if sizes else rows
    by_lang: dict[str, list] = {}
    for lang, counts in picked.select("lang", "text").mapInArrow(_count_rows, "lang string, counts binary").collect():
        by_lang.setdefault(lang, []).append(np.frombuffer(counts, np.float32))
    names, centroids = [], [np.zeros((0, BUCKETS), np.float32)]
    for lang in sorted(by_lang):
        own = _clusters(_unit(np.array(by_lang[lang], np.float32) * idf))
        names += [lang] * len(own)
        centroids.append(own)
    found = np.concatenate(centroids)
    return LanguageModel(idf, found, names, _floors(by_lang, idf, found, names))


def _floors(by_lang: dict[str, list], idf: np.ndarray, centroids: np.ndarray, names: list[str]) -> np.ndarray:
    """Cosine below which each centroid rejects a text.

    Each language in turn stands for one that the others have not learnt. The limit lies
    halfway between its texts and a language's own ones, and never above the latter.
    """
    own, foreign = dict.fromkeys(names, 0.0), dict.fromkeys(names, 0.0)
    for lang, counts in by_lang.items():
        cosines = _unit(np.array(counts, np.float32) * idf) @ centroids.T
        for other in own:
            reach = cosines[:, [name == other for name in names]].max(axis=1)
            if other == lang:
                own[lang] = float(np.quantile(reach, 0.01))
            else:
                foreign[other] = max(foreign[other], float(np.quantile(reach, 0.99)))
    return np.array([min(own[name], (own[name] + foreign[name]) / 2) for name in names])


def _clusters(vectors: np.ndarray, steps: int = 12) -> np.ndarray:
    """Spherical k-means, begun at the mean and then at the vectors farthest from the centroids so far."""
    centroids = _unit(vectors.mean(axis=0, keepdims=True))
    while len(centroids) < min(CENTROIDS, len(vectors)):
        far = (vectors @ centroids.T).max(axis=1).argmin()
        centroids = np.concatenate([centroids, vectors[far : far + 1]])
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        used = [k for k in range(len(centroids)) if (nearest == k).any()]
        centroids = _unit(np.array([vectors[nearest == k].mean(axis=0) for k in used]))
    return centroids


def _document_frequency(batches):
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, counts, _ in ngram_counts(batch.column(0)):
            total += (counts > 0).sum(axis=0)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "n"])


def _count_rows(batches):
    for batch in batches:
        for i, counts, _ in ngram_counts(batch.column(1)):
            packed = [x.tobytes() for x in counts.astype(np.float32)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, len(packed)), pa.array(packed, pa.binary())], ["lang", "counts"])


def _predictions(texts: pa.Array, model: LanguageModel) -> tuple[pa.Array, pa.Array, pa.Array]:
    names = np.array([*model.names, UNKNOWN], object)
    chosen, scores, rejected = [np.zeros(0, object)], [np.zeros(0)], [np.zeros(0, bool)]
    for _, counts, letters in ngram_counts(texts):
        if model.names:
            best, score, far = model.predict(counts)
        else:
            best, score, far = np.full(len(letters), -1), np.zeros(len(letters)), letters
        chosen.append(names[np.where(letters, best, -1)])
        scores.append(np.where(letters, score, 0).astype(float))
        rejected.append(far | ~letters)
    return pa.array(np.concatenate(chosen), pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(rejected))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A text that is NULL or has no letter is ``und``, scores 0 and is rejected. A
    text far from every centroid keeps its closest language but is rejected. Ties
    go to the language first in the alphabet; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), *_predictions(batch.column(1), shared.value)], ["id", "lang_pred", "score", "rejected"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows, all columns unchanged, whose text has an accepted language."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def keep(batches):
        for batch in batches:
            rejected = _predictions(batch.column(at), shared.value)[2]
            yield batch.filter(pa.compute.invert(rejected))

    return docs.mapInArrow(keep, docs.schema)
