"""Token ids of a corpus as flat binary files that training can memory-map.

A folder holds shards ``ids-<k>.bin`` (unsigned little-endian integers, 16 bits if
the vocabulary fits, else 32), ``docs-<k>.bin`` (for each document its id and the
end of its tokens in the shard, as 64-bit integers) and the table ``shards`` with
each shard's number of tokens before it. Shards follow each other in document order.
"""

from __future__ import annotations

import itertools
import math
import os
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growthlens.llm.subwords import encoder

#: Bytes of text in a shard, about.
SHARD_BYTES = 512 << 20
#: Stands for a NULL id in the files.
NO_ID = -(1 << 63)
SHARDS = "shard int, bits int, n_docs long, n_tokens long"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, given as a URI or an absolute path."""
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents in ascending id order into ``folder``, each closed by ``end_id``.

    Returns one row per shard: ``shard``, ``bits``, ``n_docs``, ``n_tokens`` and
    ``base``, the tokens of all shards before it. Ids are integers; a NULL text is
    empty and gives the end token alone, and repeated ids give one entry each. Documents
    without an id come first. A task writes under a name of its own and renames at the end, so one that runs again
    replaces its shard as a whole.
    """
    spark = docs.sparkSession

    def write(batches):
        first = next(batches, None)
        if first is None:
            return
        shard, own = TaskContext.get().partitionId(), encoder(tokenizer_file)
        bits = 16 if max(own.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 32
        store, path = _store(folder)
        draft = f"{path}/.{shard}-{uuid.uuid4().hex}"
        total, n_docs = 0, 0
        with store.open_output_stream(f"{draft}.ids") as ids_out, store.open_output_stream(f"{draft}.docs") as docs_out:
            for batch in itertools.chain([first], batches):
                keys = batch.column(0).to_numpy().astype("<i8")
                for at, ids, bounds in own.encode(batch.column(1)):
                    tokens = np.insert(ids, bounds[1:], end_id)
                    ends = total + bounds[1:] + np.arange(1, len(bounds))
                    ids_out.write(tokens.astype(f"<u{bits // 8}").tobytes())
                    docs_out.write(np.stack([keys[at : at + len(ends)], ends], axis=1).astype("<i8").tobytes())
                    total, n_docs = int(ends[-1]), n_docs + len(ends)
        store.move(f"{draft}.ids", f"{path}/ids-{shard}.bin")
        store.move(f"{draft}.docs", f"{path}/docs-{shard}.bin")
        yield pa.RecordBatch.from_pylist([{"shard": shard, "bits": bits, "n_docs": n_docs, "n_tokens": total}], pa.schema([("shard", pa.int32()), ("bits", pa.int32()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.col(text_col).alias("text"))
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size / SHARD_BYTES))
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    shards = sorted(ordered.mapInArrow(write, SHARDS).collect())
    bases = itertools.accumulate((s.n_tokens for s in shards), initial=0)
    index = spark.createDataFrame([(*s, base) for s, base in zip(shards, bases, strict=False)], SHARDS + ", base long")
    index.coalesce(1).write.parquet(f"{folder}/shards")
    return spark.read.parquet(f"{folder}/shards")


def mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """A binary file of the folder as an array: memory-mapped if the folder is mounted, else read."""
    store, path = _store(folder)
    file = f"{path}/{name}"
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(file, kind, "r") if os.path.getsize(file) else np.empty(0, kind)
    with store.open_input_file(file) as source:
        return np.frombuffer(source.read(), kind)


def tokens_between(folder: str, name: str, kind: str, low: int, high: int) -> np.ndarray:
    """Some consecutive numbers of a binary file, without reading the rest of it."""
    store, path = _store(folder)
    if isinstance(store, fs.LocalFileSystem):
        return mapped(folder, name, kind)[low:high]
    size = np.dtype(kind).itemsize
    with store.open_input_file(f"{path}/{name}") as source:
        source.seek(low * size)
        return np.frombuffer(source.read((high - low) * size), kind)


def read_token_files(spark, folder: str) -> DataFrame:
    """One row per document of a folder: ``doc_id``, ``start`` (tokens of all documents before it) and ``ids``.

    ``ids`` is binary, unsigned 32-bit little-endian.
    """

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                docs = mapped(folder, f"docs-{row['shard']}.bin", "<i8").reshape(-1, 2)
                starts = np.concatenate([[0], docs[:-1, 1]])
                for i in range(0, len(docs), 500):
                    low, ends, keys = int(starts[i]), docs[i : i + 500, 1], docs[i : i + 500, 0]
                    tokens = tokens_between(folder, f"ids-{row['shard']}.bin", f"<u{row['bits'] // 8}", low, int(ends[-1]))
                    ids = [tokens[a - low : b - low].astype("<u4").tobytes() for a, b in zip(starts[i : i + 500], ends, strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(keys, mask=keys == NO_ID), pa.array(row["base"] + starts[i : i + 500]), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    shards = spark.read.parquet(f"{folder}/shards")
    n = max(1, shards.count())
    return shards.repartition(n, "shard").mapInArrow(read, "doc_id long, start long, ids binary")
