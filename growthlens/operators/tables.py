"""Table maintenance: idempotent upserts, child replacement, snapshot commits.

Plain Parquet has no MERGE and Spark cannot overwrite a path it is reading,
so every commit writes a new snapshot folder ``v<n>`` next to the older ones.
A snapshot counts only once its ``_SUCCESS`` marker exists, so a failed write
or a broken rule leaves the previous snapshot current.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from growthlens.operators.core import current_version


def align(df: DataFrame, columns: Sequence[str], types: dict[str, str] | None = None) -> DataFrame:
    """Columns in the given order: missing ones as NULL, extra ones dropped."""
    types = types or {}
    have = set(df.columns)
    return df.select(*[F.col(c) if c in have else F.lit(None).cast(types.get(c, "string")).alias(c) for c in columns])


def upsert(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace whole rows of ``target`` whose key is in ``batch``; add new keys.

    The batch is first reduced to one row per key.  New batch columns are
    added (older rows get NULL); target columns the batch lacks stay, NULL
    for the new rows.  Re-applying the same batch changes nothing.
    """
    batch = batch.dropDuplicates(list(keys))
    if target is None:
        return batch
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def merge_latest(target: DataFrame | None, batch: DataFrame, key: str | Sequence[str], update_col: str | None = None) -> DataFrame:
    """Merge landed rows into a current-version table: the newest version wins.

    Current version is a maximum under a total order (landed time, update
    time, then every scalar column), so merging is associative, commutative
    and idempotent: replays, out-of-order batches and restarts all converge
    on the result of one load of every row.
    """
    both = batch if target is None else target.unionByName(batch, allowMissingColumns=True)
    return current_version(both, key, update_col)


def replace_children(target: DataFrame | None, parents: DataFrame, children: DataFrame, parent_key: str) -> DataFrame:
    """Drop every child row of the given parents, then add the new children.

    Children that disappeared from a parent therefore disappear here too.
    """
    if target is None:
        return children
    kept = target.join(parents.select(parent_key).distinct(), parent_key, "left_anti")
    return kept.unionByName(children, allowMissingColumns=True)


class BlockedCommit(RuntimeError):
    """A table broke a rule that must hold; its last snapshot stays current."""


class SnapshotStore:
    """Tables stored as numbered Parquet snapshots under ``root``.

    A snapshot holds a whole table or, in folders ``part=<value>``, only those parts
    of it that changed; the parts it lacks are read from the snapshots before it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark._jsc.hadoopConfiguration()
        self._fs = self._path_cls(self.root).getFileSystem(conf)

    def _folders(self, path: str) -> list[str]:
        base = self._path_cls(path)
        return [st.getPath().getName() for st in self._fs.listStatus(base) if st.isDirectory()] if self._fs.exists(base) else []

    def _begun(self, name: str) -> list[int]:
        """Numbers of all snapshots, also of those that a stopped run left unfinished."""
        return sorted(int(n[1:]) for n in self._folders(f"{self.root}/{name}") if n.startswith("v") and n[1:].isdigit())

    def _versions(self, name: str) -> list[int]:
        return [v for v in self._begun(name) if self._fs.exists(self._path_cls(f"{self.root}/{name}/v{v}/_SUCCESS"))]

    def _current(self, name: str) -> dict[str, str]:
        """Folder of each current part; a table without parts has one, named ``""``."""
        found: dict[str, str] = {}
        for v in reversed(self._versions(name)):
            path = f"{self.root}/{name}/v{v}"
            parts = [n for n in self._folders(path) if n.startswith("part=")]
            if not parts:
                return found or {"": path}
            for part in parts:
                found.setdefault(part.removeprefix("part="), f"{path}/{part}")
        return found

    def parts(self, name: str) -> list[str]:
        return [part for part in self._current(name) if part]

    def has_parts(self, name: str) -> bool:
        return "" not in self._current(name)

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def read(self, name: str, parts: Iterable[str] | None = None) -> DataFrame | None:
        """The current table, or only some parts of it; None if it was never committed."""
        current = self._current(name)
        if not current:
            return None
        schema = self.spark.read.parquet(*current.values()).schema
        chosen = [path for part, path in current.items() if parts is None or part in set(parts)]
        return self.spark.read.schema(schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], schema)

    def commit(self, name: str, df: DataFrame, part: Column | None = None, touched: Iterable[str] = (), rules: dict[str, str] | None = None) -> DataFrame:
        """Write ``df`` as the next snapshot and return a reader of the table.

        With ``part``, a text column, only the parts in ``df`` and those named in
        ``touched`` are replaced; the files of all others stay as they are. Rows that
        meet one of ``rules`` (SQL conditions by name) are counted while they are written; if there are any, the
        snapshot is never completed and ``BlockedCommit`` is raised.
        """
        path = f"{self.root}/{name}/v{max(self._begun(name), default=0) + 1}"
        seen = Observation()
        if rules:
            df = df.observe(seen, *[F.count_if(F.expr(broken)).alias(rule) for rule, broken in rules.items()])
        writer = (df if part is None else df.withColumn("part", part)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer = writer.option("compression", "zstd")  # snapshots are kept and read often
        (writer if part is None else writer.partitionBy("part")).mode("errorifexists").parquet(path)
        if rules and any(seen.get.values()):
            raise BlockedCommit(f"{name}: {', '.join(f'{n} rows with {rule}' for rule, n in seen.get.items() if n)}")
        for emptied in touched:
            self._fs.mkdirs(self._path_cls(f"{path}/part={emptied}"))
        self._fs.create(self._path_cls(f"{path}/_SUCCESS")).close()
        return self.read(name)

    def tables(self) -> list[str]:
        return sorted(name for name in self._folders(self.root) if self.exists(name))
