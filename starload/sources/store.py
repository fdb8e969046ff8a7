"""The warehouse's own tables: Parquet snapshots that are never overwritten in place.

Parquet has no ``MERGE``, and overwriting a folder that the same query reads
destroys it halfway. So every table is a folder of numbered segments:

* ``replace`` writes a new *base* segment beside the old ones;
* ``append`` writes a new *add* segment holding only the new rows.

A segment counts once Spark's job commit has written its ``_SUCCESS`` file, and
a table is its newest committed base plus every committed add after it.

A large keyed table can instead be kept in *buckets*, folders that each hold a
fixed range of its key. Every write is a new *generation* holding whole
buckets, and a bucket's contents are its folder in the newest committed
generation that has it. A merge then rewrites only the buckets its keys fall
in, in one job, and leaves every other bucket where it is. A
failed or interrupted write leaves an uncommitted segment that readers skip,
so the previous contents stay readable and a rerun simply writes the next
segment. One writer per table is assumed. Paths go through Hadoop's file
system API, so the same code runs on local disk, HDFS or an object store.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SEGMENT = re.compile(r"^(base|add)-(\d{8})$")
_GENERATION = re.compile(r"^gen-(\d{8})$")
_BUCKET = re.compile(r"^bucket=(-?\d+)$")

# A load writes every sale several times, so its size on disk counts more than the time to pack it.
COMPRESSION = "zstd"


class TableStore:
    """A folder of tables, each one a sequence of committed Parquet segments."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _segments(self, name: str) -> list[tuple[int, str, bool]]:
        """``(number, kind, committed)`` of every segment folder of a table, in order."""
        folder = self._path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            m = _SEGMENT.match(status.getPath().getName())
            if status.isDirectory() and m:
                number = int(m.group(2))
                done = self._fs.exists(self._path(f"{self.root}/{name}/{m.group(0)}/_SUCCESS"))
                found.append((number, m.group(1), done))
        return sorted(found)

    def _live_paths(self, name: str) -> list[str]:
        live: list[str] = []
        for number, kind, done in self._segments(name):
            if not done:
                continue
            if kind == "base":
                live = []
            live.append(f"{self.root}/{name}/{kind}-{number:08d}")
        return live

    def exists(self, name: str) -> bool:
        return bool(self._live_paths(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """Current contents of a table; an empty frame of ``schema`` before its first write.

        Without a ``schema`` the table has the columns it was written with.
        """
        paths = self._live_paths(name)
        if schema is None:
            if not paths:
                raise ValueError(f"no table {name!r} was written yet")
            return self.spark.read.parquet(*paths)
        if not paths:
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _empty(self, schema: T.StructType) -> DataFrame:
        """No rows, in a form that lets Spark leave out the joins and shuffles they would go through."""
        return self.spark.createDataFrame([], schema).where(F.lit(False))

    def _write(self, name: str, kind: str, df: DataFrame) -> None:
        segments = self._segments(name)
        number = segments[-1][0] + 1 if segments else 1
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/{kind}-{number:08d}", compression=COMPRESSION)

    def replace(self, name: str, df: DataFrame) -> None:
        """Make ``df`` the table's whole contents; the old contents stay readable until commit.

        ``df`` may read the table itself: the new segment is a different folder.
        """
        self._write(name, "base", df)

    def append(self, name: str, df: DataFrame) -> None:
        """Add the rows of ``df``; all of them become visible at commit, or none."""
        self._write(name, "add", df)

    def create_if_missing(self, name: str, schema: T.StructType) -> None:
        """Create an empty table on first use."""
        if not self.exists(name):
            self.replace(name, self.spark.createDataFrame([], schema))

    # ------------------------------------------------------------ bucketed tables

    def _generations(self, name: str) -> list[tuple[int, bool]]:
        """``(number, committed)`` of every generation folder of a bucketed table, in order."""
        folder = self._path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            m = _GENERATION.match(status.getPath().getName())
            if status.isDirectory() and m:
                done = self._fs.exists(self._path(f"{self.root}/{name}/{m.group(0)}/_SUCCESS"))
                found.append((int(m.group(1)), done))
        return sorted(found)

    def live_buckets(self, name: str) -> dict[int, str]:
        """Folder of every bucket's current contents: its folder in the newest committed generation."""
        live: dict[int, str] = {}
        for number, done in self._generations(name):
            if not done:
                continue
            generation = f"{self.root}/{name}/gen-{number:08d}"
            for status in self._fs.listStatus(self._path(generation)):
                m = _BUCKET.match(status.getPath().getName())
                if status.isDirectory() and m:
                    live[int(m.group(1))] = f"{generation}/{m.group(0)}"
        return live

    def read_buckets(
        self, name: str, schema: T.StructType, buckets: set[int] | None = None, live: dict[int, str] | None = None
    ) -> DataFrame:
        """Rows of a bucketed table, of all buckets or only the given ones.

        They are the current ones, or those of the moment when :meth:`live_buckets` gave ``live``.
        """
        live = self.live_buckets(name) if live is None else live
        paths = [path for b, path in sorted(live.items()) if buckets is None or b in buckets]
        if not paths:
            return self._empty(schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write_buckets(self, name: str, df: DataFrame) -> None:
        """Write whole buckets as a new generation; ``df`` names each row's bucket in ``bucket``.

        A task writes one file for each bucket it has rows of, so ``df`` should come
        with the rows of a bucket in few tasks. Buckets ``df`` does not hold keep their
        current contents.
        """
        generations = self._generations(name)
        number = generations[-1][0] + 1 if generations else 1
        generation = f"{self.root}/{name}/gen-{number:08d}"
        df.write.mode("errorifexists").partitionBy("bucket").parquet(generation, compression=COMPRESSION)
