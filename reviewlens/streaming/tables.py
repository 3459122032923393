"""Tables for ``foreachBatch`` outputs: by batch, and by key.

A ``BatchTable`` keeps one folder per micro-batch under ``batches/``
(``batch_id=<n>``).  A batch is written to a staging folder and renamed into
place, and a batch that is already there is skipped, so a micro-batch that is
replayed after a restart is written exactly once.

Tables whose rows are merged on read (sums that add up, newest lines that
win) can be compacted.  ``compact`` merges the last ``every`` batches into one
run, the last ``every`` such runs into a longer one, and so on, like carrying
digits.  A row is thus rewritten once for each digit of the number of batches
and stored as many times at most, and a reader takes fewer than ``every`` runs
for each digit, however long the stream runs.

A ``BucketTable`` has one current set of rows per key, in buckets of keys.  A
batch reads and rewrites only the buckets of its own keys.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.sources.storage import (
    list_children,
    path_exists,
    remove_made_folder,
    staged_folder,
    write_atomically,
)


_RUN = re.compile(r"batches=(\d+)-(\d+)$")


class BatchTable:
    """A folder of committed micro-batch outputs, with optional merged runs of them."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @property
    def batches_path(self) -> str:
        return f"{self.path}/batches"

    @property
    def runs_path(self) -> str:
        return f"{self.path}/runs"

    def batch_path(self, batch_id: int) -> str:
        return f"{self.batches_path}/batch_id={batch_id}"

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write the batch unless it was committed before; True when written."""
        target = self.batch_path(batch_id)
        if path_exists(self.spark, target):
            return False
        write_atomically(df.select(*self.schema.fieldNames()), target, fmt="parquet", compression="zstd")
        return True

    def committed_batches(self) -> list[int]:
        names = list_children(self.spark, self.batches_path)
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))

    def runs(self) -> list[tuple[int, int]]:
        """First and last batch of each merged run."""
        found = map(_RUN.match, list_children(self.spark, self.runs_path))
        return sorted((int(m[1]), int(m[2])) for m in found if m)

    def _read(self, first: int, last: int) -> DataFrame:
        """Rows of the batches ``first`` to ``last``, from as few runs as cover them."""
        longest = {start: end for start, end in self.runs() if end <= last}
        paths, done = [], first - 1
        for batch in self.committed_batches():
            if done < batch <= last:
                done = longest.get(batch, batch)
                run = f"{self.runs_path}/batches={batch}-{done}"
                paths.append(run if batch in longest else self.batch_path(batch))
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """All rows, those of merged runs in their merged form."""
        return self._read(0, max(self.committed_batches(), default=-1))

    def compact(
        self, merge: Callable[[DataFrame], DataFrame], batch_id: int, every: int
    ) -> list[tuple[int, int]]:
        """Merge the runs that batch ``batch_id`` completes; returns their first and last batch.

        ``merge`` maps rows of this table's schema to merged rows of the same
        schema.  A run that is there already is left as it is.
        """
        completed, length = [], every
        while every > 1 and (batch_id + 1) % length == 0:
            first = batch_id + 1 - length
            target = f"{self.runs_path}/batches={first}-{batch_id}"
            if not path_exists(self.spark, target):
                rows = merge(self._read(first, batch_id)).select(*self.schema.fieldNames())
                write_atomically(rows, target, fmt="parquet", compression="zstd")
                completed.append((first, batch_id))
            length *= every
        return completed

    def read_latest_batch(self) -> DataFrame:
        """Rows of the newest committed batch, for tables republished whole each batch."""
        batches = self.committed_batches()
        if not batches:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.batch_path(batches[-1]))


class BucketTable:
    """A table in buckets of a key, of which a batch rewrites only those that it touches.

    A batch is a folder with its new buckets and a list of where every bucket
    of the table lies since then.  It is renamed into place as a whole, and a
    replayed batch is skipped.  Buckets that a batch replaces are removed one
    batch later if this object wrote them; those of earlier runs stay.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: T.StructType | str, key: str, n_buckets: int = 256
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key
        self.n_buckets = n_buckets
        self._made: set[str] = set()
        self._replaced: set[str] = set()

    def _places(self) -> dict[int, str]:
        """Folder of each bucket that has rows."""
        names = list_children(self.spark, self.path)
        batches = [int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id=")]
        if not batches:
            return {}
        rows = self.spark.read.parquet(f"{self.path}/batch_id={max(batches)}/places").collect()
        if any(r["n_buckets"] != self.n_buckets for r in rows):
            raise ValueError(f"{self.path} was written with {rows[0]['n_buckets']} buckets")
        return {r["bucket"]: f"{self.path}/{r['place']}" for r in rows}

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        return self._rows(sorted(self._places().values()))

    def update(
        self, new: DataFrame, batch_id: int, merge: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> bool:
        """Put ``merge(rows, new)`` in the place of the rows in the buckets of ``new``'s keys.

        False if the batch was committed before or has no rows.
        """
        target = f"{self.path}/batch_id={batch_id}"
        if path_exists(self.spark, target):
            return False
        bucket = F.pmod(F.xxhash64(self.key), F.lit(self.n_buckets)).cast("int").alias("bucket")
        touched = sorted(r["bucket"] for r in new.select(bucket).distinct().collect())
        if not touched:
            return False
        places = self._places()
        old = {places[b] for b in touched if b in places}
        merged = merge(self._rows(sorted(old)), new).select("*", bucket)
        with staged_folder(self.spark, target) as staging:
            # Rebalancing splits the bucket of a hot key over several files.
            merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{staging}/rows")
            written = {b: f"{target}/rows/bucket={b}" for b in touched}
            now = [(b, p[len(self.path) + 1 :], self.n_buckets) for b, p in (places | written).items()]
            listed = self.spark.createDataFrame(now, "bucket int, place string, n_buckets int")
            listed.coalesce(1).write.parquet(f"{staging}/places")
        for folder in self._replaced:
            remove_made_folder(self.spark, folder)
        self._replaced = old & self._made
        self._made |= set(written.values())
        return True
