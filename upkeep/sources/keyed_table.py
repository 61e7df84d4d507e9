"""A stored table with one row per key, updated in place by merging changes.

Rows are spread over a fixed number of buckets by a hash of their key.  A merge
reads and rewrites only the buckets that its changes fall into; the others stay as
they are.  The rewritten buckets are new files, and a small version file that
lists every bucket's files makes them the table's content in one step.  A merge
that fails or is stopped before that leaves the table as it was.

Merging the same version again starts from the version before it and gives the
same content, so a repeated stream batch counts once.

Layout: ``data/<version>-<run>/bucket=<n>/`` and ``versions/<version>``.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import hadoop_fs

BUCKETS = 32


class KeyedTable:
    """The table under ``path`` with ``schema`` and unique ``keys``.

    Where a change meets a stored row or another change of its key, the row that
    is largest by the ``order`` columns stays; between equal ones the change wins,
    so without ``order`` changes always replace rows.  ``removed`` names a boolean
    column of the schema that marks deleted keys: such rows are stored, so that an
    older change cannot bring a key back, and left out when reading.  ``added`` names
    columns that a change adds to instead of replacing them.

    ``buckets`` holds for a new table; an existing one keeps its number.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], order: tuple[str, ...] = (), removed: str | None = None, buckets: int = BUCKETS, added: tuple[str, ...] = ()):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, list(keys)
        self.order, self.removed, self.buckets, self.added = list(order), removed, buckets, list(added)
        self._own: dict[str, int | None] = {}

    def _versions(self) -> list[int]:
        fs, folder = hadoop_fs(self.spark, f"{self.path}/versions")
        names = [s.getPath().getName() for s in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(n) for n in names if n.isdigit())

    def _content(self, before: int | None = None) -> dict:
        """Bucket count and folders of the latest version, or of the latest one before ``before``."""
        known = [v for v in self._versions() if before is None or v < before]
        if not known:
            return {"buckets": self.buckets, "folders": {}}
        path = f"{self.path}/versions/{known[-1]:012d}"
        return json.loads("".join(r.value for r in self.spark.read.text(path).collect()))

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/data/{f}" for f in folders])

    def _publish(self, version: int, content: dict) -> None:
        fs, draft = hadoop_fs(self.spark, f"{self.path}/versions/draft-{uuid.uuid4().hex}")
        _, final = hadoop_fs(self.spark, f"{self.path}/versions/{version:012d}")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(content).encode()))
        out.close()
        if fs.exists(final):
            fs.delete(final, False)
        if not fs.rename(draft, final):
            raise OSError(f"cannot publish version {version} of {self.path}")

    def read(self) -> DataFrame:
        """The live rows of the latest version."""
        rows = self._read(sorted(self._content()["folders"].values()))
        return rows.where(~F.coalesce(F.col(self.removed), F.lit(False))) if self.removed else rows

    def merge(self, changes: DataFrame, version: int | None = None) -> int:
        """Merge ``changes`` (columns of the schema) and return the version that holds them.

        ``version`` numbers the change, for changes that may be sent again; it must
        be greater than those before it.  Otherwise the next number is taken.
        """
        if version is None:
            version = max(self._versions(), default=-1) + 1
        self._retire(version)
        before = self._content(version)
        n = before["buckets"]
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(n)).cast("int").alias("bucket")
        changes = changes.select(*self.schema.names, bucket).persist()
        try:
            touched = {r.bucket for r in changes.select("bucket").distinct().collect()}
            if not touched:
                return version
            old = self._read([before["folders"][str(b)] for b in sorted(touched) if str(b) in before["folders"]])
            both = old.select("*", bucket, F.lit(0).alias("_new")).unionByName(changes.withColumn("_new", F.lit(1)))
            replaced = [c for c in self.schema.names if c not in self.keys + self.added]
            last = F.max_by(F.struct(*replaced, "_new"), F.struct(*self.order, "_new")).alias("_row")
            sums = [F.sum(c).alias(c) for c in self.added]
            merged = both.groupBy("bucket", *self.keys).agg(last, *sums).select("bucket", *self.keys, *self.added, "_row.*")
            folder = f"{version:012d}-{uuid.uuid4().hex[:8]}"
            merged.repartitionById(n, F.col("bucket")).select(*self.schema.names, "bucket").write.partitionBy("bucket").parquet(f"{self.path}/data/{folder}")
        finally:
            changes.unpersist()
        now = {str(b): f"{folder}/bucket={b}" for b in touched}
        self._publish(version, {"buckets": n, "folders": before["folders"] | now})
        for b, old_folder in before["folders"].items():
            if b in now and old_folder in self._own:
                self._own[old_folder] = version
        self._own |= dict.fromkeys(now.values())
        return version

    def _retire(self, version: int) -> None:
        """Delete buckets that this object wrote and that a version before ``version`` replaced."""
        for folder, replaced in list(self._own.items()):
            if replaced is not None and replaced < version:
                fs, path = hadoop_fs(self.spark, f"{self.path}/data/{folder}")
                fs.delete(path, True)
                del self._own[folder]


def merge_batches(table: KeyedTable):
    """A ``foreachBatch`` function that merges every micro-batch into ``table`` once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, version=int(batch_id))

    return write
