"""A stored table in buckets by key, of which a merge rewrites only those it changes.

Each bucket is a folder with one subfolder per version. The table as of a version
holds the newest rows of every bucket up to it, so a repeated merge of the same
version replaces its own files and starts from the same rows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BUCKETS = 64
_FOLDER = re.compile(r"/bucket=(\d+)/version=(-?\d+)$")


class BucketedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, buckets: int = BUCKETS):
        """`buckets` has to stay the same for the life of the table; take enough for a bucket to fit a task."""
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path.rstrip("/"), schema, key, buckets
        self._written: dict[int, set[int]] = defaultdict(set)

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def versions(self) -> dict[int, list[int]]:
        """The stored versions of each bucket, in order."""
        system, pattern = self._path(f"{self.path}/bucket=*/version=*")
        found = defaultdict(list)
        for status in system.globStatus(pattern) or []:
            bucket, version = map(int, _FOLDER.search(status.getPath().toString()).groups())
            found[bucket].append(version)
        return {b: sorted(v) for b, v in found.items()}

    def read(self, before: int | None = None, buckets: set[int] | None = None) -> DataFrame:
        """The table, or some of its buckets, as it was before a version or as it is now."""
        newest = {b: max((v for v in versions if before is None or v < before), default=None)
                  for b, versions in self.versions().items() if buckets is None or b in buckets}
        paths = [f"{self.path}/bucket={b}/version={v}" for b, v in sorted(newest.items()) if v is not None]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, version: int) -> None:
        (rows.withColumn("bucket", self.bucket()).withColumn("version", F.lit(version)).repartition("bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "version").parquet(self.path))

    def start(self, rows: DataFrame) -> None:
        """Store the first rows, unless the table exists."""
        if not self.versions():
            self.write(rows, -1)

    def _sums(self, rows: DataFrame) -> dict[int, tuple]:
        mark = F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 40))
        return {r.bucket: (r.n, r.total) for r in rows.groupBy(self.bucket().alias("bucket")).agg(
            F.count("*").alias("n"), F.sum(mark).alias("total")).collect()}

    def merge(self, keys: DataFrame, change: Callable[[DataFrame], DataFrame], version: int) -> list[int]:
        """Replace the buckets of `keys` by what `change` makes of their rows, and return the buckets written.

        `change` may alter and add rows, and only such with these keys. Buckets that come out as they were
        are left alone. Older versions that this object wrote itself go once nothing needs them.
        """
        touched = {r.bucket for r in keys.select(self.bucket().alias("bucket")).distinct().collect()}
        if not touched:
            return []
        current = self.read(version, touched)
        changed = change(current).checkpoint()
        before, after = self._sums(current), self._sums(changed)
        different = [b for b in sorted(after) if after[b] != before.get(b)]
        if different:
            self.write(changed.where(self.bucket().isin(different)), version)
        for b in different:
            below = sorted(v for v in self._written[b] if v < version)
            for old in below[:-1]:
                system, folder = self._path(f"{self.path}/bucket={b}/version={old}")
                system.delete(folder, True)
                self._written[b].remove(old)
            self._written[b].add(version)
        return different
