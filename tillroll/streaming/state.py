"""State tables for ``foreachBatch`` streams that survive restarts exactly once.

Structured Streaming records in its checkpoint which micro-batches committed; a batch
that was running when the query stopped is replayed with the same id and the same
input. Each batch therefore writes its state as version ``batch_id + 1`` computed from
the newest version at most ``batch_id``: a replay recomputes from the same state,
overwrites the same folders, and publishes the same marker, so nothing is lost or
applied twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


class BatchStateStore:
    """Tables versioned by micro-batch: ``<root>/v=<n>/<table>``, marker ``_done/<n>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        sc = spark.sparkContext
        self._hconf = sc._jsc.hadoopConfiguration()
        self._Path = sc._jvm.org.apache.hadoop.fs.Path

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:020d}"

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._hconf)

    def versions(self) -> list[int]:
        p, fs = self._fs(f"{self.root}/_done")
        if not fs.exists(p):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(p))

    def latest(self, at_most: int | None = None) -> int | None:
        vs = [v for v in self.versions() if at_most is None or v <= at_most]
        return vs[-1] if vs else None

    def path(self, table: str, version: int) -> str:
        return f"{self.root}/v={self._name(version)}/{table}"

    def read(self, table: str, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(table, version))

    def read_up_to(self, table: str, version: int, after: int = -1) -> DataFrame | None:
        """A table's rows of every version up to ``version``, in one scan; None without any."""
        paths = [self.path(table, v) for v in self.versions() if after < v <= version]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, version: int, tables: dict[str, DataFrame]) -> None:
        """Write all tables of a version, then mark it complete."""
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(self.path(name, version))
        p, fs = self._fs(f"{self.root}/_done/{self._name(version)}")
        out = fs.create(p, True)
        out.write(bytearray(json.dumps({"version": version}), "utf-8"))
        out.close()

    def carry(self, table: str, version: int) -> DataFrame:
        """A table unchanged from ``version`` (its newest written copy at most that)."""
        for v in reversed([x for x in self.versions() if x <= version]):
            p, fs = self._fs(self.path(table, v))
            if fs.exists(p):
                return self.read(table, v)
        raise FileNotFoundError(f"{table} under {self.root}")
