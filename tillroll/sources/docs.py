"""Reading the raw document exports.

An export folder holds one Parquet table per collection, as a JSON reader with a fixed
schema yields them: ``user_docs``, ``brand_docs``, ``receipt_docs`` and the raw delivery text
``export_lines``. Paths may be local folders or any Hadoop file system URI.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

USER_DOCS = "user_docs"
BRAND_DOCS = "brand_docs"
RECEIPT_DOCS = "receipt_docs"
EXPORT_LINES = "export_lines"
LATER_EXPORT_LINES = "later_export_lines"

COLLECTIONS = (USER_DOCS, BRAND_DOCS, RECEIPT_DOCS)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One export table; Spark prunes nested columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(source_dir, name))


class Exports:
    """The four export tables of one folder, read lazily."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    @property
    def users(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, USER_DOCS)

    @property
    def brands(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, BRAND_DOCS)

    @property
    def receipts(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, RECEIPT_DOCS)

    @property
    def lines(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, EXPORT_LINES)

    @property
    def later_lines(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, LATER_EXPORT_LINES)

    def fingerprint(self, *names: str) -> str:
        """Changes whenever a file of one of the named tables does."""
        jvm = self.spark.sparkContext._jvm
        hconf = self.spark.sparkContext._jsc.hadoopConfiguration()
        found = []
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(table_path(self.source_dir, name))
            files = path.getFileSystem(hconf).listFiles(path, True)
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
        return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]

    def check_exist(self, names=COLLECTIONS) -> None:
        """Fail before any work if an input table is missing."""
        jvm = self.spark.sparkContext._jvm
        hconf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(table_path(self.source_dir, name))
            if not path.getFileSystem(hconf).exists(path):
                raise FileNotFoundError(table_path(self.source_dir, name))


def stream_path(source_dir: str, name: str) -> str:
    """A path a file stream can read for one export table, file or folder alike.

    The stream source needs a folder or a glob; a one-character class turns the table's
    own path into a glob that matches only it.
    """
    path = table_path(source_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
