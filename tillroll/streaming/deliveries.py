"""Structured Streaming jobs over delivered export lines.

Every job reads the delivery as a file stream (``export_lines`` rows as Parquet files
arriving in a folder), processes each micro-batch with ``foreachBatch`` against state
tables versioned by batch id (:class:`BatchStateStore`), and relies on the stream's
checkpoint for progress. State merges are maxima or minima under a total order of
``(file_name, line_no)``, so replays are harmless and no line is dropped for arriving
late: there is no watermark.

* ``DeliveryIngest``      - accepts or quarantines lines; the model is merge-on-read.
* ``LateReceipts``        - receipts scanned over a week before the high water of earlier lines.

Receipt status counts (``status_state``) and brand line counts (``brand_state``) work in the
same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import epoch_ms_to_ts
from tillroll.plans import merge as MG
from tillroll.plans.model import RECEIPT_COLUMNS, build_receipt_items, build_receipts
from tillroll.sources.delivery import STATUS_OK, get, parsed_lines
from tillroll.sources.docs import Exports
from tillroll.sources.sinks import VersionedStore
from tillroll.streaming.state import BatchStateStore

LATE_SECONDS = 7 * 86_400
BYTES_PER_BATCH = 256 * 1024**2


def delivery_stream(spark: SparkSession, path: str, schema, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Delivered lines as a stream; ``path`` is a folder (or glob) of Parquet files.

    Micro-batches are cut by size: each one has fixed costs, which many small files would
    otherwise pay once a file.
    """
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


class StreamJob:
    """A foreachBatch job with versioned state; ``run`` processes what is available."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = BatchStateStore(spark, f"{self.root}/state")

    def initial(self) -> dict[str, DataFrame]:
        return {}

    def apply(self, batch: DataFrame, prev: int, version: int) -> dict[str, DataFrame]:
        raise NotImplementedError

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        prev = self.store.latest(at_most=batch_id)
        self.store.write(version, self.apply(batch, prev, version))

    def run(self, stream: DataFrame) -> int | None:
        """Process every available file, then stop; returns the newest state version."""
        if self.store.latest() is None:
            self.store.write(0, self.initial())
        query = (
            stream.writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.store.latest()


def _ok(batch: DataFrame, collection: str) -> DataFrame:
    return (
        parsed_lines(batch.filter(F.col("collection") == collection))
        .filter(F.col("status") == STATUS_OK)
        .select("file_name", "line_no", "doc")
    )


# ---------------------------------------------------------------- model ingest


class DeliveryIngest(StreamJob):
    """Keeps the model current with every delivered line, quarantining the rest.

    Each micro-batch only classifies its lines and appends two small tables under its
    batch version: the loadable lines (cleaned text) and the quarantined ones. The model
    is merge-on-read: the export tables plus every accepted line, combined by the batch
    merge rules (:mod:`tillroll.plans.merge`). Those rules are maxima and minima under a
    total order, so applying them once at read time equals applying them batch by batch,
    and a batch costs in proportion to its own lines.
    """

    def __init__(self, spark: SparkSession, root: str, exports: Exports):
        super().__init__(spark, root)
        self.exports = exports

    def _on_batch(self, batch, batch_id):
        # Both tables are written from one parse of the lines.
        parsed = parsed_lines(batch).select(
            "file_name", "line_no", "collection", "status", "record_id", "record"
        ).persist()
        try:
            super()._on_batch(parsed, batch_id)
        finally:
            parsed.unpersist()

    def apply(self, parsed, prev, version):
        accepted = parsed.filter(F.col("status") == STATUS_OK).select(
            "file_name", "line_no", "collection", F.col("record").alias("line")
        )
        return {"accepted": accepted, "quarantine": parsed.filter(F.col("status") != STATUS_OK)}

    def _union(self, table: str, version: int) -> DataFrame | None:
        return self.store.read_up_to(table, version, after=0)

    def accepted_lines(self, version: int) -> DataFrame:
        lines = self._union("accepted", version)
        if lines is None:
            return self.exports.lines.limit(0)
        return lines

    def model(self, version: int) -> dict[str, DataFrame]:
        """The model tables as of a batch version (merge-on-read)."""
        x, lines = self.exports, self.accepted_lines(version)
        return {
            "users": MG.upsert_users(x.users, lines),
            "brands": MG.upsert_brands(x.brands, lines),
            **MG.upsert_receipts(x.receipts, lines),
        }

    def publish_model(self, version: int) -> dict[str, DataFrame]:
        """Compact the model as of ``version`` into published tables and return them.

        The snapshot is named by the batch version and never rewritten: a rerun with no new
        lines finds it published. Readers of the snapshot store always see a complete version.
        """
        store = VersionedStore(self.spark, f"{self.root}/model")
        name = f"{version:020d}"
        if not store.is_published(name):
            x, lines = self.exports, self.accepted_lines(version)
            # The items follow from the merged receipts, so these are written first and read back.
            receipts, delivered = build_receipts(x.receipts), MG.delivered_receipt_docs(lines)
            merged = store.write_table(name, "merged_receipts", MG.merge_receipts(receipts, delivered.drop("doc")))
            # Replaced lists are left out before they become item rows, which would be moved and sorted.
            items = build_receipt_items(x.receipts, without=merged.filter(F.col("_src") > 0).select("receipt_id"))
            store.publish({
                "users": MG.upsert_users(x.users, lines),
                "brands": MG.upsert_brands(x.brands, lines),
                "receipts": merged.select(*RECEIPT_COLUMNS),
                "receipt_items": MG.items_after(
                    receipts, merged, items, delivered, MG.exported_item_count(x.receipts), dropped=True
                ),
            }, version=name)
        return {t: store.read(t, name) for t in ("users", "brands", "receipts", "receipt_items")}

    def quarantine_counts(self, version: int) -> DataFrame:
        """Quarantined lines per collection, file and reason, over all batches so far.

        Each batch's quarantine is written once, with the stream's progress, so a restart
        neither loses nor repeats a line.
        """
        lines = self._union("quarantine", version)
        if lines is None:
            lines = self.exports.lines.limit(0).withColumn("status", F.lit(""))
        return lines.groupBy("collection", "file_name", "status").agg(F.count("*").alias("line_count"))

    def summary(self, version: int) -> DataFrame:
        """Rows per published model table and quarantined lines per collection."""
        model = self.publish_model(version)
        counts = None
        for collection in ("users", "brands", "receipts"):
            part = model[collection].agg(
                F.lit(collection).alias("collection"), F.count(F.lit(1)).alias("model_rows")
            )
            counts = part if counts is None else counts.unionByName(part)
        quarantined = self._union("quarantine", version)
        if quarantined is None:
            return counts.withColumn("quarantined_lines", F.lit(0).cast("long"))
        q_counts = (
            quarantined.select("collection", "file_name", "line_no")
            .distinct()
            .groupBy("collection")
            .agg(F.count(F.lit(1)).alias("quarantined_lines"))
        )
        return counts.join(q_counts, "collection", "left").select(
            "collection",
            "model_rows",
            F.coalesce("quarantined_lines", F.lit(0)).cast("long").alias("quarantined_lines"),
        )


# ---------------------------------------------------------------- late receipts


class LateReceipts(StreamJob):
    """Loadable receipt lines scanned more than a week before the latest scan seen on
    any earlier line in ``(file_name, line_no)`` order.

    Each micro-batch appends its loadable receipt lines (O(batch)); the flags are computed
    when read, over every line seen, so they do not depend on the order in which files
    arrive (part files of a delivery table may interleave delivered files).
    """

    def apply(self, batch, prev, version):
        seen = _ok(batch, "receipts").select(
            "file_name",
            "line_no",
            get(F.col("doc"), "_id.$oid").alias("receipt_id"),
            epoch_ms_to_ts(get(F.col("doc"), "dateScanned.$date", "bigint")).alias("scanned_date"),
        )
        return {"seen": seen}

    def flagged(self) -> DataFrame:
        version = self.store.latest()
        lines = None if version is None else self.store.read_up_to("seen", version, after=0)
        if lines is None:
            return self.spark.createDataFrame(
                [],
                "file_name string, line_no long, receipt_id string, scanned_date timestamp, "
                "high_water timestamp, lag_seconds long",
            )
        return late_lines(lines.dropDuplicates(["file_name", "line_no"]))


def late_lines(lines: DataFrame, step: int = 10_000) -> DataFrame:
    """Lines whose scan is over a week before the running maximum of earlier lines.

    The running maximum in ``(file_name, line_no)`` order is split in two: within a part of
    ``step`` line numbers, a window over that part's lines; across parts, a running maximum over
    their maxima (one row a part). So a file that holds most lines is read by many tasks.
    """
    keyed = lines.withColumn("_part", F.floor(F.col("line_no") / step))
    in_order = Window.orderBy("file_name", "_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier_parts = keyed.groupBy("file_name", "_part").agg(F.max("scanned_date").alias("_part_max")).select(
        "file_name", "_part", F.max("_part_max").over(in_order).alias("_before_part")
    )
    in_part = Window.partitionBy("file_name", "_part").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    marked = keyed.withColumn("_in_part", F.max("scanned_date").over(in_part)).join(
        earlier_parts, ["file_name", "_part"]
    )
    return (
        marked.withColumn("high_water", F.greatest(F.col("_in_part"), F.col("_before_part")))
        .withColumn("lag_seconds", F.unix_seconds("high_water") - F.unix_seconds("scanned_date"))
        .filter(F.col("lag_seconds") > LATE_SECONDS)
        .select("file_name", "line_no", "receipt_id", "scanned_date", "high_water", "lag_seconds")
    )
