"""Refreshing the monthly brand ranking after a delivery, touching only affected months.

The ranking table is partitioned by scan month. A delivery changes a month's ranking
only if a receipt of that month was replaced (its old or new month), or if a barcode
newly added to the catalogue occurs on an item line of that month (the line's brand
name switches from its description word to the catalogue name). Only those months are
recomputed from the merged tables and overwritten (dynamic partition overwrite); every
other month's partition is left as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import ITEM_NOT_FOUND, brand_name, month_start
from tillroll.operators.lookup import lookup
from tillroll.plans.brands import rank_brands
from tillroll.plans.merge import ORIGIN, apply_receipts, exported_item_count, upsert_brands
from tillroll.plans.model import build_brands, build_receipt_items, build_receipts
from tillroll.session import new_output_dir, shared_dir

RANKING_COLUMNS = ["scanned_month", "brand_name", "receipt_count", "rk"]
MONTH_KEY = "month_key"


def ranking_from_model(receipts: DataFrame, items: DataFrame, brands: DataFrame) -> DataFrame:
    """Monthly brand ranking from the model tables (receipts, items, brands)."""
    lines = receipts.select("receipt_id", "scanned_date").join(
        items.select("receipt_id", "receipt_item_id", "barcode", "description"), "receipt_id", "left"
    )
    named = lookup(
        lines, brands.select("barcode", F.col("name").alias("_name")), "barcode", "barcode",
        ["receipt_id", "receipt_item_id"],
    ).withColumn(
        "brand_name",
        brand_name("_name", F.nullif(F.col("description"), F.lit(ITEM_NOT_FOUND))),
    )
    counts = named.groupBy(month_start("scanned_date").alias("scanned_month"), "brand_name").agg(
        F.count(F.lit(1)).alias("receipt_count")
    )
    return rank_brands(counts)


def _with_key(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH_KEY, F.date_format("scanned_month", "yyyy-MM"))


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def affected_months(
    old_receipts: DataFrame, merged_receipts: DataFrame, merged_items: DataFrame,
    old_brands: DataFrame, merged_brands: DataFrame,
) -> DataFrame:
    """Scan months whose ranking the delivery can change (one row per month)."""
    # No larger than the delivery, and read twice.
    replaced = merged_receipts.filter(F.col("_src") == 1).select("receipt_id", "scanned_date").checkpoint()
    old = old_receipts.join(replaced.select("receipt_id"), "receipt_id").select("scanned_date")
    new_barcodes = merged_brands.select("barcode").join(old_brands.select("barcode"), "barcode", "left_anti")
    relabelled = (
        merged_items.join(new_barcodes, "barcode", "left_semi")
        .select("receipt_id")
        .join(merged_receipts.select("receipt_id", "scanned_date"), "receipt_id")
        .select("scanned_date")
    )
    return (
        replaced.select("scanned_date")
        .unionByName(old)
        .unionByName(relabelled)
        .select(month_start("scanned_date").alias("scanned_month"))
        .distinct()
    )


def refresh_ranking(
    spark: SparkSession, receipt_docs: DataFrame, brand_docs: DataFrame, lines: DataFrame, table: str
) -> DataFrame:
    """Merge a delivery and bring the ranking table at ``table`` up to date.

    If the table is not complete yet it is first written in full from the exports (the
    state before the delivery). Rerunning is safe: affected months are recomputed from
    the same merged tables and overwritten with the same rows.
    """
    old_receipts = build_receipts(receipt_docs)
    # The ranking reads two fields of an item line, so no others are moved. Items before and after
    # the merge are read several times and written once, as they take long to build.
    folder = new_output_dir(spark, "ranking_refresh")
    old_items = _written(build_receipt_items(receipt_docs, ["barcode", "description"]), f"{folder}/before")
    old_brands = build_brands(brand_docs)
    jvm = spark.sparkContext._jvm
    # Spark leaves this file when a write is complete, so an interrupted one is done again.
    path = jvm.org.apache.hadoop.fs.Path(f"{table}/_SUCCESS")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        full = ranking_from_model(old_receipts, old_items, old_brands)
        _with_key(full).write.mode("overwrite").partitionBy(MONTH_KEY).parquet(table)

    merged = apply_receipts(
        old_receipts.select("receipt_id", "scanned_date", "modify_date"), old_items, lines,
        exported_item_count(receipt_docs), lambda df: _written(df, f"{folder}/receipts"),
    )
    receipts = merged["receipts"].drop("modify_date")
    items = _written(merged["receipt_items"], f"{folder}/after")
    brands = _written(upsert_brands(brand_docs, lines).select("barcode", "name"), f"{folder}/brands")
    shared_dir(spark)
    months = affected_months(old_receipts, receipts, items, old_brands, brands).checkpoint()
    scoped = receipts.join(
        months.withColumnRenamed("scanned_month", "_m"),
        month_start("scanned_date") == F.col("_m"),
        "left_semi",
    ).drop(*ORIGIN)
    fresh = ranking_from_model(scoped, items, brands)
    # Dynamic overwrite replaces exactly the months that have rows. Every affected month gets
    # one row without a brand, so that one left without receipts loses its old rows too.
    marks = months.select(
        "scanned_month", *[F.lit(None).cast(fresh.schema[c].dataType).alias(c) for c in RANKING_COLUMNS[1:]]
    )
    _with_key(fresh.select(*RANKING_COLUMNS).unionByName(marks)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        MONTH_KEY
    ).parquet(table)
    return spark.read.parquet(table).select(*RANKING_COLUMNS).filter(F.col("brand_name").isNotNull())
