"""Brand analytics: naming each item line's brand, monthly rankings, top brands.

Brand names come from the catalogue when an item's barcode matches it exactly, else from
the first word of the item description, lower-cased. Counts are of item lines (a receipt
with three lines of a brand counts three times).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    ITEM_NOT_FOUND,
    brand_name,
    epoch_seconds,
    first_word,
    informative_brand,
    month_floor,
    month_start,
    recode_brand,
    shift_months,
    ts_literal,
    utc_from_ms,
)
from tillroll.operators.lookup import keep_known, lookup
from tillroll.operators.ranking import rank_desc, top_one
from tillroll.plans.model import catalogue, item_lines, with_item_fields

def scan_ms() -> Column:
    """The raw scan epoch in milliseconds."""
    return F.col("dateScanned").getField("$date")


def latest_scan(receipt_docs: DataFrame):
    """The latest scan time over all receipts (naive UTC datetime), or None.

    One small aggregate over a single column; the value then enters later plans as a
    literal.
    """
    ms = receipt_docs.agg(F.max(scan_ms())).first()[0]
    return None if ms is None else utc_from_ms(ms)


def scanned_in(lo, hi=None) -> Column:
    """Receipts scanned in ``[lo, hi)`` (naive UTC datetimes), on the raw epoch.

    Scan time is the epoch rounded down to the second, so ``time >= lo`` exactly when
    ``ms >= seconds(lo) * 1000`` and ``time < hi`` exactly when ``ms < seconds(hi) * 1000``;
    as literal bounds on a plain column they are pushed into the Parquet scan.
    """
    cond = scan_ms() >= F.lit(epoch_seconds(lo) * 1000)
    if hi is not None:
        cond = cond & (scan_ms() < F.lit(epoch_seconds(hi) * 1000))
    return cond


# ---------------------------------------------------------------- brand resolution


def with_brand(lines: DataFrame, brand_docs: DataFrame, description: Column | str = "description") -> DataFrame:
    """Add ``brand_name`` to item lines holding ``barcode`` (and ``receipt_id``, ``item_no``)."""
    names = catalogue(brand_docs, ["name"]).withColumnRenamed("name", "_catalogue_name")
    spread = [c for c in ("receipt_id", "item_no") if c in lines.columns]
    joined = lookup(lines, names, "barcode", "barcode", spread=spread)
    return joined.withColumn(
        "brand_name", brand_name("_catalogue_name", description)
    ).drop("_catalogue_name")


def resolve_brand(receipt_docs: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Every item line with its brand name (catalogue name, else first description word)."""
    lines = item_lines(receipt_docs, ["receipt_id"], ["barcode", "description"])
    return with_brand(lines, brand_docs).select(
        "receipt_id", "item_no", "barcode", "description", "brand_name"
    )


# ---------------------------------------------------------------- monthly ranking


def brand_month_counts(receipts: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Lines per ``(scanned_month, brand_name)``.

    A receipt without items counts as one line with no barcode and no description, and
    the description ``ITEM NOT FOUND`` counts as none.
    """
    lines = item_lines(
        receipts, ["receipt_id", "scanned_date"], ["barcode", "description"], keep_empty=True
    )
    named = with_brand(lines, brand_docs, F.nullif(F.col("description"), F.lit(ITEM_NOT_FOUND)))
    return named.groupBy(
        month_start("scanned_date").alias("scanned_month"), "brand_name"
    ).agg(F.count(F.lit(1)).alias("receipt_count"))


def rank_brands(counts: DataFrame) -> DataFrame:
    """Drop uninformative names, recode aliases without merging rows, rank per month."""
    kept = counts.filter(informative_brand("brand_name")).withColumn(
        "brand_name", recode_brand("brand_name")
    )
    return rank_desc(kept, ["scanned_month"], "receipt_count").select(
        "scanned_month", "brand_name", "receipt_count", "rk"
    )


def monthly_brand_ranking(
    receipt_docs: DataFrame, brand_docs: DataFrame, months: int = 2
) -> DataFrame:
    """Brand ranks in each of the ``months`` completed months before the latest scan's."""
    return rank_brands(brand_month_counts(completed_months(receipt_docs, months), brand_docs))


def completed_months(receipt_docs: DataFrame, months: int) -> DataFrame:
    """Receipts scanned in the ``months`` calendar months before the latest scan's month."""
    latest = latest_scan(receipt_docs)
    if latest is None:
        return receipt_docs.limit(0)
    m = month_floor(latest)
    return receipt_docs.filter(scanned_in(shift_months(m, -months), m))


def top_brands_month_over_month(
    receipt_docs: DataFrame, brand_docs: DataFrame, k: int = 5
) -> DataFrame:
    """The latest completed month's top ``k`` brands beside their rank a month earlier.

    A top brand without a row in the month before is dropped, and with repeated names
    (after recoding) each pair of rows is reported.
    """
    ranked = monthly_brand_ranking(receipt_docs, brand_docs, months=2)
    latest = latest_scan(receipt_docs)
    m = month_floor(latest) if latest is not None else None
    recent_month = ts_literal(shift_months(m, -1)) if m else F.lit(None).cast("timestamp")
    previous_month = ts_literal(shift_months(m, -2)) if m else F.lit(None).cast("timestamp")
    recent = ranked.filter(
        (F.col("scanned_month") == recent_month) & (F.col("rk") <= k)
    ).select(
        "brand_name",
        F.col("rk").alias("recent_month_rank"),
        F.col("receipt_count").alias("recent_month_receipt_count"),
    )
    previous = ranked.filter(F.col("scanned_month") == previous_month).select(
        "brand_name",
        F.col("rk").alias("previous_month_rank"),
        F.col("receipt_count").alias("previous_month_receipt_count"),
    )
    return recent.join(previous, "brand_name").orderBy(
        "recent_month_rank", "previous_month_rank"
    )


def monthly_brand_ranking_history(receipt_docs: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Brand ranks in every calendar month, the latest included."""
    return rank_brands(brand_month_counts(receipt_docs, brand_docs))


def brand_rank_movement(receipt_docs: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Per month and brand (aliases merged): rank, previous month's rank and the change."""
    counts = brand_month_counts(receipt_docs, brand_docs)
    merged = (
        counts.filter(informative_brand("brand_name"))
        .groupBy("scanned_month", recode_brand("brand_name").alias("brand_name"))
        .agg(F.sum("receipt_count").alias("receipt_count"))
    )
    ranked = rank_desc(merged, ["scanned_month"], "receipt_count")
    previous = ranked.select(
        (F.col("scanned_month") + F.make_ym_interval(F.lit(0), F.lit(1))).alias(
            "scanned_month"
        ),
        "brand_name",
        F.col("rk").alias("previous_rk"),
    )
    return ranked.join(previous, ["scanned_month", "brand_name"], "left").select(
        "scanned_month",
        "brand_name",
        "receipt_count",
        "rk",
        "previous_rk",
        (F.col("previous_rk") - F.col("rk")).alias("rank_change"),
    )


# ---------------------------------------------------------------- cohort top brands


def recent_users(user_docs: DataFrame, receipt_docs: DataFrame, months: int = 6) -> DataFrame:
    """Users (first record per id) created within ``months`` before the latest scan."""
    from tillroll.operators.dedup import keep_first

    raw = user_docs.select(
        "export_seq",
        F.col("_id").getField("$oid").alias("user_id"),
        F.col("createdDate").getField("$date").alias("_created"),
    )
    first = keep_first(raw, ["user_id"], "export_seq")
    latest = latest_scan(receipt_docs)
    if latest is None:
        return first.limit(0).select("user_id")
    since = epoch_seconds(shift_months(latest, -months)) * 1000
    # created (whole seconds) >= since  <=>  created_ms >= since_ms, since is whole seconds
    return first.filter(F.col("_created") >= F.lit(since)).select("user_id")


def cohort_receipts(user_docs: DataFrame, receipt_docs: DataFrame, months: int = 6) -> DataFrame:
    """Receipts whose user belongs to the recent cohort."""
    cohort = recent_users(user_docs, receipt_docs, months).withColumnRenamed(
        "user_id", "userId"
    )
    return keep_known(receipt_docs, cohort, "userId", spread=["export_seq"])


def cohort_lines(user_docs: DataFrame, receipt_docs: DataFrame, months: int = 6) -> DataFrame:
    """Item lines of receipts whose user belongs to the recent cohort."""
    narrow = with_item_fields(receipt_docs, "barcode", "description")
    receipts = cohort_receipts(user_docs, narrow, months)
    return item_lines(receipts, ["receipt_id", "total_spent"], ["barcode", "description"])


def _top_group(
    user_docs: DataFrame,
    receipt_docs: DataFrame,
    brand_docs: DataFrame,
    measure: Column,
    measure_name: str,
    months: int,
) -> DataFrame:
    lines = cohort_lines(user_docs, receipt_docs, months)
    groups = lines.groupBy("barcode", first_word("description").alias("word")).agg(
        measure.alias(measure_name)
    )
    names = catalogue(brand_docs, ["name"])
    named = lookup(groups, names, "barcode", "barcode", spread=["word"]).select(
        brand_name("name", "word").alias("brand_name"), measure_name
    )
    return top_one(named, F.desc(measure_name), F.asc_nulls_last("brand_name"))


def top_brand_by_spend(user_docs, receipt_docs, brand_docs, months: int = 6) -> DataFrame:
    """Cohort (barcode, first word) group with the largest sum of receipt totals per line."""
    return _top_group(
        user_docs, receipt_docs, brand_docs, F.sum("total_spent"), "total_spend", months
    )


def top_brand_by_transactions(user_docs, receipt_docs, brand_docs, months: int = 6) -> DataFrame:
    """Cohort (barcode, first word) group with the most item lines."""
    return _top_group(
        user_docs,
        receipt_docs,
        brand_docs,
        F.count(F.lit(1)),
        "transaction_count",
        months,
    )


def _top_catalogue(
    user_docs, receipt_docs, brand_docs, measure: Column, measure_name: str, months: int
) -> DataFrame:
    lines = cohort_lines(user_docs, receipt_docs, months).filter(
        F.col("barcode").isNotNull()
    )
    per_barcode = lines.groupBy("barcode").agg(measure.alias(measure_name))
    names = catalogue(brand_docs, ["name"])
    named = per_barcode.join(names, "barcode").select(
        F.lower("name").alias("brand_name"), measure_name, "barcode"
    )
    return top_one(
        named, F.desc(measure_name), F.asc_nulls_last("brand_name"), F.asc("barcode")
    ).select("brand_name", measure_name)


def top_catalogue_brand_by_spend(user_docs, receipt_docs, brand_docs, months: int = 6) -> DataFrame:
    """Cohort catalogue barcode with the largest sum of receipt totals per line."""
    return _top_catalogue(
        user_docs, receipt_docs, brand_docs, F.sum("total_spent"), "total_spend", months
    )


def top_catalogue_brand_by_transactions(
    user_docs, receipt_docs, brand_docs, months: int = 6
) -> DataFrame:
    """Cohort catalogue barcode with the most item lines."""
    return _top_catalogue(
        user_docs,
        receipt_docs,
        brand_docs,
        F.count(F.lit(1)),
        "transaction_count",
        months,
    )


def category_spend_by_month(receipt_docs: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Matched item lines and their final-price total per scan month and catalogue
    category (a matched brand without a category forms its own NULL group)."""
    lines = item_lines(receipt_docs, ["receipt_id", "scanned_date"], ["barcode", "final_price"]).filter(
        F.col("barcode").isNotNull()
    )
    cat = catalogue(brand_docs, ["category"])
    return (
        lines.join(cat, "barcode")
        .groupBy(month_start("scanned_date").alias("scanned_month"), "category")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("final_price").alias("total_final_price"),
        )
    )
