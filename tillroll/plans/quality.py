"""Data-quality audits over the model tables and the raw exports.

Single-table profiles (completeness, repeated keys, date ranges) are presets of the
generic operators in :mod:`tillroll.operators.profile`; cross-table checks reconcile
barcodes, quantities, users and control totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    CATALOGUE_PREFIX,
    date_field,
    month_start,
    oid,
)
from tillroll.operators.lookup import lookup
from tillroll.operators.profile import completeness, repeated_keys, value_ranges
from tillroll.plans.model import (
    ITEM_LIST,
    USER_COLUMNS,
    build_brands,
    build_receipt_items,
    item_count,
    build_receipts,
    build_users,
    item_lines,
)

# ---------------------------------------------------------------- users


def dq_users_completeness(users: DataFrame) -> DataFrame:
    return completeness(users, USER_COLUMNS)


def dq_users_duplicates(users: DataFrame) -> DataFrame:
    return repeated_keys(users, ["user_id"])


def dq_users_date_ranges(users: DataFrame) -> DataFrame:
    return value_ranges(
        users,
        ["created_date", "last_login"],
        {
            "created_date": ("min_created_date", "max_created_date"),
            "last_login": ("min_last_login", "max_last_login"),
        },
    )


# ---------------------------------------------------------------- brands


def dq_brands_completeness(brands: DataFrame) -> DataFrame:
    return completeness(brands, ["brand_id", "barcode", "name"])


def dq_brands_duplicates(brands: DataFrame) -> DataFrame:
    return repeated_keys(brands, ["barcode"])


# ---------------------------------------------------------------- receipts and items

RECEIPT_PROFILE_COLUMNS = [
    "receipt_id",
    "user_id",
    "create_date",
    "scanned_date",
    "purchase_date",
    "finished_date",
    "points_awarded_date",
    "total_spent",
    "rewards_receipt_status",
]


def dq_receipts_profile(receipts: DataFrame) -> DataFrame:
    return receipts.agg(
        F.count(F.lit(1)).alias("total_records"),
        *[F.count(F.col(c)).alias(f"{c}_count") for c in RECEIPT_PROFILE_COLUMNS],
        F.sum(F.col("purchased_item_count").cast("long")).alias("purchased_item_count_total"),
        F.sum(F.col("bonus_points_earned").cast("long")).alias("bonus_points_earned_total"),
        F.sum("points_earned").alias("points_earned_total"),
    )


def dq_items_profile(items: DataFrame) -> DataFrame:
    return items.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count("receipt_item_id").alias("receipt_item_id_count"),
        F.count_distinct("receipt_id").alias("distinct_receipt_id_count"),
        F.count("receipt_id").alias("receipt_id_count"),
        F.count("barcode").alias("barcode_count"),
        F.count_distinct("barcode").alias("distinct_barcode_count"),
        F.count("description").alias("description_count"),
        F.count("final_price").alias("final_price_count"),
        F.count("item_price").alias("item_price_count"),
        F.count("quantity_purchased").alias("quantity_purchased_count"),
        F.sum(F.col("quantity_purchased").cast("long")).alias("quantity_purchased_total"),
    )


def dq_receipts_duplicates(receipts: DataFrame) -> DataFrame:
    return repeated_keys(receipts, ["receipt_id"])


def dq_items_duplicates(items: DataFrame) -> DataFrame:
    return repeated_keys(items, ["receipt_item_id"])


def dq_receipts_date_ranges(receipts: DataFrame) -> DataFrame:
    return value_ranges(
        receipts,
        ["purchase_date", "scanned_date", "finished_date", "points_awarded_date"],
    )


def dq_price_mismatch(items: DataFrame, tolerance: float | None = None) -> DataFrame:
    """Lines whose final price is not unit price times quantity.

    By default the comparison is exact in doubles, so binary rounding noise is flagged
    too; ``tolerance`` flags only differences larger than it. NULL operands never flag.
    """
    expected = F.col("item_price") * F.col("quantity_purchased").cast("double")
    actual = F.col("final_price")
    differs = actual != expected if tolerance is None else F.abs(actual - expected) > tolerance
    return items.filter(differs).select(
        "receipt_item_id", "final_price", "item_price", "quantity_purchased"
    )


# ---------------------------------------------------------------- cross-table checks


def dq_raw_duplicates(user_docs: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Repeated user ids and barcodes in the raw exports, before keep-first."""
    users = repeated_keys(user_docs.select(oid("_id").alias("key_value")), ["key_value"], "record_count")
    brands = repeated_keys(brand_docs.select(F.col("barcode").alias("key_value")), ["key_value"], "record_count")
    return users.select(F.lit("users").alias("source"), "key_value", "record_count").unionByName(
        brands.select(F.lit("brands").alias("source"), "key_value", "record_count")
    )


def dq_receipts_without_items(receipt_docs: DataFrame) -> DataFrame:
    return receipt_docs.filter(item_count() == 0).select(
        oid("_id").alias("receipt_id"),
        F.col("rewardsReceiptStatus").alias("rewards_receipt_status"),
    )


def dq_receipts_unknown_user(receipt_docs: DataFrame, user_docs: DataFrame) -> DataFrame:
    """Receipts whose user id matches no user record at all (repeats count as known).

    Written as an anti join against the distinct user ids; AQE splits the partition of
    the one user holding a tenth of all receipts.
    """
    known = user_docs.select(oid("_id").alias("userId")).distinct()
    return receipt_docs.join(known, "userId", "left_anti").select(
        oid("_id").alias("receipt_id"),
        F.col("userId").alias("user_id"),
        date_field("dateScanned").alias("scanned_date"),
    )


def dq_quantity_reconciliation(receipt_docs: DataFrame) -> DataFrame:
    """Receipts whose header item count differs from the summed line quantities.

    Both sides come from the same document, so no join: the line total is an aggregate
    over the receipt's own list.
    """
    qty = F.aggregate(
        F.coalesce(F.col(ITEM_LIST).getField("quantityPurchased"), F.array()),
        F.lit(0).cast("long"),
        lambda acc, quantity: acc + F.coalesce(quantity.cast("long"), F.lit(0).cast("long")),
    )
    r = receipt_docs.select(
        oid("_id").alias("receipt_id"),
        F.coalesce(F.col("purchasedItemCount"), F.lit(0)).cast("long").alias("header_count"),
        qty.alias("line_count"),
    )
    return r.filter(F.col("header_count") != F.col("line_count")).withColumn(
        "difference", F.col("header_count") - F.col("line_count")
    )


def dq_barcode_formats(brand_docs: DataFrame, receipt_docs: DataFrame) -> DataFrame:
    """Barcodes of both sides by catalogue prefix and length."""
    brands = build_brands(brand_docs).select(F.lit("brands").alias("source"), "barcode")
    items = (
        receipt_docs.select(F.explode(ITEM_LIST).alias("_item"))
        .select(F.lit("items").alias("source"), F.col("_item").getField("barcode").alias("barcode"))
        .filter(F.col("barcode").isNotNull())
    )
    both = brands.unionByName(items)
    return both.groupBy(
        "source",
        F.col("barcode").startswith(CATALOGUE_PREFIX).alias("has_prefix"),
        F.length("barcode").alias("length"),
    ).agg(F.count(F.lit(1)).alias("barcode_count"))


def dq_barcode_match_rate(receipt_docs: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Share of item lines whose barcode matches a catalogue barcode, per scan month."""
    lines = item_lines(receipt_docs, ["receipt_id", "scanned_date"], ["barcode"])
    known = brand_docs.select(F.col("barcode").alias("_known")).distinct()
    joined = lookup(lines, known.withColumn("barcode", F.col("_known")), "barcode", "barcode", ["receipt_id", "item_no"])
    return (
        joined.groupBy(month_start("scanned_date").alias("scanned_month"))
        .agg(
            F.count(F.lit(1)).alias("item_count"),
            F.count("_known").alias("matched_count"),
        )
        .withColumn(
            "match_rate", F.col("matched_count").cast("double") / F.col("item_count")
        )
    )


def dq_control_totals(receipt_docs: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Three control totals, each compared with its counterpart."""
    receipts = build_receipts(receipt_docs).agg(
        F.sum(F.col("bonus_points_earned").cast("long")).cast("double").alias("bonus"),
        F.sum("points_earned").alias("points"),
        F.sum(F.col("purchased_item_count").cast("long")).cast("double").alias("header_qty"),
    )
    items = (
        receipt_docs.select(F.explode(ITEM_LIST).alias("_item"))
        .select(
            F.col("_item").getField("barcode").alias("barcode"),
            F.col("_item").getField("quantityPurchased").cast("long").alias("qty"),
        )
        .agg(
            F.count_distinct("barcode").cast("double").alias("item_barcodes"),
            F.sum("qty").cast("double").alias("line_qty"),
        )
    )
    brands = build_brands(brand_docs).agg(F.count(F.lit(1)).cast("double").alias("catalogue"))
    # Each aggregate has exactly one row; the counterpart comes in as a scalar subquery.
    return (
        receipts.select(
            F.lit("bonus_vs_points").alias("check_name"),
            F.col("bonus").alias("left_value"),
            F.col("points").alias("right_value"),
        )
        .unionByName(
            items.select(
                F.lit("item_barcodes_vs_catalogue").alias("check_name"),
                F.col("item_barcodes").alias("left_value"),
                brands.scalar().alias("right_value"),
            )
        )
        .unionByName(
            items.select(
                F.lit("line_vs_header_quantity").alias("check_name"),
                F.col("line_qty").alias("left_value"),
                receipts.select("header_qty").scalar().alias("right_value"),
            )
        )
    )


def dq_tables(user_docs, receipt_docs, brand_docs):
    """The model tables the audits read, built once per call."""
    return {
        "users": build_users(user_docs),
        "receipts": build_receipts(receipt_docs),
        "receipt_items": build_receipt_items(receipt_docs),
        "brands": build_brands(brand_docs),
    }


# ---------------------------------------------------------------- required keys

# Keys the load requires per collection (beyond the record id), as dotted paths.
REQUIRED_DOC_KEYS = {
    "users": ["active", "createdDate", "role"],
    "receipts": ["userId", "createDate", "dateScanned", "rewardsReceiptStatus"],
    "brands": ["barcode", "cpg.$id.$oid"],
}


def _path(c: str):
    parts = c.split(".")
    out = F.col(parts[0])
    for p in parts[1:]:
        out = out.getField(p)
    return out


def required_field_violations(user_docs, receipt_docs, brand_docs) -> DataFrame:
    """Records lacking a required key, and whether the load would keep that record.

    The first record per key is found with a partial aggregate (``min(export_seq)``)
    and joined to the few violating records, instead of windowing every record.
    """
    specs = [
        ("users", user_docs, oid("_id"), "user_id"),
        ("receipts", receipt_docs, None, None),
        ("brands", brand_docs, F.col("barcode"), "barcode"),
    ]
    out = None
    for collection, docs, key, key_name in specs:
        missing = F.array_compact(
            F.array(
                *[
                    F.when(_path(k).isNull(), F.lit(k))
                    for k in REQUIRED_DOC_KEYS[collection]
                ]
            )
        )
        cols = [
            F.lit(collection).alias("collection"),
            "export_seq",
            oid("_id").alias("record_id"),
            F.explode(missing).alias("missing_key"),
        ]
        if key is not None:
            cols.append(key.alias("_key"))
        bad = docs.select(*cols)
        if key is None:
            part = bad.withColumn("kept", F.lit(True))
        else:
            firsts = docs.groupBy(key.alias("_key")).agg(
                F.min("export_seq").alias("_first_seq")
            )
            part = bad.join(firsts, bad["_key"].eqNullSafe(firsts["_key"])).select(
                "collection",
                "export_seq",
                "record_id",
                "missing_key",
                (F.col("export_seq") == F.col("_first_seq")).alias("kept"),
            )
        part = part.select("collection", "export_seq", "record_id", "missing_key", "kept")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- review aids

USER_FIELDS = ["active", "createdDate", "lastLogin", "role", "signUpSource", "state"]


def dq_user_field_conflicts(user_docs: DataFrame) -> DataFrame:
    """Per repeated user id, the fields whose copies disagree (NULL is its own value).

    One partial aggregate per user id computes, for every field, its distinct non-NULL
    values, whether any copy is NULL, and the first copy's NULL-ness.
    """
    aggs = [F.count(F.lit(1)).alias("_copies")]
    for f in USER_FIELDS:
        aggs += [
            F.count_distinct(F.col(f)).alias(f"{f}__n"),
            F.max(F.col(f).isNull().cast("int")).alias(f"{f}__null"),
            F.min_by(F.col(f).isNull(), F.col("export_seq")).alias(f"{f}__first_null"),
        ]
    per_user = user_docs.groupBy(oid("_id").alias("user_id")).agg(*aggs).filter(
        F.col("_copies") >= 2
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                (F.col(f"{f}__n") + F.col(f"{f}__null")).cast("long").alias("distinct_values"),
                F.col(f"{f}__first_null").alias("first_is_null"),
            )
            for f in USER_FIELDS
        ]
    )
    return (
        per_user.select("user_id", F.inline(entries))
        .filter(F.col("distinct_values") > 1)
        .select("user_id", "field", "distinct_values", "first_is_null")
    )


def brand_name_variants(brand_docs: DataFrame) -> DataFrame:
    """Catalogue names equal up to case and surrounding white space, grouped."""
    brands = build_brands(brand_docs).filter(F.col("name").isNotNull())
    normalized = F.lower(F.regexp_replace("name", r"^\s+|\s+$", ""))
    return (
        brands.groupBy(normalized.alias("normalized_name"))
        .agg(
            F.count_distinct("name").alias("variant_count"),
            F.count_distinct("barcode").alias("barcode_count"),
            F.array_sort(F.collect_set("name")).alias("variants"),
        )
        .filter(F.col("variant_count") >= 2)
    )
