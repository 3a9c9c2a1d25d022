"""The four model tables, flattened from the document exports.

* users:          first record per user id (smallest ``export_seq``).
* receipts:       one header row per receipt document, typed, with defaults for absent
                  counts, points and totals.
* receipt_items:  one row per element of each receipt's item list, numbered 1..N in export
                  order then list position.
* brands:         first record per barcode (the catalogue's natural key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    date_field,
    decimal_text,
    epoch_ms_to_ts,
    oid,
)
from tillroll.operators.dedup import keep_first
from tillroll.operators.sequence import exclusive_prefix_sum

USER_COLUMNS = [
    "user_id",
    "active",
    "created_date",
    "last_login",
    "role",
    "sign_up_source",
    "state",
]

RECEIPT_COLUMNS = [
    "receipt_id",
    "user_id",
    "bonus_points_earned",
    "bonus_points_earned_reason",
    "create_date",
    "scanned_date",
    "finished_date",
    "modify_date",
    "points_awarded_date",
    "points_earned",
    "purchase_date",
    "purchased_item_count",
    "rewards_receipt_status",
    "total_spent",
]

BRAND_COLUMNS = [
    "barcode",
    "brand_id",
    "category",
    "category_code",
    "cpg_id",
    "name",
    "top_brand",
    "brand_code",
]

# Item list fields and the model column each one becomes, in model column order.
# Money fields arrive as decimal text and become doubles; the rest keep their type.
# ``discountedItemPrice`` lands in ``discontinued_item_price``: the model's historic name.
ITEM_FIELDS = [
    ("barcode", "barcode", None),
    ("description", "description", None),
    ("finalPrice", "final_price", "double"),
    ("discountedItemPrice", "discontinued_item_price", "double"),
    ("itemPrice", "item_price", "double"),
    ("needsReview", "needs_review", None),
    ("partnerItemId", "partner_item_id", None),
    ("preventTargetGapPoints", "prevent_target_gap_points", None),
    ("quantityPurchased", "quantity_purchased", None),
    ("userFlaggedBarcode", "user_flagged_barcode", None),
    ("userFlaggedNewItem", "user_flagged_new_item", None),
    ("userFlaggedPrice", "user_flagged_price", "double"),
    ("userFlaggedQuantity", "user_flagged_quantity", None),
    ("rewardsGroup", "rewards_group", None),
    ("rewardsProductPartnerId", "rewards_product_partner_id", None),
    ("pointsNotAwardedReason", "points_not_awarded_reason", None),
    ("pointsPayerId", "points_payer_id", None),
    ("needsReviewReason", "needs_review_reason", None),
]

ITEM_COLUMNS = ["receipt_item_id", "receipt_id"] + [name for _, name, _ in ITEM_FIELDS]

ITEM_LIST = "rewardsReceiptItemList"


def with_item_fields(receipt_docs: DataFrame, *fields: str) -> DataFrame:
    """``receipt_docs`` whose item lines hold only ``fields`` (document field names).

    Applied before any join or explode, so that scans read no other item fields.
    """
    lines = F.col(ITEM_LIST)
    return receipt_docs.withColumn(ITEM_LIST, F.arrays_zip(*[lines.getField(f) for f in fields]))


def item_count() -> Column:
    """Number of item lines of a receipt document; 0 without a list. Reads one item field."""
    sizes = F.size(F.col(ITEM_LIST).getField("quantityPurchased"))
    return F.greatest(F.coalesce(sizes, F.lit(0)), F.lit(0))


def item_field(item: Column, field: str, kind: str | None) -> Column:
    value = item.getField(field)
    return decimal_text(value) if kind == "double" else value


# ---------------------------------------------------------------- users


def build_users(user_docs: DataFrame) -> DataFrame:
    """Users table: the first record per ``_id.$oid``; later repeats are ignored whole."""
    raw = user_docs.select(
        "export_seq",
        oid("_id").alias("user_id"),
        "active",
        F.col("createdDate").getField("$date").alias("_created"),
        F.col("lastLogin").getField("$date").alias("_login"),
        "role",
        "signUpSource",
        "state",
    )
    first = keep_first(raw, ["user_id"], "export_seq")
    return first.select(
        "user_id",
        "active",
        epoch_ms_to_ts("_created").alias("created_date"),
        epoch_ms_to_ts("_login").alias("last_login"),
        "role",
        F.col("signUpSource").alias("sign_up_source"),
        "state",
    )


# ---------------------------------------------------------------- receipts


def receipt_exprs(defaults: bool = True) -> dict[str, Column]:
    """The receipts table's columns as expressions over a receipt document, by name.

    With ``defaults`` an absent count, points value or total becomes 0; without, it
    stays NULL (a delivery's explicit JSON null is kept that way).
    """

    def dflt(c: Column, value) -> Column:
        return F.coalesce(c, F.lit(value)) if defaults else c

    return {
        "receipt_id": oid("_id"),
        "user_id": F.col("userId"),
        "bonus_points_earned": dflt(F.col("bonusPointsEarned").cast("int"), 0),
        "bonus_points_earned_reason": F.col("bonusPointsEarnedReason"),
        "create_date": date_field("createDate"),
        "scanned_date": date_field("dateScanned"),
        "finished_date": date_field("finishedDate"),
        "modify_date": date_field("modifyDate"),
        "points_awarded_date": date_field("pointsAwardedDate"),
        "points_earned": dflt(decimal_text("pointsEarned"), 0.0),
        "purchase_date": date_field("purchaseDate"),
        "purchased_item_count": dflt(F.col("purchasedItemCount").cast("int"), 0),
        "rewards_receipt_status": F.col("rewardsReceiptStatus"),
        "total_spent": dflt(decimal_text("totalSpent"), 0.0),
    }


def build_receipts(receipt_docs: DataFrame) -> DataFrame:
    """Receipts table: one typed header row per document; a projection, no shuffle."""
    exprs = receipt_exprs()
    return receipt_docs.select(*[exprs[c].alias(c) for c in RECEIPT_COLUMNS])


# ---------------------------------------------------------------- items


def build_receipt_items(
    receipt_docs: DataFrame, item_cols: list[str] | None = None, without: DataFrame | None = None
) -> DataFrame:
    """Receipt items table: every list element, numbered 1..N without gaps.

    Numbers follow the parent's ``export_seq``, then list position. Each receipt gets the
    number of lines before it from a distributed prefix sum over ``export_seq``, so no
    task ever sees more than one range of receipts. ``item_cols`` names the item columns to
    build (default: all); fields behind other columns are not read. Lines of receipts whose
    ``receipt_id`` is in ``without`` are left out but keep their numbers.
    """
    fields = [f for f in ITEM_FIELDS if item_cols is None or f[1] in item_cols]
    # Rebuilding the lists only pays if it leaves fields out.
    narrow = receipt_docs if item_cols is None else with_item_fields(receipt_docs, *[f for f, _, _ in fields])
    sized = narrow.select(
        "export_seq",
        oid("_id").alias("receipt_id"),
        ITEM_LIST,
        F.greatest(F.coalesce(F.size(ITEM_LIST), F.lit(0)), F.lit(0)).alias("_n"),
    ).filter(F.col("_n") > 0)
    based = exclusive_prefix_sum(sized, "export_seq", "_n", "_base")
    if without is not None:
        # By ``export_seq``, as the numbering has left the lists, so they are not moved or sorted again.
        ids = receipt_docs.select("export_seq", oid("_id").alias("receipt_id"))
        dropped = ids.join(without, "receipt_id", "left_semi").select("export_seq")
        based = based.join(dropped.hint("shuffle_hash"), "export_seq", "left_anti")
    exploded = based.select(
        "receipt_id", "_base", F.posexplode(ITEM_LIST).alias("_pos", "_item")
    )
    item = F.col("_item")
    return exploded.select(
        (F.col("_base") + F.col("_pos") + F.lit(1)).cast("long").alias("receipt_item_id"),
        "receipt_id",
        *[item_field(item, f, kind).alias(name) for f, name, kind in fields],
    )


def item_lines(
    receipt_docs: DataFrame,
    receipt_cols: list[str] | None = None,
    item_cols: list[str] | None = None,
    keep_empty: bool = False,
) -> DataFrame:
    """Item lines with chosen receipt columns; ``item_no`` is the 1-based list position.

    ``receipt_cols`` name receipts-table columns (default: id, user, scan time, status,
    total). ``item_cols`` name receipt-items columns (default: barcode, description,
    quantity, final price). With ``keep_empty`` a receipt without items yields one line
    whose item columns and ``item_no`` are NULL.
    """
    receipt_cols = receipt_cols or [
        "receipt_id",
        "user_id",
        "scanned_date",
        "rewards_receipt_status",
        "total_spent",
    ]
    item_cols = item_cols or ["barcode", "description", "quantity_purchased", "final_price"]
    header = receipt_exprs()
    fields = {name: (f, kind) for f, name, kind in ITEM_FIELDS}
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = with_item_fields(receipt_docs, *[fields[c][0] for c in item_cols]).select(
        *[header[c].alias(c) for c in receipt_cols],
        explode(ITEM_LIST).alias("_pos", "_item"),
    )
    item = F.col("_item")
    return exploded.select(
        *receipt_cols,
        (F.col("_pos") + F.lit(1)).cast("int").alias("item_no"),
        *[item_field(item, fields[c][0], fields[c][1]).alias(c) for c in item_cols],
    )


# ---------------------------------------------------------------- brands


def build_brands(brand_docs: DataFrame) -> DataFrame:
    """Brands table: the first record per barcode; names and codes are kept exactly."""
    raw = brand_docs.select(
        "export_seq",
        "barcode",
        oid("_id").alias("brand_id"),
        "category",
        F.col("categoryCode").alias("category_code"),
        F.col("cpg").getField("$id").getField("$oid").alias("cpg_id"),
        "name",
        F.coalesce(F.col("topBrand"), F.lit(False)).alias("top_brand"),
        F.col("brandCode").alias("brand_code"),
    )
    return keep_first(raw, ["barcode"], "export_seq").select(*BRAND_COLUMNS)


def catalogue(brand_docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The catalogue lookup: first record per barcode, only the columns a job needs.

    Narrower than :func:`build_brands`, so the keep-first aggregate carries less data.
    """
    columns = columns or ["name"]
    source = {
        "name": F.col("name"),
        "category": F.col("category"),
        "brand_id": oid("_id"),
    }
    raw = brand_docs.select(
        "export_seq", "barcode", *[source[c].alias(c) for c in columns]
    )
    return keep_first(raw, ["barcode"], "export_seq").select("barcode", *columns)
