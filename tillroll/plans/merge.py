"""Merging a delivery's loadable records into the model tables.

* receipts: per receipt the version with the latest ``modify_date`` wins (NULL lowest);
  ties go to the delivery over the export, then to the later ``(file_name, line_no)``.
  Items of a receipt whose winning version came from the delivery are replaced by the
  delivered list.
* users and brands: only keys the model lacks are added, from their first delivered
  line; existing rows never change.

Every rule is a maximum or minimum under a total order, so merging is a partial
aggregate (no window over whole tables), gives the same result in any batch order, and
applying the same lines twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import epoch_ms_to_ts
from tillroll.session import shared_dir
from tillroll.operators.sequence import sums_before
from tillroll.plans.model import (
    BRAND_COLUMNS,
    ITEM_COLUMNS,
    ITEM_FIELDS,
    RECEIPT_COLUMNS,
    USER_COLUMNS,
    build_brands,
    build_receipt_items,
    item_count,
    build_receipts,
    build_users,
)
from tillroll.sources.delivery import field, get, ok_records, to_boolean, to_integer


def _defaulted(doc: Column, path: str, type_: str, default) -> Column:
    """Absent key -> default; explicit JSON null -> NULL; else the converted value."""
    f = field(doc, path)
    value = to_integer(f) if type_ == "int" else get(doc, path, type_)
    return F.when(f.isNull(), F.lit(default).cast(type_)).otherwise(value)


def _ts(doc: Column, path: str) -> Column:
    return epoch_ms_to_ts(get(doc, path, "bigint"))


# ---------------------------------------------------------------- conversions


def delivered_receipts(doc: Column | None = None) -> list[Column]:
    """Receipt columns from a parsed delivery record; explicit nulls stay NULL."""
    doc = F.col("doc") if doc is None else doc
    return [
        get(doc, "_id.$oid").alias("receipt_id"),
        get(doc, "userId").alias("user_id"),
        _defaulted(doc, "bonusPointsEarned", "int", 0).alias("bonus_points_earned"),
        get(doc, "bonusPointsEarnedReason").alias("bonus_points_earned_reason"),
        _ts(doc, "createDate.$date").alias("create_date"),
        _ts(doc, "dateScanned.$date").alias("scanned_date"),
        _ts(doc, "finishedDate.$date").alias("finished_date"),
        _ts(doc, "modifyDate.$date").alias("modify_date"),
        _ts(doc, "pointsAwardedDate.$date").alias("points_awarded_date"),
        _defaulted(doc, "pointsEarned", "double", 0.0).alias("points_earned"),
        _ts(doc, "purchaseDate.$date").alias("purchase_date"),
        _defaulted(doc, "purchasedItemCount", "int", 0).alias("purchased_item_count"),
        get(doc, "rewardsReceiptStatus").alias("rewards_receipt_status"),
        _defaulted(doc, "totalSpent", "double", 0.0).alias("total_spent"),
    ]


_ITEM_TYPES = {
    "final_price": "double",
    "discontinued_item_price": "double",
    "item_price": "double",
    "user_flagged_price": "double",
    "quantity_purchased": "int",
    "user_flagged_quantity": "int",
}
ITEM_BOOLEANS = {"needs_review", "prevent_target_gap_points", "user_flagged_new_item"}


def delivered_item(item: Column) -> list[Column]:
    """Item columns (all but the generated id and parent id) from a delivered list element."""
    out = []
    for src, name, _ in ITEM_FIELDS:
        if name in ITEM_BOOLEANS:
            out.append(to_boolean(field(item, src)).alias(name))
        elif _ITEM_TYPES.get(name) == "int":
            out.append(to_integer(field(item, src)).alias(name))
        else:
            out.append(get(item, src, _ITEM_TYPES.get(name, "string")).alias(name))
    return out


def delivered_users(doc: Column | None = None) -> list[Column]:
    doc = F.col("doc") if doc is None else doc
    return [
        get(doc, "_id.$oid").alias("user_id"),
        to_boolean(field(doc, "active")).alias("active"),
        _ts(doc, "createdDate.$date").alias("created_date"),
        _ts(doc, "lastLogin.$date").alias("last_login"),
        get(doc, "role").alias("role"),
        get(doc, "signUpSource").alias("sign_up_source"),
        get(doc, "state").alias("state"),
    ]


def delivered_brands(doc: Column | None = None) -> list[Column]:
    doc = F.col("doc") if doc is None else doc
    top = field(doc, "topBrand")
    return [
        get(doc, "barcode").alias("barcode"),
        get(doc, "_id.$oid").alias("brand_id"),
        get(doc, "category").alias("category"),
        get(doc, "categoryCode").alias("category_code"),
        get(doc, "cpg.$id.$oid").alias("cpg_id"),
        get(doc, "name").alias("name"),
        F.when(top.isNull(), F.lit(False)).otherwise(to_boolean(top)).alias("top_brand"),
        get(doc, "brandCode").alias("brand_code"),
    ]


# ---------------------------------------------------------------- receipts


ORIGIN = ["_src", "file_name", "line_no"]


def with_origin(df: DataFrame, src: int | None = None) -> DataFrame:
    """Add the origin columns: ``_src`` (0 = export, else the delivery's number) and the
    delivered line.

    Rows that already carry them keep them.
    """
    if "_src" in df.columns:
        return df
    out = df.withColumn("_src", F.lit(src if src is not None else 1))
    if "file_name" not in df.columns:
        out = out.withColumn("file_name", F.lit(None).cast("string"))
    if "line_no" not in df.columns:
        out = out.withColumn("line_no", F.lit(None).cast("long"))
    return out


def version_rank() -> Column:
    """What orders the versions of a receipt; the greatest wins."""
    return F.struct(F.col("modify_date").isNotNull(), F.col("modify_date"), *[F.col(c) for c in ORIGIN])


def merge_receipts(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Winning version per receipt, keeping the origin columns.

    ``current`` has the receipts-table columns (and origin columns if it came from an
    earlier merge); ``delivered`` has them plus ``file_name`` and ``line_no``. ``current`` may
    lack columns other than ``receipt_id`` and ``modify_date``; the result then lacks them too.
    """
    columns = [c for c in RECEIPT_COLUMNS if c in current.columns]
    base = with_origin(current, 0).select(*columns, *ORIGIN)
    cand = with_origin(delivered, 1).select(*columns, *ORIGIN)
    both = base.unionByName(cand)
    rest = [c for c in both.columns if c != "receipt_id"]
    kept = both.groupBy("receipt_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), version_rank()).alias("_v")
    )
    return kept.select("receipt_id", *[F.col("_v").getField(c).alias(c) for c in rest])


def merge_first(current: DataFrame, delivered: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key the exported row if any, else the first delivered line; origin kept."""
    both = with_origin(current, 0).select(*columns, *ORIGIN).unionByName(
        with_origin(delivered, 1).select(*columns, *ORIGIN)
    )
    rest = [c for c in both.columns if c != key]
    kept = both.groupBy(key).agg(
        F.min_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in ORIGIN])).alias("_v")
    )
    return kept.select(key, *[F.col("_v").getField(c).alias(c) for c in rest])


def replaced_items(
    winners: DataFrame, delivered_docs: DataFrame, start_id: Column
) -> DataFrame:
    """Item rows for receipts whose winning version is a delivered line.

    ``winners``: ``receipt_id, file_name, line_no`` of those versions; ``delivered_docs``:
    ``receipt_id, file_name, line_no, doc``. New ids follow ``start_id`` in
    ``(file_name, line_no)`` then list order.
    """
    lists = delivered_docs.join(winners, ["receipt_id", "file_name", "line_no"], "left_semi").select(
        "receipt_id",
        "file_name",
        "line_no",
        F.coalesce(
            F.try_variant_get(F.col("doc"), "$.rewardsReceiptItemList", "array<variant>"),
            F.array().cast("array<variant>"),
        ).alias("_items"),
    ).withColumn("_n", F.size("_items")).filter(F.col("_n") > 0)
    # The numbering reads its input twice; the input derives from parsing and merging the
    # delivery, so it is written once to the shared checkpoint folder instead of being
    # recomputed. It holds only replaced receipts.
    shared_dir(lists.sparkSession)
    lists = lists.checkpoint()
    # One row per delivered file, so a window over all of them is small.
    files = lists.groupBy("file_name").agg(F.sum("_n").alias("_in_file")).select(
        "file_name",
        F.coalesce(F.sum("_in_file").over(_all_rows_window().rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("_before_file"),
    )
    based = sums_before(lists, "file_name", "line_no", {"_in_file": "_n"}).join(files, "file_name").withColumn(
        "_base", F.col("_before_file") + F.col("_in_file")
    )
    return based.select(
        "receipt_id", "_base", F.posexplode("_items").alias("_pos", "_item")
    ).select(
        (start_id + F.col("_base") + F.col("_pos") + F.lit(1)).cast("long").alias("receipt_item_id"),
        "receipt_id",
        *delivered_item(F.col("_item")),
    ).select(*ITEM_COLUMNS)


def upsert_receipts(receipt_docs: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """Merged ``receipts`` and ``receipt_items`` after applying a delivery.

    Items keep their ids where the receipt kept its exported version; replaced lists get
    new ids after the largest existing one, in ``(file_name, line_no)`` then list order.
    """
    out = apply_receipts(
        build_receipts(receipt_docs), build_receipt_items(receipt_docs), lines,
        exported_item_count(receipt_docs),
    )
    return {"receipts": out["receipts"].select(*RECEIPT_COLUMNS), "receipt_items": out["receipt_items"]}


def delivered_receipt_docs(lines: DataFrame) -> DataFrame:
    """Loadable delivered receipts: receipt columns, origin line and the parsed ``doc``."""
    return ok_records(lines, "receipts").select("file_name", "line_no", *delivered_receipts(), "doc")


def delivered_from_parsed(parsed: DataFrame) -> DataFrame:
    """As :func:`delivered_receipt_docs`, from already classified receipt lines."""
    return parsed.filter((F.col("collection") == "receipts") & (F.col("status") == "ok")).select(
        "file_name", "line_no", *delivered_receipts(), "doc"
    )


def items_after(
    prior: DataFrame,
    merged: DataFrame,
    items: DataFrame,
    delivered: DataFrame,
    start_id: Column | None = None,
    dropped: bool = False,
) -> DataFrame:
    """Item rows after a merge: unchanged receipts keep theirs, receipts whose winning
    version changed lose theirs, and winners from the delivery bring their lists.

    ``prior``/``merged`` are receipts before/after (origin columns optional before);
    ``delivered`` has ``receipt_id, file_name, line_no, doc``; ``start_id`` is the largest
    item id in use (default: computed from ``items``). ``items`` may lack item columns; the
    result then lacks them too. With ``dropped`` they already lack the lines of changed receipts.
    """
    if "_src" in prior.columns:
        before = prior.select(
            F.col("receipt_id").alias("_p_receipt_id"), *[F.col(c).alias(f"_p_{c}") for c in ORIGIN]
        )
        same = [F.col("receipt_id") == F.col("_p_receipt_id")] + [
            F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in ORIGIN
        ]
        changed = merged.join(before, same, "left_anti")
    else:  # nothing was delivered before
        changed = merged.filter(F.col("_src") > 0)
    winners = changed.filter(F.col("_src") > 0).select("receipt_id", "file_name", "line_no")
    kept_items = items if dropped else items.join(changed.select("receipt_id"), "receipt_id", "left_anti")
    if start_id is None:
        start_id = items.agg(F.coalesce(F.max("receipt_item_id"), F.lit(0))).scalar()
    new_items = replaced_items(
        winners, delivered.select("receipt_id", "file_name", "line_no", "doc"), start_id
    )
    columns = [c for c in ITEM_COLUMNS if c in items.columns]
    return kept_items.select(columns).unionByName(new_items.select(columns))


def apply_receipts(
    receipts: DataFrame, items: DataFrame, lines: DataFrame, start_id: Column | None = None,
    written: Callable[[DataFrame], DataFrame] = lambda df: df.checkpoint(),
) -> dict[str, DataFrame]:
    """Apply delivered lines to receipts (with or without origin columns) and items.

    The items follow from the parsed lines and the merged receipts, so the lines are parsed and
    the receipts merged once: ``written`` stores the merged receipts and reads them back.
    """
    shared_dir(lines.sparkSession)
    delivered = delivered_receipt_docs(lines).checkpoint()
    merged = written(merge_receipts(receipts, delivered.drop("doc")))
    return {
        "receipts": merged,
        "receipt_items": items_after(receipts, merged, items, delivered, start_id),
    }


def exported_item_count(receipt_docs: DataFrame) -> Column:
    """Largest exported item id: ids are exactly 1..N, so N, the number of list elements."""
    return receipt_docs.agg(
        F.coalesce(F.sum(item_count()), F.lit(0))
    ).scalar()


def _all_rows_window():
    # Used only on the table of delivered file names: one row per file, a small table.
    return Window.orderBy("file_name")


# ---------------------------------------------------------------- users and brands


def upsert_users(user_docs: DataFrame, lines: DataFrame) -> DataFrame:
    delivered = ok_records(lines, "users").select("file_name", "line_no", *delivered_users())
    return merge_first(build_users(user_docs), delivered, "user_id", USER_COLUMNS).select(*USER_COLUMNS)


def upsert_brands(brand_docs: DataFrame, lines: DataFrame) -> DataFrame:
    delivered = ok_records(lines, "brands").select("file_name", "line_no", *delivered_brands())
    return merge_first(build_brands(brand_docs), delivered, "barcode", BRAND_COLUMNS).select(*BRAND_COLUMNS)
