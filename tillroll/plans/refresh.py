"""End-to-end jobs that publish tables: the validated model load, the full refresh of
all answers and audits, JSON Lines exports and the denormalised item fact table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.columns import brand_name
from tillroll.operators.lookup import lookup
from tillroll.operators.profile import repeated_keys
from tillroll.plans import brands as B
from tillroll.plans import quality as Q
from tillroll.plans import receipts as R
from tillroll.plans.model import (
    ITEM_LIST,
    build_brands,
    build_receipt_items,
    build_receipts,
    build_users,
    catalogue,
    item_lines,
)
from tillroll.sources.delivery import DECIMAL_FIELDS
from tillroll.sources.docs import Exports
from tillroll.sources.sinks import VersionedStore, write_json_lines

MODEL_TABLES = ("users", "receipts", "receipt_items", "brands")

# Columns that must be non-NULL in every kept record (the required keys), and each
# table's key, which must be non-NULL and unique.
REQUIRED_COLUMNS = {
    "users": ["user_id", "active", "created_date", "role"],
    "receipts": ["receipt_id", "user_id", "create_date", "scanned_date", "rewards_receipt_status"],
    "receipt_items": ["receipt_item_id"],
    "brands": ["barcode", "brand_id", "cpg_id"],
}
TABLE_KEYS = {
    "users": "user_id",
    "receipts": "receipt_id",
    "receipt_items": "receipt_item_id",
    "brands": "barcode",
}


class LoadRejected(RuntimeError):
    """The exports break a required key or a table key, or hold a number that cannot be
    read; nothing was published."""


def model_tables(x: Exports) -> dict[str, DataFrame]:
    return {
        "users": build_users(x.users),
        "receipts": build_receipts(x.receipts),
        "receipt_items": build_receipt_items(x.receipts),
        "brands": build_brands(x.brands),
    }


def violations(tables: dict[str, DataFrame]) -> list[str]:
    """Human-readable problems: NULL required columns, NULL or repeated keys."""
    problems = []
    for name, df in tables.items():
        req = REQUIRED_COLUMNS[name]
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in req]).first()
        problems += [f"{name}.{c}: {row[c]} NULL" for c in req if row[c]]
        if not repeated_keys(df, [TABLE_KEYS[name]]).isEmpty():
            problems.append(f"{name}.{TABLE_KEYS[name]}: repeated values")
    return problems


def unreadable_numbers(receipt_docs: DataFrame) -> list[str]:
    """Problems with decimal text in receipts and their items that holds no number."""

    def unreadable(text: Column) -> Column:
        return text.isNotNull() & text.try_cast("double").isNull()

    bad = {f: unreadable(F.col(f)) for f in DECIMAL_FIELDS["receipts"]}
    for f in DECIMAL_FIELDS["items"]:
        bad[f] = F.exists(F.col(ITEM_LIST).getField(f), unreadable)
    row = receipt_docs.agg(*[F.count_if(c).alias(f) for f, c in bad.items()]).first()
    return [f"receipts with unreadable {f}: {row[f]}" for f in bad if row[f]]


def row_counts(spark: SparkSession, store: VersionedStore, version: str, names=MODEL_TABLES,
               label: str = "table_name", count: str = "row_count") -> DataFrame:
    out = None
    for name in names:
        part = store.read(name, version).agg(
            F.lit(name).alias(label), F.count(F.lit(1)).alias(count)
        )
        out = part if out is None else out.unionByName(part)
    return out


def load_model(spark: SparkSession, x: Exports, root: str) -> tuple[DataFrame, str]:
    """Build, validate and publish the four model tables as one new version.

    Tables are written to the new version's folders first and validated there (one
    pass over the written data instead of recomputing the builds); only a clean load
    gets its completion marker, so a failed or interrupted load leaves the previous
    version current. Returns the row counts and the version id.
    """
    x.check_exist()
    if problems := unreadable_numbers(x.receipts):
        raise LoadRejected("; ".join(problems))
    store = VersionedStore(spark, root)
    version = store.new_version()
    for name, df in model_tables(x).items():
        df.write.mode("overwrite").parquet(store.table_path(name, version))
    written = {name: store.read(name, version) for name in MODEL_TABLES}
    problems = violations(written)
    if problems:
        raise LoadRejected("; ".join(problems))
    store.publish({}, version=version, meta={"source": x.source_dir})
    return row_counts(spark, store, version), version


# ---------------------------------------------------------------- full refresh


def business_results(x: Exports) -> dict[str, Callable[[], DataFrame]]:
    return {
        "top_brands_month_over_month": lambda: B.top_brands_month_over_month(x.receipts, x.brands),
        "avg_spend_by_status": lambda: R.avg_spend_by_status(x.receipts),
        "items_by_status": lambda: R.items_by_status(x.receipts),
        "top_brand_by_spend": lambda: B.top_brand_by_spend(x.users, x.receipts, x.brands),
        "top_brand_by_transactions": lambda: B.top_brand_by_transactions(x.users, x.receipts, x.brands),
    }


def model_audits(model: dict[str, DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    u, r, i, b = (model[n] for n in MODEL_TABLES)
    return {
        "dq_users_completeness": lambda: Q.dq_users_completeness(u),
        "dq_users_duplicates": lambda: Q.dq_users_duplicates(u),
        "dq_users_date_ranges": lambda: Q.dq_users_date_ranges(u),
        "dq_brands_completeness": lambda: Q.dq_brands_completeness(b),
        "dq_brands_duplicates": lambda: Q.dq_brands_duplicates(b),
        "dq_receipts_profile": lambda: Q.dq_receipts_profile(r),
        "dq_items_profile": lambda: Q.dq_items_profile(i),
        "dq_receipts_duplicates": lambda: Q.dq_receipts_duplicates(r),
        "dq_items_duplicates": lambda: Q.dq_items_duplicates(i),
        "dq_receipts_date_ranges": lambda: Q.dq_receipts_date_ranges(r),
        "dq_price_mismatch": lambda: Q.dq_price_mismatch(i),
    }


def write_results(spark: SparkSession, results: dict[str, Callable[[], DataFrame]],
                  root: str, version: str, label: str) -> DataFrame:
    """Write each result under its name in one version folder; return its row counts."""
    store = VersionedStore(spark, root)
    for name, make in results.items():
        make().write.mode("overwrite").parquet(store.table_path(name, version))
    store.publish({}, version=version)
    return row_counts(spark, store, version, list(results), label, "row_count")


def full_refresh(spark: SparkSession, x: Exports, model_root: str, results_root: str) -> DataFrame:
    """Load the model, then answer the business questions and run the eleven audits.

    The audits read the just-published model version; the business answers read the
    same export snapshot the version was built from. Results are written under the
    model version's id, so every result of a run refers to one model version.
    """
    _, version = load_model(spark, x, model_root)
    store = VersionedStore(spark, model_root)
    model = {name: store.read(name, version) for name in MODEL_TABLES}
    results = {**business_results(x), **model_audits(model)}
    return write_results(spark, results, results_root, version, "result_name")


# ---------------------------------------------------------------- exports


def export_model_json(spark: SparkSession, x: Exports, root: str) -> DataFrame:
    """Each model table as a JSON Lines folder; counts come from reading them back."""
    tables = model_tables(x)
    out = None
    for name, df in tables.items():
        path = f"{root}/{name}"
        write_json_lines(df, path)
        back = spark.read.schema(df.schema).option(
            "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        ).json(path)
        part = back.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_written"))
        out = part if out is None else out.unionByName(part)
    return out


def item_brand_fact(x: Exports) -> DataFrame:
    """Every item line with its receipt's user, scan time, status, brand and category."""
    lines = item_lines(
        x.receipts,
        ["receipt_id", "user_id", "scanned_date", "rewards_receipt_status"],
        ["barcode", "quantity_purchased", "final_price", "description"],
    )
    cat = catalogue(x.brands, ["name", "category"]).withColumn("_matched", F.lit(True))
    joined = lookup(lines, cat, "barcode", "barcode", ["receipt_id", "item_no"])
    return joined.select(
        "receipt_id",
        "item_no",
        "user_id",
        "scanned_date",
        "rewards_receipt_status",
        "barcode",
        "quantity_purchased",
        "final_price",
        F.coalesce(F.col("_matched"), F.lit(False)).alias("matched"),
        "category",
        brand_name("name", "description").alias("brand_name"),
    )


def write_item_brand_fact(spark: SparkSession, x: Exports, path: str) -> DataFrame:
    """Replace the fact table at ``path`` and return it as written."""
    item_brand_fact(x).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- audit report


def audit_results(x: Exports) -> dict[str, Callable[[], DataFrame]]:
    return {
        "dq_users_duplicates": lambda: Q.dq_users_duplicates(build_users(x.users)),
        "dq_brands_duplicates": lambda: Q.dq_brands_duplicates(build_brands(x.brands)),
        "dq_receipts_duplicates": lambda: Q.dq_receipts_duplicates(build_receipts(x.receipts)),
        "dq_items_duplicates": lambda: Q.dq_items_duplicates(
            build_receipt_items(x.receipts, ["quantity_purchased"])
        ),
        "dq_price_mismatch": lambda: Q.dq_price_mismatch(
            build_receipt_items(x.receipts, ["final_price", "item_price", "quantity_purchased"])
        ),
        "dq_raw_duplicates": lambda: Q.dq_raw_duplicates(x.users, x.brands),
        "dq_receipts_without_items": lambda: Q.dq_receipts_without_items(x.receipts),
        "dq_quantity_reconciliation": lambda: Q.dq_quantity_reconciliation(x.receipts),
        "required_field_violations": lambda: Q.required_field_violations(x.users, x.receipts, x.brands),
    }


def audit_report(spark: SparkSession, x: Exports, root: str) -> DataFrame:
    """Write every audit's rows under its name (one version) and count the findings."""
    store = VersionedStore(spark, root)
    return write_results(spark, audit_results(x), root, store.new_version(), "check_name").withColumnRenamed(
        "row_count", "finding_rows"
    )
