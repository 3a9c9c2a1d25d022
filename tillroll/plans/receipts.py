"""Receipt and user analytics: spend by status, per-user and per-month summaries,
cohort activity, likely double scans, contradictory dates and processing latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    ACCEPTED_STATUS,
    REJECTED_STATUS,
    date_field,
    decimal_text,
    epoch_ms_to_seconds,
    month_start,
    months_between_starts,
    oid,
    status_label,
)
from tillroll.operators.quantiles import lower_median
from tillroll.plans.model import ITEM_LIST, build_receipts, build_users, item_count

COMPARED_STATUSES = (ACCEPTED_STATUS, REJECTED_STATUS)
LATE_FINISH_SECONDS = 7 * 86_400


def avg_spend_by_status(receipt_docs: DataFrame) -> DataFrame:
    """Mean receipt total (absent totals count as 0) for accepted against rejected."""
    status = F.col("rewardsReceiptStatus")
    return (
        receipt_docs.filter(status.isin(*COMPARED_STATUSES))
        .groupBy(status_label(status).alias("rewards_receipt_status"))
        .agg(F.avg(decimal_text("totalSpent", 0.0)).alias("average_spend"))
    )


def items_by_status(receipt_docs: DataFrame) -> DataFrame:
    """Summed item quantities on accepted against rejected receipts."""
    status = F.col("rewardsReceiptStatus")
    lines = receipt_docs.filter(status.isin(*COMPARED_STATUSES)).select(
        status_label(status).alias("rewards_receipt_status"),
        F.explode(ITEM_LIST).alias("_item"),
    )
    return lines.groupBy("rewards_receipt_status").agg(
        F.sum(F.col("_item").getField("quantityPurchased").cast("long")).alias(
            "total_items_purchased"
        )
    )


def user_spend_summary(user_docs: DataFrame, receipt_docs: DataFrame) -> DataFrame:
    """Per user: receipts, finished receipts, spend, first and last scan.

    Receipts are aggregated per user before the join, so a user holding a tenth of all
    receipts is combined map-side and the join sees one row per user.
    """
    per_user = (
        receipt_docs.select(
            F.col("userId").alias("user_id"),
            F.col("rewardsReceiptStatus").alias("status"),
            decimal_text("totalSpent", 0.0).alias("total"),
            date_field("dateScanned").alias("scanned"),
        )
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("receipt_count"),
            F.count_if(F.col("status") == F.lit(ACCEPTED_STATUS)).alias("finished_count"),
            F.sum("total").alias("total_spent"),
            F.min("scanned").alias("first_scan"),
            F.max("scanned").alias("last_scan"),
        )
    )
    users = build_users(user_docs).select("user_id")
    return users.join(per_user, "user_id", "left").select(
        "user_id",
        F.coalesce("receipt_count", F.lit(0)).cast("long").alias("receipt_count"),
        F.coalesce("finished_count", F.lit(0)).cast("long").alias("finished_count"),
        F.coalesce("total_spent", F.lit(0.0)).alias("total_spent"),
        "first_scan",
        "last_scan",
    )


def monthly_status_summary(receipt_docs: DataFrame) -> DataFrame:
    """Receipts, item lines and spend per scan month and exact status text."""
    return (
        receipt_docs.select(
            month_start(date_field("dateScanned")).alias("scanned_month"),
            F.col("rewardsReceiptStatus").alias("rewards_receipt_status"),
            item_count().alias("_lines"),
            decimal_text("totalSpent", 0.0).alias("_total"),
        )
        .groupBy("scanned_month", "rewards_receipt_status")
        .agg(
            F.count(F.lit(1)).alias("receipt_count"),
            F.sum(F.col("_lines").cast("long")).alias("item_lines"),
            F.sum("_total").alias("total_spent"),
        )
        .withColumn("average_spent", F.col("total_spent") / F.col("receipt_count"))
    )


def user_cohort_activity(user_docs: DataFrame, receipt_docs: DataFrame) -> DataFrame:
    """Users by month of creation: cohort size and active users in each month after.

    Activity is reduced to distinct ``(user, month)`` pairs before joining the users, so
    the join carries one row per active user-month however many receipts a user has.
    """
    users = build_users(user_docs).filter(F.col("created_date").isNotNull()).select(
        "user_id", month_start("created_date").alias("cohort_month")
    )
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = receipt_docs.select(
        F.col("userId").alias("user_id"),
        month_start(date_field("dateScanned")).alias("active_month"),
    ).distinct()
    return (
        users.join(active, "user_id")
        .groupBy(
            "cohort_month",
            months_between_starts("active_month", "cohort_month").alias("months_since"),
        )
        .agg(F.count(F.lit(1)).alias("active_users"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_users")
    )


def duplicate_receipt_candidates(receipt_docs: DataFrame) -> DataFrame:
    """Receipts of one user with the same purchase day, total and line count."""
    r = receipt_docs.select(
        oid("_id").alias("receipt_id"),
        F.col("userId").alias("user_id"),
        F.to_date(date_field("purchaseDate")).alias("purchase_day"),
        decimal_text("totalSpent").alias("total_spent"),
        item_count().cast("int").alias("item_lines"),
    ).filter(F.col("purchase_day").isNotNull() & F.col("total_spent").isNotNull())
    return (
        r.groupBy("user_id", "purchase_day", "total_spent", "item_lines")
        .agg(
            F.count(F.lit(1)).alias("receipt_count"),
            F.array_sort(F.collect_list("receipt_id")).alias("receipt_ids"),
        )
        .filter(F.col("receipt_count") >= 2)
        .select(
            "user_id",
            "purchase_day",
            "total_spent",
            "item_lines",
            "receipt_count",
            "receipt_ids",
        )
    )


def receipt_date_anomalies(receipt_docs: DataFrame, user_docs: DataFrame) -> DataFrame:
    """Receipts and users whose dates contradict each other, one row per broken rule."""
    r = build_receipts(receipt_docs)
    rules = [
        ("purchase_after_scan", F.col("purchase_date") > F.col("scanned_date")),
        ("finish_before_scan", F.col("finished_date") < F.col("scanned_date")),
        ("award_before_finish", F.col("points_awarded_date") < F.col("finished_date")),
    ]
    broken = F.array_compact(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    )
    receipts = r.select(
        F.lit("receipt").alias("entity"),
        F.col("receipt_id").alias("entity_id"),
        F.explode(broken).alias("rule"),
    )
    users = (
        build_users(user_docs)
        .filter(F.col("last_login") < F.col("created_date"))
        .select(
            F.lit("user").alias("entity"),
            F.col("user_id").alias("entity_id"),
            F.lit("login_before_creation").alias("rule"),
        )
    )
    return receipts.unionByName(users)


def processing_latency_by_month(receipt_docs: DataFrame) -> DataFrame:
    """Scan-to-finish latency of finished receipts per scan month: count, exact lower
    median, maximum and how many took over a week."""
    finished = receipt_docs.filter(
        F.col("finishedDate").getField("$date").isNotNull()
    ).select(
        month_start(date_field("dateScanned")).alias("scanned_month"),
        (
            epoch_ms_to_seconds(F.col("finishedDate").getField("$date"))
            - epoch_ms_to_seconds(F.col("dateScanned").getField("$date"))
        ).alias("latency"),
    )
    stats = finished.groupBy("scanned_month").agg(
        F.count(F.lit(1)).alias("finished_count"),
        F.max("latency").alias("max_latency_seconds"),
        F.count_if(F.col("latency") > F.lit(LATE_FINISH_SECONDS)).alias("late_count"),
    )
    medians = lower_median(finished, ["scanned_month"], "latency", "median_latency_seconds")
    return stats.join(medians, "scanned_month").select(
        "scanned_month",
        "finished_count",
        F.col("median_latency_seconds").cast("long").alias("median_latency_seconds"),
        F.col("max_latency_seconds").cast("long").alias("max_latency_seconds"),
        "late_count",
    )


def state_receipt_summary(user_docs: DataFrame, receipt_docs: DataFrame) -> DataFrame:
    """Receipts, distinct active users and spend per user state and scan month.

    Receipts are reduced to ``(user, month)`` totals before joining the users, so the one
    user holding a tenth of all receipts reaches the join as one row per month.
    """
    per_user_month = (
        receipt_docs.select(
            F.col("userId").alias("user_id"),
            month_start(date_field("dateScanned")).alias("scanned_month"),
            decimal_text("totalSpent", 0.0).alias("_total"),
        )
        .groupBy("user_id", "scanned_month")
        .agg(F.count(F.lit(1)).alias("_receipts"), F.sum("_total").alias("_spent"))
    )
    users = build_users(user_docs).select("user_id", "state")
    return (
        per_user_month.join(users, "user_id")
        .groupBy("state", "scanned_month")
        .agg(
            F.sum("_receipts").alias("receipt_count"),
            F.count(F.lit(1)).alias("active_users"),
            F.sum("_spent").alias("total_spent"),
        )
    )
