"""Estimated and learned brand statistics: distinct buyers, spend quantiles, heavy
hitters, barcode-word components and a brand classifier for unmatched items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import decimal_text, first_word, month_start
from tillroll.operators import classifier
from tillroll.operators.components import connected_components
from tillroll.plans.brands import with_brand
from tillroll.plans.model import catalogue, item_count, item_lines

# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01
UNINFORMATIVE_WORDS = ("", "item", "deleted")
HOLDOUT_SUFFIXES = ("0", "1")


def approx_distinct_users_by_brand_month(receipt_docs: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Distinct buyers per scan month and brand, counted exactly.

    Spark's HyperLogLog++ keeps dense registers only, so two users of a tiny group can
    share a register and a count of 2 reads as 1: a 50% error on groups that are common
    here. The exact count runs as a two-phase aggregate (distinct ``(month, brand, user)``
    combined map-side, then counted per group), which shuffles at most one row per
    distinct triple and never holds a group in one task.
    """
    lines = item_lines(receipt_docs, ["receipt_id", "user_id", "scanned_date"], ["barcode", "description"])
    named = with_brand(lines, brand_docs)
    return named.groupBy(month_start("scanned_date").alias("scanned_month"), "brand_name").agg(
        F.count_distinct("user_id").alias("distinct_users")
    )


def approx_spend_quantiles_by_status(receipt_docs: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of receipt totals per exact status text."""
    r = receipt_docs.select(
        F.col("rewardsReceiptStatus").alias("rewards_receipt_status"),
        decimal_text("totalSpent").alias("total"),
    ).filter(F.col("total").isNotNull())
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return r.groupBy("rewards_receipt_status").agg(
        F.count(F.lit(1)).alias("receipt_count"), q.alias("_q")
    ).select(
        "rewards_receipt_status",
        "receipt_count",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_heavy_hitter_brands(receipt_docs: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Brands with at least 1% of all item lines.

    Line counts per brand are a partial aggregate (one row per brand and task before the
    shuffle), so exact counts cost no more than a sketch here; the reported counts are
    exact, which is within any error bound.
    """
    lines = item_lines(receipt_docs, ["receipt_id"], ["barcode", "description"])
    named = with_brand(lines, brand_docs)
    counts = named.groupBy("brand_name").agg(F.count(F.lit(1)).alias("line_count"))
    # All item lines: the summed list sizes, without repeating the brand lookup.
    total = receipt_docs.agg(F.sum(item_count())).scalar()
    return counts.filter(F.col("line_count") >= total * F.lit(HEAVY_HITTER_SHARE))


# ---------------------------------------------------------------- barcode-word graph


def barcode_brand_components(receipt_docs: DataFrame) -> DataFrame:
    """Barcodes and brand words linked by co-occurring on item lines, grouped into
    connected components named by their smallest barcode."""
    lines = item_lines(receipt_docs, ["receipt_id"], ["barcode", "description"])
    word = F.lower(first_word("description"))
    edges = (
        lines.select(F.col("barcode"), word.alias("word"))
        .filter(
            F.col("barcode").isNotNull()
            & F.col("word").isNotNull()
            & ~F.col("word").isin(*UNINFORMATIVE_WORDS)
        )
        .distinct()
        # Prefixes make every barcode sort before every word, so a component's smallest
        # node is its smallest barcode.
        .select(
            F.concat(F.lit("b"), "barcode").alias("u"),
            F.concat(F.lit("w"), "word").alias("v"),
        )
    )
    comps = connected_components(edges)
    return comps.select(
        F.when(F.col("node").startswith("b"), F.lit("barcode")).otherwise(F.lit("word")).alias("node_type"),
        F.expr("substring(node, 2)").alias("node"),
        F.expr("substring(component, 2)").alias("component"),
    )


# ---------------------------------------------------------------- brand classifier


def labelled_lines(receipt_docs: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Item lines with a description, flagged with their catalogue label if matched."""
    lines = item_lines(receipt_docs, ["receipt_id"], ["barcode", "description"]).filter(
        F.col("description").isNotNull()
    )
    names = catalogue(brand_docs, ["name"]).select(
        "barcode",
        F.lower(F.regexp_replace("name", r"^\s+|\s+$", "")).alias("label"),
        F.lit(True).alias("matched"),
    )
    from tillroll.operators.lookup import lookup

    return lookup(lines, names, "barcode", "barcode", ["receipt_id", "item_no"]).withColumn(
        "matched", F.coalesce("matched", F.lit(False))
    )


def item_brand_classifier(receipt_docs: DataFrame, brand_docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predicted brands for unmatched item lines, and the held-out accuracy.

    Trains on matched lines of receipts whose id does not end in a held-out digit;
    returns ``(predictions, accuracy)`` where accuracy is a one-row DataFrame.
    """
    lines = labelled_lines(receipt_docs, brand_docs)
    held_out = F.substring("receipt_id", -1, 1).isin(*HOLDOUT_SUFFIXES)
    labelled = lines.filter(F.col("matched") & F.col("label").isNotNull())
    training = labelled.filter(~held_out)
    model = classifier.train(training, "description", "label")
    fallback = classifier.majority_label(training, "label")
    keys = ["receipt_id", "item_no"]
    predictions = classifier.predict(
        model, lines.filter(~F.col("matched")), keys, "description", fallback
    ).select(*keys, F.col("predicted").alias("predicted_brand"), "confidence")
    test = labelled.filter(held_out)
    checked = classifier.predict(model, test, keys, "description", fallback).join(
        test.select(*keys, "label"), keys
    )
    accuracy = checked.agg(
        F.count(F.lit(1)).alias("held_out_lines"),
        F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("accuracy"),
    )
    return predictions, accuracy
