"""Brand scorecards: receipts counted once, spend taken from the item lines themselves.

A line's brand is the catalogue's name for its barcode, else the first word of its
description. Unlike in the monthly ranking, names that stand for the same brand are merged,
and lines that name none are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    ITEM_NOT_FOUND,
    informative_brand,
    minus_months,
    month_start,
    recode_brand,
)
from tillroll.operators.ranking import rank_all_desc, rank_desc
from tillroll.plans.brands import cohort_receipts, with_brand
from tillroll.plans.model import item_lines
from tillroll.plans.refresh import item_brand_fact
from tillroll.session import shared_dir
from tillroll.sources.docs import Exports

# Pairs of brands matter if at least one basket in this many holds both.
BASKETS_PER_PAIR = 1000

# Prices have few decimals, so this type holds their sums exactly.
_MONEY = "decimal(28,8)"


def branded_lines(receipt_docs: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Item lines that name a brand, with ``receipt_id, user_id, scanned_month, price``."""
    lines = item_lines(
        receipt_docs, ["receipt_id", "user_id", "scanned_date"], ["barcode", "description", "final_price"]
    )
    named = with_brand(lines, brand_docs, F.nullif(F.col("description"), F.lit(ITEM_NOT_FOUND)))
    merged = named.withColumn("brand_name", recode_brand("brand_name")).filter(informative_brand("brand_name"))
    price = F.coalesce(F.col("final_price").cast(_MONEY), F.lit(0))
    return merged.select(
        "receipt_id", "user_id", month_start("scanned_date").alias("scanned_month"), "brand_name", price.alias("price")
    )


def brand_totals(lines: DataFrame, *keys: str) -> DataFrame:
    """``receipt_count, user_count`` (both distinct) and exact ``item_spend`` by ``keys``.

    Lines are summed by receipt, then by user, then by key, so a brand on a third of all
    lines is counted by many tasks.
    """
    receipts = lines.groupBy(*keys, "user_id", "receipt_id").agg(F.sum("price").alias("price"))
    users = receipts.groupBy(*keys, "user_id").agg(F.count("*").alias("receipts"), F.sum("price").alias("price"))
    return users.groupBy(*keys).agg(
        F.sum("receipts").alias("receipt_count"), F.count("user_id").alias("user_count"),
        F.sum("price").alias("item_spend"),
    )


def brand_monthly_scorecard(receipt_docs: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Every month's brands with their rank by receipts, now and in the month before.

    ``previous_rk`` is NULL for brands without a line in the month before, so newly risen
    brands stay in the table.
    """
    totals = brand_totals(branded_lines(receipt_docs, brand_docs), "scanned_month", "brand_name")
    ranked = rank_desc(totals, ["scanned_month"], "receipt_count")
    months = Window.partitionBy("brand_name").orderBy("scanned_month")
    month_before = F.lag("scanned_month").over(months) == minus_months("scanned_month", 1)
    return ranked.select(
        "scanned_month", "brand_name", "receipt_count", "user_count",
        F.col("item_spend").cast("double").alias("item_spend"), "rk",
        F.when(month_before, F.lag("rk").over(months)).alias("previous_rk"),
    )


def new_user_brand_scorecard(user_docs: DataFrame, receipt_docs: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Brands bought by recently created users, ranked by what their items cost and by receipts."""
    receipts = cohort_receipts(user_docs, receipt_docs)
    totals = brand_totals(branded_lines(receipts, brand_docs), "brand_name")
    ranked = rank_all_desc(rank_all_desc(totals, "item_spend", "spend_rank"), "receipt_count", "receipt_rank")
    return ranked.select(
        "brand_name", "receipt_count", "user_count", F.col("item_spend").cast("double").alias("item_spend"),
        "spend_rank", "receipt_rank",
    )


def brand_pairs_bought_together(receipt_docs: DataFrame, brand_docs: DataFrame) -> DataFrame:
    """Pairs of brands on at least one basket in a thousand, with how far that exceeds chance.

    A pair cannot be more frequent than its rarer brand, so rare brands are dropped before
    any pair is formed. At most 1000 times the mean basket's brands are left, however many
    receipts there are.
    """
    shared_dir(receipt_docs.sparkSession)
    baskets = branded_lines(receipt_docs, brand_docs).select("receipt_id", "brand_name").distinct().checkpoint()
    n_baskets = baskets.select("receipt_id").distinct().agg(F.count("*")).scalar()
    counts = baskets.groupBy("brand_name").agg(F.count("*").alias("n"))
    frequent = counts.filter(F.col("n") * BASKETS_PER_PAIR >= n_baskets).checkpoint()
    brands = baskets.join(frequent, "brand_name", "left_semi").groupBy("receipt_id").agg(
        F.array_sort(F.collect_list("brand_name")).alias("brands")
    )
    first = brands.select(F.posexplode("brands").alias("i", "brand_a"), "brands")
    pairs = first.select("brand_a", F.explode(F.slice("brands", F.col("i") + 2, F.size("brands"))).alias("brand_b"))
    together = pairs.groupBy("brand_a", "brand_b").agg(F.count("*").alias("pair_count")).filter(
        F.col("pair_count") * BASKETS_PER_PAIR >= n_baskets
    )
    a = frequent.select(F.col("brand_name").alias("brand_a"), F.col("n").alias("a_count"))
    b = frequent.select(F.col("brand_name").alias("brand_b"), F.col("n").alias("b_count"))
    by_chance = F.col("a_count").cast("double") * F.col("b_count")
    return together.join(a, "brand_a").join(b, "brand_b").select(
        "brand_a", "brand_b", "pair_count", "a_count", "b_count",
        (F.col("pair_count").cast("double") * n_baskets / by_chance).alias("lift"),
    )


def receipt_item_brand_share(x: Exports) -> DataFrame:
    """Each catalogue brand's share of the month's item lines with a catalogue barcode."""
    matched = item_brand_fact(x).filter("matched")
    counts = matched.groupBy(month_start("scanned_date").alias("scanned_month"), "brand_name").agg(
        F.count("*").alias("line_count")
    )
    months = counts.groupBy(F.col("scanned_month").alias("_month")).agg(F.sum("line_count").alias("matched_lines"))
    return counts.join(months, F.col("scanned_month").eqNullSafe(F.col("_month"))).select(
        "scanned_month", "brand_name", "line_count", "matched_lines",
        (F.col("line_count") / F.col("matched_lines")).alias("line_share"),
    )
