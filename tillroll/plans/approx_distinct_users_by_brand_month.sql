-- DuckDB reference SQL over the export tables (views named user_docs, brand_docs,
-- receipt_docs, export_lines). Used by the tests to check the Spark job.
WITH receipts AS (
  SELECT _id."$oid" AS receipt_id, "userId" AS user_id,
         coalesce("bonusPointsEarned", 0) AS bonus_points_earned,
         "bonusPointsEarnedReason" AS bonus_points_earned_reason,
         make_timestamp(("createDate"."$date" // 1000) * 1000000) AS create_date,
         make_timestamp(("dateScanned"."$date" // 1000) * 1000000) AS scanned_date,
         make_timestamp(("finishedDate"."$date" // 1000) * 1000000) AS finished_date,
         make_timestamp(("modifyDate"."$date" // 1000) * 1000000) AS modify_date,
         make_timestamp(("pointsAwardedDate"."$date" // 1000) * 1000000) AS points_awarded_date,
         coalesce(TRY_CAST("pointsEarned" AS DOUBLE), 0.0) AS points_earned,
         make_timestamp(("purchaseDate"."$date" // 1000) * 1000000) AS purchase_date,
         coalesce("purchasedItemCount", 0) AS purchased_item_count,
         "rewardsReceiptStatus" AS rewards_receipt_status,
         coalesce(TRY_CAST("totalSpent" AS DOUBLE), 0.0) AS total_spent,
         export_seq, "rewardsReceiptItemList" AS item_list
  FROM receipt_docs),
lines AS (
  SELECT receipt_id, user_id, scanned_date, rewards_receipt_status, total_spent, export_seq,
         generate_subscripts(item_list, 1) AS item_no, unnest(item_list) AS item
  FROM receipts),
brands AS (
  SELECT barcode, _id."$oid" AS brand_id, category, "categoryCode" AS category_code,
         cpg."$id"."$oid" AS cpg_id, name, coalesce("topBrand", false) AS top_brand,
         "brandCode" AS brand_code
  FROM (SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY export_seq) AS rn FROM brand_docs)
  WHERE rn = 1),
resolved AS (
  SELECT l.receipt_id, l.user_id, l.scanned_date,
         lower(coalesce(b.name, split_part(l.item.description, ' ', 1))) AS brand_name
  FROM lines l LEFT JOIN brands b ON l.item.barcode = b.barcode)
SELECT date_trunc('month', scanned_date) AS scanned_month, brand_name,
       count(DISTINCT user_id) AS distinct_users
FROM resolved GROUP BY 1, 2
