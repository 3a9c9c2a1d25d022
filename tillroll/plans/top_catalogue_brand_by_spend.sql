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
users AS (
  SELECT _id."$oid" AS user_id, active,
         make_timestamp(("createdDate"."$date" // 1000) * 1000000) AS created_date,
         make_timestamp(("lastLogin"."$date" // 1000) * 1000000) AS last_login,
         role, "signUpSource" AS sign_up_source, state
  FROM (SELECT *, row_number() OVER (PARTITION BY _id."$oid" ORDER BY export_seq) AS rn FROM user_docs)
  WHERE rn = 1),
brands AS (
  SELECT barcode, _id."$oid" AS brand_id, category, "categoryCode" AS category_code,
         cpg."$id"."$oid" AS cpg_id, name, coalesce("topBrand", false) AS top_brand,
         "brandCode" AS brand_code
  FROM (SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY export_seq) AS rn FROM brand_docs)
  WHERE rn = 1),
anchor AS (SELECT date_trunc('month', max(scanned_date)) AS m, max(scanned_date) AS a FROM receipts),
cohort AS (SELECT u.user_id FROM users u, anchor WHERE u.created_date >= anchor.a - INTERVAL 6 MONTH),
cohort_lines AS (
  SELECT l.* FROM lines l WHERE l.user_id IN (SELECT user_id FROM cohort))
SELECT lower(b.name) AS brand_name, sum(l.total_spent) AS total_spend
FROM cohort_lines l JOIN brands b ON l.item.barcode = b.barcode
GROUP BY b.barcode, b.name ORDER BY 2 DESC, 1 ASC NULLS LAST, b.barcode LIMIT 1
