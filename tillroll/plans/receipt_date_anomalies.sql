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
users AS (
  SELECT _id."$oid" AS user_id, active,
         make_timestamp(("createdDate"."$date" // 1000) * 1000000) AS created_date,
         make_timestamp(("lastLogin"."$date" // 1000) * 1000000) AS last_login,
         role, "signUpSource" AS sign_up_source, state
  FROM (SELECT *, row_number() OVER (PARTITION BY _id."$oid" ORDER BY export_seq) AS rn FROM user_docs)
  WHERE rn = 1)
SELECT 'receipt' AS entity, receipt_id AS entity_id, 'purchase_after_scan' AS rule FROM receipts WHERE purchase_date > scanned_date
UNION ALL SELECT 'receipt', receipt_id, 'finish_before_scan' FROM receipts WHERE finished_date < scanned_date
UNION ALL SELECT 'receipt', receipt_id, 'award_before_finish' FROM receipts WHERE points_awarded_date < finished_date
UNION ALL SELECT 'user', user_id, 'login_before_creation' FROM users WHERE last_login < created_date
