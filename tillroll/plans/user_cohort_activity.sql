-- DuckDB reference SQL over the export tables (views named user_docs, brand_docs,
-- receipt_docs, export_lines). Used by the tests to check the Spark job.
WITH users AS (
  SELECT _id."$oid" AS user_id, active,
         make_timestamp(("createdDate"."$date" // 1000) * 1000000) AS created_date,
         make_timestamp(("lastLogin"."$date" // 1000) * 1000000) AS last_login,
         role, "signUpSource" AS sign_up_source, state
  FROM (SELECT *, row_number() OVER (PARTITION BY _id."$oid" ORDER BY export_seq) AS rn FROM user_docs)
  WHERE rn = 1),
receipts AS (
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
  FROM receipt_docs)
SELECT c.cohort_month,
       CAST((year(a.active_month) - year(c.cohort_month)) * 12 + month(a.active_month) - month(c.cohort_month) AS INTEGER) AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(DISTINCT c.user_id) AS active_users
FROM (SELECT user_id, date_trunc('month', created_date) AS cohort_month FROM users WHERE created_date IS NOT NULL) c
JOIN (SELECT DISTINCT user_id, date_trunc('month', scanned_date) AS active_month FROM receipts) a ON a.user_id = c.user_id
JOIN (SELECT date_trunc('month', created_date) AS cohort_month, count(*) AS cohort_size FROM users WHERE created_date IS NOT NULL GROUP BY 1) s
  ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
