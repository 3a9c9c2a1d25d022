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
  FROM receipt_docs)
SELECT CASE WHEN rewards_receipt_status = 'FINISHED' THEN 'ACCEPTED' ELSE rewards_receipt_status END AS rewards_receipt_status,
       avg(total_spent) AS average_spend
FROM receipts WHERE rewards_receipt_status IN ('FINISHED', 'REJECTED') GROUP BY 1
