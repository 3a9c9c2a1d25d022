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
items AS (
  SELECT row_number() OVER (ORDER BY export_seq, item_no) AS receipt_item_id, receipt_id,
         item.barcode AS barcode, item.description AS description,
         TRY_CAST(item."finalPrice" AS DOUBLE) AS final_price,
         TRY_CAST(item."discountedItemPrice" AS DOUBLE) AS discontinued_item_price,
         TRY_CAST(item."itemPrice" AS DOUBLE) AS item_price,
         item."needsReview" AS needs_review, item."partnerItemId" AS partner_item_id,
         item."preventTargetGapPoints" AS prevent_target_gap_points,
         item."quantityPurchased" AS quantity_purchased,
         item."userFlaggedBarcode" AS user_flagged_barcode,
         item."userFlaggedNewItem" AS user_flagged_new_item,
         TRY_CAST(item."userFlaggedPrice" AS DOUBLE) AS user_flagged_price,
         item."userFlaggedQuantity" AS user_flagged_quantity,
         item."rewardsGroup" AS rewards_group,
         item."rewardsProductPartnerId" AS rewards_product_partner_id,
         item."pointsNotAwardedReason" AS points_not_awarded_reason,
         item."pointsPayerId" AS points_payer_id,
         item."needsReviewReason" AS needs_review_reason
  FROM lines)
SELECT * FROM items
