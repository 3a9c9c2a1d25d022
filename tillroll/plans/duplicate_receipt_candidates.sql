-- DuckDB reference SQL over the export tables (views named user_docs, brand_docs,
-- receipt_docs, export_lines). Used by the tests to check the Spark job.
WITH noop AS (SELECT 1)
SELECT user_id, purchase_day, total_spent, item_lines, count(*) AS receipt_count,
       list_sort(list(receipt_id)) AS receipt_ids
FROM (SELECT _id."$oid" AS receipt_id, "userId" AS user_id,
             CAST(make_timestamp(("purchaseDate"."$date" // 1000) * 1000000) AS DATE) AS purchase_day,
             TRY_CAST("totalSpent" AS DOUBLE) AS total_spent,
             CAST(coalesce(len("rewardsReceiptItemList"), 0) AS INTEGER) AS item_lines
      FROM receipt_docs) r
WHERE purchase_day IS NOT NULL AND total_spent IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
