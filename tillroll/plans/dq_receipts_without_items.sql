-- DuckDB reference SQL over the export tables (views named user_docs, brand_docs,
-- receipt_docs, export_lines). Used by the tests to check the Spark job.
WITH noop AS (SELECT 1)
SELECT _id."$oid" AS receipt_id, "rewardsReceiptStatus" AS rewards_receipt_status
FROM receipt_docs WHERE coalesce(len("rewardsReceiptItemList"), 0) = 0
