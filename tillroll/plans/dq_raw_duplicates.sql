-- DuckDB reference SQL over the export tables (views named user_docs, brand_docs,
-- receipt_docs, export_lines). Used by the tests to check the Spark job.
WITH noop AS (SELECT 1)
SELECT 'users' AS source, _id."$oid" AS key_value, count(*) AS record_count FROM user_docs GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'brands', barcode, count(*) FROM brand_docs GROUP BY 2 HAVING count(*) > 1
