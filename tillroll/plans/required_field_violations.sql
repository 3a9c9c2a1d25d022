-- DuckDB reference SQL over the export tables (views named user_docs, brand_docs,
-- receipt_docs, export_lines). Used by the tests to check the Spark job.
WITH uf AS (SELECT _id."$oid" AS k, min(export_seq) AS s FROM user_docs GROUP BY 1),
bf AS (SELECT barcode AS k, min(export_seq) AS s FROM brand_docs GROUP BY 1),
u AS (SELECT d.export_seq, d._id."$oid" AS record_id, d.active, d."createdDate" AS cd, d.role, d.export_seq = uf.s AS kept FROM user_docs d JOIN uf ON uf.k = d._id."$oid"),
b AS (SELECT d.export_seq, d._id."$oid" AS record_id, d.barcode, d.cpg."$id"."$oid" AS cpg, d.export_seq = bf.s AS kept FROM brand_docs d JOIN bf ON bf.k IS NOT DISTINCT FROM d.barcode),
r AS (SELECT export_seq, _id."$oid" AS record_id, "userId" AS uid, "createDate" AS cd, "dateScanned" AS ds, "rewardsReceiptStatus" AS st FROM receipt_docs)
SELECT 'users' AS collection, export_seq, record_id, 'active' AS missing_key, kept FROM u WHERE active IS NULL
UNION ALL SELECT 'users', export_seq, record_id, 'createdDate', kept FROM u WHERE cd IS NULL
UNION ALL SELECT 'users', export_seq, record_id, 'role', kept FROM u WHERE role IS NULL
UNION ALL SELECT 'receipts', export_seq, record_id, 'userId', true FROM r WHERE uid IS NULL
UNION ALL SELECT 'receipts', export_seq, record_id, 'createDate', true FROM r WHERE cd IS NULL
UNION ALL SELECT 'receipts', export_seq, record_id, 'dateScanned', true FROM r WHERE ds IS NULL
UNION ALL SELECT 'receipts', export_seq, record_id, 'rewardsReceiptStatus', true FROM r WHERE st IS NULL
UNION ALL SELECT 'brands', export_seq, record_id, 'barcode', kept FROM b WHERE barcode IS NULL
UNION ALL SELECT 'brands', export_seq, record_id, 'cpg.$id.$oid', kept FROM b WHERE cpg IS NULL
