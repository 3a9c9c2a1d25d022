-- DuckDB reference SQL over the export tables (views named user_docs, brand_docs,
-- receipt_docs, export_lines). Used by the tests to check the Spark job.
WITH brands AS (
  SELECT barcode, _id."$oid" AS brand_id, category, "categoryCode" AS category_code,
         cpg."$id"."$oid" AS cpg_id, name, coalesce("topBrand", false) AS top_brand,
         "brandCode" AS brand_code
  FROM (SELECT *, row_number() OVER (PARTITION BY barcode ORDER BY export_seq) AS rn FROM brand_docs)
  WHERE rn = 1)
SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS normalized_name,
       count(DISTINCT name) AS variant_count, count(DISTINCT barcode) AS barcode_count,
       list_sort(list(DISTINCT name)) AS variants
FROM brands WHERE name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT name) >= 2
