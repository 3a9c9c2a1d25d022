-- DuckDB reference SQL over the export tables (views named user_docs, brand_docs,
-- receipt_docs, export_lines). Used by the tests to check the Spark job.
WITH u AS (SELECT _id."$oid" AS user_id, * FROM user_docs),
rep AS (SELECT user_id FROM u GROUP BY 1 HAVING count(*) >= 2)
SELECT user_id, field, CAST(distinct_values AS BIGINT) AS distinct_values, first_is_null FROM (
  SELECT user_id, 'active' AS field,
         count(DISTINCT "active") + max(CASE WHEN "active" IS NULL THEN 1 ELSE 0 END) AS distinct_values,
         arg_min("active" IS NULL, export_seq) AS first_is_null
  FROM u WHERE user_id IN (SELECT user_id FROM rep) GROUP BY user_id
  UNION ALL
  SELECT user_id, 'createdDate' AS field,
         count(DISTINCT "createdDate") + max(CASE WHEN "createdDate" IS NULL THEN 1 ELSE 0 END) AS distinct_values,
         arg_min("createdDate" IS NULL, export_seq) AS first_is_null
  FROM u WHERE user_id IN (SELECT user_id FROM rep) GROUP BY user_id
  UNION ALL
  SELECT user_id, 'lastLogin' AS field,
         count(DISTINCT "lastLogin") + max(CASE WHEN "lastLogin" IS NULL THEN 1 ELSE 0 END) AS distinct_values,
         arg_min("lastLogin" IS NULL, export_seq) AS first_is_null
  FROM u WHERE user_id IN (SELECT user_id FROM rep) GROUP BY user_id
  UNION ALL
  SELECT user_id, 'role' AS field,
         count(DISTINCT "role") + max(CASE WHEN "role" IS NULL THEN 1 ELSE 0 END) AS distinct_values,
         arg_min("role" IS NULL, export_seq) AS first_is_null
  FROM u WHERE user_id IN (SELECT user_id FROM rep) GROUP BY user_id
  UNION ALL
  SELECT user_id, 'signUpSource' AS field,
         count(DISTINCT "signUpSource") + max(CASE WHEN "signUpSource" IS NULL THEN 1 ELSE 0 END) AS distinct_values,
         arg_min("signUpSource" IS NULL, export_seq) AS first_is_null
  FROM u WHERE user_id IN (SELECT user_id FROM rep) GROUP BY user_id
  UNION ALL
  SELECT user_id, 'state' AS field,
         count(DISTINCT "state") + max(CASE WHEN "state" IS NULL THEN 1 ELSE 0 END) AS distinct_values,
         arg_min("state" IS NULL, export_seq) AS first_is_null
  FROM u WHERE user_id IN (SELECT user_id FROM rep) GROUP BY user_id
) WHERE distinct_values > 1
