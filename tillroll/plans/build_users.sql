-- DuckDB reference SQL over the export tables (views named user_docs, brand_docs,
-- receipt_docs, export_lines). Used by the tests to check the Spark job.
WITH users AS (
  SELECT _id."$oid" AS user_id, active,
         make_timestamp(("createdDate"."$date" // 1000) * 1000000) AS created_date,
         make_timestamp(("lastLogin"."$date" // 1000) * 1000000) AS last_login,
         role, "signUpSource" AS sign_up_source, state
  FROM (SELECT *, row_number() OVER (PARTITION BY _id."$oid" ORDER BY export_seq) AS rn FROM user_docs)
  WHERE rn = 1)
SELECT * FROM users
