-- Exact median and count of each numeric application column; NaN, infinities and the employment sentinel are missing.
WITH vals AS (
  SELECT 'CNT_CHILDREN' AS column_name, CASE WHEN isnan(CAST(CNT_CHILDREN AS DOUBLE)) OR isinf(CAST(CNT_CHILDREN AS DOUBLE)) THEN NULL ELSE CAST(CNT_CHILDREN AS DOUBLE) END AS v FROM application
  UNION ALL SELECT 'AMT_INCOME_TOTAL' AS column_name, CASE WHEN isnan(CAST(AMT_INCOME_TOTAL AS DOUBLE)) OR isinf(CAST(AMT_INCOME_TOTAL AS DOUBLE)) THEN NULL ELSE CAST(AMT_INCOME_TOTAL AS DOUBLE) END AS v FROM application
  UNION ALL SELECT 'AMT_CREDIT' AS column_name, CASE WHEN isnan(CAST(AMT_CREDIT AS DOUBLE)) OR isinf(CAST(AMT_CREDIT AS DOUBLE)) THEN NULL ELSE CAST(AMT_CREDIT AS DOUBLE) END AS v FROM application
  UNION ALL SELECT 'AMT_ANNUITY' AS column_name, CASE WHEN isnan(CAST(AMT_ANNUITY AS DOUBLE)) OR isinf(CAST(AMT_ANNUITY AS DOUBLE)) THEN NULL ELSE CAST(AMT_ANNUITY AS DOUBLE) END AS v FROM application
  UNION ALL SELECT 'AMT_GOODS_PRICE' AS column_name, CASE WHEN isnan(CAST(AMT_GOODS_PRICE AS DOUBLE)) OR isinf(CAST(AMT_GOODS_PRICE AS DOUBLE)) THEN NULL ELSE CAST(AMT_GOODS_PRICE AS DOUBLE) END AS v FROM application
  UNION ALL SELECT 'DAYS_BIRTH' AS column_name, CASE WHEN isnan(CAST(DAYS_BIRTH AS DOUBLE)) OR isinf(CAST(DAYS_BIRTH AS DOUBLE)) THEN NULL ELSE CAST(DAYS_BIRTH AS DOUBLE) END AS v FROM application
  UNION ALL SELECT 'DAYS_EMPLOYED' AS column_name, CASE WHEN isnan(CAST(DAYS_EMPLOYED AS DOUBLE)) OR isinf(CAST(DAYS_EMPLOYED AS DOUBLE)) OR CAST(DAYS_EMPLOYED AS DOUBLE) = 365243 THEN NULL ELSE CAST(DAYS_EMPLOYED AS DOUBLE) END AS v FROM application
  UNION ALL SELECT 'REGION_RATING_CLIENT' AS column_name, CASE WHEN isnan(CAST(REGION_RATING_CLIENT AS DOUBLE)) OR isinf(CAST(REGION_RATING_CLIENT AS DOUBLE)) THEN NULL ELSE CAST(REGION_RATING_CLIENT AS DOUBLE) END AS v FROM application
  UNION ALL SELECT 'EXT_SOURCE_1' AS column_name, CASE WHEN isnan(CAST(EXT_SOURCE_1 AS DOUBLE)) OR isinf(CAST(EXT_SOURCE_1 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_1 AS DOUBLE) END AS v FROM application
  UNION ALL SELECT 'EXT_SOURCE_2' AS column_name, CASE WHEN isnan(CAST(EXT_SOURCE_2 AS DOUBLE)) OR isinf(CAST(EXT_SOURCE_2 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_2 AS DOUBLE) END AS v FROM application
  UNION ALL SELECT 'EXT_SOURCE_3' AS column_name, CASE WHEN isnan(CAST(EXT_SOURCE_3 AS DOUBLE)) OR isinf(CAST(EXT_SOURCE_3 AS DOUBLE)) THEN NULL ELSE CAST(EXT_SOURCE_3 AS DOUBLE) END AS v FROM application
)
SELECT column_name, CAST(count(v) AS BIGINT) AS non_null, quantile_cont(v, 0.5) AS median
FROM vals
GROUP BY column_name
