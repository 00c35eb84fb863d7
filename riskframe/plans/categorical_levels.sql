-- Every (string column, level) of application with its row count, plus a null level per column.
WITH pairs AS (
  SELECT 'NAME_CONTRACT_TYPE' AS column_name, NAME_CONTRACT_TYPE AS level FROM application
  UNION ALL SELECT 'CODE_GENDER' AS column_name, CODE_GENDER AS level FROM application
  UNION ALL SELECT 'FLAG_OWN_CAR' AS column_name, FLAG_OWN_CAR AS level FROM application
  UNION ALL SELECT 'NAME_INCOME_TYPE' AS column_name, NAME_INCOME_TYPE AS level FROM application
  UNION ALL SELECT 'NAME_EDUCATION_TYPE' AS column_name, NAME_EDUCATION_TYPE AS level FROM application
  UNION ALL SELECT 'NAME_FAMILY_STATUS' AS column_name, NAME_FAMILY_STATUS AS level FROM application
  UNION ALL SELECT 'OCCUPATION_TYPE' AS column_name, OCCUPATION_TYPE AS level FROM application
  UNION ALL SELECT 'ORGANIZATION_TYPE' AS column_name, ORGANIZATION_TYPE AS level FROM application
),
counted AS (
  SELECT column_name, level, count(*) AS rows FROM pairs GROUP BY column_name, level
  UNION ALL
  SELECT column_name, level, 0 FROM (
  SELECT 'NAME_CONTRACT_TYPE', NULL
  UNION ALL SELECT 'CODE_GENDER', NULL
  UNION ALL SELECT 'FLAG_OWN_CAR', NULL
  UNION ALL SELECT 'NAME_INCOME_TYPE', NULL
  UNION ALL SELECT 'NAME_EDUCATION_TYPE', NULL
  UNION ALL SELECT 'NAME_FAMILY_STATUS', NULL
  UNION ALL SELECT 'OCCUPATION_TYPE', NULL
  UNION ALL SELECT 'ORGANIZATION_TYPE', NULL
  ) AS t(column_name, level)
)
SELECT column_name, level,
       column_name || '_' || coalesce(level, 'nan') AS indicator,
       CAST(sum(rows) AS BIGINT) AS rows
FROM counted
GROUP BY column_name, level
