-- Loan count, means, sums, extremes and per-state and per-type counts per applicant.
WITH b AS (SELECT * FROM bureau WHERE SK_ID_CURR IS NOT NULL),
s AS (
  SELECT SK_ID_CURR,
         CAST(count(SK_ID_BUREAU) AS BIGINT) AS SK_ID_BUREAU_CNT,
         avg(DAYS_CREDIT) AS DAYS_CREDIT_mean, avg(CREDIT_DAY_OVERDUE) AS CREDIT_DAY_OVERDUE_mean,
         avg(AMT_CREDIT_MAX_OVERDUE) AS AMT_CREDIT_MAX_OVERDUE_mean, avg(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_mean,
         avg(AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT_mean, avg(AMT_CREDIT_SUM_LIMIT) AS AMT_CREDIT_SUM_LIMIT_mean,
         avg(AMT_CREDIT_SUM_OVERDUE) AS AMT_CREDIT_SUM_OVERDUE_mean, avg(AMT_ANNUITY) AS AMT_ANNUITY_mean,
         coalesce(sum(AMT_CREDIT_SUM), 0.0) AS AMT_CREDIT_SUM_sum,
         coalesce(sum(AMT_CREDIT_SUM_DEBT), 0.0) AS AMT_CREDIT_SUM_DEBT_sum,
         coalesce(sum(AMT_CREDIT_SUM_LIMIT), 0.0) AS AMT_CREDIT_SUM_LIMIT_sum,
         coalesce(sum(AMT_CREDIT_SUM_OVERDUE), 0.0) AS AMT_CREDIT_SUM_OVERDUE_sum,
         max(DAYS_CREDIT) AS DAYS_CREDIT_max, max(CREDIT_DAY_OVERDUE) AS CREDIT_DAY_OVERDUE_max,
         max(AMT_CREDIT_MAX_OVERDUE) AS AMT_CREDIT_MAX_OVERDUE_max,
         min(DAYS_CREDIT) AS DAYS_CREDIT_min, min(CREDIT_DAY_OVERDUE) AS CREDIT_DAY_OVERDUE_min,
         min(AMT_CREDIT_MAX_OVERDUE) AS AMT_CREDIT_MAX_OVERDUE_min
  FROM b GROUP BY SK_ID_CURR
),
act AS (
  SELECT SK_ID_CURR, map_from_entries(list(struct_pack(k := CREDIT_ACTIVE, v := n) ORDER BY CREDIT_ACTIVE)) AS CREDIT_ACTIVE_COUNTS
  FROM (SELECT SK_ID_CURR, CREDIT_ACTIVE, CAST(count(*) AS BIGINT) AS n FROM b
        WHERE CREDIT_ACTIVE IS NOT NULL GROUP BY SK_ID_CURR, CREDIT_ACTIVE) GROUP BY SK_ID_CURR
),
typ AS (
  SELECT SK_ID_CURR, map_from_entries(list(struct_pack(k := CREDIT_TYPE, v := n) ORDER BY CREDIT_TYPE)) AS CREDIT_TYPE_COUNTS
  FROM (SELECT SK_ID_CURR, CREDIT_TYPE, CAST(count(*) AS BIGINT) AS n FROM b
        WHERE CREDIT_TYPE IS NOT NULL GROUP BY SK_ID_CURR, CREDIT_TYPE) GROUP BY SK_ID_CURR
)
SELECT s.*, act.CREDIT_ACTIVE_COUNTS, typ.CREDIT_TYPE_COUNTS
FROM s LEFT JOIN act USING (SK_ID_CURR) LEFT JOIN typ USING (SK_ID_CURR)
