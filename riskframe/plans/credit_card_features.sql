-- Card delinquency, mean receivable and receivable times past-due months per applicant.
WITH a AS (
  SELECT SK_ID_CURR,
         CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS PREVIOUS_ACCOUNTS_CREDIT,
         CAST(sum(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END) AS BIGINT) AS TIMES_PAST_DUE_CREDIT,
         CAST(coalesce(sum(SK_DPD_DEF), 0) AS BIGINT) AS TOTAL_DPD_CREDIT,
         CAST(max(SK_DPD_DEF) AS BIGINT) AS MAX_DPD_CREDIT,
         avg(CASE WHEN isnan(AMT_TOTAL_RECEIVABLE) THEN NULL ELSE AMT_TOTAL_RECEIVABLE END) AS AVG_AMT_TOT_RECEIVABLE
  FROM credit_card_balance WHERE SK_ID_CURR IS NOT NULL
  GROUP BY SK_ID_CURR
)
SELECT *, AVG_AMT_TOT_RECEIVABLE * CAST(TIMES_PAST_DUE_CREDIT AS DOUBLE) AS AVG_TOT_REC_PAST_DUE_INTERR
FROM a
