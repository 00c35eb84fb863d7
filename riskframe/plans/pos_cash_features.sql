-- Distinct accounts, months past due, total and worst days past due per applicant.
SELECT SK_ID_CURR,
       CAST(count(DISTINCT SK_ID_PREV) AS BIGINT) AS PREVIOUS_ACCOUNTS,
       CAST(sum(CASE WHEN SK_DPD_DEF > 0 THEN 1 ELSE 0 END) AS BIGINT) AS TIMES_PAST_DUE,
       CAST(coalesce(sum(SK_DPD_DEF), 0) AS BIGINT) AS TOTAL_DPD,
       CAST(max(SK_DPD_DEF) AS BIGINT) AS MAX_DPD
FROM pos_cash_balance WHERE SK_ID_CURR IS NOT NULL
GROUP BY SK_ID_CURR
