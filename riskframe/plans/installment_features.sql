-- Thirteen repayment features per applicant.
WITH p AS (
  SELECT SK_ID_CURR,
         CASE WHEN isnan(NUM_INSTALMENT_VERSION) THEN NULL ELSE NUM_INSTALMENT_VERSION END AS V,
         CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS DI,
         CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS DE,
         CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS AI,
         CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AP
  FROM installments_payments WHERE SK_ID_CURR IS NOT NULL
), t AS (
  SELECT SK_ID_CURR, V,
         CASE WHEN AP IS NULL OR AI IS NULL THEN NULL WHEN AI <> 0 THEN AP / AI
              WHEN AP > 0 THEN CAST('inf' AS DOUBLE) WHEN AP < 0 THEN CAST('-inf' AS DOUBLE) END AS PCT,
         AI - AP AS DIFF,
         CASE WHEN DE - DI > 0 THEN DE - DI ELSE 0.0 END AS DPD,
         CASE WHEN DI - DE > 0 THEN DI - DE ELSE 0.0 END AS DBD
  FROM p
), a AS (
  SELECT SK_ID_CURR,
         CAST(count(DISTINCT V) AS BIGINT) AS INSTALLMENT_NUM_INSTALMENT_VERSION_NUNIQUE,
         max(DPD) AS dpd_max, avg(DPD) AS dpd_mean, coalesce(sum(DPD), 0.0) AS dpd_sum,
         max(DBD) AS dbd_max, avg(DBD) AS dbd_mean, coalesce(sum(DBD), 0.0) AS dbd_sum,
         max(PCT) AS pct_max, avg(PCT) AS pct_mean, var_samp(PCT) AS pct_var,
         max(DIFF) AS diff_max, avg(DIFF) AS diff_mean, var_samp(DIFF) AS diff_var
  FROM t GROUP BY SK_ID_CURR
)
SELECT SK_ID_CURR, INSTALLMENT_NUM_INSTALMENT_VERSION_NUNIQUE,
       dpd_max AS INSTALLMENT_DAYS_PAST_DUE_MAX, dpd_mean AS INSTALLMENT_DAYS_PAST_DUE_MEAN,
       dpd_sum AS INSTALLMENT_DAYS_PAST_DUE_SUM,
       dbd_max AS INSTALLMENT_DAYS_BEFORE_DUE_MAX, dbd_mean AS INSTALLMENT_DAYS_BEFORE_DUE_MEAN,
       dbd_sum AS INSTALLMENT_DAYS_BEFORE_DUE_SUM,
       CASE WHEN isnan(pct_max) THEN NULL ELSE pct_max END AS INSTALLMENT_PAYMENT_PERCENTAGE_MAX,
       CASE WHEN isnan(pct_mean) THEN NULL ELSE pct_mean END AS INSTALLMENT_PAYMENT_PERCENTAGE_MEAN,
       CASE WHEN isnan(pct_var) THEN NULL ELSE pct_var END AS INSTALLMENT_PAYMENT_PERCENTAGE_VAR,
       diff_max AS INSTALLMENT_PAYMENT_DIFFERENCE_MAX, diff_mean AS INSTALLMENT_PAYMENT_DIFFERENCE_MEAN,
       diff_var AS INSTALLMENT_PAYMENT_DIFFERENCE_VAR
FROM a
