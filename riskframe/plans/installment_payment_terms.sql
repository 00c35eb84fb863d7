-- Per instalment row: paid-to-due ratio, amount still owed, days late and early.
WITH p AS (
  SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER,
         CASE WHEN isnan(DAYS_INSTALMENT) THEN NULL ELSE DAYS_INSTALMENT END AS DAYS_INSTALMENT,
         CASE WHEN isnan(DAYS_ENTRY_PAYMENT) THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS DAYS_ENTRY_PAYMENT,
         CASE WHEN isnan(AMT_INSTALMENT) THEN NULL ELSE AMT_INSTALMENT END AS AMT_INSTALMENT,
         CASE WHEN isnan(AMT_PAYMENT) THEN NULL ELSE AMT_PAYMENT END AS AMT_PAYMENT
  FROM installments_payments
)
SELECT SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT,
       AMT_INSTALMENT, AMT_PAYMENT,
       CASE WHEN AMT_PAYMENT IS NULL OR AMT_INSTALMENT IS NULL THEN NULL
            WHEN AMT_INSTALMENT <> 0 THEN AMT_PAYMENT / AMT_INSTALMENT
            WHEN AMT_PAYMENT > 0 THEN CAST('inf' AS DOUBLE)
            WHEN AMT_PAYMENT < 0 THEN CAST('-inf' AS DOUBLE) END AS PAYMENT_PERCENTAGE,
       AMT_INSTALMENT - AMT_PAYMENT AS PAYMENT_DIFFERENCE,
       CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT
            ELSE 0.0 END AS DAYS_PAST_DUE,
       CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT > 0 THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT
            ELSE 0.0 END AS DAYS_BEFORE_DUE
FROM p
