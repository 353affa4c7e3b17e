-- requires: two_period_features
WITH j AS (
  SELECT coalesce(a.ISDN, b.isdn) AS ISDN, a.* EXCLUDE (ISDN), b.label AS LABEL, b.amt AS AMT
  FROM two_period_features a FULL OUTER JOIN label_history b ON a.ISDN = b.isdn)
SELECT ISDN,
  coalesce(TOTAL_CALL_OG, 0) AS TOTAL_CALL_OG,
  coalesce(TOTAL_DURATION_OG, 0) AS TOTAL_DURATION_OG,
  coalesce(TOTAL_CALL_OG_SUM, 0) AS TOTAL_CALL_OG_SUM,
  coalesce(TOTAL_DURATION_OG_SUM, 0) AS TOTAL_DURATION_OG_SUM,
  CASE WHEN TOTAL_CALL_OG_AVG IS NULL OR isnan(TOTAL_CALL_OG_AVG) THEN 0.0::DOUBLE ELSE TOTAL_CALL_OG_AVG END AS TOTAL_CALL_OG_AVG,
  CASE WHEN TOTAL_DURATION_OG_AVG IS NULL OR isnan(TOTAL_DURATION_OG_AVG) THEN 0.0::DOUBLE ELSE TOTAL_DURATION_OG_AVG END AS TOTAL_DURATION_OG_AVG,
  coalesce(TOTAL_SCRATCH, 0) AS TOTAL_SCRATCH,
  coalesce(TOTAL_SCRATCH_VALUE, 0) AS TOTAL_SCRATCH_VALUE,
  CASE WHEN TOTAL_SCRATCH_VALUE_PER_TOTAL_SCRATCH IS NULL OR isnan(TOTAL_SCRATCH_VALUE_PER_TOTAL_SCRATCH) THEN 0.0::DOUBLE ELSE TOTAL_SCRATCH_VALUE_PER_TOTAL_SCRATCH END AS TOTAL_SCRATCH_VALUE_PER_TOTAL_SCRATCH,
  coalesce(is_SCRATCH, 0) AS is_SCRATCH,
  coalesce(TOTAL_SCRATCH_SUM, 0) AS TOTAL_SCRATCH_SUM,
  coalesce(TOTAL_SCRATCH_VALUE_SUM, 0) AS TOTAL_SCRATCH_VALUE_SUM,
  CASE WHEN TOTAL_SCRATCH_VALUE_SUM_PER_TOTAL_SCRATCH_SUM IS NULL OR isnan(TOTAL_SCRATCH_VALUE_SUM_PER_TOTAL_SCRATCH_SUM) THEN 0.0::DOUBLE ELSE TOTAL_SCRATCH_VALUE_SUM_PER_TOTAL_SCRATCH_SUM END AS TOTAL_SCRATCH_VALUE_SUM_PER_TOTAL_SCRATCH_SUM,
  coalesce(is_SCRATCH_SUM, 0) AS is_SCRATCH_SUM,
  CASE WHEN TOTAL_SCRATCH_AVG IS NULL OR isnan(TOTAL_SCRATCH_AVG) THEN 0.0::DOUBLE ELSE TOTAL_SCRATCH_AVG END AS TOTAL_SCRATCH_AVG,
  CASE WHEN TOTAL_SCRATCH_VALUE_AVG IS NULL OR isnan(TOTAL_SCRATCH_VALUE_AVG) THEN 0.0::DOUBLE ELSE TOTAL_SCRATCH_VALUE_AVG END AS TOTAL_SCRATCH_VALUE_AVG,
  coalesce(LOAN, 0) AS LOAN,
  coalesce(LOAN_MONEY, 0) AS LOAN_MONEY,
  coalesce(REFUND, 0) AS REFUND,
  coalesce(REFUND_MONEY, 0) AS REFUND_MONEY,
  CASE WHEN LOAN_MONEY_PER_LOAN IS NULL OR isnan(LOAN_MONEY_PER_LOAN) THEN 0.0::DOUBLE ELSE LOAN_MONEY_PER_LOAN END AS LOAN_MONEY_PER_LOAN,
  CASE WHEN REFUND_MONEY_PER_REFUND IS NULL OR isnan(REFUND_MONEY_PER_REFUND) THEN 0.0::DOUBLE ELSE REFUND_MONEY_PER_REFUND END AS REFUND_MONEY_PER_REFUND,
  CASE WHEN REFUND_MONEY_PER_LOAN_MONEY IS NULL OR isnan(REFUND_MONEY_PER_LOAN_MONEY) THEN 0.0::DOUBLE ELSE REFUND_MONEY_PER_LOAN_MONEY END AS REFUND_MONEY_PER_LOAN_MONEY,
  CASE WHEN REFUND_PER_LOAN IS NULL OR isnan(REFUND_PER_LOAN) THEN 0.0::DOUBLE ELSE REFUND_PER_LOAN END AS REFUND_PER_LOAN,
  coalesce(is_REFUND, 0) AS is_REFUND,
  coalesce(is_LOAN, 0) AS is_LOAN,
  coalesce(LOAN_SUM, 0) AS LOAN_SUM,
  coalesce(LOAN_MONEY_SUM, 0) AS LOAN_MONEY_SUM,
  coalesce(REFUND_SUM, 0) AS REFUND_SUM,
  coalesce(REFUND_MONEY_SUM, 0) AS REFUND_MONEY_SUM,
  CASE WHEN LOAN_MONEY_SUM_PER_LOAN_SUM IS NULL OR isnan(LOAN_MONEY_SUM_PER_LOAN_SUM) THEN 0.0::DOUBLE ELSE LOAN_MONEY_SUM_PER_LOAN_SUM END AS LOAN_MONEY_SUM_PER_LOAN_SUM,
  CASE WHEN REFUND_MONEY_SUM_PER_REFUND_SUM IS NULL OR isnan(REFUND_MONEY_SUM_PER_REFUND_SUM) THEN 0.0::DOUBLE ELSE REFUND_MONEY_SUM_PER_REFUND_SUM END AS REFUND_MONEY_SUM_PER_REFUND_SUM,
  CASE WHEN REFUND_MONEY_SUM_PER_LOAN_MONEY_SUM IS NULL OR isnan(REFUND_MONEY_SUM_PER_LOAN_MONEY_SUM) THEN 0.0::DOUBLE ELSE REFUND_MONEY_SUM_PER_LOAN_MONEY_SUM END AS REFUND_MONEY_SUM_PER_LOAN_MONEY_SUM,
  CASE WHEN REFUND_SUM_PER_LOAN_SUM IS NULL OR isnan(REFUND_SUM_PER_LOAN_SUM) THEN 0.0::DOUBLE ELSE REFUND_SUM_PER_LOAN_SUM END AS REFUND_SUM_PER_LOAN_SUM,
  coalesce(is_REFUND_SUM, 0) AS is_REFUND_SUM,
  coalesce(is_LOAN_SUM, 0) AS is_LOAN_SUM,
  CASE WHEN LOAN_AVG IS NULL OR isnan(LOAN_AVG) THEN 0.0::DOUBLE ELSE LOAN_AVG END AS LOAN_AVG,
  CASE WHEN LOAN_MONEY_AVG IS NULL OR isnan(LOAN_MONEY_AVG) THEN 0.0::DOUBLE ELSE LOAN_MONEY_AVG END AS LOAN_MONEY_AVG,
  CASE WHEN REFUND_AVG IS NULL OR isnan(REFUND_AVG) THEN 0.0::DOUBLE ELSE REFUND_AVG END AS REFUND_AVG,
  CASE WHEN REFUND_MONEY_AVG IS NULL OR isnan(REFUND_MONEY_AVG) THEN 0.0::DOUBLE ELSE REFUND_MONEY_AVG END AS REFUND_MONEY_AVG,
  coalesce(LABEL, 0) AS LABEL,
  CASE WHEN AMT IS NULL OR isnan(AMT) THEN 0.0::DOUBLE ELSE AMT END AS AMT
FROM j
