-- requires: outer_join_many
WITH j4 AS (
  SELECT coalesce(a.ISDN, b.isdn) AS ISDN, a.* EXCLUDE (ISDN), b.amount AS AMOUNT, b.status AS STATUS
  FROM outer_join_many a FULL OUTER JOIN loan_outcomes b ON a.ISDN = b.isdn
), filled AS (
  SELECT ISDN,
  coalesce(TOTAL_CALL_OG_03, 0) AS TOTAL_CALL_OG_03,
  coalesce(TOTAL_DURATION_OG_03, 0) AS TOTAL_DURATION_OG_03,
  coalesce(TOTAL_CALL_OG_02, 0) AS TOTAL_CALL_OG_02,
  coalesce(TOTAL_DURATION_OG_02, 0) AS TOTAL_DURATION_OG_02,
  coalesce(TOTAL_CALL_OG_01, 0) AS TOTAL_CALL_OG_01,
  coalesce(TOTAL_DURATION_OG_01, 0) AS TOTAL_DURATION_OG_01,
  coalesce(LOAN_03, 0) AS LOAN_03,
  coalesce(LOAN_MONEY_03, 0) AS LOAN_MONEY_03,
  coalesce(REFUND_03, 0) AS REFUND_03,
  coalesce(REFUND_MONEY_03, 0) AS REFUND_MONEY_03,
  coalesce(LOAN_02, 0) AS LOAN_02,
  coalesce(LOAN_MONEY_02, 0) AS LOAN_MONEY_02,
  coalesce(REFUND_02, 0) AS REFUND_02,
  coalesce(REFUND_MONEY_02, 0) AS REFUND_MONEY_02,
  coalesce(LOAN_01, 0) AS LOAN_01,
  coalesce(LOAN_MONEY_01, 0) AS LOAN_MONEY_01,
  coalesce(REFUND_01, 0) AS REFUND_01,
  coalesce(REFUND_MONEY_01, 0) AS REFUND_MONEY_01,
  coalesce(REVENUE_02, 0) AS REVENUE_02,
  coalesce(REVENUE_03, 0) AS REVENUE_03,
  coalesce(REVENUE_01, 0) AS REVENUE_01,
  coalesce(TOTAL_SCRATCH_03, 0) AS TOTAL_SCRATCH_03,
  coalesce(TOTAL_SCRATCH_VALUE_03, 0) AS TOTAL_SCRATCH_VALUE_03,
  coalesce(TOTAL_SCRATCH_02, 0) AS TOTAL_SCRATCH_02,
  coalesce(TOTAL_SCRATCH_VALUE_02, 0) AS TOTAL_SCRATCH_VALUE_02,
  coalesce(TOTAL_SCRATCH_01, 0) AS TOTAL_SCRATCH_01,
  coalesce(TOTAL_SCRATCH_VALUE_01, 0) AS TOTAL_SCRATCH_VALUE_01,
  coalesce(AMOUNT, 0) AS AMOUNT,
  coalesce(STATUS, 0) AS STATUS
  FROM j4
)
SELECT coalesce(f.ISDN, i.isdn) AS ISDN, f.* EXCLUDE (ISDN),
  i.sex AS SEX, i.sub_age AS SUB_AGE, i.month_active AS MONTH_ACTIVE, i.segment AS SEGMENT, i.package_code AS PACKAGE_CODE
FROM filled f FULL OUTER JOIN subscriber_info i ON f.ISDN = i.isdn
