-- requires: subscriber_wide
SELECT 'ISDN' AS COLUMN_NAME, count(*) FILTER (WHERE ISDN IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_CALL_OG_03' AS COLUMN_NAME, count(*) FILTER (WHERE TOTAL_CALL_OG_03 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_DURATION_OG_03' AS COLUMN_NAME, count(*) FILTER (WHERE TOTAL_DURATION_OG_03 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_CALL_OG_02' AS COLUMN_NAME, count(*) FILTER (WHERE TOTAL_CALL_OG_02 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_DURATION_OG_02' AS COLUMN_NAME, count(*) FILTER (WHERE TOTAL_DURATION_OG_02 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_CALL_OG_01' AS COLUMN_NAME, count(*) FILTER (WHERE TOTAL_CALL_OG_01 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_DURATION_OG_01' AS COLUMN_NAME, count(*) FILTER (WHERE TOTAL_DURATION_OG_01 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'LOAN_03' AS COLUMN_NAME, count(*) FILTER (WHERE LOAN_03 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'LOAN_MONEY_03' AS COLUMN_NAME, count(*) FILTER (WHERE LOAN_MONEY_03 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'REFUND_03' AS COLUMN_NAME, count(*) FILTER (WHERE REFUND_03 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'REFUND_MONEY_03' AS COLUMN_NAME, count(*) FILTER (WHERE REFUND_MONEY_03 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'LOAN_02' AS COLUMN_NAME, count(*) FILTER (WHERE LOAN_02 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'LOAN_MONEY_02' AS COLUMN_NAME, count(*) FILTER (WHERE LOAN_MONEY_02 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'REFUND_02' AS COLUMN_NAME, count(*) FILTER (WHERE REFUND_02 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'REFUND_MONEY_02' AS COLUMN_NAME, count(*) FILTER (WHERE REFUND_MONEY_02 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'LOAN_01' AS COLUMN_NAME, count(*) FILTER (WHERE LOAN_01 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'LOAN_MONEY_01' AS COLUMN_NAME, count(*) FILTER (WHERE LOAN_MONEY_01 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'REFUND_01' AS COLUMN_NAME, count(*) FILTER (WHERE REFUND_01 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'REFUND_MONEY_01' AS COLUMN_NAME, count(*) FILTER (WHERE REFUND_MONEY_01 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'REVENUE_02' AS COLUMN_NAME, count(*) FILTER (WHERE REVENUE_02 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'REVENUE_03' AS COLUMN_NAME, count(*) FILTER (WHERE REVENUE_03 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'REVENUE_01' AS COLUMN_NAME, count(*) FILTER (WHERE REVENUE_01 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_SCRATCH_03' AS COLUMN_NAME, count(*) FILTER (WHERE TOTAL_SCRATCH_03 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_SCRATCH_VALUE_03' AS COLUMN_NAME, count(*) FILTER (WHERE TOTAL_SCRATCH_VALUE_03 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_SCRATCH_02' AS COLUMN_NAME, count(*) FILTER (WHERE TOTAL_SCRATCH_02 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_SCRATCH_VALUE_02' AS COLUMN_NAME, count(*) FILTER (WHERE TOTAL_SCRATCH_VALUE_02 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_SCRATCH_01' AS COLUMN_NAME, count(*) FILTER (WHERE TOTAL_SCRATCH_01 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_SCRATCH_VALUE_01' AS COLUMN_NAME, count(*) FILTER (WHERE TOTAL_SCRATCH_VALUE_01 IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'AMOUNT' AS COLUMN_NAME, count(*) FILTER (WHERE AMOUNT IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'STATUS' AS COLUMN_NAME, count(*) FILTER (WHERE STATUS IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'SEX' AS COLUMN_NAME, count(*) FILTER (WHERE SEX IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'SUB_AGE' AS COLUMN_NAME, count(*) FILTER (WHERE SUB_AGE IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'MONTH_ACTIVE' AS COLUMN_NAME, count(*) FILTER (WHERE MONTH_ACTIVE IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'SEGMENT' AS COLUMN_NAME, count(*) FILTER (WHERE SEGMENT IS NULL) AS NULL_COUNT FROM subscriber_wide
UNION ALL
SELECT 'PACKAGE_CODE' AS COLUMN_NAME, count(*) FILTER (WHERE PACKAGE_CODE IS NULL) AS NULL_COUNT FROM subscriber_wide
