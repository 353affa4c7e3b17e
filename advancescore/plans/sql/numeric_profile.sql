-- requires: subscriber_wide
SELECT 'TOTAL_CALL_OG_03' AS COLUMN_NAME, count(TOTAL_CALL_OG_03) AS COUNT, avg(TOTAL_CALL_OG_03::DOUBLE) AS MEAN, stddev_samp(TOTAL_CALL_OG_03::DOUBLE) AS STD, min(TOTAL_CALL_OG_03)::DOUBLE AS MIN, quantile_cont(TOTAL_CALL_OG_03::DOUBLE, 0.25) AS Q25, quantile_cont(TOTAL_CALL_OG_03::DOUBLE, 0.5) AS Q50, quantile_cont(TOTAL_CALL_OG_03::DOUBLE, 0.75) AS Q75, max(TOTAL_CALL_OG_03)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_DURATION_OG_03' AS COLUMN_NAME, count(TOTAL_DURATION_OG_03) AS COUNT, avg(TOTAL_DURATION_OG_03::DOUBLE) AS MEAN, stddev_samp(TOTAL_DURATION_OG_03::DOUBLE) AS STD, min(TOTAL_DURATION_OG_03)::DOUBLE AS MIN, quantile_cont(TOTAL_DURATION_OG_03::DOUBLE, 0.25) AS Q25, quantile_cont(TOTAL_DURATION_OG_03::DOUBLE, 0.5) AS Q50, quantile_cont(TOTAL_DURATION_OG_03::DOUBLE, 0.75) AS Q75, max(TOTAL_DURATION_OG_03)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_CALL_OG_02' AS COLUMN_NAME, count(TOTAL_CALL_OG_02) AS COUNT, avg(TOTAL_CALL_OG_02::DOUBLE) AS MEAN, stddev_samp(TOTAL_CALL_OG_02::DOUBLE) AS STD, min(TOTAL_CALL_OG_02)::DOUBLE AS MIN, quantile_cont(TOTAL_CALL_OG_02::DOUBLE, 0.25) AS Q25, quantile_cont(TOTAL_CALL_OG_02::DOUBLE, 0.5) AS Q50, quantile_cont(TOTAL_CALL_OG_02::DOUBLE, 0.75) AS Q75, max(TOTAL_CALL_OG_02)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_DURATION_OG_02' AS COLUMN_NAME, count(TOTAL_DURATION_OG_02) AS COUNT, avg(TOTAL_DURATION_OG_02::DOUBLE) AS MEAN, stddev_samp(TOTAL_DURATION_OG_02::DOUBLE) AS STD, min(TOTAL_DURATION_OG_02)::DOUBLE AS MIN, quantile_cont(TOTAL_DURATION_OG_02::DOUBLE, 0.25) AS Q25, quantile_cont(TOTAL_DURATION_OG_02::DOUBLE, 0.5) AS Q50, quantile_cont(TOTAL_DURATION_OG_02::DOUBLE, 0.75) AS Q75, max(TOTAL_DURATION_OG_02)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_CALL_OG_01' AS COLUMN_NAME, count(TOTAL_CALL_OG_01) AS COUNT, avg(TOTAL_CALL_OG_01::DOUBLE) AS MEAN, stddev_samp(TOTAL_CALL_OG_01::DOUBLE) AS STD, min(TOTAL_CALL_OG_01)::DOUBLE AS MIN, quantile_cont(TOTAL_CALL_OG_01::DOUBLE, 0.25) AS Q25, quantile_cont(TOTAL_CALL_OG_01::DOUBLE, 0.5) AS Q50, quantile_cont(TOTAL_CALL_OG_01::DOUBLE, 0.75) AS Q75, max(TOTAL_CALL_OG_01)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_DURATION_OG_01' AS COLUMN_NAME, count(TOTAL_DURATION_OG_01) AS COUNT, avg(TOTAL_DURATION_OG_01::DOUBLE) AS MEAN, stddev_samp(TOTAL_DURATION_OG_01::DOUBLE) AS STD, min(TOTAL_DURATION_OG_01)::DOUBLE AS MIN, quantile_cont(TOTAL_DURATION_OG_01::DOUBLE, 0.25) AS Q25, quantile_cont(TOTAL_DURATION_OG_01::DOUBLE, 0.5) AS Q50, quantile_cont(TOTAL_DURATION_OG_01::DOUBLE, 0.75) AS Q75, max(TOTAL_DURATION_OG_01)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'LOAN_03' AS COLUMN_NAME, count(LOAN_03) AS COUNT, avg(LOAN_03::DOUBLE) AS MEAN, stddev_samp(LOAN_03::DOUBLE) AS STD, min(LOAN_03)::DOUBLE AS MIN, quantile_cont(LOAN_03::DOUBLE, 0.25) AS Q25, quantile_cont(LOAN_03::DOUBLE, 0.5) AS Q50, quantile_cont(LOAN_03::DOUBLE, 0.75) AS Q75, max(LOAN_03)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'LOAN_MONEY_03' AS COLUMN_NAME, count(LOAN_MONEY_03) AS COUNT, avg(LOAN_MONEY_03::DOUBLE) AS MEAN, stddev_samp(LOAN_MONEY_03::DOUBLE) AS STD, min(LOAN_MONEY_03)::DOUBLE AS MIN, quantile_cont(LOAN_MONEY_03::DOUBLE, 0.25) AS Q25, quantile_cont(LOAN_MONEY_03::DOUBLE, 0.5) AS Q50, quantile_cont(LOAN_MONEY_03::DOUBLE, 0.75) AS Q75, max(LOAN_MONEY_03)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'REFUND_03' AS COLUMN_NAME, count(REFUND_03) AS COUNT, avg(REFUND_03::DOUBLE) AS MEAN, stddev_samp(REFUND_03::DOUBLE) AS STD, min(REFUND_03)::DOUBLE AS MIN, quantile_cont(REFUND_03::DOUBLE, 0.25) AS Q25, quantile_cont(REFUND_03::DOUBLE, 0.5) AS Q50, quantile_cont(REFUND_03::DOUBLE, 0.75) AS Q75, max(REFUND_03)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'REFUND_MONEY_03' AS COLUMN_NAME, count(REFUND_MONEY_03) AS COUNT, avg(REFUND_MONEY_03::DOUBLE) AS MEAN, stddev_samp(REFUND_MONEY_03::DOUBLE) AS STD, min(REFUND_MONEY_03)::DOUBLE AS MIN, quantile_cont(REFUND_MONEY_03::DOUBLE, 0.25) AS Q25, quantile_cont(REFUND_MONEY_03::DOUBLE, 0.5) AS Q50, quantile_cont(REFUND_MONEY_03::DOUBLE, 0.75) AS Q75, max(REFUND_MONEY_03)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'LOAN_02' AS COLUMN_NAME, count(LOAN_02) AS COUNT, avg(LOAN_02::DOUBLE) AS MEAN, stddev_samp(LOAN_02::DOUBLE) AS STD, min(LOAN_02)::DOUBLE AS MIN, quantile_cont(LOAN_02::DOUBLE, 0.25) AS Q25, quantile_cont(LOAN_02::DOUBLE, 0.5) AS Q50, quantile_cont(LOAN_02::DOUBLE, 0.75) AS Q75, max(LOAN_02)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'LOAN_MONEY_02' AS COLUMN_NAME, count(LOAN_MONEY_02) AS COUNT, avg(LOAN_MONEY_02::DOUBLE) AS MEAN, stddev_samp(LOAN_MONEY_02::DOUBLE) AS STD, min(LOAN_MONEY_02)::DOUBLE AS MIN, quantile_cont(LOAN_MONEY_02::DOUBLE, 0.25) AS Q25, quantile_cont(LOAN_MONEY_02::DOUBLE, 0.5) AS Q50, quantile_cont(LOAN_MONEY_02::DOUBLE, 0.75) AS Q75, max(LOAN_MONEY_02)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'REFUND_02' AS COLUMN_NAME, count(REFUND_02) AS COUNT, avg(REFUND_02::DOUBLE) AS MEAN, stddev_samp(REFUND_02::DOUBLE) AS STD, min(REFUND_02)::DOUBLE AS MIN, quantile_cont(REFUND_02::DOUBLE, 0.25) AS Q25, quantile_cont(REFUND_02::DOUBLE, 0.5) AS Q50, quantile_cont(REFUND_02::DOUBLE, 0.75) AS Q75, max(REFUND_02)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'REFUND_MONEY_02' AS COLUMN_NAME, count(REFUND_MONEY_02) AS COUNT, avg(REFUND_MONEY_02::DOUBLE) AS MEAN, stddev_samp(REFUND_MONEY_02::DOUBLE) AS STD, min(REFUND_MONEY_02)::DOUBLE AS MIN, quantile_cont(REFUND_MONEY_02::DOUBLE, 0.25) AS Q25, quantile_cont(REFUND_MONEY_02::DOUBLE, 0.5) AS Q50, quantile_cont(REFUND_MONEY_02::DOUBLE, 0.75) AS Q75, max(REFUND_MONEY_02)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'LOAN_01' AS COLUMN_NAME, count(LOAN_01) AS COUNT, avg(LOAN_01::DOUBLE) AS MEAN, stddev_samp(LOAN_01::DOUBLE) AS STD, min(LOAN_01)::DOUBLE AS MIN, quantile_cont(LOAN_01::DOUBLE, 0.25) AS Q25, quantile_cont(LOAN_01::DOUBLE, 0.5) AS Q50, quantile_cont(LOAN_01::DOUBLE, 0.75) AS Q75, max(LOAN_01)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'LOAN_MONEY_01' AS COLUMN_NAME, count(LOAN_MONEY_01) AS COUNT, avg(LOAN_MONEY_01::DOUBLE) AS MEAN, stddev_samp(LOAN_MONEY_01::DOUBLE) AS STD, min(LOAN_MONEY_01)::DOUBLE AS MIN, quantile_cont(LOAN_MONEY_01::DOUBLE, 0.25) AS Q25, quantile_cont(LOAN_MONEY_01::DOUBLE, 0.5) AS Q50, quantile_cont(LOAN_MONEY_01::DOUBLE, 0.75) AS Q75, max(LOAN_MONEY_01)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'REFUND_01' AS COLUMN_NAME, count(REFUND_01) AS COUNT, avg(REFUND_01::DOUBLE) AS MEAN, stddev_samp(REFUND_01::DOUBLE) AS STD, min(REFUND_01)::DOUBLE AS MIN, quantile_cont(REFUND_01::DOUBLE, 0.25) AS Q25, quantile_cont(REFUND_01::DOUBLE, 0.5) AS Q50, quantile_cont(REFUND_01::DOUBLE, 0.75) AS Q75, max(REFUND_01)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'REFUND_MONEY_01' AS COLUMN_NAME, count(REFUND_MONEY_01) AS COUNT, avg(REFUND_MONEY_01::DOUBLE) AS MEAN, stddev_samp(REFUND_MONEY_01::DOUBLE) AS STD, min(REFUND_MONEY_01)::DOUBLE AS MIN, quantile_cont(REFUND_MONEY_01::DOUBLE, 0.25) AS Q25, quantile_cont(REFUND_MONEY_01::DOUBLE, 0.5) AS Q50, quantile_cont(REFUND_MONEY_01::DOUBLE, 0.75) AS Q75, max(REFUND_MONEY_01)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'REVENUE_02' AS COLUMN_NAME, count(REVENUE_02) AS COUNT, avg(REVENUE_02::DOUBLE) AS MEAN, stddev_samp(REVENUE_02::DOUBLE) AS STD, min(REVENUE_02)::DOUBLE AS MIN, quantile_cont(REVENUE_02::DOUBLE, 0.25) AS Q25, quantile_cont(REVENUE_02::DOUBLE, 0.5) AS Q50, quantile_cont(REVENUE_02::DOUBLE, 0.75) AS Q75, max(REVENUE_02)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'REVENUE_03' AS COLUMN_NAME, count(REVENUE_03) AS COUNT, avg(REVENUE_03::DOUBLE) AS MEAN, stddev_samp(REVENUE_03::DOUBLE) AS STD, min(REVENUE_03)::DOUBLE AS MIN, quantile_cont(REVENUE_03::DOUBLE, 0.25) AS Q25, quantile_cont(REVENUE_03::DOUBLE, 0.5) AS Q50, quantile_cont(REVENUE_03::DOUBLE, 0.75) AS Q75, max(REVENUE_03)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'REVENUE_01' AS COLUMN_NAME, count(REVENUE_01) AS COUNT, avg(REVENUE_01::DOUBLE) AS MEAN, stddev_samp(REVENUE_01::DOUBLE) AS STD, min(REVENUE_01)::DOUBLE AS MIN, quantile_cont(REVENUE_01::DOUBLE, 0.25) AS Q25, quantile_cont(REVENUE_01::DOUBLE, 0.5) AS Q50, quantile_cont(REVENUE_01::DOUBLE, 0.75) AS Q75, max(REVENUE_01)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_SCRATCH_03' AS COLUMN_NAME, count(TOTAL_SCRATCH_03) AS COUNT, avg(TOTAL_SCRATCH_03::DOUBLE) AS MEAN, stddev_samp(TOTAL_SCRATCH_03::DOUBLE) AS STD, min(TOTAL_SCRATCH_03)::DOUBLE AS MIN, quantile_cont(TOTAL_SCRATCH_03::DOUBLE, 0.25) AS Q25, quantile_cont(TOTAL_SCRATCH_03::DOUBLE, 0.5) AS Q50, quantile_cont(TOTAL_SCRATCH_03::DOUBLE, 0.75) AS Q75, max(TOTAL_SCRATCH_03)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_SCRATCH_VALUE_03' AS COLUMN_NAME, count(TOTAL_SCRATCH_VALUE_03) AS COUNT, avg(TOTAL_SCRATCH_VALUE_03::DOUBLE) AS MEAN, stddev_samp(TOTAL_SCRATCH_VALUE_03::DOUBLE) AS STD, min(TOTAL_SCRATCH_VALUE_03)::DOUBLE AS MIN, quantile_cont(TOTAL_SCRATCH_VALUE_03::DOUBLE, 0.25) AS Q25, quantile_cont(TOTAL_SCRATCH_VALUE_03::DOUBLE, 0.5) AS Q50, quantile_cont(TOTAL_SCRATCH_VALUE_03::DOUBLE, 0.75) AS Q75, max(TOTAL_SCRATCH_VALUE_03)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_SCRATCH_02' AS COLUMN_NAME, count(TOTAL_SCRATCH_02) AS COUNT, avg(TOTAL_SCRATCH_02::DOUBLE) AS MEAN, stddev_samp(TOTAL_SCRATCH_02::DOUBLE) AS STD, min(TOTAL_SCRATCH_02)::DOUBLE AS MIN, quantile_cont(TOTAL_SCRATCH_02::DOUBLE, 0.25) AS Q25, quantile_cont(TOTAL_SCRATCH_02::DOUBLE, 0.5) AS Q50, quantile_cont(TOTAL_SCRATCH_02::DOUBLE, 0.75) AS Q75, max(TOTAL_SCRATCH_02)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_SCRATCH_VALUE_02' AS COLUMN_NAME, count(TOTAL_SCRATCH_VALUE_02) AS COUNT, avg(TOTAL_SCRATCH_VALUE_02::DOUBLE) AS MEAN, stddev_samp(TOTAL_SCRATCH_VALUE_02::DOUBLE) AS STD, min(TOTAL_SCRATCH_VALUE_02)::DOUBLE AS MIN, quantile_cont(TOTAL_SCRATCH_VALUE_02::DOUBLE, 0.25) AS Q25, quantile_cont(TOTAL_SCRATCH_VALUE_02::DOUBLE, 0.5) AS Q50, quantile_cont(TOTAL_SCRATCH_VALUE_02::DOUBLE, 0.75) AS Q75, max(TOTAL_SCRATCH_VALUE_02)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_SCRATCH_01' AS COLUMN_NAME, count(TOTAL_SCRATCH_01) AS COUNT, avg(TOTAL_SCRATCH_01::DOUBLE) AS MEAN, stddev_samp(TOTAL_SCRATCH_01::DOUBLE) AS STD, min(TOTAL_SCRATCH_01)::DOUBLE AS MIN, quantile_cont(TOTAL_SCRATCH_01::DOUBLE, 0.25) AS Q25, quantile_cont(TOTAL_SCRATCH_01::DOUBLE, 0.5) AS Q50, quantile_cont(TOTAL_SCRATCH_01::DOUBLE, 0.75) AS Q75, max(TOTAL_SCRATCH_01)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'TOTAL_SCRATCH_VALUE_01' AS COLUMN_NAME, count(TOTAL_SCRATCH_VALUE_01) AS COUNT, avg(TOTAL_SCRATCH_VALUE_01::DOUBLE) AS MEAN, stddev_samp(TOTAL_SCRATCH_VALUE_01::DOUBLE) AS STD, min(TOTAL_SCRATCH_VALUE_01)::DOUBLE AS MIN, quantile_cont(TOTAL_SCRATCH_VALUE_01::DOUBLE, 0.25) AS Q25, quantile_cont(TOTAL_SCRATCH_VALUE_01::DOUBLE, 0.5) AS Q50, quantile_cont(TOTAL_SCRATCH_VALUE_01::DOUBLE, 0.75) AS Q75, max(TOTAL_SCRATCH_VALUE_01)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'AMOUNT' AS COLUMN_NAME, count(AMOUNT) AS COUNT, avg(AMOUNT::DOUBLE) AS MEAN, stddev_samp(AMOUNT::DOUBLE) AS STD, min(AMOUNT)::DOUBLE AS MIN, quantile_cont(AMOUNT::DOUBLE, 0.25) AS Q25, quantile_cont(AMOUNT::DOUBLE, 0.5) AS Q50, quantile_cont(AMOUNT::DOUBLE, 0.75) AS Q75, max(AMOUNT)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'STATUS' AS COLUMN_NAME, count(STATUS) AS COUNT, avg(STATUS::DOUBLE) AS MEAN, stddev_samp(STATUS::DOUBLE) AS STD, min(STATUS)::DOUBLE AS MIN, quantile_cont(STATUS::DOUBLE, 0.25) AS Q25, quantile_cont(STATUS::DOUBLE, 0.5) AS Q50, quantile_cont(STATUS::DOUBLE, 0.75) AS Q75, max(STATUS)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'SUB_AGE' AS COLUMN_NAME, count(SUB_AGE) AS COUNT, avg(SUB_AGE::DOUBLE) AS MEAN, stddev_samp(SUB_AGE::DOUBLE) AS STD, min(SUB_AGE)::DOUBLE AS MIN, quantile_cont(SUB_AGE::DOUBLE, 0.25) AS Q25, quantile_cont(SUB_AGE::DOUBLE, 0.5) AS Q50, quantile_cont(SUB_AGE::DOUBLE, 0.75) AS Q75, max(SUB_AGE)::DOUBLE AS MAX FROM subscriber_wide
UNION ALL
SELECT 'MONTH_ACTIVE' AS COLUMN_NAME, count(MONTH_ACTIVE) AS COUNT, avg(MONTH_ACTIVE::DOUBLE) AS MEAN, stddev_samp(MONTH_ACTIVE::DOUBLE) AS STD, min(MONTH_ACTIVE)::DOUBLE AS MIN, quantile_cont(MONTH_ACTIVE::DOUBLE, 0.25) AS Q25, quantile_cont(MONTH_ACTIVE::DOUBLE, 0.5) AS Q50, quantile_cont(MONTH_ACTIVE::DOUBLE, 0.75) AS Q75, max(MONTH_ACTIVE)::DOUBLE AS MAX FROM subscriber_wide
