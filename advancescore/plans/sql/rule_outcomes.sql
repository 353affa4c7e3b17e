-- requires: subscriber_wide
WITH flagged AS (SELECT *,
  CAST(CASE WHEN REVENUE_03 IS NULL OR REVENUE_02 IS NULL OR REVENUE_01 IS NULL THEN NULL WHEN REVENUE_03 >= 55000 OR REVENUE_02 >= 55000 OR REVENUE_01 >= 55000 THEN 1 ELSE 0 END AS INTEGER) AS REVENUE_CHECK,
  CAST(CASE WHEN TOTAL_SCRATCH_VALUE_03 IS NULL OR TOTAL_SCRATCH_VALUE_02 IS NULL OR TOTAL_SCRATCH_VALUE_01 IS NULL OR AMOUNT IS NULL THEN NULL WHEN ((TOTAL_SCRATCH_VALUE_03 + TOTAL_SCRATCH_VALUE_02 + TOTAL_SCRATCH_VALUE_01) // 3) >= AMOUNT + (AMOUNT // 10) THEN 1 ELSE 0 END AS INTEGER) AS ScratchAvgAmt,
  CAST(CASE WHEN TOTAL_SCRATCH_VALUE_03 IS NULL OR TOTAL_SCRATCH_VALUE_02 IS NULL OR TOTAL_SCRATCH_VALUE_01 IS NULL OR AMOUNT IS NULL THEN NULL WHEN TOTAL_SCRATCH_VALUE_03 >= (AMOUNT * 2) * 1.1::DOUBLE AND TOTAL_SCRATCH_VALUE_02 >= (AMOUNT * 2) * 1.1::DOUBLE AND TOTAL_SCRATCH_VALUE_01 >= (AMOUNT * 2) * 1.1::DOUBLE THEN 1 ELSE 0 END AS INTEGER) AS ScratchAllAmt,
  CAST(CASE WHEN REVENUE_03 IS NULL OR REVENUE_02 IS NULL OR REVENUE_01 IS NULL OR AMOUNT IS NULL THEN NULL WHEN REVENUE_03 >= (AMOUNT * 1) * 1.1::DOUBLE AND REVENUE_02 >= (AMOUNT * 1) * 1.1::DOUBLE AND REVENUE_01 >= (AMOUNT * 1) * 1.1::DOUBLE THEN 1 ELSE 0 END AS INTEGER) AS RevenueAllAmt,
  CAST(CASE WHEN TOTAL_SCRATCH_VALUE_03 IS NULL OR TOTAL_SCRATCH_VALUE_02 IS NULL OR TOTAL_SCRATCH_VALUE_01 IS NULL OR AMOUNT IS NULL THEN NULL WHEN CAST(TOTAL_SCRATCH_VALUE_03 >= (AMOUNT * 2) * 1.1::DOUBLE AS INTEGER) + CAST(TOTAL_SCRATCH_VALUE_02 >= (AMOUNT * 2) * 1.1::DOUBLE AS INTEGER) + CAST(TOTAL_SCRATCH_VALUE_01 >= (AMOUNT * 2) * 1.1::DOUBLE AS INTEGER) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS ScratchAllAmt2,
  CAST(CASE WHEN TOTAL_SCRATCH_VALUE_03 IS NULL OR TOTAL_SCRATCH_VALUE_02 IS NULL OR TOTAL_SCRATCH_VALUE_01 IS NULL OR AMOUNT IS NULL THEN NULL WHEN TOTAL_SCRATCH_VALUE_03 < (AMOUNT * 1.1::DOUBLE) * 7 AND TOTAL_SCRATCH_VALUE_02 < (AMOUNT * 1.1::DOUBLE) * 7 AND TOTAL_SCRATCH_VALUE_01 < (AMOUNT * 1.1::DOUBLE) * 7 THEN 1 ELSE 0 END AS INTEGER) AS ScratchAllAmtSmall,
  CAST(CASE WHEN LOAN_03 IS NULL OR LOAN_02 IS NULL OR LOAN_01 IS NULL OR REFUND_03 IS NULL OR REFUND_02 IS NULL OR REFUND_01 IS NULL THEN NULL WHEN LOAN_01 <= REFUND_01 AND LOAN_02 <= REFUND_02 AND LOAN_03 <= REFUND_03 THEN 1 ELSE 0 END AS INTEGER) AS isRefundBigger,
  CAST(CASE WHEN REVENUE_01 IS NULL OR REVENUE_02 IS NULL THEN NULL WHEN REVENUE_01 > 0 AND REVENUE_02 > 0 THEN 1 ELSE 0 END AS INTEGER) AS revenueContinuous,
  CAST(CASE WHEN TOTAL_SCRATCH_01 IS NULL OR TOTAL_SCRATCH_02 IS NULL THEN NULL WHEN TOTAL_SCRATCH_01 > 0 AND TOTAL_SCRATCH_02 > 0 THEN 1 ELSE 0 END AS INTEGER) AS scratchContinuous,
  CAST(CASE WHEN REVENUE_03 IS NULL OR REVENUE_02 IS NULL OR REVENUE_01 IS NULL OR AMOUNT IS NULL THEN NULL WHEN ((REVENUE_03 + REVENUE_02 + REVENUE_01) // 3) >= AMOUNT * 1.5::DOUBLE THEN 1 ELSE 0 END AS INTEGER) AS revenueThreshold,
  CAST(CASE WHEN TOTAL_SCRATCH_VALUE_03 IS NULL OR TOTAL_SCRATCH_VALUE_02 IS NULL OR TOTAL_SCRATCH_VALUE_01 IS NULL OR AMOUNT IS NULL THEN NULL WHEN ((TOTAL_SCRATCH_VALUE_03 + TOTAL_SCRATCH_VALUE_02 + TOTAL_SCRATCH_VALUE_01) // 3) >= 2 * AMOUNT THEN 1 ELSE 0 END AS INTEGER) AS scratchThreshold,
  CAST(CASE WHEN TOTAL_SCRATCH_VALUE_03 IS NULL OR TOTAL_SCRATCH_VALUE_02 IS NULL OR TOTAL_SCRATCH_VALUE_01 IS NULL THEN NULL WHEN TOTAL_SCRATCH_VALUE_01 >= ((TOTAL_SCRATCH_VALUE_03 + TOTAL_SCRATCH_VALUE_02 + TOTAL_SCRATCH_VALUE_01) // 3) * 0.8::DOUBLE THEN 1 ELSE 0 END AS INTEGER) AS ratioScratchVariance,
  CAST(CASE WHEN REVENUE_03 IS NULL OR REVENUE_02 IS NULL OR REVENUE_01 IS NULL THEN NULL WHEN REVENUE_01 >= ((REVENUE_03 + REVENUE_02 + REVENUE_01) // 3) * 0.8::DOUBLE THEN 1 ELSE 0 END AS INTEGER) AS ratioRevenueVariance
FROM subscriber_wide)
SELECT SEGMENT, 'REVENUE_CHECK' AS RULE, v.VALUE, CAST(count(*) FILTER (WHERE REVENUE_CHECK = v.VALUE) AS BIGINT) AS N_ROWS, CAST(count(*) FILTER (WHERE REVENUE_CHECK = v.VALUE AND STATUS = 1) AS BIGINT) AS N_POSITIVE FROM flagged, (VALUES (0), (1)) v(VALUE) GROUP BY SEGMENT, v.VALUE
UNION ALL
SELECT SEGMENT, 'ScratchAvgAmt' AS RULE, v.VALUE, CAST(count(*) FILTER (WHERE ScratchAvgAmt = v.VALUE) AS BIGINT) AS N_ROWS, CAST(count(*) FILTER (WHERE ScratchAvgAmt = v.VALUE AND STATUS = 1) AS BIGINT) AS N_POSITIVE FROM flagged, (VALUES (0), (1)) v(VALUE) GROUP BY SEGMENT, v.VALUE
UNION ALL
SELECT SEGMENT, 'ScratchAllAmt' AS RULE, v.VALUE, CAST(count(*) FILTER (WHERE ScratchAllAmt = v.VALUE) AS BIGINT) AS N_ROWS, CAST(count(*) FILTER (WHERE ScratchAllAmt = v.VALUE AND STATUS = 1) AS BIGINT) AS N_POSITIVE FROM flagged, (VALUES (0), (1)) v(VALUE) GROUP BY SEGMENT, v.VALUE
UNION ALL
SELECT SEGMENT, 'RevenueAllAmt' AS RULE, v.VALUE, CAST(count(*) FILTER (WHERE RevenueAllAmt = v.VALUE) AS BIGINT) AS N_ROWS, CAST(count(*) FILTER (WHERE RevenueAllAmt = v.VALUE AND STATUS = 1) AS BIGINT) AS N_POSITIVE FROM flagged, (VALUES (0), (1)) v(VALUE) GROUP BY SEGMENT, v.VALUE
UNION ALL
SELECT SEGMENT, 'ScratchAllAmt2' AS RULE, v.VALUE, CAST(count(*) FILTER (WHERE ScratchAllAmt2 = v.VALUE) AS BIGINT) AS N_ROWS, CAST(count(*) FILTER (WHERE ScratchAllAmt2 = v.VALUE AND STATUS = 1) AS BIGINT) AS N_POSITIVE FROM flagged, (VALUES (0), (1)) v(VALUE) GROUP BY SEGMENT, v.VALUE
UNION ALL
SELECT SEGMENT, 'ScratchAllAmtSmall' AS RULE, v.VALUE, CAST(count(*) FILTER (WHERE ScratchAllAmtSmall = v.VALUE) AS BIGINT) AS N_ROWS, CAST(count(*) FILTER (WHERE ScratchAllAmtSmall = v.VALUE AND STATUS = 1) AS BIGINT) AS N_POSITIVE FROM flagged, (VALUES (0), (1)) v(VALUE) GROUP BY SEGMENT, v.VALUE
UNION ALL
SELECT SEGMENT, 'isRefundBigger' AS RULE, v.VALUE, CAST(count(*) FILTER (WHERE isRefundBigger = v.VALUE) AS BIGINT) AS N_ROWS, CAST(count(*) FILTER (WHERE isRefundBigger = v.VALUE AND STATUS = 1) AS BIGINT) AS N_POSITIVE FROM flagged, (VALUES (0), (1)) v(VALUE) GROUP BY SEGMENT, v.VALUE
UNION ALL
SELECT SEGMENT, 'revenueContinuous' AS RULE, v.VALUE, CAST(count(*) FILTER (WHERE revenueContinuous = v.VALUE) AS BIGINT) AS N_ROWS, CAST(count(*) FILTER (WHERE revenueContinuous = v.VALUE AND STATUS = 1) AS BIGINT) AS N_POSITIVE FROM flagged, (VALUES (0), (1)) v(VALUE) GROUP BY SEGMENT, v.VALUE
UNION ALL
SELECT SEGMENT, 'scratchContinuous' AS RULE, v.VALUE, CAST(count(*) FILTER (WHERE scratchContinuous = v.VALUE) AS BIGINT) AS N_ROWS, CAST(count(*) FILTER (WHERE scratchContinuous = v.VALUE AND STATUS = 1) AS BIGINT) AS N_POSITIVE FROM flagged, (VALUES (0), (1)) v(VALUE) GROUP BY SEGMENT, v.VALUE
UNION ALL
SELECT SEGMENT, 'revenueThreshold' AS RULE, v.VALUE, CAST(count(*) FILTER (WHERE revenueThreshold = v.VALUE) AS BIGINT) AS N_ROWS, CAST(count(*) FILTER (WHERE revenueThreshold = v.VALUE AND STATUS = 1) AS BIGINT) AS N_POSITIVE FROM flagged, (VALUES (0), (1)) v(VALUE) GROUP BY SEGMENT, v.VALUE
UNION ALL
SELECT SEGMENT, 'scratchThreshold' AS RULE, v.VALUE, CAST(count(*) FILTER (WHERE scratchThreshold = v.VALUE) AS BIGINT) AS N_ROWS, CAST(count(*) FILTER (WHERE scratchThreshold = v.VALUE AND STATUS = 1) AS BIGINT) AS N_POSITIVE FROM flagged, (VALUES (0), (1)) v(VALUE) GROUP BY SEGMENT, v.VALUE
UNION ALL
SELECT SEGMENT, 'ratioScratchVariance' AS RULE, v.VALUE, CAST(count(*) FILTER (WHERE ratioScratchVariance = v.VALUE) AS BIGINT) AS N_ROWS, CAST(count(*) FILTER (WHERE ratioScratchVariance = v.VALUE AND STATUS = 1) AS BIGINT) AS N_POSITIVE FROM flagged, (VALUES (0), (1)) v(VALUE) GROUP BY SEGMENT, v.VALUE
UNION ALL
SELECT SEGMENT, 'ratioRevenueVariance' AS RULE, v.VALUE, CAST(count(*) FILTER (WHERE ratioRevenueVariance = v.VALUE) AS BIGINT) AS N_ROWS, CAST(count(*) FILTER (WHERE ratioRevenueVariance = v.VALUE AND STATUS = 1) AS BIGINT) AS N_POSITIVE FROM flagged, (VALUES (0), (1)) v(VALUE) GROUP BY SEGMENT, v.VALUE
