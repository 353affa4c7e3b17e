-- requires: subscriber_wide
SELECT ISDN, AMOUNT,
  CAST(CASE WHEN TOTAL_SCRATCH_VALUE_03 IS NULL OR TOTAL_SCRATCH_VALUE_02 IS NULL OR TOTAL_SCRATCH_VALUE_01 IS NULL THEN NULL WHEN TOTAL_SCRATCH_VALUE_01 >= ((TOTAL_SCRATCH_VALUE_03 + TOTAL_SCRATCH_VALUE_02 + TOTAL_SCRATCH_VALUE_01) // 3) * 0.8::DOUBLE THEN 1 ELSE 0 END AS INTEGER) AS ratioScratchVariance,
  CAST(CASE WHEN REVENUE_03 IS NULL OR REVENUE_02 IS NULL OR REVENUE_01 IS NULL THEN NULL WHEN REVENUE_01 >= ((REVENUE_03 + REVENUE_02 + REVENUE_01) // 3) * 0.8::DOUBLE THEN 1 ELSE 0 END AS INTEGER) AS ratioRevenueVariance
FROM subscriber_wide
