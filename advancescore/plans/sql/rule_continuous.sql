-- requires: subscriber_wide
SELECT ISDN, AMOUNT,
  CAST(CASE WHEN REVENUE_01 IS NULL OR REVENUE_02 IS NULL THEN NULL WHEN REVENUE_01 > 0 AND REVENUE_02 > 0 THEN 1 ELSE 0 END AS INTEGER) AS revenueContinuous,
  CAST(CASE WHEN TOTAL_SCRATCH_01 IS NULL OR TOTAL_SCRATCH_02 IS NULL THEN NULL WHEN TOTAL_SCRATCH_01 > 0 AND TOTAL_SCRATCH_02 > 0 THEN 1 ELSE 0 END AS INTEGER) AS scratchContinuous
FROM subscriber_wide
