-- requires: rule_flags
SELECT ISDN, CAST(max(CASE
    WHEN (coalesce(revenueContinuous = 1, false) OR coalesce(scratchContinuous = 1, false))
      AND (coalesce(ratioScratchVariance = 1, false) OR coalesce(ratioRevenueVariance = 1, false))
    THEN greatest(0, (REVENUE_03 + REVENUE_02 + REVENUE_01) // 3 * 2 // 3,
      (TOTAL_SCRATCH_VALUE_03 + TOTAL_SCRATCH_VALUE_02 + TOTAL_SCRATCH_VALUE_01) // 3 // 2)
    ELSE 0 END) AS BIGINT) AS MAX_AMOUNT
FROM rule_flags WHERE ISDN IS NOT NULL GROUP BY ISDN
