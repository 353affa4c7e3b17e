-- requires: rule_flags
WITH multiples AS (SELECT CAST(unnest([1.0, 1.5, 2.0, 2.5, 3.0]) AS DOUBLE) AS m),
passing AS (SELECT f.*, r.m AS REVENUE_MULTIPLE, s.m AS SCRATCH_MULTIPLE,
    (coalesce(revenueContinuous = 1, false) OR coalesce(scratchContinuous = 1, false))
    AND (coalesce((REVENUE_03 + REVENUE_02 + REVENUE_01) // 3 >= AMOUNT * r.m, false)
      OR coalesce((TOTAL_SCRATCH_VALUE_03 + TOTAL_SCRATCH_VALUE_02 + TOTAL_SCRATCH_VALUE_01) // 3 >= AMOUNT * s.m, false))
    AND (coalesce(ratioScratchVariance = 1, false) OR coalesce(ratioRevenueVariance = 1, false)) AS passes
  FROM rule_flags f, multiples r, multiples s)
SELECT SEGMENT, REVENUE_MULTIPLE, SCRATCH_MULTIPLE, count(*) FILTER (WHERE passes) AS ELIGIBLE,
  count(*) FILTER (WHERE passes AND STATUS = 1) AS POSITIVE, count(*) FILTER (WHERE passes AND AMOUNT > 0) AS REQUESTS
FROM passing GROUP BY SEGMENT, REVENUE_MULTIPLE, SCRATCH_MULTIPLE
