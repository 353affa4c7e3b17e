-- requires: rule_flags
SELECT SEGMENT,
  CAST(count(*) FILTER (WHERE (coalesce(revenueContinuous = 1, false) OR coalesce(scratchContinuous = 1, false)) AND (coalesce(revenueThreshold = 1, false) OR coalesce(scratchThreshold = 1, false)) AND (coalesce(ratioScratchVariance = 1, false) OR coalesce(ratioRevenueVariance = 1, false))) AS BIGINT) AS ELIGIBLE,
  CAST(count(*) FILTER (WHERE ((coalesce(revenueContinuous = 1, false) OR coalesce(scratchContinuous = 1, false)) AND (coalesce(revenueThreshold = 1, false) OR coalesce(scratchThreshold = 1, false)) AND (coalesce(ratioScratchVariance = 1, false) OR coalesce(ratioRevenueVariance = 1, false))) AND STATUS = 1) AS BIGINT) AS POSITIVE
FROM rule_flags GROUP BY SEGMENT
