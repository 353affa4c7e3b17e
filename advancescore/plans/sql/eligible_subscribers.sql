-- requires: rule_flags
SELECT * FROM rule_flags
WHERE (coalesce(revenueContinuous = 1, false) OR coalesce(scratchContinuous = 1, false)) AND (coalesce(revenueThreshold = 1, false) OR coalesce(scratchThreshold = 1, false)) AND (coalesce(ratioScratchVariance = 1, false) OR coalesce(ratioRevenueVariance = 1, false))
