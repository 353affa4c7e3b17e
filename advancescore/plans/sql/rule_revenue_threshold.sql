-- requires: subscriber_wide
SELECT ISDN, AMOUNT,
  CAST(CASE WHEN REVENUE_03 IS NULL OR REVENUE_02 IS NULL OR REVENUE_01 IS NULL OR AMOUNT IS NULL THEN NULL WHEN ((REVENUE_03 + REVENUE_02 + REVENUE_01) // 3) >= AMOUNT * 1.5::DOUBLE THEN 1 ELSE 0 END AS INTEGER) AS revenueThreshold
FROM subscriber_wide
