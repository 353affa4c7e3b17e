-- requires: subscriber_wide
SELECT ISDN, AMOUNT,
  CAST(CASE WHEN REVENUE_03 IS NULL OR REVENUE_02 IS NULL OR REVENUE_01 IS NULL OR AMOUNT IS NULL THEN NULL WHEN REVENUE_03 >= (AMOUNT * 1) * 1.1::DOUBLE AND REVENUE_02 >= (AMOUNT * 1) * 1.1::DOUBLE AND REVENUE_01 >= (AMOUNT * 1) * 1.1::DOUBLE THEN 1 ELSE 0 END AS INTEGER) AS RevenueAllAmt
FROM subscriber_wide
