-- requires: subscriber_wide
SELECT ISDN, AMOUNT,
  CAST(CASE WHEN REVENUE_03 IS NULL OR REVENUE_02 IS NULL OR REVENUE_01 IS NULL THEN NULL WHEN REVENUE_03 >= 55000 OR REVENUE_02 >= 55000 OR REVENUE_01 >= 55000 THEN 1 ELSE 0 END AS INTEGER) AS REVENUE_CHECK
FROM subscriber_wide
