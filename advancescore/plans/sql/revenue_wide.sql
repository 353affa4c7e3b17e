SELECT coalesce(a.isdn, b.isdn) AS ISDN,
  CAST(coalesce(a.revenue_201912, 0) AS BIGINT) AS REVENUE_02,
  CAST(coalesce(a.revenue_201911, 0) AS BIGINT) AS REVENUE_03,
  CAST(coalesce(b.revenue_202001, 0) AS BIGINT) AS REVENUE_01
FROM revenue_2019 a FULL OUTER JOIN revenue_2020 b ON a.isdn = b.isdn
