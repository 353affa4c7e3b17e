SELECT o.isdn AS ISDN, i.sex AS SEX, i.sub_age AS SUB_AGE, o.amount AS AMOUNT, i.month_active AS MONTH_ACTIVE,
  coalesce(t.top, 0)::DOUBLE / 3 AS AMOUNT_TOPUP_AVG_MONTH,
  CAST(coalesce(t.months, 0) AS BIGINT) AS AMOUNT_TOPUP_MONTH_CHECK,
  CAST(coalesce(r20.r01, 0) AS BIGINT) AS ARPU_EACH_MONTH,
  (coalesce(r19.r, 0) + coalesce(r20.r01, 0))::DOUBLE / 3 AS ARPU_AVG,
  o.status AS STATUS
FROM loan_outcomes o
JOIN subscriber_info i ON o.isdn = i.isdn
LEFT JOIN (SELECT isdn, sum(total_scratch_value) AS top, count(DISTINCT month) AS months FROM topups
           WHERE month IN (DATE '2019-11-01', DATE '2019-12-01', DATE '2020-01-01') GROUP BY isdn) t ON o.isdn = t.isdn
LEFT JOIN (SELECT isdn, sum(revenue_202001) AS r01 FROM revenue_2020 GROUP BY isdn) r20 ON o.isdn = r20.isdn
LEFT JOIN (SELECT isdn, sum(coalesce(revenue_201911, 0) + coalesce(revenue_201912, 0)) AS r FROM revenue_2019 GROUP BY isdn) r19
  ON o.isdn = r19.isdn
WHERE o.isdn IS NOT NULL AND o.amount IS NOT NULL AND o.status IS NOT NULL
