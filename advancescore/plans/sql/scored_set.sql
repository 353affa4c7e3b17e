SELECT o.isdn AS ISDN, o.status AS label, coalesce(r.rev, 0)::DOUBLE / o.amount AS score,
  CASE WHEN coalesce(r.rev, 0)::DOUBLE / o.amount >= 1 THEN 1 ELSE 0 END AS prediction
FROM loan_outcomes o LEFT JOIN (SELECT isdn, sum(revenue_202001) AS rev FROM revenue_2020 GROUP BY isdn) r ON o.isdn = r.isdn
WHERE o.isdn IS NOT NULL AND o.status IN (0, 1) AND o.amount > 0
