WITH months AS (SELECT *, CAST(date_trunc('month', "date_trunc") AS DATE) AS month FROM loan_history),
firsts AS (SELECT isdn, min(month) AS vintage FROM months WHERE loan > 0 AND isdn IS NOT NULL GROUP BY isdn),
grouped AS (SELECT f.vintage AS VINTAGE, CAST(datediff('month', f.vintage, m.month) AS INTEGER) AS MONTHS_SINCE,
    count(DISTINCT m.isdn) AS SUBSCRIBERS, coalesce(sum(m.loan_money), 0) AS lent, coalesce(sum(m.refund_money), 0) AS repaid
  FROM months m LEFT JOIN firsts f ON m.isdn = f.isdn GROUP BY ALL)
SELECT VINTAGE, MONTHS_SINCE, SUBSCRIBERS, CAST(lent AS BIGINT) AS LOAN_MONEY, CAST(repaid AS BIGINT) AS REFUND_MONEY,
  (SELECT CAST(sum(b.repaid) AS DOUBLE) / nullif(CAST(sum(b.lent) AS DOUBLE), 0) FROM grouped b
   WHERE b.VINTAGE IS NOT DISTINCT FROM a.VINTAGE AND (b.MONTHS_SINCE <= a.MONTHS_SINCE OR a.MONTHS_SINCE IS NULL)) AS REPAID_SHARE
FROM grouped a
