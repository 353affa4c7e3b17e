WITH monthly AS (SELECT isdn, date_trunc('month', date_trunc)::DATE AS m, sum(coalesce(loan_money, 0))::BIGINT AS lent, sum(coalesce(refund_money, 0))::BIGINT AS repaid
  FROM loan_history WHERE isdn IS NOT NULL GROUP BY ALL),
final AS (SELECT isdn, list_reduce(list_prepend(0::BIGINT, list(lent - repaid ORDER BY m)), lambda balance, change: greatest(0, balance + change)) AS balance FROM monthly GROUP BY isdn),
remaining AS (SELECT a.m, a.lent, least(a.lent, greatest(0, balance - coalesce((SELECT sum(b.lent) FROM monthly b WHERE b.isdn = a.isdn AND b.m > a.m), 0))) AS remains
  FROM monthly a JOIN final USING (isdn))
SELECT m AS LENT_MONTH, CAST(date_diff('month', m, (SELECT max(m) FROM monthly)) AS INTEGER) AS AGE_MONTHS,
  sum(lent)::BIGINT AS LOAN_MONEY, sum(remains)::BIGINT AS OUTSTANDING, count(*) FILTER (WHERE remains > 0) AS DEBTORS FROM remaining GROUP BY m
