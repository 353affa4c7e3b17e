WITH given AS (SELECT 'TOTAL_CALL_OG' AS measure, msisdn AS k, month::TIMESTAMP AS stamp, total_call_og AS v FROM call_usage
  UNION ALL SELECT 'TOTAL_DURATION_OG' AS measure, msisdn AS k, month::TIMESTAMP AS stamp, total_duration_og AS v FROM call_usage
  UNION ALL SELECT 'TOTAL_SCRATCH' AS measure, isdn AS k, month::TIMESTAMP AS stamp, total_scratch AS v FROM topups
  UNION ALL SELECT 'TOTAL_SCRATCH_VALUE' AS measure, isdn AS k, month::TIMESTAMP AS stamp, total_scratch_value AS v FROM topups
  UNION ALL SELECT 'REVENUE' AS measure, isdn AS k, DATE '2019-11-01'::TIMESTAMP AS stamp, revenue_201911 AS v FROM revenue_2019
  UNION ALL SELECT 'REVENUE' AS measure, isdn AS k, DATE '2019-12-01'::TIMESTAMP AS stamp, revenue_201912 AS v FROM revenue_2019
  UNION ALL SELECT 'REVENUE' AS measure, isdn AS k, DATE '2020-01-01'::TIMESTAMP AS stamp, revenue_202001 AS v FROM revenue_2020
  UNION ALL SELECT 'REVENUE' AS measure, isdn AS k, DATE '2020-02-01'::TIMESTAMP AS stamp, revenue_202002 AS v FROM revenue_2020
  UNION ALL SELECT 'LOAN' AS measure, isdn AS k, date_trunc::TIMESTAMP AS stamp, loan AS v FROM loan_history
  UNION ALL SELECT 'LOAN_MONEY' AS measure, isdn AS k, date_trunc::TIMESTAMP AS stamp, loan_money AS v FROM loan_history
  UNION ALL SELECT 'REFUND' AS measure, isdn AS k, date_trunc::TIMESTAMP AS stamp, refund AS v FROM loan_history
  UNION ALL SELECT 'REFUND_MONEY' AS measure, isdn AS k, date_trunc::TIMESTAMP AS stamp, refund_money AS v FROM loan_history),
people AS (SELECT DISTINCT k FROM given WHERE k IS NOT NULL),
months AS (SELECT unnest([DATE '2019-11-01', DATE '2019-12-01', DATE '2020-01-01', DATE '2020-02-01']) AS month),
summed AS (SELECT measure, k, stamp::DATE AS month, sum(v) AS v FROM given WHERE stamp = date_trunc('month', stamp) GROUP BY ALL),
complete AS (SELECT m.measure, months.month, people.k, coalesce(summed.v, 0)::BIGINT AS v FROM (SELECT DISTINCT measure FROM given) m, months, people
  LEFT JOIN summed ON summed.measure = m.measure AND summed.month = months.month AND summed.k = people.k),
pairs AS (SELECT measure, month, v, 1 AS side FROM complete UNION ALL SELECT measure, (month + INTERVAL 1 MONTH)::DATE, v, -1 FROM complete),
steps AS (SELECT measure, month, v, sum(side) AS change, sum(v) FILTER (WHERE side = 1) AS now, sum(v) FILTER (WHERE side = -1) AS before FROM pairs GROUP BY ALL),
running AS (SELECT *, abs(sum(change) OVER (PARTITION BY measure, month ORDER BY v)) AS apart FROM steps)
SELECT measure AS MEASURE, month AS MONTH, coalesce(sum(now), 0) / (SELECT count(*) FROM people)::DOUBLE AS MEAN, coalesce(sum(before), 0) / (SELECT count(*) FROM people)::DOUBLE AS PREVIOUS_MEAN,
  max(apart) / (SELECT count(*) FROM people)::DOUBLE AS DISTANCE
FROM running WHERE month BETWEEN DATE '2019-12-01' AND DATE '2020-02-01' GROUP BY measure, month
