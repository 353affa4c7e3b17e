SELECT 'call_usage' AS TABLE_NAME,
  (SELECT count(*) FROM call_usage) AS ROWS,
  (SELECT count(*) FROM call_usage WHERE msisdn IS NULL) AS NULL_KEY_ROWS,
  (SELECT count(DISTINCT msisdn) FROM call_usage) AS DISTINCT_KEYS,
  (SELECT count(*) FROM (SELECT msisdn FROM call_usage WHERE msisdn IS NOT NULL GROUP BY msisdn HAVING count(*) > 1)) AS REPEATED_KEYS,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM call_usage WHERE msisdn IS NOT NULL GROUP BY msisdn)) AS MAX_ROWS_PER_KEY,
  (SELECT count(*) FROM call_usage) - (SELECT count(*) FROM (SELECT DISTINCT * FROM call_usage)) AS REPEATED_ROWS
UNION ALL
SELECT 'topups' AS TABLE_NAME,
  (SELECT count(*) FROM topups) AS ROWS,
  (SELECT count(*) FROM topups WHERE isdn IS NULL) AS NULL_KEY_ROWS,
  (SELECT count(DISTINCT isdn) FROM topups) AS DISTINCT_KEYS,
  (SELECT count(*) FROM (SELECT isdn FROM topups WHERE isdn IS NOT NULL GROUP BY isdn HAVING count(*) > 1)) AS REPEATED_KEYS,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM topups WHERE isdn IS NOT NULL GROUP BY isdn)) AS MAX_ROWS_PER_KEY,
  (SELECT count(*) FROM topups) - (SELECT count(*) FROM (SELECT DISTINCT * FROM topups)) AS REPEATED_ROWS
UNION ALL
SELECT 'revenue_2019' AS TABLE_NAME,
  (SELECT count(*) FROM revenue_2019) AS ROWS,
  (SELECT count(*) FROM revenue_2019 WHERE isdn IS NULL) AS NULL_KEY_ROWS,
  (SELECT count(DISTINCT isdn) FROM revenue_2019) AS DISTINCT_KEYS,
  (SELECT count(*) FROM (SELECT isdn FROM revenue_2019 WHERE isdn IS NOT NULL GROUP BY isdn HAVING count(*) > 1)) AS REPEATED_KEYS,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM revenue_2019 WHERE isdn IS NOT NULL GROUP BY isdn)) AS MAX_ROWS_PER_KEY,
  (SELECT count(*) FROM revenue_2019) - (SELECT count(*) FROM (SELECT DISTINCT * FROM revenue_2019)) AS REPEATED_ROWS
UNION ALL
SELECT 'revenue_2020' AS TABLE_NAME,
  (SELECT count(*) FROM revenue_2020) AS ROWS,
  (SELECT count(*) FROM revenue_2020 WHERE isdn IS NULL) AS NULL_KEY_ROWS,
  (SELECT count(DISTINCT isdn) FROM revenue_2020) AS DISTINCT_KEYS,
  (SELECT count(*) FROM (SELECT isdn FROM revenue_2020 WHERE isdn IS NOT NULL GROUP BY isdn HAVING count(*) > 1)) AS REPEATED_KEYS,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM revenue_2020 WHERE isdn IS NOT NULL GROUP BY isdn)) AS MAX_ROWS_PER_KEY,
  (SELECT count(*) FROM revenue_2020) - (SELECT count(*) FROM (SELECT DISTINCT * FROM revenue_2020)) AS REPEATED_ROWS
UNION ALL
SELECT 'loan_history' AS TABLE_NAME,
  (SELECT count(*) FROM loan_history) AS ROWS,
  (SELECT count(*) FROM loan_history WHERE isdn IS NULL) AS NULL_KEY_ROWS,
  (SELECT count(DISTINCT isdn) FROM loan_history) AS DISTINCT_KEYS,
  (SELECT count(*) FROM (SELECT isdn FROM loan_history WHERE isdn IS NOT NULL GROUP BY isdn HAVING count(*) > 1)) AS REPEATED_KEYS,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM loan_history WHERE isdn IS NOT NULL GROUP BY isdn)) AS MAX_ROWS_PER_KEY,
  (SELECT count(*) FROM loan_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_history)) AS REPEATED_ROWS
UNION ALL
SELECT 'loan_outcomes' AS TABLE_NAME,
  (SELECT count(*) FROM loan_outcomes) AS ROWS,
  (SELECT count(*) FROM loan_outcomes WHERE isdn IS NULL) AS NULL_KEY_ROWS,
  (SELECT count(DISTINCT isdn) FROM loan_outcomes) AS DISTINCT_KEYS,
  (SELECT count(*) FROM (SELECT isdn FROM loan_outcomes WHERE isdn IS NOT NULL GROUP BY isdn HAVING count(*) > 1)) AS REPEATED_KEYS,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM loan_outcomes WHERE isdn IS NOT NULL GROUP BY isdn)) AS MAX_ROWS_PER_KEY,
  (SELECT count(*) FROM loan_outcomes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM loan_outcomes)) AS REPEATED_ROWS
UNION ALL
SELECT 'subscriber_info' AS TABLE_NAME,
  (SELECT count(*) FROM subscriber_info) AS ROWS,
  (SELECT count(*) FROM subscriber_info WHERE isdn IS NULL) AS NULL_KEY_ROWS,
  (SELECT count(DISTINCT isdn) FROM subscriber_info) AS DISTINCT_KEYS,
  (SELECT count(*) FROM (SELECT isdn FROM subscriber_info WHERE isdn IS NOT NULL GROUP BY isdn HAVING count(*) > 1)) AS REPEATED_KEYS,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM subscriber_info WHERE isdn IS NOT NULL GROUP BY isdn)) AS MAX_ROWS_PER_KEY,
  (SELECT count(*) FROM subscriber_info) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriber_info)) AS REPEATED_ROWS
UNION ALL
SELECT 'label_history' AS TABLE_NAME,
  (SELECT count(*) FROM label_history) AS ROWS,
  (SELECT count(*) FROM label_history WHERE isdn IS NULL) AS NULL_KEY_ROWS,
  (SELECT count(DISTINCT isdn) FROM label_history) AS DISTINCT_KEYS,
  (SELECT count(*) FROM (SELECT isdn FROM label_history WHERE isdn IS NOT NULL GROUP BY isdn HAVING count(*) > 1)) AS REPEATED_KEYS,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM label_history WHERE isdn IS NOT NULL GROUP BY isdn)) AS MAX_ROWS_PER_KEY,
  (SELECT count(*) FROM label_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM label_history)) AS REPEATED_ROWS
