SELECT 'call_usage' AS TABLE_NAME, CAST(count(DISTINCT msisdn) + max(CASE WHEN msisdn IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS DISTINCT_KEYS FROM call_usage
UNION ALL
SELECT 'topups' AS TABLE_NAME, CAST(count(DISTINCT isdn) + max(CASE WHEN isdn IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS DISTINCT_KEYS FROM topups
UNION ALL
SELECT 'revenue_2019' AS TABLE_NAME, CAST(count(DISTINCT isdn) + max(CASE WHEN isdn IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS DISTINCT_KEYS FROM revenue_2019
UNION ALL
SELECT 'revenue_2020' AS TABLE_NAME, CAST(count(DISTINCT isdn) + max(CASE WHEN isdn IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS DISTINCT_KEYS FROM revenue_2020
UNION ALL
SELECT 'loan_history' AS TABLE_NAME, CAST(count(DISTINCT isdn) + max(CASE WHEN isdn IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS DISTINCT_KEYS FROM loan_history
UNION ALL
SELECT 'loan_outcomes' AS TABLE_NAME, CAST(count(DISTINCT isdn) + max(CASE WHEN isdn IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS DISTINCT_KEYS FROM loan_outcomes
UNION ALL
SELECT 'subscriber_info' AS TABLE_NAME, CAST(count(DISTINCT isdn) + max(CASE WHEN isdn IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS DISTINCT_KEYS FROM subscriber_info
UNION ALL
SELECT 'label_history' AS TABLE_NAME, CAST(count(DISTINCT isdn) + max(CASE WHEN isdn IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS DISTINCT_KEYS FROM label_history
