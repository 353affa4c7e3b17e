SELECT msisdn AS ISDN,
  CAST(coalesce(sum(CASE WHEN month = DATE '2020-02-01' THEN total_call_og END), 0) AS BIGINT) AS TOTAL_CALL_OG,
  CAST(coalesce(sum(CASE WHEN month = DATE '2020-02-01' THEN total_duration_og END), 0) AS BIGINT) AS TOTAL_DURATION_OG,
  CAST(coalesce(sum(CASE WHEN month = DATE '2020-01-01' THEN total_call_og END), 0) AS BIGINT) AS TOTAL_CALL_OG_01,
  CAST(coalesce(sum(CASE WHEN month = DATE '2020-01-01' THEN total_duration_og END), 0) AS BIGINT) AS TOTAL_DURATION_OG_01
FROM call_usage
WHERE month IN (DATE '2020-02-01', DATE '2020-01-01')
GROUP BY msisdn
