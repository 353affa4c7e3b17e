SELECT isdn AS ISDN,
  CAST(coalesce(sum(CASE WHEN month = DATE '2019-11-01' THEN total_scratch END), 0) AS BIGINT) AS TOTAL_SCRATCH_03,
  CAST(coalesce(sum(CASE WHEN month = DATE '2019-11-01' THEN total_scratch_value END), 0) AS BIGINT) AS TOTAL_SCRATCH_VALUE_03,
  CAST(coalesce(sum(CASE WHEN month = DATE '2019-12-01' THEN total_scratch END), 0) AS BIGINT) AS TOTAL_SCRATCH_02,
  CAST(coalesce(sum(CASE WHEN month = DATE '2019-12-01' THEN total_scratch_value END), 0) AS BIGINT) AS TOTAL_SCRATCH_VALUE_02,
  CAST(coalesce(sum(CASE WHEN month = DATE '2020-01-01' THEN total_scratch END), 0) AS BIGINT) AS TOTAL_SCRATCH_01,
  CAST(coalesce(sum(CASE WHEN month = DATE '2020-01-01' THEN total_scratch_value END), 0) AS BIGINT) AS TOTAL_SCRATCH_VALUE_01
FROM topups
WHERE month IN (DATE '2019-11-01', DATE '2019-12-01', DATE '2020-01-01')
GROUP BY isdn
