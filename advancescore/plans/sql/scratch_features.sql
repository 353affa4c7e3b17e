-- requires: scratch_wide_two
SELECT ISDN, TOTAL_SCRATCH, TOTAL_SCRATCH_VALUE,
  CASE WHEN TOTAL_SCRATCH_VALUE IS NULL OR TOTAL_SCRATCH IS NULL THEN NULL WHEN TOTAL_SCRATCH_VALUE = 0 OR TOTAL_SCRATCH = 0 THEN 0.0::DOUBLE ELSE floor((TOTAL_SCRATCH_VALUE)::DOUBLE / (TOTAL_SCRATCH) * 100 + 0.5) / 100 END AS TOTAL_SCRATCH_VALUE_PER_TOTAL_SCRATCH,
  CAST(TOTAL_SCRATCH > 0 AS INTEGER) AS is_SCRATCH,
  TOTAL_SCRATCH_SUM, TOTAL_SCRATCH_VALUE_SUM,
  CASE WHEN TOTAL_SCRATCH_VALUE_SUM IS NULL OR TOTAL_SCRATCH_SUM IS NULL THEN NULL WHEN TOTAL_SCRATCH_VALUE_SUM = 0 OR TOTAL_SCRATCH_SUM = 0 THEN 0.0::DOUBLE ELSE floor((TOTAL_SCRATCH_VALUE_SUM)::DOUBLE / (TOTAL_SCRATCH_SUM) * 100 + 0.5) / 100 END AS TOTAL_SCRATCH_VALUE_SUM_PER_TOTAL_SCRATCH_SUM,
  CAST(TOTAL_SCRATCH_SUM > 0 AS INTEGER) AS is_SCRATCH_SUM,
  floor((TOTAL_SCRATCH_01 + TOTAL_SCRATCH)::DOUBLE / 2 * 100 + 0.5) / 100 AS TOTAL_SCRATCH_AVG, floor((TOTAL_SCRATCH_VALUE_01 + TOTAL_SCRATCH_VALUE)::DOUBLE / 2 * 100 + 0.5) / 100 AS TOTAL_SCRATCH_VALUE_AVG
FROM (SELECT *, TOTAL_SCRATCH_01 + TOTAL_SCRATCH AS TOTAL_SCRATCH_SUM, TOTAL_SCRATCH_VALUE_01 + TOTAL_SCRATCH_VALUE AS TOTAL_SCRATCH_VALUE_SUM FROM scratch_wide_two)
