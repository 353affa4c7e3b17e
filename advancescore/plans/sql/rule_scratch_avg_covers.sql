-- requires: subscriber_wide
SELECT ISDN, AMOUNT,
  CAST(CASE WHEN TOTAL_SCRATCH_VALUE_03 IS NULL OR TOTAL_SCRATCH_VALUE_02 IS NULL OR TOTAL_SCRATCH_VALUE_01 IS NULL OR AMOUNT IS NULL THEN NULL WHEN ((TOTAL_SCRATCH_VALUE_03 + TOTAL_SCRATCH_VALUE_02 + TOTAL_SCRATCH_VALUE_01) // 3) >= AMOUNT + (AMOUNT // 10) THEN 1 ELSE 0 END AS INTEGER) AS ScratchAvgAmt
FROM subscriber_wide
