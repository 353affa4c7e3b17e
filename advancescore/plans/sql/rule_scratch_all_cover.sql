-- requires: subscriber_wide
SELECT ISDN, AMOUNT,
  CAST(CASE WHEN TOTAL_SCRATCH_VALUE_03 IS NULL OR TOTAL_SCRATCH_VALUE_02 IS NULL OR TOTAL_SCRATCH_VALUE_01 IS NULL OR AMOUNT IS NULL THEN NULL WHEN TOTAL_SCRATCH_VALUE_03 >= (AMOUNT * 2) * 1.1::DOUBLE AND TOTAL_SCRATCH_VALUE_02 >= (AMOUNT * 2) * 1.1::DOUBLE AND TOTAL_SCRATCH_VALUE_01 >= (AMOUNT * 2) * 1.1::DOUBLE THEN 1 ELSE 0 END AS INTEGER) AS ScratchAllAmt
FROM subscriber_wide
