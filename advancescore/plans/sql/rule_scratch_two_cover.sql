-- requires: subscriber_wide
SELECT ISDN, AMOUNT,
  CAST(CASE WHEN TOTAL_SCRATCH_VALUE_03 IS NULL OR TOTAL_SCRATCH_VALUE_02 IS NULL OR TOTAL_SCRATCH_VALUE_01 IS NULL OR AMOUNT IS NULL THEN NULL WHEN CAST(TOTAL_SCRATCH_VALUE_03 >= (AMOUNT * 2) * 1.1::DOUBLE AS INTEGER) + CAST(TOTAL_SCRATCH_VALUE_02 >= (AMOUNT * 2) * 1.1::DOUBLE AS INTEGER) + CAST(TOTAL_SCRATCH_VALUE_01 >= (AMOUNT * 2) * 1.1::DOUBLE AS INTEGER) >= 2 THEN 1 ELSE 0 END AS INTEGER) AS ScratchAllAmt2
FROM subscriber_wide
