-- requires: subscriber_wide
SELECT ISDN, AMOUNT, REVENUE_03 + REVENUE_02 + REVENUE_01 AS REVENUE_SUM, TOTAL_SCRATCH_VALUE_03 + TOTAL_SCRATCH_VALUE_02 + TOTAL_SCRATCH_VALUE_01 AS TOTAL_SCRATCH_VALUE_SUM FROM subscriber_wide
