-- requires: call_wide_two
SELECT ISDN, TOTAL_CALL_OG, TOTAL_DURATION_OG, TOTAL_CALL_OG_01 + TOTAL_CALL_OG AS TOTAL_CALL_OG_SUM, TOTAL_DURATION_OG_01 + TOTAL_DURATION_OG AS TOTAL_DURATION_OG_SUM, floor((TOTAL_CALL_OG_01 + TOTAL_CALL_OG)::DOUBLE / 2 * 100 + 0.5) / 100 AS TOTAL_CALL_OG_AVG, floor((TOTAL_DURATION_OG_01 + TOTAL_DURATION_OG)::DOUBLE / 2 * 100 + 0.5) / 100 AS TOTAL_DURATION_OG_AVG FROM call_wide_two
