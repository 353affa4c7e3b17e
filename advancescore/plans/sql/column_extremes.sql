-- requires: attach_labels
SELECT min(TOTAL_SCRATCH_VALUE) AS MIN_TOTAL_SCRATCH_VALUE, max(TOTAL_SCRATCH_VALUE) AS MAX_TOTAL_SCRATCH_VALUE, min(TOTAL_SCRATCH_VALUE_SUM) AS MIN_TOTAL_SCRATCH_VALUE_SUM, max(TOTAL_SCRATCH_VALUE_SUM) AS MAX_TOTAL_SCRATCH_VALUE_SUM, max(AMT) AS MAX_AMT, count(ISDN) AS ISDN_COUNT FROM attach_labels
