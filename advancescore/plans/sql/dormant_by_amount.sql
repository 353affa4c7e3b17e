-- requires: attach_labels
SELECT AMT, count(ISDN) AS ISDN_COUNT FROM attach_labels WHERE LOAN_SUM = 0 AND LABEL = 0 AND TOTAL_SCRATCH_VALUE_SUM = 0 GROUP BY AMT
