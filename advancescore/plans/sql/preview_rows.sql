-- requires: attach_labels
SELECT * FROM attach_labels WHERE AMT = 0 ORDER BY ISDN ASC NULLS FIRST, TOTAL_CALL_OG ASC NULLS FIRST, TOTAL_DURATION_OG ASC NULLS FIRST, TOTAL_CALL_OG_SUM ASC NULLS FIRST, TOTAL_DURATION_OG_SUM ASC NULLS FIRST, TOTAL_CALL_OG_AVG ASC NULLS FIRST, TOTAL_DURATION_OG_AVG ASC NULLS FIRST, TOTAL_SCRATCH ASC NULLS FIRST, TOTAL_SCRATCH_VALUE ASC NULLS FIRST, TOTAL_SCRATCH_VALUE_PER_TOTAL_SCRATCH ASC NULLS FIRST, is_SCRATCH ASC NULLS FIRST, TOTAL_SCRATCH_SUM ASC NULLS FIRST, TOTAL_SCRATCH_VALUE_SUM ASC NULLS FIRST, TOTAL_SCRATCH_VALUE_SUM_PER_TOTAL_SCRATCH_SUM ASC NULLS FIRST, is_SCRATCH_SUM ASC NULLS FIRST, TOTAL_SCRATCH_AVG ASC NULLS FIRST, TOTAL_SCRATCH_VALUE_AVG ASC NULLS FIRST, LOAN ASC NULLS FIRST, LOAN_MONEY ASC NULLS FIRST, REFUND ASC NULLS FIRST, REFUND_MONEY ASC NULLS FIRST, LOAN_MONEY_PER_LOAN ASC NULLS FIRST, REFUND_MONEY_PER_REFUND ASC NULLS FIRST, REFUND_MONEY_PER_LOAN_MONEY ASC NULLS FIRST, REFUND_PER_LOAN ASC NULLS FIRST, is_REFUND ASC NULLS FIRST, is_LOAN ASC NULLS FIRST, LOAN_SUM ASC NULLS FIRST, LOAN_MONEY_SUM ASC NULLS FIRST, REFUND_SUM ASC NULLS FIRST, REFUND_MONEY_SUM ASC NULLS FIRST, LOAN_MONEY_SUM_PER_LOAN_SUM ASC NULLS FIRST, REFUND_MONEY_SUM_PER_REFUND_SUM ASC NULLS FIRST, REFUND_MONEY_SUM_PER_LOAN_MONEY_SUM ASC NULLS FIRST, REFUND_SUM_PER_LOAN_SUM ASC NULLS FIRST, is_REFUND_SUM ASC NULLS FIRST, is_LOAN_SUM ASC NULLS FIRST, LOAN_AVG ASC NULLS FIRST, LOAN_MONEY_AVG ASC NULLS FIRST, REFUND_AVG ASC NULLS FIRST, REFUND_MONEY_AVG ASC NULLS FIRST, LABEL ASC NULLS FIRST, AMT ASC NULLS FIRST LIMIT 20
