-- requires: subscriber_wide
SELECT 'call_wide' AS TABLE_NAME, count(*) AS ROW_COUNT FROM call_wide
UNION ALL SELECT 'loan_refund_wide', count(*) FROM loan_refund_wide
UNION ALL SELECT 'revenue_wide', count(*) FROM revenue_wide
UNION ALL SELECT 'scratch_wide', count(*) FROM scratch_wide
UNION ALL SELECT 'loan_outcomes', count(*) FROM loan_outcomes
UNION ALL SELECT 'subscriber_info', count(*) FROM subscriber_info
UNION ALL SELECT 'subscriber_wide', count(*) FROM subscriber_wide
