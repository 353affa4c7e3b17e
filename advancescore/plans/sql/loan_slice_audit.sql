-- requires: loan_refund_wide
SELECT '2019-11-01 00:00:00' AS SLICE, count(*) FILTER (WHERE date_trunc = TIMESTAMP '2019-11-01 00:00:00') AS ROW_COUNT FROM loan_history
UNION ALL SELECT '2019-12-01 00:00:00', count(*) FILTER (WHERE date_trunc = TIMESTAMP '2019-12-01 00:00:00') FROM loan_history
UNION ALL SELECT '2020-01-01 00:00:00', count(*) FILTER (WHERE date_trunc = TIMESTAMP '2020-01-01 00:00:00') FROM loan_history
UNION ALL SELECT 'loan_refund_wide', count(*) FROM loan_refund_wide
