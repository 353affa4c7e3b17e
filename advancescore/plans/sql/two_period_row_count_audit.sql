-- requires: call_features, scratch_features, loan_refund_features, two_period_features, attach_labels
SELECT 'call_features' AS TABLE_NAME, count(*) AS ROW_COUNT FROM call_features
UNION ALL SELECT 'scratch_features', count(*) FROM scratch_features
UNION ALL SELECT 'loan_refund_features', count(*) FROM loan_refund_features
UNION ALL SELECT 'two_period_features', count(*) FROM two_period_features
UNION ALL SELECT 'label_history', count(*) FROM label_history
UNION ALL SELECT 'attach_labels', count(*) FROM attach_labels
