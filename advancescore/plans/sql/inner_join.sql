-- requires: two_period_features
SELECT a.*, b.label AS LABEL, b.amt AS AMT FROM two_period_features a JOIN label_history b ON a.ISDN = b.isdn
