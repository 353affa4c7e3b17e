-- requires: call_features, scratch_features, loan_refund_features
WITH j1 AS (SELECT coalesce(a.ISDN, b.ISDN) AS ISDN, a.* EXCLUDE (ISDN), b.* EXCLUDE (ISDN)
  FROM call_features a FULL OUTER JOIN scratch_features b ON a.ISDN = b.ISDN)
SELECT coalesce(a.ISDN, b.ISDN) AS ISDN, a.* EXCLUDE (ISDN), b.* EXCLUDE (ISDN)
  FROM j1 a FULL OUTER JOIN loan_refund_features b ON a.ISDN = b.ISDN
