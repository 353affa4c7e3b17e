-- requires: call_wide, loan_refund_wide, revenue_wide, scratch_wide
WITH j1 AS (SELECT coalesce(a.ISDN, b.ISDN) AS ISDN, a.* EXCLUDE (ISDN), b.* EXCLUDE (ISDN)
  FROM call_wide a FULL OUTER JOIN loan_refund_wide b ON a.ISDN = b.ISDN),
j2 AS (SELECT coalesce(a.ISDN, b.ISDN) AS ISDN, a.* EXCLUDE (ISDN), b.* EXCLUDE (ISDN)
  FROM j1 a FULL OUTER JOIN revenue_wide b ON a.ISDN = b.ISDN)
SELECT coalesce(a.ISDN, b.ISDN) AS ISDN, a.* EXCLUDE (ISDN), b.* EXCLUDE (ISDN)
  FROM j2 a FULL OUTER JOIN scratch_wide b ON a.ISDN = b.ISDN
