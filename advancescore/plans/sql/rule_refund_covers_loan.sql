-- requires: subscriber_wide
SELECT ISDN, AMOUNT,
  CAST(CASE WHEN LOAN_03 IS NULL OR LOAN_02 IS NULL OR LOAN_01 IS NULL OR REFUND_03 IS NULL OR REFUND_02 IS NULL OR REFUND_01 IS NULL THEN NULL WHEN LOAN_01 <= REFUND_01 AND LOAN_02 <= REFUND_02 AND LOAN_03 <= REFUND_03 THEN 1 ELSE 0 END AS INTEGER) AS isRefundBigger
FROM subscriber_wide
