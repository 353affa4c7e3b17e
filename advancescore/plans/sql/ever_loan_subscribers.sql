-- requires: subscriber_wide
SELECT * FROM subscriber_wide WHERE LOAN_01 > 0 OR LOAN_02 > 0 OR LOAN_03 > 0
