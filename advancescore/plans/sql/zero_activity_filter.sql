-- requires: subscriber_wide
SELECT * FROM subscriber_wide WHERE LOAN_01 = 0 AND LOAN_02 = 0 AND LOAN_03 = 0
