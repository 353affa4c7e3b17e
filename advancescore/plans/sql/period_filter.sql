SELECT * FROM loan_history WHERE date_trunc = TIMESTAMP '2019-12-01 00:00:00'
