SELECT isdn AS ISDN, date_trunc AS DATE_TRUNC, CAST(loan > 0 AS INTEGER) AS is_LOAN, CAST(refund > 0 AS INTEGER) AS is_REFUND FROM loan_history
