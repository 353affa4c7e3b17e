SELECT isdn AS ISDN, date_trunc AS DATE_TRUNC, loan AS LOAN, loan_money AS LOAN_MONEY, refund AS REFUND, refund_money AS REFUND_MONEY FROM loan_history
