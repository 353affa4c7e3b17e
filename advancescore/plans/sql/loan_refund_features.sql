-- requires: loan_wide_two
SELECT ISDN, LOAN, LOAN_MONEY, REFUND, REFUND_MONEY,
  CASE WHEN LOAN_MONEY IS NULL OR LOAN IS NULL THEN NULL WHEN LOAN_MONEY = 0 OR LOAN = 0 THEN 0.0::DOUBLE ELSE floor((LOAN_MONEY)::DOUBLE / (LOAN) * 100 + 0.5) / 100 END AS LOAN_MONEY_PER_LOAN, CASE WHEN REFUND_MONEY IS NULL OR REFUND IS NULL THEN NULL WHEN REFUND_MONEY = 0 OR REFUND = 0 THEN 0.0::DOUBLE ELSE floor((REFUND_MONEY)::DOUBLE / (REFUND) * 100 + 0.5) / 100 END AS REFUND_MONEY_PER_REFUND, CASE WHEN REFUND_MONEY IS NULL OR LOAN_MONEY IS NULL THEN NULL WHEN REFUND_MONEY = 0 OR LOAN_MONEY = 0 THEN 0.0::DOUBLE ELSE floor((REFUND_MONEY)::DOUBLE / (LOAN_MONEY) * 100 + 0.5) / 100 END AS REFUND_MONEY_PER_LOAN_MONEY, CASE WHEN REFUND IS NULL OR LOAN IS NULL THEN NULL WHEN REFUND = 0 OR LOAN = 0 THEN 0.0::DOUBLE ELSE floor((REFUND)::DOUBLE / (LOAN) * 100 + 0.5) / 100 END AS REFUND_PER_LOAN,
  CAST(REFUND > 0 AS INTEGER) AS is_REFUND, CAST(LOAN > 0 AS INTEGER) AS is_LOAN,
  LOAN_SUM, LOAN_MONEY_SUM, REFUND_SUM, REFUND_MONEY_SUM,
  CASE WHEN LOAN_MONEY_SUM IS NULL OR LOAN_SUM IS NULL THEN NULL WHEN LOAN_MONEY_SUM = 0 OR LOAN_SUM = 0 THEN 0.0::DOUBLE ELSE floor((LOAN_MONEY_SUM)::DOUBLE / (LOAN_SUM) * 100 + 0.5) / 100 END AS LOAN_MONEY_SUM_PER_LOAN_SUM, CASE WHEN REFUND_MONEY_SUM IS NULL OR REFUND_SUM IS NULL THEN NULL WHEN REFUND_MONEY_SUM = 0 OR REFUND_SUM = 0 THEN 0.0::DOUBLE ELSE floor((REFUND_MONEY_SUM)::DOUBLE / (REFUND_SUM) * 100 + 0.5) / 100 END AS REFUND_MONEY_SUM_PER_REFUND_SUM, CASE WHEN REFUND_MONEY_SUM IS NULL OR LOAN_MONEY_SUM IS NULL THEN NULL WHEN REFUND_MONEY_SUM = 0 OR LOAN_MONEY_SUM = 0 THEN 0.0::DOUBLE ELSE floor((REFUND_MONEY_SUM)::DOUBLE / (LOAN_MONEY_SUM) * 100 + 0.5) / 100 END AS REFUND_MONEY_SUM_PER_LOAN_MONEY_SUM, CASE WHEN REFUND_SUM IS NULL OR LOAN_SUM IS NULL THEN NULL WHEN REFUND_SUM = 0 OR LOAN_SUM = 0 THEN 0.0::DOUBLE ELSE floor((REFUND_SUM)::DOUBLE / (LOAN_SUM) * 100 + 0.5) / 100 END AS REFUND_SUM_PER_LOAN_SUM,
  CAST(REFUND_SUM > 0 AS INTEGER) AS is_REFUND_SUM, CAST(LOAN_SUM > 0 AS INTEGER) AS is_LOAN_SUM,
  floor((LOAN_01 + LOAN)::DOUBLE / 2 * 100 + 0.5) / 100 AS LOAN_AVG, floor((LOAN_MONEY_01 + LOAN_MONEY)::DOUBLE / 2 * 100 + 0.5) / 100 AS LOAN_MONEY_AVG, floor((REFUND_01 + REFUND)::DOUBLE / 2 * 100 + 0.5) / 100 AS REFUND_AVG, floor((REFUND_MONEY_01 + REFUND_MONEY)::DOUBLE / 2 * 100 + 0.5) / 100 AS REFUND_MONEY_AVG
FROM (SELECT *, LOAN_01 + LOAN AS LOAN_SUM, LOAN_MONEY_01 + LOAN_MONEY AS LOAN_MONEY_SUM, REFUND_01 + REFUND AS REFUND_SUM, REFUND_MONEY_01 + REFUND_MONEY AS REFUND_MONEY_SUM FROM loan_wide_two)
