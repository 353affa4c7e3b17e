SELECT isdn AS ISDN,
  CAST(coalesce(sum(CASE WHEN date_trunc = TIMESTAMP '2019-11-01 00:00:00' THEN loan END), 0) AS BIGINT) AS LOAN_03,
  CAST(coalesce(sum(CASE WHEN date_trunc = TIMESTAMP '2019-11-01 00:00:00' THEN loan_money END), 0) AS BIGINT) AS LOAN_MONEY_03,
  CAST(coalesce(sum(CASE WHEN date_trunc = TIMESTAMP '2019-11-01 00:00:00' THEN refund END), 0) AS BIGINT) AS REFUND_03,
  CAST(coalesce(sum(CASE WHEN date_trunc = TIMESTAMP '2019-11-01 00:00:00' THEN refund_money END), 0) AS BIGINT) AS REFUND_MONEY_03,
  CAST(coalesce(sum(CASE WHEN date_trunc = TIMESTAMP '2019-12-01 00:00:00' THEN loan END), 0) AS BIGINT) AS LOAN_02,
  CAST(coalesce(sum(CASE WHEN date_trunc = TIMESTAMP '2019-12-01 00:00:00' THEN loan_money END), 0) AS BIGINT) AS LOAN_MONEY_02,
  CAST(coalesce(sum(CASE WHEN date_trunc = TIMESTAMP '2019-12-01 00:00:00' THEN refund END), 0) AS BIGINT) AS REFUND_02,
  CAST(coalesce(sum(CASE WHEN date_trunc = TIMESTAMP '2019-12-01 00:00:00' THEN refund_money END), 0) AS BIGINT) AS REFUND_MONEY_02,
  CAST(coalesce(sum(CASE WHEN date_trunc = TIMESTAMP '2020-01-01 00:00:00' THEN loan END), 0) AS BIGINT) AS LOAN_01,
  CAST(coalesce(sum(CASE WHEN date_trunc = TIMESTAMP '2020-01-01 00:00:00' THEN loan_money END), 0) AS BIGINT) AS LOAN_MONEY_01,
  CAST(coalesce(sum(CASE WHEN date_trunc = TIMESTAMP '2020-01-01 00:00:00' THEN refund END), 0) AS BIGINT) AS REFUND_01,
  CAST(coalesce(sum(CASE WHEN date_trunc = TIMESTAMP '2020-01-01 00:00:00' THEN refund_money END), 0) AS BIGINT) AS REFUND_MONEY_01
FROM loan_history
WHERE date_trunc IN (TIMESTAMP '2019-11-01 00:00:00', TIMESTAMP '2019-12-01 00:00:00', TIMESTAMP '2020-01-01 00:00:00')
GROUP BY isdn
