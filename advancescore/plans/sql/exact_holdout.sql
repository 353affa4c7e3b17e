-- requires: ever_loan_subscribers
WITH ranked AS (
  SELECT ISDN, AMOUNT, STATUS,
    row_number() OVER (ORDER BY CAST(('0x' || substr(md5('42:' || coalesce(ISDN, '')), 1, 8)) AS BIGINT) ASC, ISDN ASC NULLS FIRST, TOTAL_CALL_OG_03 ASC NULLS FIRST, TOTAL_DURATION_OG_03 ASC NULLS FIRST, TOTAL_CALL_OG_02 ASC NULLS FIRST, TOTAL_DURATION_OG_02 ASC NULLS FIRST, TOTAL_CALL_OG_01 ASC NULLS FIRST, TOTAL_DURATION_OG_01 ASC NULLS FIRST, LOAN_03 ASC NULLS FIRST, LOAN_MONEY_03 ASC NULLS FIRST, REFUND_03 ASC NULLS FIRST, REFUND_MONEY_03 ASC NULLS FIRST, LOAN_02 ASC NULLS FIRST, LOAN_MONEY_02 ASC NULLS FIRST, REFUND_02 ASC NULLS FIRST, REFUND_MONEY_02 ASC NULLS FIRST, LOAN_01 ASC NULLS FIRST, LOAN_MONEY_01 ASC NULLS FIRST, REFUND_01 ASC NULLS FIRST, REFUND_MONEY_01 ASC NULLS FIRST, REVENUE_02 ASC NULLS FIRST, REVENUE_03 ASC NULLS FIRST, REVENUE_01 ASC NULLS FIRST, TOTAL_SCRATCH_03 ASC NULLS FIRST, TOTAL_SCRATCH_VALUE_03 ASC NULLS FIRST, TOTAL_SCRATCH_02 ASC NULLS FIRST, TOTAL_SCRATCH_VALUE_02 ASC NULLS FIRST, TOTAL_SCRATCH_01 ASC NULLS FIRST, TOTAL_SCRATCH_VALUE_01 ASC NULLS FIRST, AMOUNT ASC NULLS FIRST, STATUS ASC NULLS FIRST, SEX ASC NULLS FIRST, SUB_AGE ASC NULLS FIRST, MONTH_ACTIVE ASC NULLS FIRST, SEGMENT ASC NULLS FIRST, PACKAGE_CODE ASC NULLS FIRST) AS rn,
    count(*) OVER () AS n
  FROM ever_loan_subscribers)
SELECT ISDN, AMOUNT, STATUS, CASE WHEN rn <= ceil(0.3 * n) THEN 'test' ELSE 'train' END AS SPLIT FROM ranked
