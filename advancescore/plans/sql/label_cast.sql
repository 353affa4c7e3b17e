-- requires: model_input_table
SELECT ISDN, SEX, SUB_AGE, AMOUNT, MONTH_ACTIVE, AMOUNT_TOPUP_AVG_MONTH, AMOUNT_TOPUP_MONTH_CHECK, ARPU_EACH_MONTH, ARPU_AVG,
  STATUS::DOUBLE AS label
FROM model_input_table
