-- requires: model_input_table
SELECT ISDN, AMOUNT, STATUS,
  CASE WHEN CAST(('0x' || substr(md5('11:' || coalesce(ISDN, '')), 1, 8)) AS BIGINT) % 100 < 70 THEN 'train' ELSE 'test' END AS SPLIT
FROM model_input_table
