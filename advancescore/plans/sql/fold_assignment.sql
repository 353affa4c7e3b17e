-- requires: train_test_split
SELECT ISDN, AMOUNT, STATUS,
  CAST(CAST(('0x' || substr(md5('7:' || coalesce(ISDN, '')), 1, 8)) AS BIGINT) % 5 AS INTEGER) AS FOLD
FROM train_test_split WHERE SPLIT = 'train'
