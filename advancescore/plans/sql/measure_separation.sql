-- requires: subscriber_wide
WITH long AS (
  SELECT MEASURE, v, coalesce(STATUS = 1, false) AS positive
  FROM (SELECT * FROM subscriber_wide WHERE AMOUNT > 0)
  UNPIVOT (v FOR MEASURE IN (COLUMNS(* EXCLUDE (ISDN, STATUS, SEX, SEGMENT, PACKAGE_CODE))))),
ranked AS (
  SELECT MEASURE, positive, rank() OVER (PARTITION BY MEASURE ORDER BY v) + (count(*) OVER (PARTITION BY MEASURE, v) - 1) / 2 AS place FROM long),
areas AS (
  SELECT MEASURE, count(*) FILTER (WHERE positive) AS p, count(*) FILTER (WHERE NOT positive) AS n,
    sum(place) FILTER (WHERE positive) AS places FROM ranked GROUP BY MEASURE),
scored AS (SELECT MEASURE, p AS N_POSITIVE, n AS N_NEGATIVE, (places - p * (p + 1) / 2) / nullif(p * n, 0) AS AUROC FROM areas)
SELECT *, CAST(CASE WHEN AUROC IS NOT NULL THEN rank() OVER (ORDER BY round(abs(AUROC - 0.5), 9) DESC NULLS LAST) END AS INT) AS MEASURE_RANK
FROM scored
