-- requires: scored_set
WITH g AS (SELECT prediction AS t, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM scored_set GROUP BY prediction),
tot AS (SELECT sum(pos) AS P, sum(neg) AS N, count(*) AS NT FROM g),
c AS (SELECT t, sum(pos) OVER (ORDER BY t DESC) AS tp, sum(neg) OVER (ORDER BY t DESC) AS fp, row_number() OVER (ORDER BY t DESC) AS k FROM g)
SELECT 0 AS POINT, CASE WHEN N > 0 THEN 0.0 END AS FPR, CASE WHEN P > 0 THEN 0.0 END AS TPR FROM tot
UNION ALL SELECT CAST(k AS INTEGER), CASE WHEN N > 0 THEN fp::DOUBLE / N END, CASE WHEN P > 0 THEN tp::DOUBLE / P END FROM c, tot
UNION ALL SELECT CAST(NT + 1 AS INTEGER), CASE WHEN N > 0 THEN 1.0 END, CASE WHEN P > 0 THEN 1.0 END FROM tot
