-- requires: scored_set
WITH g AS (SELECT prediction AS t, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM scored_set GROUP BY prediction),
c AS (SELECT t, sum(pos) OVER (ORDER BY t DESC) AS tp, sum(neg) OVER (ORDER BY t DESC) AS fp, row_number() OVER (ORDER BY t DESC) AS k FROM g),
P AS (SELECT sum(pos) AS P FROM g),
pts AS (SELECT k, tp::DOUBLE / P AS r, tp::DOUBLE / (tp + fp) AS pr FROM c, P WHERE P > 0),
firstp AS (SELECT 0 AS k, 0.0 AS r, pr FROM pts WHERE k = 1),
allp AS (SELECT * FROM firstp UNION ALL SELECT * FROM pts),
seg AS (SELECT r - lag(r) OVER (ORDER BY k) AS dr, pr + lag(pr) OVER (ORDER BY k) AS spr FROM allp)
SELECT CASE WHEN (SELECT P FROM P) > 0 THEN sum(dr * spr / 2) END AS AUPRC FROM seg
