-- requires: scored_set
WITH ranked AS (SELECT label, avg(r) OVER (PARTITION BY score) AS mid_rank
  FROM (SELECT label, score, row_number() OVER (ORDER BY score) AS r FROM scored_set)),
t AS (SELECT count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N,
  sum(mid_rank) FILTER (WHERE label = 1) AS rank_sum FROM ranked)
SELECT CASE WHEN P = 0 OR N = 0 THEN NULL ELSE (rank_sum - P * (P + 1) / 2.0) / (P::DOUBLE * N) END AS AUROC FROM t
