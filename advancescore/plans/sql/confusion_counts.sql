-- requires: scored_set
SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS TP, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS FP,
  count(*) FILTER (WHERE label = 1 AND prediction = 0) AS FN, count(*) FILTER (WHERE label = 0 AND prediction = 0) AS TN FROM scored_set
