-- requires: scored_set
SELECT c.LABEL, c.PREDICTION, count(s.ISDN) AS COUNT
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) c(LABEL, PREDICTION)
LEFT JOIN scored_set s ON s.label = c.LABEL AND s.prediction = c.PREDICTION
GROUP BY c.LABEL, c.PREDICTION
