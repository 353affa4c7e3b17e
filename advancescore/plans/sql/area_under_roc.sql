-- requires: roc_curve
WITH pts AS (SELECT POINT, FPR, TPR, lag(FPR) OVER (ORDER BY POINT) AS f0, lag(TPR) OVER (ORDER BY POINT) AS t0 FROM roc_curve)
SELECT CASE WHEN count(*) FILTER (WHERE FPR IS NULL OR TPR IS NULL) > 0 THEN NULL ELSE sum((FPR - f0) * (TPR + t0) / 2) END AS AUROC FROM pts
