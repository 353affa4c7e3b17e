-- requires: confusion_counts
SELECT 0 AS LABEL, CASE WHEN TN + FN = 0 THEN 0.0 ELSE TN::DOUBLE / (TN + FN) END AS PRECISION FROM confusion_counts UNION ALL SELECT 1, CASE WHEN TP + FP = 0 THEN 0.0 ELSE TP::DOUBLE / (TP + FP) END FROM confusion_counts
