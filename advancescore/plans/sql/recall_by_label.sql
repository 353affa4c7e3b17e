-- requires: confusion_counts
SELECT 0 AS LABEL, CASE WHEN TN + FP = 0 THEN NULL ELSE TN::DOUBLE / (TN + FP) END AS RECALL FROM confusion_counts UNION ALL SELECT 1, CASE WHEN TP + FN = 0 THEN NULL ELSE TP::DOUBLE / (TP + FN) END FROM confusion_counts
