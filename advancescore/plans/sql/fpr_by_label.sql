-- requires: confusion_counts
SELECT 0 AS LABEL, CASE WHEN FN + TP = 0 THEN NULL ELSE FN::DOUBLE / (FN + TP) END AS FPR FROM confusion_counts UNION ALL SELECT 1, CASE WHEN FP + TN = 0 THEN NULL ELSE FP::DOUBLE / (FP + TN) END FROM confusion_counts
