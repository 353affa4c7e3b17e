-- requires: confusion_counts
SELECT TP + FP + FN + TN AS ROWS, CASE WHEN TP + FP + FN + TN = 0 THEN NULL ELSE (TP + TN)::DOUBLE / (TP + FP + FN + TN) END AS ACCURACY FROM confusion_counts
