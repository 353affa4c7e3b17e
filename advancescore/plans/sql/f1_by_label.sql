-- requires: confusion_counts
SELECT 0 AS LABEL, CASE WHEN (CASE WHEN TN + FP = 0 THEN NULL ELSE TN::DOUBLE / (TN + FP) END) IS NULL THEN NULL WHEN (CASE WHEN TN + FN = 0 THEN 0.0 ELSE TN::DOUBLE / (TN + FN) END) + (CASE WHEN TN + FP = 0 THEN NULL ELSE TN::DOUBLE / (TN + FP) END) = 0 THEN 0.0 ELSE 2 * (CASE WHEN TN + FN = 0 THEN 0.0 ELSE TN::DOUBLE / (TN + FN) END) * (CASE WHEN TN + FP = 0 THEN NULL ELSE TN::DOUBLE / (TN + FP) END) / ((CASE WHEN TN + FN = 0 THEN 0.0 ELSE TN::DOUBLE / (TN + FN) END) + (CASE WHEN TN + FP = 0 THEN NULL ELSE TN::DOUBLE / (TN + FP) END)) END AS F1 FROM confusion_counts UNION ALL SELECT 1, CASE WHEN (CASE WHEN TP + FN = 0 THEN NULL ELSE TP::DOUBLE / (TP + FN) END) IS NULL THEN NULL WHEN (CASE WHEN TP + FP = 0 THEN 0.0 ELSE TP::DOUBLE / (TP + FP) END) + (CASE WHEN TP + FN = 0 THEN NULL ELSE TP::DOUBLE / (TP + FN) END) = 0 THEN 0.0 ELSE 2 * (CASE WHEN TP + FP = 0 THEN 0.0 ELSE TP::DOUBLE / (TP + FP) END) * (CASE WHEN TP + FN = 0 THEN NULL ELSE TP::DOUBLE / (TP + FN) END) / ((CASE WHEN TP + FP = 0 THEN 0.0 ELSE TP::DOUBLE / (TP + FP) END) + (CASE WHEN TP + FN = 0 THEN NULL ELSE TP::DOUBLE / (TP + FN) END)) END FROM confusion_counts
