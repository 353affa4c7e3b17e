-- requires: confusion_counts, area_under_roc, area_under_pr
SELECT TP, FP, FN, TN,
  CASE WHEN TP + FP + FN + TN = 0 THEN NULL ELSE (TP + TN)::DOUBLE / (TP + FP + FN + TN) END AS ACCURACY,
  CASE WHEN TP + FP = 0 THEN 0.0 ELSE TP::DOUBLE / (TP + FP) END AS PRECISION, CASE WHEN TP + FN = 0 THEN NULL ELSE TP::DOUBLE / (TP + FN) END AS RECALL,
  CASE WHEN FP + TN = 0 THEN NULL ELSE FP::DOUBLE / (FP + TN) END AS FPR,
  CASE WHEN (CASE WHEN TP + FN = 0 THEN NULL ELSE TP::DOUBLE / (TP + FN) END) IS NULL THEN NULL WHEN (CASE WHEN TP + FP = 0 THEN 0.0 ELSE TP::DOUBLE / (TP + FP) END) + (CASE WHEN TP + FN = 0 THEN NULL ELSE TP::DOUBLE / (TP + FN) END) = 0 THEN 0.0 ELSE 2 * (CASE WHEN TP + FP = 0 THEN 0.0 ELSE TP::DOUBLE / (TP + FP) END) * (CASE WHEN TP + FN = 0 THEN NULL ELSE TP::DOUBLE / (TP + FN) END) / ((CASE WHEN TP + FP = 0 THEN 0.0 ELSE TP::DOUBLE / (TP + FP) END) + (CASE WHEN TP + FN = 0 THEN NULL ELSE TP::DOUBLE / (TP + FN) END)) END AS F1,
  (SELECT AUROC FROM area_under_roc) AS AUROC,
  (SELECT AUPRC FROM area_under_pr) AS AUPRC
FROM confusion_counts
