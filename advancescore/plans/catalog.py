"""Names of the jobs runnable from the command line, with the function behind each."""

from __future__ import annotations

from advancescore.plans import (
    assembly,
    eligibility,
    evaluation,
    exports,
    extracts,
    model_input,
    modelling,
    monthly,
    profiling,
    two_period,
)

JOBS = {
    # Monthly widening and assembly
    "call_wide": monthly.call_wide,
    "scratch_wide": monthly.scratch_wide,
    "loan_refund_wide": monthly.loan_refund_wide,
    "revenue_wide": monthly.revenue_wide,
    "outer_join_many": monthly.outer_join_wide,
    "subscriber_wide": assembly.subscriber_wide,
    # Per-extract transforms
    "rename_positional": extracts.rename_loan_history,
    "select_drop": extracts.select_call_measures,
    "suffix_columns": extracts.suffix_call_extract,
    "fill_zero": extracts.fill_call_measures,
    "period_filter": extracts.loan_period_slice,
    "round_measures": extracts.round_data_volume,
    "ratio_features": extracts.call_duration_ratio,
    "period_sums": extracts.three_period_sums,
    "period_averages": extracts.revenue_2020_average,
    "activity_flags": extracts.loan_activity_flags,
    # Two-period features and labels
    "call_features": two_period.call_features,
    "scratch_features": two_period.scratch_features,
    "loan_refund_features": two_period.loan_refund_features,
    "two_period_features": two_period.two_period_features,
    "attach_labels": two_period.attach_labels,
    "inner_join": two_period.inner_join,
    "dormant_by_amount": two_period.dormant_by_amount,
    "column_extremes": two_period.column_extremes,
    "preview_rows": two_period.preview_rows,
    # Rules and cohort reports
    "rule_revenue_any": eligibility.rule_revenue_any,
    "rule_scratch_avg_covers": eligibility.rule_scratch_avg_covers,
    "rule_scratch_all_cover": eligibility.rule_scratch_all_cover,
    "rule_revenue_all_cover": eligibility.rule_revenue_all_cover,
    "rule_scratch_two_cover": eligibility.rule_scratch_two_cover,
    "rule_scratch_all_small": eligibility.rule_scratch_all_small,
    "rule_refund_covers_loan": eligibility.rule_refund_covers_loan,
    "rule_continuous": eligibility.rule_continuous,
    "rule_revenue_threshold": eligibility.rule_revenue_threshold,
    "rule_scratch_threshold": eligibility.rule_scratch_threshold,
    "rule_recent_stability": eligibility.rule_recent_stability,
    "rule_flags": eligibility.rule_flags,
    "eligible_subscribers": eligibility.eligible_subscribers,
    "ever_loan_subscribers": eligibility.ever_loan_subscribers,
    "zero_activity_filter": eligibility.zero_activity_filter,
    "cohort_outcomes": eligibility.cohort_outcomes,
    "ever_loan_cohort_outcomes": eligibility.ever_loan_cohort_outcomes,
    "rule_outcomes": eligibility.rule_outcomes,
    "rule_lift_by_cohort": eligibility.rule_lift_by_cohort,
    "policy_threshold_sweep": eligibility.policy_threshold_sweep,
    "policy_search": eligibility.policy_search,
    "advance_limits": eligibility.advance_limits,
    "loan_vintages": monthly.loan_vintages,
    "debt_aging": monthly.debt_aging,
    # Audits and profiles
    "row_count_audit": profiling.row_count_audit,
    "distinct_subscribers": profiling.distinct_subscribers,
    "key_uniqueness_audit": profiling.key_uniqueness_audit,
    "null_counts": profiling.null_counts,
    "numeric_profile": profiling.numeric_profile,
    "numeric_profile_approx": profiling.numeric_profile_approx,
    "measure_separation": profiling.measure_separation,
    "measure_drift": profiling.measure_drift,
    # Rule-score evaluation
    "confusion_matrix": evaluation.confusion_matrix,
    "accuracy": evaluation.accuracy,
    "precision_by_label": evaluation.precision_by_label,
    "recall_by_label": evaluation.recall_by_label,
    "fpr_by_label": evaluation.fpr_by_label,
    "f1_by_label": evaluation.f1_by_label,
    "roc_curve": evaluation.roc_curve,
    "area_under_roc": evaluation.area_under_roc,
    "area_under_pr": evaluation.area_under_pr,
    "area_under_roc_by_score": evaluation.area_under_roc_by_score,
    "area_under_roc_binned": evaluation.area_under_roc_binned,
    "binary_metrics_report": evaluation.binary_metrics_report,
    # Models
    "model_input_table": model_input.model_input_table,
    "train_test_split": model_input.train_test_split,
    "fold_assignment": model_input.fold_assignment,
    "exact_holdout": model_input.exact_holdout_split,
    "label_cast": modelling.label_cast,
    "feature_hash": modelling.feature_hash,
    "logistic_fit": modelling.logistic_fit,
    "forest_fit": modelling.forest_fit,
    "logistic_tune": modelling.logistic_tune,
    "logistic_tuned_model": modelling.logistic_tuned_model,
    "batch_score": modelling.batch_score,
    "score_bands": modelling.score_bands,
    "policy_model_swaps": modelling.policy_model_swaps,
    "model_roundtrip": modelling.model_roundtrip,
    "forest_search": modelling.forest_search,
    "forest_on_columns": modelling.forest_on_columns,
    "top_feature_importance": modelling.top_feature_importance,
    # Exports
    "csv_named_sink": exports.csv_named_sink,
    "loan_slice_audit": monthly.loan_slice_audit,
    "two_period_row_count_audit": two_period.two_period_row_count_audit,
}


# What is printed before a job's result: row counts, or the rows behind a report.
AUDITS = {
    "dormant_by_amount": two_period.preview_rows,
    "subscriber_wide": profiling.row_count_audit,
    "advance_limits": profiling.row_count_audit,
    "loan_refund_wide": monthly.loan_slice_audit,
    "attach_labels": two_period.two_period_row_count_audit,
}
