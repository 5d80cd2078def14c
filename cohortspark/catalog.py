"""Registry of built-in queries and jobs, keyed by name. Each takes `(spark, folder)` and returns a DataFrame."""

from __future__ import annotations

from cohortspark.features import (
    aid,
    assembly,
    cohort,
    course_load,
    demographics,
    enrolment,
    grades,
    high_school,
    housing,
    labels,
    pathways,
)
from cohortspark.ml import (
    balancing,
    bands,
    categorical_imputation,
    datasets,
    encoding,
    experiments,
    importance,
    imputation,
    interactions,
    lasso_path,
    neural,
    pooling,
    reasons,
    scoring,
    shapes,
)
from cohortspark.plans import (
    at_risk,
    feature_table,
    history_store,
    label_store,
    load_sources,
    model_selection,
    model_study,
    persistence,
    selection_reports,
    semester_forecast,
    semester_panel,
    tuned_pipeline,
    yearly_refresh,
)
from cohortspark.reports import (
    audits,
    drift,
    exploration,
    gpa_rule,
    misclassification,
    retention,
    sketches,
    warning_rules,
)
from cohortspark.streaming import enrolment as streaming_enrolment
from cohortspark.streaming import features as streaming_features

_FUNCTIONS = (
    aid.fall_loan_totals,
    aid.pell_recipients,
    aid.gift_aid_offer_profile,
    aid.family_income_band,
    assembly.student_year_features,
    cohort.cohort_snapshot,
    course_load.season_credit_hours,
    course_load.credit_hour_velocity,
    demographics.student_demographics,
    demographics.ipeds_race_class,
    demographics.home_state_status,
    demographics.first_generation_link,
    enrolment.registered_ahead,
    enrolment.enrolment_at_term_start,
    grades.transfer_hours_at_census,
    grades.cumulative_gpa_same_level,
    grades.cumulative_gpa_undergraduate,
    grades.returning_without_gpa,
    grades.fallback_gpa,
    high_school.school_gpa_cleansing,
    high_school.high_school_summary,
    housing.housing_residency,
    labels.graduation_cohort_year,
    labels.retention_label,
    pathways.concurrent_student_flag,
    pathways.concurrent_course_flag,
    pathways.bridge_attribute_flag,
    audits.cohort_exclusion_funnel,
    audits.grain_conflict_audit,
    audits.unknown_code_audit,
    audits.school_gpa_value_audit,
    audits.level_mismatch_by_program,
    audits.flag_leakage_audit,
    exploration.feature_column_profile,
    exploration.numeric_summary_by_label,
    exploration.numeric_decile_retention,
    exploration.category_retention_rates,
    exploration.missing_value_patterns,
    exploration.feature_correlations,
    gpa_rule.gpa_rule_metrics,
    gpa_rule.gpa_roc_curve,
    retention.retention_rate_rollup,
    retention.entering_class_outcomes,
    retention.aid_by_income_band,
    sketches.approx_award_quantiles,
    sketches.approx_term_headcount,
    sketches.approx_frequent_values,
    balancing.minority_nearest_neighbours,
    balancing.smote_balancing,
    datasets.model_datasets,
    encoding.mean_mode_imputation,
    encoding.encoded_feature_matrix,
    experiments.cross_validated_tuning,
    experiments.model_comparison,
    experiments.smote_recall_effect,
    experiments.feature_group_ablation,
    importance.forest_feature_importance,
    importance.permutation_importance,
    imputation.mice_imputation,
    imputation.imputation_holdout_check,
    lasso_path.lasso_coefficient_path,
    neural.neural_additive_training,
    neural.neural_shape_functions,
    scoring.lasso_risk_scores,
    scoring.forest_risk_scores,
    scoring.risk_calibration,
    shapes.additive_risk_contributions,
    shapes.additive_shape_functions,
    at_risk.at_risk_scoring,
    feature_table.retention_feature_table,
    feature_table.pseudonymous_numbering,
    label_store.label_year_rollover,
    load_sources.source_tables_load,
    model_study.retention_model_study,
    model_selection.stored_dataset_model_selection,
    model_selection.chosen_model_scoring,
    feature_table.published_id_map,
    yearly_refresh.yearly_partition_refresh,
    semester_panel.semester_retention_panel,
    misclassification.misclassified_student_profile,
    categorical_imputation.categorical_imputation,
    categorical_imputation.categorical_holdout_check,
    pooling.pooled_predictor_effects,
    lasso_path.lasso_penalty_path,
    reasons.forest_risk_reasons,
    bands.shape_confidence_bands,
    interactions.predictor_interactions,
    history_store.bucketed_student_year_features,
    tuned_pipeline.balanced_model_tuning,
    selection_reports.model_auc_differences,
    selection_reports.neural_feature_importance,
    semester_forecast.semester_leaving_forecast,
    persistence.persistence_curves,
    persistence.leaving_rate_differences,
    drift.new_census_drift,
    warning_rules.warning_rule_auc_differences,
    streaming_enrolment.stream_enrolment_state,
    streaming_enrolment.stream_registered_ahead,
    streaming_features.stream_credit_hour_velocity,
    streaming_features.stream_monthly_aid_offers,
    streaming_features.stream_school_record_intake,
)

QUERIES = {function.__name__: function for function in _FUNCTIONS}
