"""Every report that SQL can state is compared with DuckDB on two table sets."""

from __future__ import annotations

import pytest

from keelson.plans import curation as cu
from keelson.plans import manifest_reports as mr
from keelson.plans import model_reports as md
from keelson.plans import scoring_log as sl
from keelson.plans import scoring_requests as sr
from keelson.plans.tables import read_table
from keelson.streaming.evaluation import DAILY_EVALUATION_SQL, daily_evaluation
from tests.oracle import assert_same_rows


def daily_log_evaluation(spark, tables_dir):
    return daily_evaluation(read_table(spark, tables_dir, "model_outputs"))


CASES = [
    (sl.correct_predictions, sl.CORRECT_PREDICTIONS_SQL),
    (sl.misclassified_predictions, sl.MISCLASSIFIED_PREDICTIONS_SQL),
    (sl.false_negative_predictions, sl.FALSE_NEGATIVE_PREDICTIONS_SQL),
    (sl.log_prediction_counts, sl.LOG_PREDICTION_COUNTS_SQL),
    (sl.log_confusion_counts, sl.LOG_CONFUSION_COUNTS_SQL),
    (sl.log_accuracy_ratios, sl.LOG_ACCURACY_RATIOS_SQL),
    (sl.log_evaluation_summary, sl.LOG_EVALUATION_SUMMARY_SQL),
    (sl.log_hard_roc_auc, sl.LOG_HARD_ROC_AUC_SQL),
    (sl.score_auc_by_model, sl.SCORE_AUC_BY_MODEL_SQL),
    (sl.evaluation_by_model, sl.EVALUATION_BY_MODEL_SQL),
    (sl.scoring_log_profile, sl.SCORING_LOG_PROFILE_SQL),
    (sl.duplicate_output_ids, sl.DUPLICATE_OUTPUT_IDS_SQL),
    (sl.logistic_calibration, sl.LOGISTIC_CALIBRATION_SQL),
    (sl.daily_rates, sl.DAILY_RATES_SQL),
    (sl.threshold_sweep, sl.THRESHOLD_SWEEP_SQL),
    (sl.daily_model_quality, sl.DAILY_MODEL_QUALITY_SQL),
    (mr.deck_survival_rates, mr.DECK_SURVIVAL_RATES_SQL),
    (mr.cabin_input, mr.CABIN_INPUT_SQL),
    (mr.modelling_columns, mr.MODELLING_COLUMNS_SQL),
    (mr.indicator_columns, mr.INDICATOR_COLUMNS_SQL),
    (mr.imputed_age_and_fare, mr.IMPUTED_AGE_AND_FARE_SQL),
    (mr.passenger_feature_table, mr.PASSENGER_FEATURE_TABLE_SQL),
    (mr.parsed_cabins, mr.PARSED_CABINS_SQL),
    (mr.sqrt_age_feature, mr.SQRT_AGE_FEATURE_SQL),
    (mr.cabin_enriched_passengers, mr.CABIN_ENRICHED_PASSENGERS_SQL),
    (mr.cabin_preview, mr.CABIN_PREVIEW_SQL),
    (mr.assembled_features, mr.ASSEMBLED_FEATURES_SQL),
    (mr.labelled_passengers, mr.LABELLED_PASSENGERS_SQL),
    (mr.survival_label_dictionary, mr.SURVIVAL_LABEL_DICTIONARY_SQL),
    (mr.hash_split_sides, mr.HASH_SPLIT_SIDES_SQL),
    (mr.manifest_profile, mr.MANIFEST_PROFILE_SQL),
    (mr.duplicate_passenger_ids, mr.DUPLICATE_PASSENGER_IDS_SQL),
    (md.svm_scores, md.SVM_SCORES_SQL),
    (md.logistic_scores, md.LOGISTIC_SCORES_SQL),
    (md.model_coefficient_table, md.MODEL_COEFFICIENT_TABLE_SQL),
    (md.decoded_svm_predictions, md.DECODED_SVM_PREDICTIONS_SQL),
    (md.rule_model_evaluation, md.RULE_MODEL_EVALUATION_SQL),
    (md.svm_fixed_model_evaluation, md.SVM_FIXED_MODEL_EVALUATION_SQL),
    (md.logistic_fixed_model_evaluation, md.LOGISTIC_FIXED_MODEL_EVALUATION_SQL),
    (md.unlabelled_predictions, md.UNLABELLED_PREDICTIONS_SQL),
    (md.all_model_scores, md.ALL_MODEL_SCORES_SQL),
    (cu.curate_manifest, cu.CURATED_MANIFEST_SQL),
    (cu.companion_features, cu.COMPANION_FEATURES_SQL),
    (cu.impute_ages, cu.IMPUTED_AGES_SQL),
    (cu.evaluation_by_segment, cu.EVALUATION_BY_SEGMENT_SQL),
    (sr.feature_drift_by_day, sr.FEATURE_DRIFT_SQL),
    (daily_log_evaluation, DAILY_EVALUATION_SQL),
]


@pytest.mark.parametrize("report, sql", CASES, ids=[fn.__name__ for fn, _ in CASES])
@pytest.mark.parametrize("table_set", ["sf001", "odd"])
def test_report_matches_sql(spark, request, table_set, report, sql):
    tables_dir = request.getfixturevalue(table_set)
    assert_same_rows(report(spark, tables_dir), sql, tables_dir)
