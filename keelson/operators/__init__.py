"""DataFrame operators: each takes DataFrames and returns a DataFrame (or a
small fitted object such as a label dictionary or a linear model)."""

from keelson.operators.auc import binned_roc_auc, exact_roc_auc
from keelson.operators.broadcast import bounded_broadcast
from keelson.operators.codes import parse_code_list, with_code_list
from keelson.operators.columns import drop_columns, fill_missing, select_columns
from keelson.operators.enrich import enrich_join
from keelson.operators.features import (
    FeatureSpec,
    Indicators,
    add_indicators,
    add_sqrt_feature,
    assemble_features,
    build_features,
    feature_table,
    feature_table_dropping,
    features_as_array,
    indicator_table,
    sqrt_feature_table,
)
from keelson.operators.labels import (
    LabelDictionary,
    index_label,
    label_table,
    with_label_index,
    with_label_index_from_counts,
)
from keelson.operators.metrics import (
    accuracy_ratios,
    confusion_counts,
    evaluate,
    evaluation_by_group,
    evaluation_summary,
    filter_agreement,
    filter_confusion_cell,
    hard_roc_auc,
    prediction_counts,
    summary_with_auc,
)
from keelson.operators.preview import preview_rows
from keelson.operators.quality import column_profile, duplicate_keys
from keelson.operators.scoring import LinearModel, load_linear_models, score_all_models, score_linear
from keelson.operators.split import hash_split, random_split, with_hash_side, with_random_side
from keelson.operators.training import (
    LogisticParams,
    SvmParams,
    as_linear_model,
    coefficient_report,
    fit_linear_classifier,
)

__all__ = [name for name in dir() if not name.startswith("_")]
