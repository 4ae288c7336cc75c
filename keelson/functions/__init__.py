"""Column expressions. Every function returns a ``pyspark.sql.Column`` built from
built-in Spark SQL functions, so it runs inside whole-stage code generation."""

from keelson.functions.casts import strict_cast, failed_cast
from keelson.functions.codes import code_list_parts
from keelson.functions.features import indicator, rounded_sqrt
from keelson.functions.metrics import count_where, safe_ratio, hard_auc
from keelson.functions.scoring import linear_margin, sigmoid
from keelson.functions.splits import hash_fraction_threshold, hash_in_train

__all__ = [
    "strict_cast",
    "failed_cast",
    "code_list_parts",
    "indicator",
    "rounded_sqrt",
    "count_where",
    "safe_ratio",
    "hard_auc",
    "linear_margin",
    "sigmoid",
    "hash_fraction_threshold",
    "hash_in_train",
]
