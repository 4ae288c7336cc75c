"""Feature construction: the model-ready table and the assembled vector.

A :class:`FeatureSpec` names every input and output column, so the operators
work on any table with numeric and categorical columns; the passenger preset
lives in :mod:`keelson.plans.presets`.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.functions.features import indicator, rounded_sqrt
from keelson.operators.columns import drop_columns, fill_missing


@dataclass(frozen=True)
class Indicators:
    """0/1 indicator columns for a fixed vocabulary of one categorical column.

    Column names are ``<prefix>_<level>``; the model term names are
    ``<prefix>=<level>``.
    """

    source: str
    prefix: str
    levels: tuple[str, ...]

    def columns(self) -> list[str]:
        return [f"{self.prefix}_{level}" for level in self.levels]

    def terms(self) -> list[str]:
        return [f"{self.prefix}={level}" for level in self.levels]


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns make the model features and how they are derived."""

    key: str
    numeric: tuple[str, ...]
    sqrt_source: str
    sqrt_name: str
    indicators: tuple[Indicators, ...]
    impute: tuple[str, ...]
    impute_value: float = 0.0
    drop: tuple[str, ...] = field(default_factory=tuple)

    def indicator_columns(self) -> list[str]:
        return [name for ind in self.indicators for name in ind.columns()]

    def feature_columns(self) -> list[str]:
        """Feature column names in model order."""
        return [*self.numeric, self.sqrt_name, *self.indicator_columns()]

    def feature_terms(self) -> list[str]:
        """Model term names in model order (indicators as ``prefix=level``)."""
        return [*self.numeric, self.sqrt_name, *[t for ind in self.indicators for t in ind.terms()]]

    def term_columns(self) -> dict[str, str]:
        return dict(zip(self.feature_terms(), self.feature_columns()))


def add_sqrt_feature(df: DataFrame, source: str, name: str, scale: int = 6) -> DataFrame:
    """Add ``name`` = square root of ``source`` rounded to ``scale`` places."""
    return df.withColumn(name, rounded_sqrt(F.col(source), scale))


def add_indicators(df: DataFrame, indicators: Iterable[Indicators]) -> DataFrame:
    """Add every indicator column in one projection."""
    columns = {
        f"{ind.prefix}_{level}": indicator(F.col(ind.source), level)
        for ind in indicators
        for level in ind.levels
    }
    return df.withColumns(columns)


def indicator_table(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The key and the indicator columns of ``spec``."""
    return add_indicators(df, spec.indicators).select(spec.key, *spec.indicator_columns())


def sqrt_feature_table(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The key and the imputed square-root feature."""
    with_sqrt = add_sqrt_feature(df, spec.sqrt_source, spec.sqrt_name)
    return fill_missing(with_sqrt, spec.impute_value, [spec.sqrt_name]).select(spec.key, spec.sqrt_name)


def build_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Square-root feature, indicators and imputation, in that order.

    The square root is taken before imputation, so a null or negative source
    gives 0.0 once NaN and null are imputed. All other columns are kept.
    """
    with_sqrt = add_sqrt_feature(df, spec.sqrt_source, spec.sqrt_name)
    with_indicators = add_indicators(with_sqrt, spec.indicators)
    return fill_missing(with_indicators, spec.impute_value, spec.impute)


def feature_table(df: DataFrame, spec: FeatureSpec, extra: Iterable[str] = ()) -> DataFrame:
    """The model-ready table: key, ``extra`` columns, then the features in order."""
    built = build_features(df, spec)
    return built.select(spec.key, *extra, *spec.feature_columns())


def feature_table_dropping(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The feature table obtained by dropping the spec's non-feature columns.

    This is the column-drop formulation: whatever survives the drop list is
    kept, in input order, followed by the derived features.
    """
    return drop_columns(build_features(df, spec), spec.drop)


def assemble_features(
    df: DataFrame,
    columns: Iterable[str],
    output: str = "features",
    handle_invalid: str = "error",
) -> DataFrame:
    """Add a dense-or-sparse ML vector of ``columns`` in the given order.

    ``handle_invalid`` is passed to ``VectorAssembler``: ``"error"`` fails on
    a null input, ``"skip"`` drops such rows, ``"keep"`` writes NaN.
    """
    assembler = VectorAssembler(
        inputCols=list(columns), outputCol=output, handleInvalid=handle_invalid
    )
    return assembler.transform(df)


def features_as_array(df: DataFrame, vector_col: str = "features") -> DataFrame:
    """Replace an ML vector column by an ``array<double>`` of the same name."""
    return df.withColumn(vector_col, vector_to_array(F.col(vector_col)))
