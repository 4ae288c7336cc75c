"""Label indexing: a frequency-ordered dictionary of class values.

The most frequent value gets index 0.0, the next 1.0 and so on; equal counts
are ordered by the text of the value. Fitting runs one aggregation on the
executors and brings only the (value, count) pairs to the driver, after
checking that there are at most ``max_labels`` of them. :func:`label_table` and
:func:`with_label_index` keep the dictionary as a table, for any number of values.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.broadcast import bounded_broadcast


@dataclass(frozen=True)
class LabelDictionary:
    """Fitted mapping from class values to label indices."""

    column: str
    dtype: T.DataType
    entries: tuple[tuple[Any, int], ...]

    @classmethod
    def fit(cls, df: DataFrame, column: str, max_labels: int = 1000) -> "LabelDictionary":
        """Count the non-null values of ``column`` and order them by frequency."""
        dtype = df.schema[column].dataType
        counts = df.where(F.col(column).isNotNull()).groupBy(column).count()
        rows = counts.limit(max_labels + 1).collect()
        if len(rows) > max_labels:
            raise ValueError(f"{column} has more than {max_labels} distinct labels")
        ordered = sorted(((r[0], int(r[1])) for r in rows), key=lambda e: (-e[1], _text(e[0])))
        return cls(column, dtype, tuple(ordered))

    @property
    def labels(self) -> list[Any]:
        """Class values in index order."""
        return [value for value, _ in self.entries]

    def index_of(self, value: Any) -> float | None:
        for position, (known, _) in enumerate(self.entries):
            if known == value:
                return float(position)
        return None

    def index_column(self, source: Column | None = None) -> Column:
        """Expression mapping a class value to its index; null if unknown."""
        source = F.col(self.column) if source is None else source
        expr = None
        for position, (value, _) in enumerate(self.entries):
            branch_cond = source == F.lit(value)
            expr = F.when(branch_cond, F.lit(float(position))) if expr is None else expr.when(
                branch_cond, F.lit(float(position))
            )
        return F.lit(None).cast("double") if expr is None else expr

    def decode_column(self, index: Column) -> Column:
        """Expression mapping a label index back to its class value; null if none."""
        expr = None
        for position, (value, _) in enumerate(self.entries):
            branch_cond = index == F.lit(float(position))
            expr = F.when(branch_cond, F.lit(value)) if expr is None else expr.when(
                branch_cond, F.lit(value)
            )
        return (F.lit(None) if expr is None else expr).cast(self.dtype)

    def to_frame(self, spark: SparkSession, count_name: str = "n", label_name: str = "label") -> DataFrame:
        """The dictionary as a table: value, count and label index."""
        schema = T.StructType(
            [
                T.StructField(self.column, self.dtype, True),
                T.StructField(count_name, T.LongType(), False),
                T.StructField(label_name, T.DoubleType(), False),
            ]
        )
        rows = [(value, count, float(i)) for i, (value, count) in enumerate(self.entries)]
        return spark.createDataFrame(rows, schema)


def _text(value: Any) -> str:
    return str(value)


def index_label(
    df: DataFrame,
    column: str,
    output: str = "label",
    dictionary: LabelDictionary | None = None,
) -> tuple[DataFrame, LabelDictionary]:
    """Add the label index of ``column``; fits the dictionary on ``df`` if not given."""
    fitted = dictionary or LabelDictionary.fit(df, column)
    return df.withColumn(output, fitted.index_column()), fitted


def with_label_index_from_counts(
    counts: DataFrame, column: str, count_col: str, label_name: str = "label"
) -> DataFrame:
    """Add the label index to a small table of counts per class value.

    ``counts`` may hold several rows per class value (for example one per
    value, split side and prediction). Each class is ranked by its total
    count, ties by the text of the value, as :class:`LabelDictionary` does;
    rows with a null value get a null index. Both windows run over the small
    counts table, so no second pass over the data is needed.
    """
    class_total = F.sum(count_col).over(Window.partitionBy(column))
    with_totals = counts.withColumn("_class_total", class_total)
    order = Window.orderBy(
        F.col(column).isNull(), F.col("_class_total").desc(), F.col(column).cast("string").asc()
    )
    index = F.when(F.col(column).isNotNull(), (F.dense_rank().over(order) - 1).cast("double"))
    return with_totals.withColumn(label_name, index).drop("_class_total")


def label_table(df: DataFrame, column: str, count_name: str = "n", label_name: str = "label") -> DataFrame:
    """The dictionary of ``column`` as a table (value, count and label index), for any number of values."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias(count_name))
    return with_label_index_from_counts(counts, column, count_name, label_name)


def with_label_index(df: DataFrame, column: str, output: str = "label") -> DataFrame:
    """Add the label index of ``column``, null where the value is null.

    The dictionary is joined as a table: broadcast while it is small, shuffled beyond that.
    """
    table = label_table(df, column, "_n", "_index").select(F.col(column).alias("_value"), "_index")
    joined = df.drop(output).join(bounded_broadcast(table), F.col(column) == F.col("_value"), "left")
    return joined.withColumn(output, F.col("_index")).drop("_value", "_index")
