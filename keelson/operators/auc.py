"""ROC AUC from a continuous score, per group, without a global sort.

Both operators reduce the rows to counts of positives and negatives per
distinct (group, bucket, score) or (group, bin); Spark does that with
map-side partial aggregation, so repeated scores and a group that holds most
rows cost no more than any other.

``exact_roc_auc`` then needs, for every distinct score, the number of
negatives with a lower score in its group: a prefix sum in score order. A
single window over a whole group would put that group into one task, so each
group is cut into buckets at quantiles of its scores: a window runs inside
each bucket, and a small table of bucket totals supplies the offsets from
earlier buckets. Every branch reads the narrow (group, score, label) columns
and pre-aggregates before its shuffle, so only two shuffles carry per-score
data.

``binned_roc_auc`` cuts each group at a fixed number of quantiles and counts
rows in the same bin as tied. It needs two narrow scans and no shuffle of
per-row data.

Quantiles keep the buckets even whatever the distribution of the scores. A
score that equals a quantile has a bucket to itself, so a value that many rows
share never hides the order of the scores around it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelson.operators.broadcast import bounded_broadcast

_INF = float("inf")
#: More quantiles than this would make the sketches of the scores large.
MOST_CUTS = 10_000
#: Quantiles of all groups together that may be broadcast.
MOST_BROADCAST_CUTS = 2_000_000


def _bucket(score: Column, cuts: Column, n_cuts: int) -> Column:
    """Monotone bucket number of a score among ascending ``cuts``, by binary search.

    Scores equal to a cut, and infinite and NaN ones, have buckets of their own.
    """
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(n_cuts.bit_length()))))
    below = F.aggregate(
        steps, F.lit(0), lambda found, step: found + F.when(F.get(cuts, found + step - 1) < score, step).otherwise(0)
    )
    equal = F.exists(F.slice(cuts, below + 1, F.lit(1)), lambda cut: cut == score)
    return (
        F.when(score == F.lit(-_INF), F.lit(-1))
        .when(F.isnan(score), F.lit(2 * n_cuts + 3))
        .when(score == F.lit(_INF), F.lit(2 * n_cuts + 2))
        .when(F.coalesce(equal, F.lit(False)), 2 * below + 1)
        .otherwise(2 * below)
    )


def _labelled(df: DataFrame, score: str, label: str) -> DataFrame:
    return df.where(F.col(score).isNotNull() & F.col(label).isNotNull())


def _finish(contrib: DataFrame, group_by: Sequence[str], output: str) -> DataFrame:
    totals = contrib.groupBy(*group_by).agg(
        F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"), F.sum("_c").alias("_C")
    )
    auc = F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_C") / (F.col("_P") * F.col("_N")))
    return totals.select(*group_by, auc.alias(output))


def _with_bucket(rows: DataFrame, group_by: Sequence[str], score: str, n_cuts: int) -> DataFrame:
    """Attach a bucket number, from ``n_cuts`` approximate quantiles of each group's finite scores.

    The quantiles come from a sketch aggregate that is merged across tasks.
    Their table has one row per group and is broadcast after a size check, so
    the rows are not shuffled by group (a group may hold most rows).
    """
    if n_cuts < 1:
        return rows.withColumn("_b", F.lit(0))
    s = F.col(score)
    finite = F.when(~F.isnan(s) & (F.abs(s) != F.lit(_INF)), s)
    shares = F.array(*(F.lit(k / (n_cuts + 1)) for k in range(1, n_cuts + 1)))
    # The sketch's rank error must stay well below a bucket's share of the rows.
    cuts = rows.groupBy(*group_by).agg(F.percentile_approx(finite, shares, max(10_000, 20 * n_cuts)).alias("_cuts"))
    cuts = bounded_broadcast(cuts, max(1, MOST_BROADCAST_CUTS // n_cuts))
    return rows.join(cuts, list(group_by)).withColumn("_b", _bucket(s, F.col("_cuts"), n_cuts)).drop("_cuts")


def exact_roc_auc(
    df: DataFrame,
    group_by: Sequence[str],
    score: str,
    label: str,
    output: str = "roc_auc",
    rows_per_bucket: int = 1_000_000,
) -> DataFrame:
    """Exact AUC per group: P(score of a positive > score of a negative), ties half.

    Rows with a null score or label are ignored; label 1.0 is positive and
    0.0 negative. The result is null for a group with only one class.
    ``rows_per_bucket`` sets about how many rows of the largest group share one
    bucket (one window partition), as long as that takes at most ``MOST_CUTS`` cuts.
    """
    g = list(group_by)
    y = F.col(label)
    rows = _labelled(df, score, label).select(*g, score, label)
    largest = rows.groupBy(*g).count().agg(F.max("count")).first()[0] or 0
    bucketed = _with_bucket(rows, g, score, min(MOST_CUTS, (largest - 1) // rows_per_bucket))
    per_score = bucketed.groupBy(*g, "_b", score).agg(
        F.count_if(y == 1.0).cast("double").alias("_pos"),
        F.count_if(y == 0.0).cast("double").alias("_neg"),
    )
    within = Window.partitionBy(*g, "_b").orderBy(score).rowsBetween(Window.unboundedPreceding, -1)
    local = per_score.withColumn("_below", F.coalesce(F.sum("_neg").over(within), F.lit(0.0)))
    bucket_neg = bucketed.groupBy(*g, "_b").agg(F.count_if(y == 0.0).cast("double").alias("_bneg"))
    earlier = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_neg.select(
        *g, "_b", F.coalesce(F.sum("_bneg").over(earlier), F.lit(0.0)).alias("_offset")
    )
    contrib = local.join(offsets, [*g, "_b"]).withColumn(
        "_c", F.col("_pos") * (F.col("_offset") + F.col("_below") + F.lit(0.5) * F.col("_neg"))
    )
    return _finish(contrib, g, output)


def binned_roc_auc(
    df: DataFrame,
    group_by: Sequence[str],
    score: str,
    label: str,
    output: str = "roc_auc",
    bins: int = 1000,
) -> DataFrame:
    """Approximate AUC per group from at most ``bins`` score thresholds.

    Each bin between two quantiles holds about ``2 / bins`` of the group's rows, which bounds
    the error at about that share of the rarer rows' pairs. Null exactly when the group has
    only one class, as for the exact AUC.
    """
    g = list(group_by)
    y = F.col(label)
    binned = (
        _with_bucket(_labelled(df, score, label).select(*g, score, label), g, score, max(1, bins // 2 - 2))
        .groupBy(*g, "_b")
        .agg(
            F.count_if(y == 1.0).cast("double").alias("_pos"),
            F.count_if(y == 0.0).cast("double").alias("_neg"),
        )
    )
    earlier = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    contrib = binned.withColumn(
        "_c",
        F.col("_pos")
        * (F.coalesce(F.sum("_neg").over(earlier), F.lit(0.0)) + F.lit(0.5) * F.col("_neg")),
    )
    return _finish(contrib, g, output)
