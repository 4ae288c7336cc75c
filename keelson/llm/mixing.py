"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.operators.broadcast import bounded_broadcast


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def poisson_steps(rates: pd.Series) -> pd.Series:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to where the rest is negligible."""

    def steps(rate: float) -> np.ndarray:
        k = np.arange(1, int(rate + 12 * rate**0.5 + 30))
        logs = np.concatenate([[0.0], k * np.log(rate) - np.cumsum(np.log(k))]) if rate > 0 else np.zeros(1)
        return np.minimum(np.cumsum(np.exp(logs - rate)), 1.0)

    return rates.map(steps)


def mix_sources(docs: DataFrame, targets: DataFrame, size: Column | None = None, seed: int = 0, number: str = "copy") -> DataFrame:
    """Repeat or leave out documents so that each source's share of the result meets its target.

    ``targets`` holds ``source`` and ``weight`` (only their proportions count); a source without
    one, or with none above 0, is left out, and a null source is a source of its own. Shares are
    in characters of text unless ``size`` gives another measure of a row; the total stays the
    same. Each document appears a Poisson number of times with its source's mean, found by
    inverting the distribution at a hash of ``doc_id``, text and seed, so a rerun repeats the same ones.

    Returns the columns of ``docs`` and ``number`` (the copy's number, from 1; a column with that name
    is replaced), in an order shuffled over all rows.
    """
    size = F.length(F.coalesce("text", F.lit(""))) + 1 if size is None else size
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sizes = docs.groupBy(name.alias("_source")).agg(F.sum(size).alias("_size"))
    weights = targets.where("weight > 0").groupBy(name.alias("_source")).agg(F.sum("weight").alias("_weight"))
    rates = sizes.join(weights, "_source").where("_size > 0")
    whole = rates.agg(F.sum("_weight").alias("_weights")).crossJoin(sizes.agg(F.sum("_size").alias("_total")))
    rate = F.col("_weight") / F.col("_weights") * F.col("_total") / F.col("_size")
    steps = rates.join(F.broadcast(whole)).select("_source", poisson_steps(rate.cast("double")).alias("_steps"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / F.lit(float(1 << 53))
    times = F.size(F.filter("_steps", lambda step: step <= F.col("_place")))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c.lower() != number.lower())).alias("_row")
    drawn = docs.select(row, name.alias("_source"), place.alias("_place")).join(bounded_broadcast(steps), "_source")
    copies = drawn.withColumn("_times", times).where("_times > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times")))
    order = F.xxhash64(F.lit(seed + 1), "_place", "_row.doc_id", "_copy")
    shuffled = copies.select("_row", F.col("_copy").alias("_number"), order.alias("_order"))
    return shuffled.repartition("_order").sortWithinPartitions("_order").select("_row.*", F.col("_number").alias(number))


def tempered_weights(docs: DataFrame, power: float = 0.5) -> DataFrame:
    """Target weights that lift small sources: each source's characters to the given power."""
    size = F.sum(F.length(F.coalesce("text", F.lit(""))) + 1)
    return docs.groupBy("source").agg(F.pow(size, F.lit(power)).alias("weight"))
