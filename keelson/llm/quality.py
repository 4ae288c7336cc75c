"""Text quality classifier with learned subword vectors.

Words and character trigrams are hashed to a table of vectors; a document is the mean of its
vectors and a softmax layer turns it into class probabilities. Vectors and layer are learned
together by stochastic gradient descent in NumPy on a bounded sample of labelled documents.
Scoring runs over every whole text in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import run_hashes, slices, text_bytes

BUCKETS = 1 << 17
TRAINING_ROWS = 4000
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of each text's words and character trigrams, text after text.

    Case and signs count, as they tell much about quality. A text's last trigrams are filled up
    with zeros. Every text ends with one bucket of its own kind, so an empty text has a feature too.
    """
    data, offsets = text_bytes(texts)
    words, at = run_hashes(data, ~_SPACE[data], offsets)
    wide = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.uint32)
    second, third = wide[1:-1].copy(), wide[2:].copy()
    last = offsets[1:][np.diff(offsets) > 0] - 1
    second[last] = third[last] = third[last - 1] = 0
    grams = ((wide[:-2] << 16 | second << 8 | third) * np.uint32(2654435761)) >> np.uint32(16)
    half = BUCKETS // 2
    rows = len(offsets) - 1
    sizes = np.diff(at) + np.diff(offsets) + 1
    ends = np.cumsum(sizes)
    out = np.zeros(int(ends[-1]) if rows else 0, np.int64)
    shift = np.arange(rows)
    out[np.arange(len(words)) + np.repeat(offsets[:-1] + shift, np.diff(at))] = half + words % np.uint64(half)
    out[np.arange(len(data)) + np.repeat(at[1:] + shift, np.diff(offsets))] = grams % half
    return out, np.concatenate([[0], ends])


def train(texts: pa.Array, labels: np.ndarray, dim: int = 16, epochs: int = 12, rate: float = 0.5, seed: int = 0) -> tuple[np.ndarray, float]:
    """Learn vectors and softmax layer; return each bucket's share in the log-odds, and the bias.

    The model is linear in the mean vector, so the product of a bucket's vector and the
    difference of the two output rows is all that scoring needs.
    """
    rng = np.random.default_rng(seed)
    rows = []
    for _, part in slices(texts):
        found, at = features(part)
        for a, b in zip(at[:-1], at[1:], strict=True):
            ids, n = np.unique(found[a:b], return_counts=True)
            rows.append((ids.astype(np.int32), (n / (b - a)).astype(np.float32)))
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim)).astype(np.float32)
    out, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    share = max(labels.mean(), 1e-6), max(1 - labels.mean(), 1e-6)
    weight = np.where(labels == 1, 0.5 / share[0], 0.5 / share[1]).clip(0, 10)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for k in rng.permutation(len(rows)):
            ids, share_of = rows[k]
            mean = share_of @ vectors[ids]
            score = out @ mean + bias
            p = np.exp(score - score.max())
            p /= p.sum()
            p[int(labels[k])] -= 1
            p *= step * weight[k]
            back = p @ out
            out -= np.outer(p, mean)
            bias -= p
            vectors[ids] -= np.outer(share_of * len(ids) ** 0.5, back)
    return vectors @ (out[1] - out[0]), float(bias[1] - bias[0])


def label_sample(known: DataFrame, rows: int, key: str) -> DataFrame:
    """About ``rows`` rows of ``known`` with ``label`` 0 or 1, chosen by a hash of ``key``.

    Labels keep their proportions, but a rare one gets a tenth of ``rows``, or all that there are.
    """
    counts = {r.label: r["count"] for r in known.where("label IN (0, 1)").groupBy("label").count().collect()}
    share = lambda label: min(1.0, max(rows / max(sum(counts.values()), 1), rows / 10 / max(counts.get(label, 0), 1)))
    most = F.when(F.col("label") == 1, int(share(1) * (1 << 20))).when(F.col("label") == 0, int(share(0) * (1 << 20)))
    return known.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < most)


def fitted(sample: DataFrame) -> tuple[np.ndarray, float]:
    """Train on the ``text`` and ``label`` of a bounded sample, in one task; only the weights and the bias come back.

    With labels of one kind only or none, there are no weights, and the bias is that label's share or 0.5.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        rows = pa.table({c: pa.chunked_array([p[c] for p in parts], kind) for c, kind in (("text", pa.string()), ("label", pa.int64()))})
        rows = rows.sort_by([("text", "ascending"), ("label", "ascending")])
        labels = rows["label"].to_numpy()
        weights, bias = np.zeros(0, np.float32), float(labels.mean()) if len(labels) else 0.5
        if len(set(labels)) > 1:
            weights, bias = train(rows["text"].cast(pa.large_string()).combine_chunks(), labels)
        yield pa.RecordBatch.from_pydict({"weights": pa.array([weights.tobytes()], pa.binary()), "bias": [bias]})

    one_task = sample.select("text", F.col("label").cast("long").alias("label")).repartition(1)
    row = one_task.mapInArrow(fit, "weights binary, bias double").first()
    return (np.frombuffer(row.weights, np.float32), row.bias) if row else (np.zeros(0, np.float32), 0.5)


def quality_scores(docs: DataFrame, labelled: DataFrame, training_rows: int = TRAINING_ROWS, result: str = "score") -> DataFrame:
    """``docs`` with ``result``, the probability that the text is of good quality.

    ``labelled`` holds ``text`` and ``label`` (1 good, 0 bad; rows with another or no label are
    left out). About ``training_rows`` of them, chosen by a hash of the text, are what one task
    trains on; with labels of one kind only or none, the score is that label's share or 0.5.
    A null text is scored as an empty one. A column that is named as ``result`` is replaced.
    """
    known = labelled.select(F.coalesce("text", F.lit("")).alias("text"), "label")
    weights, bias = fitted(label_sample(known, training_rows, "text").distinct())
    if not len(weights):
        return docs.withColumn(result, F.lit(bias))
    model = docs.sparkSession.sparkContext.broadcast((weights, bias))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, bias = model.value
        for texts in batches:
            scores = []
            for _, part in slices(pa.array(texts, pa.large_string(), from_pandas=True)):
                found, at = features(part)
                scores.append(np.add.reduceat(weights[found], at[:-1]) / np.diff(at))
            odds = np.concatenate(scores) + bias if scores else np.zeros(0)
            yield pd.Series(1 / (1 + np.exp(-odds.astype(np.float64))))

    return docs.withColumn(result, score("text"))
