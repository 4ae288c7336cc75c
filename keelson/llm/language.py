"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent character n-grams in order. A document is given
the language whose profile has the smallest out-of-place distance to the document's own list.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.llm.words import slices

PROFILE_SIZE = 300
ROWS_PER_LANGUAGE = 2000
NO_LETTERS = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point's lower-case letter, or 32 for anything but a letter."""
    points = (chr(c) for c in range(0x110000))
    return np.array([ord(c.lower()[0]) if c.isalpha() else 32 for c in points], np.uint32)


def frequent_ngrams(text: str, most: int = PROFILE_SIZE) -> tuple[np.ndarray, np.ndarray]:
    """The text's most frequent n-grams of one to three characters, with counts, most frequent first.

    All that is not a letter counts as one space. Ties are in order of the n-gram's code.
    """
    codes = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)].astype(np.int64)
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    if len(codes) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    one, two = codes[codes != 32], codes[:-1] << 21 | codes[1:]
    grams = np.sort(np.concatenate([one, two, two[:-1] << 21 | codes[2:]]))
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    counts = np.diff(np.append(first, len(grams)))
    order = np.argsort(-counts, kind="stable")[:most]
    return grams[first[order]], counts[order]


def learn_profiles(docs: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE, size: int = PROFILE_SIZE) -> DataFrame:
    """``lang``, ``gram`` and ``rank`` of each language's ``size`` most frequent n-grams.

    Learns from ``text`` and ``lang``, on about ``rows_per_language`` documents of each language
    that a hash of the text selects. Each document adds the shares of its frequent n-grams.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    share = known.groupBy("lang").agg((F.lit(float(rows_per_language)) / F.count("*")).alias("share"))
    picked = known.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"], strict=True):
                grams, counts = frequent_ngrams(text, 4 * size)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts / max(counts.sum(), 1)})

    total = picked.select("lang", "text").mapInPandas(count, "lang string, gram long, n double").groupBy("lang", "gram").agg(F.round(F.sum("n"), 9).alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return total.withColumn("rank", rank).where(F.col("rank") < size).select("lang", "gram", "rank")


def predict_language(docs: DataFrame, profiles: DataFrame, size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (1: same order as the profile, 0: nothing shared).

    A text that is null or has no letter, and every text when there are no profiles, gets
    ``und`` and score 0. Equal distances go to the first language in alphabetical order.
    Only the profiles (``size`` rows for each language) reach the driver and are broadcast.
    """
    found = profiles.toPandas().sort_values(["lang", "rank"])
    languages = sorted(set(found["lang"]))
    grams = np.unique(found["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams) + 1, len(languages)), -1, np.int64)
    ranks[np.searchsorted(grams, found["gram"]), [languages.index(x) for x in found["lang"]]] = found["rank"]
    model = docs.sparkSession.sparkContext.broadcast((languages, grams, ranks))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, grams, ranks = model.value
        for texts in batches:
            out = []
            for text in texts:
                own = frequent_ngrams(text, size)[0] if text and languages else ()
                if not len(own):
                    out.append((NO_LETTERS, 0.0))
                    continue
                at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
                there = np.where((grams[at] == own)[:, None], ranks[at], -1)
                moved = np.where(there < 0, size, np.abs(there - np.arange(len(own))[:, None])).sum(axis=0)
                best = int(moved.argmin())
                out.append((languages[best], 1 - moved[best] / (size * len(own))))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    return kept.withColumn("_found", predict("text")).select(*kept.columns, "_found.*")
