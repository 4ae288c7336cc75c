"""Removal of repeated passages against a plain-Python version."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from keelson.llm.passages import remove_repeated_passages

WORDS = [f"w{k}" for k in range(300)]


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def _plain(texts: list[str | None], window: int) -> list[tuple[int, int, str]]:
    """Words, removed words and kept text of each document, from a count of all windows."""
    docs = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    count = Counter(tuple(d[k : k + window]) for d in docs for k in range(len(d) - window + 1))
    out = []
    for words in docs:
        gone = {j for k in range(len(words) - window + 1) if count[tuple(words[k : k + window])] > 1 for j in range(k, k + window)}
        out.append((len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return out


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Shared passages of 35 words or more, shorter ones, repeats within a text, copies, odd and very long texts."""
    passage, least, short = _text(1, 60), _text(2, 35), _text(3, 34)
    odd = [None, "", " \t\n", short, short, "la " * 100, "x y " * 36, f"é {passage}   ü"]
    shared = [f"{_text(10 + k, 20)} {passage} {_text(50 + k, 20)}" for k in range(20)]
    spaced = [passage.replace(" ", " \n\t"), f"{_text(90, 3000)} {least} {_text(91, 2000)}", f"{least} {_text(92, 10)}"]
    return [*odd, *shared, *spaced, *[_text(4, 80)] * 4, _text(5, 200)]


@pytest.mark.parametrize("most", [50_000, 3])
def test_removed_words_match_a_plain_count_of_windows(spark, texts, most):
    """With a low bound, the windows of frequent minimisers are counted one by one."""
    rows = [(k, t, "own", k) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs, most=most).collect()}
    assert found == dict(enumerate(_plain(texts, 35)))


def test_other_window_sizes_and_null_ids(spark):
    texts = [f"{_text(1, 12)} a", f"b {_text(1, 12)}", _text(2, 30)]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    found = sorted((r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs, window=10, core=3).collect())
    assert found == sorted(_plain(texts, 10))
    assert remove_repeated_passages(docs.limit(0)).count() == 0
