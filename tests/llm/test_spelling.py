"""Spelling variants against a plain-Python search of all words one character away."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from keelson.llm import spelling
from keelson.llm.spelling import spelling_variants


def _plain(texts: list[str | None]) -> set[tuple]:
    lower = lambda run: run.encode().lower().decode()
    counts = Counter(lower(run) for t in texts for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters = {c for w in words for c in w}
    forms, figures = {}, {}
    for word, n in words.items():
        cuts = [(word[:k], word[k:]) for k in range(len(word) + 1)]
        around = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
        near = [w for w in around if w in words and w != word]
        best = min(near, key=lambda w: (-words[w], w.encode()), default=None)
        forms[word] = best if best and words[best] >= 2 * n else None
        figures[word] = (n, len(near), words[best] if forms[word] else None)
    out = set()
    for word in words:
        root = word
        while forms[root]:
            root = forms[root]
        out.add((word, forms[word], root, *figures[word]))
    return out


def test_forms_and_roots_match_a_plain_search(spark):
    """Words of few letters, so that most have near ones, repeated letters and ties."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abÀéÉ"), k)) for k in rng.integers(3, 8, 300)]
    texts = [" ".join(rng.choice(words[: 1 + k * 4 % 299], 80)).title() for k in range(100)]
    texts += [None, "", "12 a_b x", texts[0], "long" * 5000, " ".join(["abab1abab"] * 5)]
    docs = spark.createDataFrame([(t, "own") for t in texts], "text string, word string").repartition(4)
    found = {tuple(r) for r in spelling_variants(docs).collect()}
    assert found == _plain(texts) and any(r[1] != r[2] for r in found if r[1])


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_no_join_broadcasts_the_vocabulary(spark, monkeypatch, capsys):
    """Files of few bytes can hold millions of words, so not even small ones may be broadcast."""
    store = spelling.stored

    def explained(df, purpose):
        df.explain()
        return store(df, purpose)

    monkeypatch.setattr(spelling, "stored", explained)
    texts = [("letter letters lettre better",)] * 9 + [("lettter",)] * 3
    spelling_variants(spark.createDataFrame(texts, "text string")).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans
