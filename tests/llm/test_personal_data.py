"""Personal data: strict spans against plain patterns, time on very long texts, and what the trees add and reject.

All addresses and numbers are made up for these tests.
"""

from __future__ import annotations

import random
import re
import time

import pytest

from keelson.llm import pii
from keelson.llm.pii import KINDS, personal_data, strict_spans

PLAIN = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


@pytest.mark.parametrize("letters", ["ab1.@_-", "01.25 ", "a@.é_", "+1 ()-23", "4111 -", "a1@. -+é("])
def test_strict_spans_are_those_of_the_plain_patterns(letters):
    draw = random.Random(letters)
    for _ in range(5000):
        text = "".join(draw.choices(letters, k=draw.randint(0, 30)))
        plain = [(m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in PLAIN[kind].finditer(text) if pii._passes(kind, m[0])]
        assert strict_spans(text) == sorted(plain), text


@pytest.mark.parametrize("part", ["1", "a", "@", "a@", "1.1.", "+1(", "0" * 5000 + ".1.1.1 "])
def test_very_long_texts_take_little_time(part):
    text, start = part * (500_000 // len(part)) + "@", time.process_time()
    pii._free(text, strict_spans(text), pii.candidates(text))
    assert time.process_time() - start < 5


@pytest.fixture(scope="module")
def corpus() -> list[str]:
    """Texts with addresses and numbers in strict formats, from which the trees learn."""
    draw, texts = random.Random(1), []
    number = lambda n: "".join(draw.choices("0123456789", k=n))
    for k in range(400):
        card = "4" + number(14)
        card += next(d for d in "0123456789" if pii.luhn(card + d))
        ip = ".".join(str(draw.randint(1, 255)) for _ in range(4))
        texts.append(f"They met at home. Then user{k}@mail{k % 7}.example.com wrote, {ip} was down, {card} was used, +1 ({number(3)}) 555-{number(4)} rang")
    return texts


def test_trees_add_spans_and_reject_look_alikes_of_every_kind(spark, corpus):
    added = {"email": "jane.doe (at) mail (dot) example (dot) com", "ip": "10 . 20 . 30 . 25", "card": "4111.1111.1111.1111", "phone": "(555) 555-0100"}
    rejected = {"email": "see you @ home.then", "ip": "1,234,567,890", "card": "4111 1111 1111 1112", "phone": "2024-10-12"}
    texts = [*corpus, *(f"so {t} it is" for t in [*added.values(), *rejected.values()]), None, ""]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, base_spans string")
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.added_spans] for r in personal_data(docs).collect()}
    assert [found[400 + k] for k in range(4)] == [[t] for t in added.values()]
    for k, text in enumerate(rejected.values()):
        assert pii.candidates(texts[404 + k]) and found[404 + k] == [], text
    assert found[408] == found[409] == []


def test_an_empty_table_has_no_spans(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
