"""Find personal data in texts: strict patterns, and candidates judged by boosted trees.

Spans that match a strict pattern and pass its check are always reported. Looser generators
propose further, overlapping candidates (numbers without country code, addresses with ``(at)``).
Trees trained on format and context features give each a probability, and a threshold calibrated
on held-out candidates selects those to report.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone")
# What the strict patterns match: an e-mail address, four groups of digits with dots, a number of two
# digits or more with single spaces or hyphens, and a number after a plus. No pattern starts within a run of digits
# and none gives back what it has read, so the time grows with the text's length only.
LOCAL = "".join(chr(c) for c in range(128) if chr(c).isalnum() or chr(c) in "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOOSE = {
    "email": re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}(?: ?@ ?| ?[(\[]at[)\]] ?)[\w-]{1,64}(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]{1,64})+"),
    "ip": re.compile(r"(?<!\d)\d{1,3}(?: ?[.,] ?\d{1,3}){3}"),
    "card": re.compile(r"(?<!\d)\d{4}(?:[ .-]?\d{2,7}){2,4}"),
    "phone": re.compile(r"(?<!\d)[+(]?\d{1,4}(?:[ ().-]{1,2}\d{2,5}){2,4}"),
}
WORDS = re.compile(r"\b(?:mail|e-mail|contact|tel|phone|call|fax|card|visa|ip|host|server|version|order|isbn)\b", re.I)
SENTENCES = re.compile(r"\b([^\W\d_]++) ([^\W\d_]++)\. ?([^\W\d_]++)")
ENDINGS = {"com", "net", "org", "edu", "gov", "info", "io", "eu", "de", "fr", "es", "it", "nl", "uk", "us", "ch", "example"}
SAMPLE_ROWS, EXAMPLES_PER_TEXT = 20_000, 40


def luhn(digits: str) -> bool:
    """Whether the last digit is right for the digits before it."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _passes(kind: str, span: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(part) < 4 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in span.split(".")))
    digits = re.sub("[^0-9]", "", span)
    return 10 <= len(digits) <= 15 if kind == "phone" else 14 <= len(digits) <= 19 and luhn(digits)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of each address: from each ``@`` to the left, no further than the last match, and to the right."""
    last, at = 0, text.find("@")
    while at >= 0:
        before = text[last:at]
        start = last + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        last = domain.end() if domain else at + 1
        at = text.find("@", last)


def strict_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, kind number, end) of each match of a strict pattern that passes its check, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for number, kind in enumerate(KINDS[1:], 1):
        found += [(m.start(), number, m.end()) for m in PATTERNS[kind].finditer(text) if _passes(kind, m[0])]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int, str]]:
    """(start, kind number, end) that the loose generators propose."""
    found = []
    for number, kind in enumerate(KINDS):
        if kind != "email" or "@" in text or "at)" in text or "at]" in text:
            found += [(m.start(), number, m.end()) for m in LOOSE[kind].finditer(text)]
    return found


def _free(text: str, spans: list[tuple[int, int, int]], proposed: list[tuple[int, int, int]]) -> tuple[bytearray, list[tuple[int, int, int]]]:
    """The characters that ``spans`` take up, and the proposed spans that touch none of them."""
    taken = bytearray(len(text))
    for start, _, end in spans:
        taken[start:end] = b"\1" * (end - start)
    return taken, [c for c in proposed if taken.find(1, c[0], c[2]) < 0]


def span_features(text: str, start: int, kind: int, end: int) -> list[float]:
    """Format and context of a span."""
    span, before, after = text[start:end], text[max(0, start - 30) : start], text[end : end + 1]
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    last = re.split(r"\W+", span)[-1]
    return [
        kind, len(span), len(digits), len(groups), max(map(len, groups), default=0), max((int(g[:4]) for g in groups), default=0),
        luhn(digits) if digits else 0, span.count("."), span.count(" "), span.count("-"), "(" in span, "@" in span,
        before[-1:].isalnum() or before[-1:] in ".-", after.isalnum(), len(WORDS.findall(before)),
        span.count(","), last.lower() in ENDINGS, len(last), min(map(len, groups), default=0),
    ]


def _variants(kind: str, span: str) -> list[tuple[str, int]]:
    """Other ways to write a span that are personal data too (1), and look-alikes that are not (0)."""
    digits = re.sub("[^0-9]", "", span)
    if kind == "email":
        local, _, domain = re.sub("[0-9]+", "", span).partition("@")
        lettered, short = f"{local.strip('.')}@{domain}", f"{local.strip('.')}@{'.'.join(domain.split('.')[-2:])}"
        return [(form, 1) for s in (span, lettered, short) for form in (s, s.replace("@", " @ "), s.replace("@", "[at]"), s.replace("@", " (at) ").replace(".", " (dot) "))]
    if kind == "ip":
        parts = [int(p.lstrip("0") or 0) for p in span.split(".")]
        return [(" . ".join(map(str, parts)), 1), (", ".join(map(str, parts)), 1), (".".join(map(str, [*parts[:3], 256 + parts[3]])), 0), (f"{1 + parts[0] % 9}," + ",".join(f"{p:03d}" for p in parts[1:]), 0)]
    if kind == "card":
        wrong = digits[:-1] + str((int(digits[-1]) + 5) % 10)
        return [(sign.join(number[k : k + 4] for k in range(0, len(number), 4)), label) for sign in (".", " ", "-", "") for number, label in ((digits, 1), (wrong, 0))]
    national = re.sub(r"^\+[0-9]{1,3}[ .-]", "", span)
    date = f"{1900 + int(digits[:2])}-{1 + int(digits[2]):02d}-{10 + int(digits[3])}"
    return [(national, 1)] * (national != span) + [(date, 0), (f"{date} {digits[4:6]}", 0)]


def _labelled(text: str) -> Iterator[tuple[list[float], int]]:
    """At most about ``EXAMPLES_PER_TEXT`` examples of each sort from a text.

    Strict spans and other ways to write them are personal data. Look-alikes made from them, candidates
    that fail their check and sentences with an ``@`` between two words are not.
    """
    some = lambda found: found[:: len(found) // EXAMPLES_PER_TEXT + 1]
    strict = strict_spans(text)
    for start, kind, end in some(strict):
        yield span_features(text, start, kind, end), 1
        for other, label in _variants(KINDS[kind], text[start:end]):
            near = text[max(0, start - 30) : start]
            yield span_features(near + other + text[end : end + 1], len(near), kind, len(near) + len(other)), label
    for start, kind, end in some(_free(text, strict, candidates(text))[1]):
        digits = re.sub("[^0-9]", "", text[start:end])
        if kind and not _passes(KINDS[kind], text[start:end]) and (KINDS[kind] != "phone" or len(digits) != 10):
            yield span_features(text, start, kind, end), 0
    if m := SENTENCES.search(text):
        for sign in (" @ ", "@ "):
            other = f"{m[1]}{sign}{m[2]}.{m[3]}"
            near = text[max(0, m.start() - 30) : m.start()]
            yield span_features(f"{near}{other} ", len(near), 0, len(near) + len(other)), 0


def train_span_model(docs: DataFrame, sample_rows: int = SAMPLE_ROWS, precision: float = 0.98) -> tuple[BoostedTrees | None, float]:
    """Trees and threshold, from the examples in about ``sample_rows`` documents that a hash selects.

    A fifth of the examples is held out; the threshold is the lowest at which ``precision`` of
    those selected are personal data. Without examples of both kinds there is no model.
    """
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.where("text IS NOT NULL").select("text").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for text in batch["text"] for row in _labelled(text)]
            if rows:
                yield pd.DataFrame({"x": [[float(v) for v in x] for x, _ in rows], "y": [y for _, y in rows]})

    found = sample.mapInPandas(examples, "x array<double>, y int").toPandas()
    found = found.assign(x=found["x"].map(tuple)).sort_values(["x", "y"])
    if found["y"].nunique() < 2:
        return None, 1.0
    x, y = np.array(found["x"].tolist()), found["y"].to_numpy(np.float64)
    held = np.random.default_rng(0).random(len(y)) < 0.2
    model = BoostedTrees().fit(x[~held], y[~held])
    p = model.probability(x[held])
    order = np.argsort(-p)
    right = np.cumsum(y[held][order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    return model, max(0.5, float(p[order][good[-1]])) if len(good) else 1.0


def personal_data(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with ``base_spans`` and ``added_spans``: arrays of ``kind``, ``start`` and ``end``.

    Offsets are in code points, the end is exclusive. ``added_spans`` are candidates that the
    trees select and that touch no other span. A null text has no spans.
    """
    trained = docs.sparkSession.sparkContext.broadcast(train_span_model(docs, sample_rows))
    span = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"base_spans {span}, added_spans {span}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, threshold = trained.value
        for texts in batches:
            base = [strict_spans(t or "") for t in texts]
            added: list[list] = [[] for _ in base]
            free = {row: _free(t, base[row], found) for row, t in enumerate(texts) if t and (found := candidates(t))}
            proposed = [(row, c) for row, (_, found) in free.items() for c in found]
            if model and proposed:
                p = model.probability(np.array([span_features(texts.iloc[row], *c) for row, c in proposed], np.float64))
                for k in np.argsort(-p, kind="stable"):
                    row, (start, kind, end) = proposed[k]
                    if p[k] >= threshold and free[row][0].find(1, start, end) < 0:
                        added[row].append((start, kind, end))
                        free[row][0][start:end] = b"\1" * (end - start)
            tell = lambda rows: [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(row)] for row in rows]
            yield pd.DataFrame({"base_spans": tell(base), "added_spans": tell(added)})

    kept = docs.drop("base_spans", "added_spans")
    return kept.withColumn("_found", find("text")).select(*kept.columns, "_found.*")
