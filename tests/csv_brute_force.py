"""A plain-Python reading of passenger CSV text under the library's CSV rules,
used as the brute-force expectation in tests."""

from __future__ import annotations

import csv
import re

from keelson.schema import PASSENGER_FIELDS, PASSENGER_HEADER

_INT = re.compile(r"^[+-]?[0-9]+$")
_DEC = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$")
_LIMITS = {"bigint": (-(2**63), 2**63 - 1), "int": (-(2**31), 2**31 - 1)}


def _kind(dtype) -> str:
    return dtype.simpleString()


def _typed(raw: str | None, dtype):
    """(value, failed) for one field."""
    if raw is None:
        return None, False
    kind = _kind(dtype)
    if kind in _LIMITS:
        if not _INT.match(raw):
            return None, True
        value = int(raw)
        lo, hi = _LIMITS[kind]
        return (value, False) if lo <= value <= hi else (None, True)
    if kind == "double":
        return (float(raw), False) if _DEC.match(raw) else (None, True)
    return raw, False


def parse_files(files: dict[str, str]) -> list[dict]:
    """One dict per data line: file_name, line, values (12-tuple) and bad_columns."""
    out = []
    for name, text in files.items():
        for line in re.split(r"\r\n|\r|\n", text):
            if line.strip(" \t") == "" or line == PASSENGER_HEADER:
                continue
            fields = next(csv.reader([line]))
            fields = (fields + [""] * len(PASSENGER_FIELDS))[: len(PASSENGER_FIELDS)]
            values, bad = [], []
            for (col, dtype), raw in zip(PASSENGER_FIELDS, fields):
                value, failed = _typed(raw if raw != "" else None, dtype)
                values.append(value)
                if failed:
                    bad.append(col)
            out.append({"file_name": name, "line": line, "values": tuple(values), "bad_columns": bad})
    return out
