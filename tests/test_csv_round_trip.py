"""Round trip: rows written by Python's csv module come back unchanged."""

from __future__ import annotations

import csv
import io
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keelson.schema import PASSENGER_HEADER
from keelson.sources.passenger_csv import read_passenger_csv

# Text without line breaks; commas, quotes, spaces and non-ASCII letters included.
TEXT = st.one_of(
    st.none(),
    st.text(
        alphabet=st.sampled_from(list('abcXYZ ,"\\\'-.()éøß中')),
        min_size=1,
        max_size=12,
    ).filter(lambda s: s.strip(" ") != "" and s != PASSENGER_HEADER),
)
SMALL = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))
KEY = st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1))
FARE = st.one_of(st.none(), st.integers(0, 10**6).map(lambda cents: cents / 100))

ROW = st.tuples(KEY, SMALL, SMALL, TEXT, TEXT, SMALL, SMALL, SMALL, TEXT, FARE, TEXT, TEXT)


def _write(rows) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator="\n")
    buffer.write(PASSENGER_HEADER + "\n")
    for row in rows:
        writer.writerow(["" if v is None else (repr(v) if isinstance(v, float) else v) for v in row])
    return buffer.getvalue()


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=40))
def test_rows_survive_a_csv_round_trip(spark, tmp_path, rows):
    folder = tmp_path / uuid.uuid4().hex
    folder.mkdir()
    (folder / "part.csv").write_text(_write(rows), encoding="utf-8")
    got = sorted((tuple(r) for r in read_passenger_csv(spark, str(folder), on_malformed="null").collect()), key=repr)
    assert got == sorted(rows, key=repr)
