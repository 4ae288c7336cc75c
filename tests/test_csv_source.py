"""Passenger CSV reading: header and blank lines, quoting, short and long rows,
strict numeric typing and the malformed-line policies, checked against a
plain-Python reading of the same files."""

from __future__ import annotations

import os

import pytest

from keelson.schema import PASSENGER_COLUMNS, PASSENGER_HEADER
from keelson.sources.passenger_csv import (
    csv_lines,
    ingest_passenger_csv,
    malformed_lines,
    parse_passenger_lines,
    read_passenger_csv,
)
from tests.csv_brute_force import parse_files

# Made-up passenger lines for the test, covering the awkward cases: a quoted
# comma, doubled quotes, a null age, a fractional age, wrong case, a null key,
# a short row, a long row, a non-numeric class, an overflowing key, a stray
# header, blank lines and Unicode.
FILE_A = "\n".join(
    [
        PASSENGER_HEADER,
        '1,0,3,"Alder, A.",male,22,1,0,T1,7.5,,S',
        '2,1,1,"Birch, B.",female,38,1,0,T2,70.25,C85,C',
        '3,1,2,"Cedar, C.",female,,0,2,T3,13.0,C23 C25 C27,Q',
        '4,0,3,"Dogwood, D.",male,28.5,0,0,T4,8.0,,S',
        '5,0,3,"Elm, E.",Male,-1,0,0,T5,,F G73,',
        ',1,1,"Fir, F.",female,26,0,0,T6,30.0,D,S',
        '7,0,3,"Gum, G.",male,4,0,0',
        "",
        PASSENGER_HEADER,
        '8,1,2,"Hazel, H. ""Nut""",female,31,0,0,T8,12.5,,S,extra',
        '9,0,3rd,"Ilex, I.",male,unknown,0,0,T9,7.0,,S',
        '99999999999999999999,0,3,"Juniper, J.",male,40,0,0,T10,7.0,,S',
        '11,1,1,"Kéa, Ø.", female,19,0,0,T11,+80.5,B5,S ',
    ]
) + "\n"
# A second file whose lines end with a carriage return.
FILE_B = "\r\n".join(
    [PASSENGER_HEADER, '12,1,1,"Larch, L.",female,50,1,1,T12,99.0,E1,C', "", '13,0,2,"Maple, M.",male,,0,0,T13,.5,,Q']
) + "\r\n"


@pytest.fixture()
def csv_folder(tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.csv").write_bytes(FILE_A.encode("utf-8"))
    (folder / "b.csv").write_bytes(FILE_B.encode("utf-8"))
    return str(folder)


def _sorted(rows):
    return sorted(rows, key=repr)


def _expected():
    return parse_files({"a.csv": FILE_A, "b.csv": FILE_B})


def test_null_policy_matches_brute_force(spark, csv_folder):
    got = _sorted(tuple(r) for r in read_passenger_csv(spark, csv_folder, on_malformed="null").collect())
    want = _sorted(e["values"] for e in _expected())
    assert got == want


def test_drop_policy_removes_exactly_the_malformed_lines(spark, csv_folder):
    got = _sorted(tuple(r) for r in read_passenger_csv(spark, csv_folder, on_malformed="drop").collect())
    want = _sorted(e["values"] for e in _expected() if not e["bad_columns"])
    assert got == want


def test_malformed_lines_name_file_and_failing_columns(spark, csv_folder):
    got = _sorted((r.file_name, r.line, tuple(r.bad_columns)) for r in malformed_lines(spark, csv_folder).collect())
    want = _sorted((e["file_name"], e["line"], tuple(e["bad_columns"])) for e in _expected() if e["bad_columns"])
    assert got == want
    assert ("a.csv", '4,0,3,"Dogwood, D.",male,28.5,0,0,T4,8.0,,S', ("Age",)) in got
    assert any(cols == ("Pclass", "Age") for _, _, cols in got)
    assert any(cols == ("PassengerId",) for _, _, cols in got)


def test_fields_bind_by_position_and_keep_text_exactly(spark, csv_folder):
    rows = {r.PassengerId: r for r in read_passenger_csv(spark, csv_folder, on_malformed="null").collect()}
    assert rows[8].Name == 'Hazel, H. "Nut"' and rows[8].Embarked == "S"
    assert rows[11].Sex == " female" and rows[11].Embarked == "S " and rows[11].Name == "Kéa, Ø."
    assert rows[11].Fare == 80.5 and rows[13].Fare == 0.5
    assert rows[7].Ticket is None and rows[7].Embarked is None
    assert rows[5].Age == -1 and rows[5].Fare is None
    assert read_passenger_csv(spark, csv_folder).columns == list(PASSENGER_COLUMNS)


def test_ingest_puts_every_line_in_exactly_one_output(spark, csv_folder, tmp_path):
    table, quarantine = ingest_passenger_csv(spark, csv_folder, str(tmp_path / "t"), str(tmp_path / "q"))
    typed = spark.read.parquet(table)
    bad = spark.read.parquet(quarantine)
    expected = _expected()
    assert typed.count() == sum(1 for e in expected if not e["bad_columns"])
    assert bad.count() == sum(1 for e in expected if e["bad_columns"])
    assert typed.count() + bad.count() == len(expected)


def test_lines_table_with_carriage_returns_parses_like_files(spark, csv_folder):
    rows = [("b.csv", line + "\r") for line in FILE_B.split("\r\n") if line]
    lines = spark.createDataFrame(rows, "file_name string, line string")
    parsed = parse_passenger_lines(lines)
    got = _sorted(tuple(r) for r in parsed.select(*PASSENGER_COLUMNS).collect())
    want = _sorted(e["values"] for e in parse_files({"b.csv": FILE_B}))
    assert got == want


def test_file_names_come_from_the_files(spark, csv_folder):
    names = {r.file_name for r in csv_lines(spark, csv_folder).select("file_name").distinct().collect()}
    assert names == {"a.csv", "b.csv"}
    assert sorted(os.listdir(csv_folder)) == ["a.csv", "b.csv"]


def test_missing_path_raises(spark, tmp_path):
    from keelson.plans.jobs import survival_svm_job

    with pytest.raises(FileNotFoundError):
        survival_svm_job(spark, str(tmp_path / "nowhere.csv"))


def test_command_line_job(spark, csv_folder, capsys):
    from keelson.cli import main

    assert main([csv_folder, "--model", "svm"]) == 0
    assert "totalResults" in capsys.readouterr().out
    assert main([csv_folder + "/missing.csv"]) == 2


def test_first_line_is_skipped_whatever_it_holds(spark, tmp_path):
    """The rows are made up for this test."""
    from keelson.sources.passenger_csv import csv_lines

    lines = ['passengerid,survived', '1,0,3,"A ""B"" \\ C", male ,3', "# note", "  2,1,1"]
    (tmp_path / "other.csv").write_text("\n".join(lines) + "\n")
    assert [r.line for r in csv_lines(spark, str(tmp_path / "other.csv")).collect()] == lines[1:]


def test_control_characters_do_not_cut_lines(spark, tmp_path):
    """A made-up name with control characters in it."""
    (tmp_path / "a.csv").write_text(f'{PASSENGER_HEADER}\n1,0,3,"Al\x01der,\x02 A.",male,22,1,0,T1,7.5,,S\n', newline="")
    (row,) = read_passenger_csv(spark, str(tmp_path)).collect()
    assert (row.Name, row.Embarked) == ("Al\x01der,\x02 A.", "S")
