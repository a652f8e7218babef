"""Tests for catalogue CSV import and export. The malformed lines are synthetic test data."""

import csv
from datetime import date

import pytest

from millwatch.plans.intake import (
    apply_catalogue_revisions,
    validate_and_route_catalogue_lines,
)
from millwatch.schemas import MACHINE_SCHEMA
from millwatch.sources import catalogue
from tests.comparing import assert_same_table
from tests.rows import collect_sorted, machine, make_machines_df

HEADER = ",".join(MACHINE_SCHEMA)
EDGE_CASE_TEXTS = [
    'a,"b"',
    '"',
    '""',
    "back\\",
    '\\"',
    " padded ",
    "a\nb",
    "a\r\nb",
    "a\r",
    "#1",
    "Ünï",
]


def write_and_read_catalogue(spark, directory, **files):
    directory.mkdir()
    for name, lines in files.items():
        (directory / f"{name}.csv").write_text(
            "\r\n".join([HEADER, *lines]), encoding="utf-8"
        )
    return catalogue.read_catalogue_lines(spark, str(directory))


def test_export_round_trip_preserves_values(spark, tmp_path):
    rows = [
        machine(
            text, model=text, install_date=date(2021, 2, 3), max_energy_kw=0.1 + 0.2
        )
        for text in EDGE_CASE_TEXTS
    ]
    catalogue.write_machines(make_machines_df(spark, *rows), str(tmp_path / "export"))
    restored_df = catalogue.read_machines(spark, str(tmp_path / "export"))
    assert collect_sorted(restored_df, *MACHINE_SCHEMA) == sorted(
        tuple(row.values()) for row in rows
    )


def test_export_writes_standard_csv_and_overwrites_previous_export(spark, tmp_path):
    for texts in (["earlier"], EDGE_CASE_TEXTS):
        machines_df = make_machines_df(
            spark, *(machine("A", model=text) for text in texts)
        )
        catalogue.write_machines(machines_df, str(tmp_path / "export"))
    models = []
    for path in (tmp_path / "export").glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            models += [row["model"] for row in csv.DictReader(csv_file, strict=True)]
    assert sorted(models) == sorted(EDGE_CASE_TEXTS)


def test_export_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "delivered.csv").write_text(HEADER)
    with pytest.raises(FileExistsError, match="delivered.csv"):
        catalogue.write_machines(make_machines_df(spark, machine("A")), str(tmp_path))


def test_invalid_lines_are_rejected_with_file_name_and_reason(spark, lake, tmp_path):
    expected_reasons = {
        'B,"lathe,,,,,,,': "broken_quoting",
        'B,la"the,,,,,,,': "broken_quoting",
        "B,lathe": "wrong_field_count",
        "B,,,,,,,,,": "wrong_field_count",
        '"",lathe,,,,,,,': "no_machine_id",
        "B,,,,,2023-02-29,,,": "bad_date",
        'B,,,,,,"70,5",,': "bad_limit",
        "B,,,,,,,,NaN": "bad_limit",
    }
    valid_line = '#A, lathe ,"a, ""b""",,"",2024-02-29,70.5,,1e1'
    lines_df = write_and_read_catalogue(
        spark,
        tmp_path / "in",
        first=[valid_line, "", *expected_reasons],
        second=[valid_line],
    )
    accepted_df = validate_and_route_catalogue_lines(lines_df, lake.rejected_lines)
    expected_row = (
        "#A",
        " lathe ",
        'a, "b"',
        None,
        None,
        date(2024, 2, 29),
        70.5,
        None,
        10.0,
    )
    assert collect_sorted(accepted_df, *MACHINE_SCHEMA) == [expected_row, expected_row]
    rejected_df = lake.rejected_lines.read()
    assert dict(collect_sorted(rejected_df, "line_text", "reason")) == expected_reasons
    assert all(
        name.endswith("first.csv") for name in collect_sorted(rejected_df, "file_name")
    )


def test_catalogue_upsert_keeps_latest_revision_and_is_idempotent(
    spark, lake, tmp_path
):
    lake.catalogue.overwrite(
        make_machines_df(spark, *map(machine, ("revised", "same", "untouched")))
    )
    lines_df = write_and_read_catalogue(
        spark,
        tmp_path / "in",
        a=["revised,first,,,,,,,", "same,lathe,,,hall,,100,4,8", "new,first,,,,,,,"],
        b=["revised,second,,,,,,,", "revised,last,,,,,,,", "revised,rejected"],
    )
    revisions_df = validate_and_route_catalogue_lines(lines_df, lake.rejected_lines)
    outcomes_df = apply_catalogue_revisions(revisions_df, lake.catalogue)
    assert collect_sorted(outcomes_df, "machine_id", "type", "location", "outcome") == [
        ("new", "first", None, "inserted"),
        ("revised", "last", None, "updated"),
        ("same", "lathe", "hall", "unchanged"),
        ("untouched", "lathe", "hall", "unchanged"),
    ]
    snapshot = lake.catalogue.read().toArrow()
    rerun_df = apply_catalogue_revisions(revisions_df, lake.catalogue)
    assert set(collect_sorted(rerun_df, "outcome")) == {"unchanged"}
    assert_same_table(lake.catalogue.read(), snapshot)
