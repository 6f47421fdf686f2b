"""Tests for the raw file jobs. The input files are synthetic, and several are deliberately corrupted."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from hazeline.jobs import deliveries
from hazeline.study import Study
from tests.building import (
    FULL_HEADER,
    day,
    make_dataframe,
    make_raw_file_name,
    make_raw_text,
    read_report,
    make_station,
    make_full_year_lines,
    write_files,
    write_tables,
)
from tests.comparing import rows

FILES = {
    make_raw_file_name("good", 2022): make_raw_text(make_full_year_lines(2022)),
    make_raw_file_name("good"): make_raw_text(
        make_full_year_lines(2023), line_end="\r\n"
    ),
    make_raw_file_name("mill+yard 2", 2022): make_raw_text(
        [
            "2022-03-02 00:00:00,NA,1d,70,50,1,90",
            "2022-03-01 00:00:00, 12.5 ,20",
            "",
            "2023-01-01 00:00:00,1",
            "yesterday,2",
        ]
    ),
    make_raw_file_name("mill+yard 2"): make_raw_text(
        ["4,2023-01-02", "3,2023-01-01"], (*FULL_HEADER[1::-1], *FULL_HEADER[2:])
    ),
    make_raw_file_name("short"): make_raw_text(["2023-01-01,5"], FULL_HEADER[:6]),
    make_raw_file_name("short", 2022): "",
    make_raw_file_name("stranger"): make_raw_text(["2023-01-01,5"]),
    "notes.csv": "nothing",
}


@pytest.fixture(scope="module")
def registry(spark):
    stations = [
        make_station("mill", file_token="mill+yard 2"),
        make_station("short"),
        make_station("late"),
        make_station("good", "port"),
    ]
    return make_dataframe(spark, "stations", stations)


@pytest.fixture
def raw_dir(tmp_path) -> str:
    return write_files(tmp_path / "raw", FILES)


def read_report_column(out_dir: str, report: str, column: str) -> list[str]:
    return sorted(row[column] for row in read_report(out_dir, report))


def test_ingest_writes_sorted_valid_rows_and_quarantines_invalid_input(
    spark, raw_dir, registry, out_dir
):
    deliveries.ingest_station_files(spark, raw_dir, registry, out_dir)
    ingested_df = deliveries.ingest_station_files(spark, raw_dir, registry, out_dir)

    assert rows(
        ingested_df.where("station_id = 'mill'"),
        "obs_date",
        "pm25_ugm3",
        "pm10_ugm3",
        "air_temp_c",
    ) == [
        (day("2022-03-01"), 12.5, 20.0, None),
        (day("2022-03-02"), None, None, 70.0),
        (day("2023-01-02"), 4.0, None, None),
    ]
    keys = pd.read_parquet(f"{out_dir}/station_days.parquet")[
        ["station_id", "obs_date"]
    ].values.tolist()
    assert len(keys) == 733 and keys == sorted(keys)
    assert len(pd.read_parquet(f"{out_dir}/station_dimension.parquet")) == 4
    assert read_report_column(out_dir, "quarantined_rows", "reason") == [
        *["repeated_station_day"] * 2,
        "unreadable_timestamp",
    ]
    assert [
        reason.partition(":")[0]
        for reason in read_report_column(out_dir, "quarantined_files", "reason")
    ] == [
        "missing_columns",
        "missing_columns",
        "unknown_station",
        "unrecognised_name",
    ]
    assert {
        file.name: file.read_bytes().decode() for file in Path(raw_dir).iterdir()
    } == FILES


def test_inventory(spark, raw_dir, registry, out_dir):
    inventory_df = deliveries.inventory_station_files(spark, raw_dir, registry, out_dir)
    metric_columns = (
        "row_count",
        "column_count",
        "missing_calendar_dates",
        "dates_outside_year",
        "structural_pass",
    )
    assert rows(
        inventory_df.where("file_year = 2022"), "station_id", *metric_columns
    ) == [
        ("good", 365, 25, 0, 0, True),
        ("mill", 4, 25, 363, 2, False),
        ("short", 0, 1, 365, 0, False),
    ]
    assert read_report_column(out_dir, "unresolved_files", "source_file") == [
        "notes.csv",
        make_raw_file_name("stranger"),
    ]
    assert read_report_column(out_dir, "missing_station_years", "station_id") == [
        "late",
        "late",
    ]
    assert read_report_column(out_dir, "schema_signatures", "n_files") == [
        "1",
        "1",
        "1",
        "3",
    ]


def test_audit(spark, raw_dir, registry, out_dir):
    profile_df = deliveries.audit_station_files(spark, raw_dir, registry, out_dir)
    mill_profile_df = profile_df.where(
        "station_id = 'mill' AND file_year = 2022 AND measure LIKE 'pm%'"
    )
    assert rows(
        mill_profile_df, "measure", "null_pct", "coercion_failures", "median_value"
    ) == [
        ("pm10_ugm3", 75.0, 1, 20.0),
        ("pm25_ugm3", 25.0, 0, 2.0),
    ]
    assert read_report_column(out_dir, "plausibility_flags", "flag_type") == [
        "temperature out of [-10, 55] C"
    ]
    gate_results = read_report(out_dir, "summary/gate_verdicts")
    assert sorted(
        (row["city"], row["passed"], row["n_flags"]) for row in gate_results
    ) == [
        ("port", "true", "0"),
        ("town", "false", "1"),
    ]
    assert read_report_column(out_dir, "summary/failing_files", "station_id") == [
        "mill",
        "mill",
        "short",
        "short",
    ]
    assert set(read_report_column(out_dir, "summary/worst_missingness", "board")) == {
        "pm25",
        "weather",
    }


def test_quality_gate_accepts_366_days_in_leap_year(spark, tmp_path, registry, out_dir):
    study = Study(date(2023, 1, 1), date(2024, 12, 31))
    files = {
        make_raw_file_name("good").replace("_1D", "_1D_23"): make_raw_text(
            make_full_year_lines(2023)
        ),
        make_raw_file_name("good"): make_raw_text(make_full_year_lines(2024)),
    }
    gate_results_df = deliveries.quality_gate(
        spark, write_files(tmp_path / "raw", files), registry, out_dir, study
    )
    assert rows(gate_results_df, "city", "n_files", "passed") == [("port", 2, True)]
    assert read_report_column(out_dir, "structural_audit", "row_count") == [
        "365",
        "366",
    ]


def test_schema_drift_counts_every_file(spark, raw_dir):
    assert sum(
        n_files
        for (n_files,) in rows(deliveries.schema_drift(spark, raw_dir), "n_files")
    ) == len(FILES)


@pytest.mark.parametrize("files", [{}, {"_SUCCESS": "", ".hidden": "x"}])
def test_ingest_raises_when_folder_has_no_data_files(
    spark, tmp_path, registry, out_dir, files
):
    with pytest.raises(FileNotFoundError, match="holds no files"):
        deliveries.ingest_station_files(
            spark, write_files(tmp_path / "raw", files), registry, out_dir
        )


def test_archive_and_folder_inputs_give_same_result(spark, tmp_path, raw_dir, registry):
    archive_rows = [
        {"file_name": name, "csv_text": text} for name, text in FILES.items()
    ]
    archive_path = (
        write_tables(tmp_path / "data", station_files=archive_rows)
        + "/station_files.parquet"
    )
    archive_result_df, folder_result_df = (
        deliveries.quality_gate(spark, path, registry)
        for path in (archive_path, raw_dir)
    )
    assert rows(archive_result_df) == rows(folder_result_df)
