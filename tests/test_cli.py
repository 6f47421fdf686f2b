import inspect

import pytest

from hazeline.catalog import COMMANDS
from hazeline.cli import OPTIONS, SLICERS, main
from hazeline.sources.tables import SCHEMAS
from tests.building import (
    day,
    make_event,
    make_log_text,
    make_raw_file_name,
    make_raw_text,
    read_report,
    make_reading,
    make_log_record,
    write_files,
    write_tables,
)


def test_every_command_parameter_has_cli_option():
    parameters = {
        name
        for command in COMMANDS.values()
        for name in inspect.signature(command).parameters
    }
    assert parameters | set(SLICERS) == {
        "spark",
        "out_dir",
        "pace",
        "slicers",
        *OPTIONS,
    }


def test_query_prints_and_saves_result(spark, sample_dir, out_dir, capsys):
    assert (
        main(
            [
                "rule_violations",
                "--data",
                sample_dir,
                "--out",
                out_dir,
                "--save",
                "csv",
            ],
            spark,
        )
        == 0
    )
    assert "pm25_negative" in capsys.readouterr().out
    assert len(read_report(out_dir, "results/rule_violations")) == 8


def test_accepts_station_registry_as_spreadsheet_csv(spark, tmp_path, capsys):
    header = ",".join(field.split()[0] for field in SCHEMAS["stations"].split(","))
    write_files(
        tmp_path, {"stations.csv": f"{header}\r\nmill,town,mill,Mill,,,,True,,,\r\n"}
    )
    raw_dir = write_files(
        tmp_path / "raw", {make_raw_file_name("mill"): make_raw_text(["2023-01-01,-5"])}
    )
    assert (
        main(
            [
                "plausibility_flags",
                "--raw",
                raw_dir,
                "--stations",
                f"{tmp_path}/stations.csv",
            ],
            spark,
        )
        == 0
    )
    assert "negative concentration" in capsys.readouterr().out


@pytest.mark.parametrize(("verified", "status"), [("No", 0), ("Perhaps", 1)])
def test_log_validation_exits_nonzero_only_on_errors(
    spark, tmp_path, out_dir, verified, status
):
    log_dir = write_files(
        tmp_path / "logs",
        {"1_town_v1.csv": make_log_text([make_log_record(verified=verified)])},
    )
    assert (
        main(["validate_event_logs", "--logs", log_dir, "--out", out_dir], spark)
        == status
    )


@pytest.mark.parametrize(("stage_from", "status"), [(0, 0), (2, 1)])
def test_inconsistent_stage_transition_exits_nonzero(
    spark, tmp_path, out_dir, stage_from, status
):
    data_dir = write_tables(
        tmp_path / "data", stage_events=[make_event(1, "2022-11-01", stage_from, 3)]
    )
    assert (
        main(["validate_daily_state", "--data", data_dir, "--out", out_dir], spark)
        == status
    )


def test_unbalanced_panel_exits_nonzero(spark, awkward_dir, out_dir):
    assert (
        main(["validate_merged_panel", "--data", awkward_dir, "--out", out_dir], spark)
        == 1
    )


def test_validates_stored_event_panel_without_rebuilding(
    spark, awkward_dir, tmp_path, out_dir
):
    assert (
        main(["validate_event_panel", "--data", awkward_dir, "--out", out_dir], spark)
        == 1
    )

    panel_key = {"city": "town", "event_id": "town-1", "station_id": "a"}
    data_dir = write_tables(
        tmp_path / "data",
        station_days=[make_reading("a", "2022-11-01")],
        stage_events=[make_event(1, "2022-11-01", 0, 1)],
        stored_panel=[
            {
                **panel_key,
                "rel_day": rel_day,
                "calendar_date": day("2022-11-01", rel_day),
            }
            for rel_day in range(-7, 8)
        ],
    )
    assert (
        main(["validate_event_panel", "--data", data_dir, "--out", out_dir], spark) == 0
    )


def test_applies_width_and_slicer_options(spark, sample_dir, out_dir):
    common_args = [
        "--data",
        sample_dir,
        "--out",
        out_dir,
        "--save",
        "csv",
        "--show",
        "0",
    ]
    assert (
        main(["before_after_by_width", *common_args, "--width", "2", "20"], spark) == 0
    )
    assert {
        row["half_width"]
        for row in read_report(out_dir, "results/before_after_by_width")
    } == {"2", "20"}
    assert (
        main(
            [
                "sliced_dashboard",
                *common_args,
                "--no-in-season",
                "--years",
                "2023",
                "2023",
            ],
            spark,
        )
        == 0
    )
    months = {
        row["point"][:7]
        for row in read_report(out_dir, "results/sliced_dashboard")
        if row["visual"] == "trend"
    }
    assert months == {f"2023-0{month}" for month in range(3, 10)}


def test_missing_input_exit_code_differs_from_validation_failure(
    spark, tmp_path, capsys
):
    assert main(["before_after", "--data", str(tmp_path)], spark) == 2
    assert (
        "neither station_days.parquet nor station_days.csv" in capsys.readouterr().err
    )
