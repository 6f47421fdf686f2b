"""End-to-end tests of the study pipeline on synthetic files, including resuming an interrupted run."""

from pathlib import Path

import pytest

from hazeline.jobs import panel
from hazeline.jobs.logs import load_verified_events
from hazeline.jobs.progress import ProgressTracker
from hazeline.jobs.study import run_study
from hazeline.jobs.warehouse import raw_files_to_reports, run_sql_reports
from hazeline.plans.stations import station_summary
from hazeline.reports import STANDING_REPORTS
from hazeline.sources.outputs import OutputFolder
from tests.building import (
    day,
    make_dataframe,
    make_log_text,
    make_raw_file_name,
    make_raw_text,
    read_report,
    make_log_record,
    make_station,
    make_full_year_lines,
    write_files,
)
from tests.comparing import rows


def test_interrupted_study_resumes_from_completed_tables(
    spark, tmp_path, out_dir, monkeypatch
):
    registry = make_dataframe(
        spark,
        "stations",
        [make_station("a"), make_station("summer"), make_station("b", "port")],
    )
    files = {
        make_raw_file_name(token, 2022): make_raw_text(make_full_year_lines(2022))
        for token in "ab"
    }
    raw_dir = write_files(
        tmp_path / "raw",
        files | {make_raw_file_name("summer"): make_raw_text(["2023-06-01,9"])},
    )
    logs = {
        "1_town_v1.csv": make_log_text(
            [make_log_record(), make_log_record(event_id="E2", verified="No")]
        ),
        "2_port_v1.csv": make_log_text([make_log_record()]),
        "3_port_v2.csv": make_log_text([make_log_record(stage_to="9")]),
    }
    log_dir = write_files(tmp_path / "logs", logs)

    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(panel, "store_event_panel", fail)
        run_study(spark, raw_dir, log_dir, registry, out_dir)
    files_before_resume = set(Path(out_dir, "station_days.parquet").iterdir())

    assert rows(run_study(spark, raw_dir, log_dir, registry, out_dir)) == [
        ("town", "E1", "a", day("2022-10-12"), 1, 7, 7, 24.0, 48.0, 24.0),
        ("town", "E1", "summer", day("2022-10-12"), 1, 0, 0, None, None, None),
    ]
    assert set(Path(out_dir, "station_days.parquet").iterdir()) == files_before_resume
    quarantined_logs = read_report(out_dir, "quarantined_logs")
    assert [(row["city"], row["code"]) for row in quarantined_logs] == [
        ("port", "bad_stage_to")
    ]
    assert {row["passed"] for row in read_report(out_dir, "summary/gate_verdicts")} == {
        "false"
    }
    out = OutputFolder(spark, out_dir)
    assert [
        out.all_passed(name) for name in ("daily_state", "merged_panel", "event_panel")
    ] == [True, False, True]

    assert rows(station_summary(spark, out_dir), "station_id", "n_station_days") == [
        ("a", 365),
        ("b", 365),
        ("summer", 1),
    ]
    assert rows(run_sql_reports(spark, out_dir, names=["before_after"])) == [
        ("before_after", 1)
    ]
    assert rows(
        panel.validate_event_panel(spark, out_dir).select("passed").distinct()
    ) == [(True,)]


def test_builds_warehouse_and_reports_from_raw_files(spark, tmp_path, out_dir):
    registry = make_dataframe(
        spark,
        "stations",
        [make_station("a"), make_station("b", "port"), make_station("idle", "hamlet")],
    )
    files = {
        make_raw_file_name(token, 2022): make_raw_text(make_full_year_lines(2022))
        for token in "ab"
    }
    raw_dir = write_files(
        tmp_path / "raw", files | {"_notes.csv": "x", make_raw_file_name("a"): ""}
    )
    logs = {
        "1_town_v1.csv": make_log_text([make_log_record(notes="cut\x00here\uffff")]),
        "2_port_v1.csv": make_log_text([make_log_record(stage_to="9")]),
        "3_hamlet_v1.csv": make_log_text([]),
    }
    log_dir = write_files(tmp_path / "logs", logs)
    totals = raw_files_to_reports(spark, raw_dir, log_dir, registry, out_dir)

    metrics = {(city, report): values for city, report, *values in rows(totals)}
    assert set(metrics) == {
        (city, report) for city in ("town", "hamlet") for report in STANDING_REPORTS
    }
    assert all(metrics["hamlet", report] == [0, None] for report in STANDING_REPORTS)
    assert [
        metrics["town", report]
        for report in ("before_after", "coverage_matrix", "stage_spells")
    ] == [[1, 24.0], [12, 365.0], [1, 139.0]]
    assert len(read_report(f"{out_dir}/ingested", "quarantined_files")) == 2
    assert rows(station_summary(spark, f"{out_dir}/warehouse"), "station_id") == [
        ("a",)
    ]
    assert rows(load_verified_events(spark, log_dir=log_dir), "city", "notes") == [
        ("town", "cut\x00here\uffff")
    ]


def test_steps_rerun_after_completed_run_or_input_change(spark, out_dir):
    out, calls = OutputFolder(spark, out_dir), []
    ProgressTracker(out, "first").step("load", lambda: calls.append("start"))
    ProgressTracker(out, "first").step("load", lambda: calls.append("resumed"))
    new_input_tracker = ProgressTracker(out, "second")
    new_input_tracker.step("load", lambda: calls.append("other inputs"))
    new_input_tracker.finish()
    ProgressTracker(out, "second").step("load", lambda: calls.append("after the end"))
    assert calls == ["start", "other inputs", "after the end"]
