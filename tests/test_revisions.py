"""Tests for log revision review, using synthetic logs. Some are intentionally invalid."""

from hazeline.cli import main
from hazeline.jobs.logs import review_log_revisions
from tests.building import (
    day,
    days,
    make_log_text,
    read_report,
    make_log_record,
    write_files,
)
from tests.comparing import rows

INITIAL_RECORD = make_log_record(effective_date="2023-02-01")
ESCALATION_RECORD = make_log_record(
    event_id="E2", effective_date="2023-02-20", stage_from="1", stage_to="2"
)
FIRST = make_log_text([INITIAL_RECORD, ESCALATION_RECORD])
BROKEN = make_log_text([make_log_record(stage_to="9")])
REVISED_LOG = make_log_text(
    [
        INITIAL_RECORD
        | {"event_id": " E1 ", "stage_to": "1.0", "notes": "Only the wording is new"},
        ESCALATION_RECORD | {"effective_date": "2023-2-25"},
        make_log_record(event_id="e2", effective_date="2024-01-05", season="2023-24"),
    ]
)


def test_each_version_is_diffed_against_last_valid_version(spark, tmp_path, out_dir):
    logs = {
        "1_town_v1.csv": FIRST,
        "2_town_v2.csv": BROKEN,
        "3_town_v10.csv": REVISED_LOG,
        "4_town_v11.csv": make_log_text(
            [INITIAL_RECORD | {"verified": "No"}, ESCALATION_RECORD]
        ),
        "5_port_v3.csv": make_log_text([]),
    }
    assert rows(
        review_log_revisions(spark, write_files(tmp_path / "logs", logs), out_dir)
    ) == [
        (1, "town", 1, True, 2, 28, 0, None, 2, 0, 0, 28, day("2023-02-01")),
        (2, "town", 2, False, *[None] * 9),
        (3, "town", 10, True, 3, 28, 1, 1, 1, 0, 1, 5, day("2023-02-20")),
        (4, "town", 11, True, 1, 9, 1, 10, 0, 2, 1, 24, day("2023-02-01")),
        (5, "port", 3, True, 0, 0, 0, None, 0, 0, 0, 0, None),
    ]

    def read_third_log_rows(report, *columns):
        return sorted(
            tuple(map(row.get, columns))
            for row in read_report(out_dir, report)
            if row["log_id"] == "3"
        )

    assert read_third_log_rows(
        "changed_events",
        "event_id",
        "change",
        "old_effective_date",
        "new_effective_date",
    ) == [
        ("E2", "changed", "2023-02-20", "2023-02-25"),
        ("e2", "added", "", "2024-01-05"),
    ]
    assert read_third_log_rows(
        "changed_days", "obs_date", "old_stage", "new_stage"
    ) == [(str(obs_date), "2", "1") for obs_date in days("2023-02-20", "2023-02-24")]
    assert read_third_log_rows("failed_state_checks", "event_id", "check_name") == [
        ("e2", "event_day")
    ]


def test_check_log_file_accepts_any_file_name(spark, tmp_path, out_dir):
    log_dir = write_files(
        tmp_path / "logs",
        {"_my orders [2].txt": REVISED_LOG, "old.parquet": FIRST, "bad.csv": BROKEN},
    )

    def run_check(file_name, *extra_args):
        return main(
            [
                "check_log_file",
                "--log",
                f"{log_dir}/{file_name}",
                "--out",
                out_dir,
                "--show",
                "0",
                *extra_args,
            ],
            spark,
        )

    assert run_check("_my orders [2].txt", "--base", f"{log_dir}/old.parquet") == 0
    revisions = read_report(out_dir, "log_revisions")
    assert {row["log_id"]: row["days_changed"] for row in revisions} == {
        "1": "28",
        "2": "5",
    }
    assert run_check("bad.csv") == 1
    assert [row["code"] for row in read_report(out_dir, "log_findings")] == [
        "bad_stage_to"
    ]
    assert (
        run_check("absent.csv")
        == run_check("bad.csv", "--base", f"{log_dir}/absent.csv")
        == run_check("")
        == 2
    )
