"""Tests for event log validation rules. All records are synthetic, and most are deliberately corrupted."""

import csv
import io

import pytest
from pyspark.errors import PySparkException

from hazeline.jobs import logs
from hazeline.operators.log_rules import validate_logs
from tests.building import (
    make_dataframe,
    make_log_file,
    make_log_text,
    read_report,
    make_log_record,
    write_files,
    write_tables,
)
from tests.comparing import rows

ESCALATION = {"action_type": "escalate", "event_direction": "escalation"}
DE_ESCALATION = {"action_type": "de_escalate", "event_direction": "de_escalation"}
REVOCATION = {"action_type": "revoke", "event_direction": "full_revocation"}
OTHER_ACTION = {"action_type": "other", "event_direction": ""}


def one_record_log(**overrides: str) -> str:
    return make_log_text([make_log_record(**overrides)])


def two_record_log(**second_overrides: str) -> str:
    return make_log_text(
        [make_log_record(), make_log_record(**{"event_id": "E2", **second_overrides})]
    )


CASES = {
    "sound": (one_record_log(), []),
    "padded": (
        one_record_log(stage_to=" 1.0\t", effective_date="2022-10-2 ", verified=" Yes"),
        [],
    ),
    "optional cells blank": (
        one_record_log(order_date="", event_direction="", immediate_effect=""),
        [],
    ),
    "blank title": (
        one_record_log(official_order_title=" "),
        ["ERROR missing_required"],
    ),
    "blank date": (
        one_record_log(effective_date=""),
        ["ERROR missing_effective_date", "ERROR missing_required"],
    ),
    "day first": (
        one_record_log(effective_date="12-10-2022"),
        ["ERROR bad_effective_date"],
    ),
    "no such day": (one_record_log(order_date="2022-02-30"), ["ERROR bad_order_date"]),
    "other season": (one_record_log(season="2030-31"), ["ERROR bad_season"]),
    "miscased action": (
        one_record_log(action_type="Invoke"),
        ["ERROR bad_action_type"],
    ),
    "unknown direction": (
        one_record_log(event_direction="up"),
        ["ERROR bad_event_direction"],
    ),
    "unknown immediacy": (
        one_record_log(immediate_effect="soon"),
        ["ERROR bad_immediate_effect"],
    ),
    "unreadable stages": (
        one_record_log(stage_from="", stage_to="nan"),
        ["ERROR bad_stage_from", "ERROR bad_stage_to"],
    ),
    "no flags on half a move": (
        one_record_log(stage_from="3", stage_to="7"),
        ["ERROR bad_stage_to"],
    ),
    "unknown verdict": (one_record_log(verified="Perhaps"), ["ERROR bad_verified"]),
    "unverified": (one_record_log(verified="No"), ["NOT_READY not_verified"]),
    "no link": (
        one_record_log(official_source="notice board"),
        ["FLAG source_not_url"],
    ),
    "no move": (
        one_record_log(**OTHER_ACTION, stage_from="1"),
        ["FLAG no_state_change"],
    ),
    "jump up": (
        one_record_log(**ESCALATION, stage_from="1", stage_to="3"),
        ["FLAG multi_stage_escalation"],
    ),
    "jump down": (
        one_record_log(**DE_ESCALATION, stage_from="3", stage_to="1"),
        ["FLAG multi_stage_de_escalation"],
    ),
    "all clear": (one_record_log(**REVOCATION, stage_from="4", stage_to="0"), []),
    "contradiction": (
        one_record_log(**REVOCATION),
        ["FLAG action_stage_mismatch", "FLAG direction_stage_mismatch"],
    ),
    "wrong header": ("event_id,when\n,\n", ["ERROR columns_mismatch"]),
    "header only": (make_log_text([]), ["NOT_READY empty_file"]),
    "repeated id": (two_record_log(event_id=" E1"), ["ERROR duplicate_event_id"]),
    "same day": (two_record_log(), []),
    "out of order": (
        two_record_log(effective_date="2022-10-11"),
        ["ERROR not_chronological"],
    ),
}


@pytest.fixture(scope="module")
def findings(spark) -> list[tuple]:
    files = [
        make_log_file(log_id, text) for log_id, (text, _) in enumerate(CASES.values())
    ]
    return rows(
        validate_logs(make_dataframe(spark, "log_files", files)),
        "log_id",
        "severity",
        "code",
    )


@pytest.mark.parametrize("case", CASES)
def test_findings(findings, case):
    case_log_id = list(CASES).index(case)
    assert [
        f"{severity} {code}"
        for log_id, severity, code in findings
        if log_id == case_log_id
    ] == CASES[case][1]


def test_scan_preserves_raw_field_values(spark, tmp_path, out_dir):
    notes = [
        'say "no", twice',
        "a\r\n\r\nb",
        "a\nb\n",
        " NA ",
        "c:\\new\\",
        "#1",
        "確認",
        "x," * 40_000,
    ]
    text = (
        make_log_text([make_log_record(notes=note) for note in notes], "\r\n")
        + "\r\n\nshort,line"
    )
    log_dir = write_files(
        tmp_path / "logs", {"1_new%20town_v1.csv": text, "2_port_v1.csv": "a,b\n1,2\n"}
    )

    raw_records = [
        fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
    ][1:]
    expected = [
        (1, row_no, *fields, *[""] * (13 - len(fields)))
        for row_no, fields in enumerate(raw_records, 1)
    ]
    assert rows(logs.scan_event_logs(spark, log_dir, out_dir)) == expected
    assert [
        (row["city"], row["header"]) for row in read_report(out_dir, "wrong_headers")
    ] == [("port", "a,b")]


def test_file_level_errors_fail_validation_without_affecting_event_readiness(
    spark, tmp_path, out_dir
):
    files = {
        "1_new%20town_v1.csv": two_record_log(event_id="E1"),
        "2_new%20town_v2.csv": two_record_log(season=""),
        "3_port_v1.csv": two_record_log(verified="No"),
        "4_hamlet_v1.csv": "",
    }
    assert rows(
        logs.validate_event_logs(spark, write_files(tmp_path / "logs", files), out_dir)
    ) == [
        (1, "new town", 1, 2, 1, 0, 0, 2, False),
        (2, "new town", 2, 2, 1, 0, 0, 1, False),
        (3, "port", 1, 2, 0, 0, 1, 1, True),
        (4, "hamlet", 1, 0, 1, 0, 0, 0, False),
    ]
    assert sorted(
        (row["log_id"], row["row_no"]) for row in read_report(out_dir, "log_findings")
    ) == [
        ("1", ""),
        ("2", "2"),
        ("3", "2"),
        ("4", ""),
    ]


def test_invalid_log_file_name_raises(spark, tmp_path, out_dir):
    with pytest.raises(PySparkException, match="final.csv is not named"):
        logs.validate_event_logs(
            spark,
            write_files(tmp_path / "logs", {"final.csv": one_record_log()}),
            out_dir,
        )


def test_unparseable_verified_records_are_reported_and_not_loaded(
    spark, tmp_path, out_dir
):
    log_versions = [
        make_log_file(9, two_record_log()),
        make_log_file(1, two_record_log(stage_to="III"), version_no=2),
    ]
    events_df = logs.load_verified_events(
        spark, write_tables(tmp_path / "data", log_files=log_versions), out_dir
    )
    assert rows(events_df, "event_id", "stage_to", "notes") == [("E1", 1, None)]
    assert [
        (row["event_id"], row["stage_to"])
        for row in read_report(out_dir, "unreadable_events")
    ] == [("E2", "III")]
