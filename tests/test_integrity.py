"""Tests that integrity checks pass on valid tables and fail on deliberately corrupted ones."""

import pytest
from pyspark.sql import functions as F

from hazeline.operators import integrity
from hazeline.operators.state import daily_state, merge_state
from hazeline.operators.windows import event_panel
from tests.building import days, make_event, make_dataframe, make_reading, make_station
from tests.comparing import rows


@pytest.fixture(scope="module")
def registry(spark):
    return make_dataframe(spark, "stations", [make_station("a"), make_station("b")])


@pytest.fixture(scope="module")
def readings(spark):
    study_dates = days("2022-01-01", "2023-12-31")
    return make_dataframe(
        spark,
        "station_days",
        [
            make_reading(station_id, obs_date, 1.0)
            for station_id in "ab"
            for obs_date in study_dates
        ],
    )


@pytest.fixture(scope="module")
def events(spark):
    return make_dataframe(
        spark,
        "stage_events",
        [make_event(1, "2022-11-01", 0, 1), make_event(2, "2022-12-01", 1, 2)],
    )


def collect_failed_checks(checks_df, metric_column: str = "violations") -> dict:
    return dict(rows(checks_df.filter("NOT passed"), "check_name", metric_column))


def test_state_calendar(registry, events):
    state_df = daily_state(registry, events).withColumn(
        "position", F.unix_date("obs_date")
    )
    assert (
        collect_failed_checks(integrity.check_state_calendar(state_df, "position"))
        == {}
    )

    corrupted_df = (
        state_df.filter("obs_date NOT IN ('2022-05-05', '2023-12-31')")
        .union(state_df.filter("obs_date = '2022-06-06'"))
        .withColumn(
            "stage", F.expr("if(obs_date IN ('2022-11-10', '2022-07-07'), 4, stage)")
        )
        .withColumn("position", F.expr("if(obs_date = '2023-01-01', 0, position)"))
    )
    assert collect_failed_checks(
        integrity.check_state_calendar(corrupted_df, "position")
    ) == {
        "missing_dates": 2,
        "repeated_dates": 1,
        "unordered_dates": 1,
        "change_without_event": 2,
    }


def test_merged_table(readings, registry, events):
    merged_df = merge_state(readings, events)
    assert (
        collect_failed_checks(
            integrity.check_merged(merged_df, registry, events), "observed"
        )
        == {}
    )

    with_duplicate_df = merged_df.union(
        merged_df.filter("station_id = 'a' AND obs_date = '2022-11-11'")
    )
    corrupted_df = with_duplicate_df.withColumn(
        "stage", F.expr("if(obs_date IN ('2022-01-01', '2023-01-01'), NULL, stage)")
    )
    assert collect_failed_checks(
        integrity.check_merged(corrupted_df, registry, events), "observed"
    ) == {
        "row_count": 1461,
        "duplicate_keys": 2,
        "null_stage": 4,
        "null_critical": 4,
        "null_stage_before_first_event": 2,
    }


def test_invariants(readings, registry, events):
    merged_df = merge_state(readings, events)
    assert (
        collect_failed_checks(integrity.panel_invariants(readings, registry, events))
        == {}
    )
    assert (
        collect_failed_checks(integrity.check_state_invariants(merged_df, events)) == {}
    )

    corrupted_df = merged_df.withColumns(
        {
            "stage": F.expr(
                "CASE obs_date WHEN '2022-10-05' THEN 1 WHEN '2022-12-05' THEN 7 ELSE stage END"
            ),
            "is_event_day": F.expr("2 * is_event_day"),
            "season": F.expr("if(obs_date = '2023-01-01', '2022-3', season)"),
        }
    )
    assert collect_failed_checks(
        integrity.check_state_invariants(corrupted_df, events)
    ) == {
        "staged_before_first_event": 2,
        "stage_out_of_range": 2,
        "bad_event_flag": 4,
        "malformed_season": 2,
    }


def test_event_panel(readings, events):
    panel_df = event_panel(readings, events)
    corrupted_df = (
        panel_df.filter(
            "NOT (event_id = 'town-1' AND station_id = 'a' AND rel_day = 3)"
        )
        .union(panel_df.filter("rel_day = 0"))
        .withColumn(
            "rel_day", F.expr("if(event_id = 'town-2' AND rel_day = 7, 8, rel_day)")
        )
    )
    assert collect_failed_checks(
        integrity.check_event_panel(corrupted_df, readings, events), "observed"
    ) == {
        "row_count": 63,
        "cells_filled": 57,
        "windows_on_wrong_dates": 2,
        "events_with_every_offset": 1,
        "days_lacking_a_station": 1,
        "duplicate_keys": 4,
        "offsets_out_of_range": 2,
    }


@pytest.mark.parametrize(
    ("column", "swapped", "expected"),
    [
        ("city", "city", {}),
        (
            "station_id",
            "if(station_id = 'a', 'zzz', station_id)",
            {"days_lacking_a_station": 30, "rows_of_unknown_stations": 30},
        ),
        (
            "station_id",
            "nullif(station_id, 'a')",
            {"days_lacking_a_station": 30, "rows_of_unknown_stations": 30},
        ),
        (
            "event_id",
            "if(event_id = 'town-1', 'ghost', event_id)",
            {"events_with_every_offset": 1, "rows_of_unknown_events": 30},
        ),
    ],
)
def test_detects_invalid_keys_when_row_count_is_unchanged(
    readings, events, column, swapped, expected
):
    checks_df = integrity.check_event_panel(
        event_panel(readings, events).withColumn(column, F.expr(swapped)),
        readings,
        events,
    )
    assert collect_failed_checks(checks_df, "observed") == (
        expected and expected | {"cells_filled": 30}
    )
