"""Tests for daily state and event windows against manually calculated values."""

from hazeline.operators.before_after import before_after, before_after_pooled
from hazeline.operators.state import daily_state
from hazeline.operators.windows import event_panel, event_windows, with_event_proximity
from hazeline.plans.stages import stage_spells
from tests.building import (
    day,
    days,
    make_event,
    make_dataframe,
    make_reading,
    make_station,
    write_tables,
)
from tests.comparing import rows


def state_by_date(spark, *events: dict) -> dict:
    state = daily_state(
        make_dataframe(spark, "stations", [make_station("a")]),
        make_dataframe(spark, "stage_events", events),
    )
    return {str(row[0]): row[1:] for row in rows(state.drop("city"))}


def test_stage_stays_active_until_next_event_or_season_end(spark):
    state = state_by_date(
        spark, make_event(1, "2022-10-12", 0, 1), make_event(2, "2022-12-20", 1, 3)
    )
    assert len(state) == 730
    assert state["2022-02-28"] == (0, "2021-22", None, 0, None, None)
    assert state["2022-09-30"] == (0, None, None, 0, None, None)
    assert state["2022-10-01"] == (0, "2022-23", None, 0, None, 11)
    assert state["2022-10-12"] == (1, "2022-23", "town-1", 1, 0, 69)
    assert state["2022-12-19"] == (1, "2022-23", None, 0, 68, 1)
    assert state["2023-02-28"] == (3, "2022-23", None, 0, 70, None)
    assert state["2023-03-01"] == (0, None, None, 0, None, None)
    assert state["2023-10-01"] == (0, "2023-24", None, 0, None, None)


def test_same_day_events_use_first_event_id_and_last_stage(spark):
    state = state_by_date(
        spark, make_event(2, "2022-11-01", 1, 4), make_event(1, "2022-11-01", 0, 1)
    )
    assert state["2022-11-01"] == (4, "2022-23", "town-1", 1, 0, None)


def test_out_of_season_event_flags_its_date_and_takes_effect_at_season_start(spark):
    state = state_by_date(
        spark,
        make_event(1, "2022-09-28", 0, 2),
        make_event(2, "2022-11-10", 2, 4, season="2023-24"),
    )
    assert state["2022-09-28"] == (0, None, "town-1", 1, 0, None)
    assert state["2022-09-29"] == (0, None, None, 0, None, None)
    assert state["2022-10-01"] == (2, "2022-23", None, 0, 3, None)
    assert state["2022-11-10"] == (2, "2022-23", "town-2", 1, 43, None)
    assert state["2023-10-01"] == (4, "2023-24", None, 0, 325, None)


def test_before_after_excludes_event_day_and_days_outside_window(spark):
    pm25_by_offset = {
        -8: 999.0,
        -7: 10.0,
        -1: 10.08,
        0: 999.0,
        1: 20.06,
        2: None,
        8: 999.0,
    }
    readings = make_dataframe(
        spark,
        "station_days",
        [make_reading("a", day("2022-11-01", k), v) for k, v in pm25_by_offset.items()],
    )
    events = make_dataframe(spark, "stage_events", [make_event(1, "2022-11-01", 0, 1)])
    assert rows(
        before_after(readings, events), "pm25_before", "pm25_after", "pm25_delta"
    ) == [(10.0, 20.1, 10.0)]
    assert rows(before_after_pooled(readings, events), "pm25_delta", "shown_delta") == [
        (10.0, 10.1)
    ]


def test_missing_days_appear_in_event_panel_but_not_event_windows(spark):
    readings = make_dataframe(
        spark,
        "station_days",
        [make_reading("a", "2022-11-02", 5.0), make_reading("b", "2022-01-01", 5.0)],
    )
    events = make_dataframe(
        spark,
        "stage_events",
        [make_event(1, "2022-11-01", 0, 1), make_event(2, "2022-11-03", 1, 2)],
    )
    assert rows(event_windows(readings, events, half_width=3), "rel_day") == [
        (-1,),
        (1,),
    ]
    assert event_panel(readings, events, half_width=3).count() == 2 * 2 * 7


def test_rows_near_several_events_are_flagged_once(spark):
    dates = days("2022-10-01", "2022-12-01")
    event_dates = [day("2022-10-10", k) for k in (0, 0, 1, 4, 10, 17, 25)]
    readings = make_dataframe(
        spark, "station_days", [make_reading("a", obs_date) for obs_date in dates]
    )
    events = make_dataframe(
        spark,
        "stage_events",
        [make_event(k, event_date, 0, 1) for k, event_date in enumerate(event_dates)],
    )
    assert rows(
        with_event_proximity(readings, events, 3),
        "obs_date",
        "on_event_day",
        "event_free",
    ) == [
        (
            obs_date,
            obs_date in event_dates,
            all(abs((obs_date - event_date).days) > 3 for event_date in event_dates),
        )
        for obs_date in dates
    ]


def test_study_config_in_data_dir_overrides_study_period(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stage_events=[make_event(1, "2028-02-01", 0, 1, season="2027-28")]
    )
    (tmp_path / "study.json").write_text(
        '{"first_day": "2027-01-01", "last_day": "2028-12-31"}'
    )
    assert rows(stage_spells(spark, data_dir), "days_stage_active") == [(28,)]
