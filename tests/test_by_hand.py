"""Check summary queries against hand-computed results for a small synthetic dataset."""

import pytest

from hazeline.catalog import COMMANDS
from tests.building import day, make_event, make_reading, make_station, write_tables
from tests.comparing import rows

# The stage rises to 2 on 10 November 2022 and falls to 1 on the 20th.
EVENTS = [
    make_event(1, "2022-11-10", 0, 2),
    make_event(2, "2022-11-20", 2, 1),
    make_event(3, "2022-11-11", 2, 4, verified="No"),
]
PM25 = {
    "a": {
        "2022-06-01": 10,
        "2022-11-03": 260,
        "2022-11-08": 60,
        "2022-11-10": 100,
        "2022-11-12": 120,
        "2023-11-01": 50,
    },
    "b": {"2022-11-08": 80, "2022-11-10": None, "2022-11-12": 130},
}


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    readings = [
        make_reading(station_id, date, value)
        for station_id, series in PM25.items()
        for date, value in series.items()
    ]
    tables = {
        "stations": [make_station("a"), make_station("b")],
        "station_days": readings,
        "stage_events": EVENTS,
    }
    return write_tables(tmp_path_factory.mktemp("town"), **tables)


CASES = {
    "station_summary": (
        "station_id n_station_days pm25_completeness_pct pm25_mean pm25_min pm25_max",
        [("a", 6, 100, 100, 10, 260), ("b", 3, 66.7, 105, 80, 130)],
    ),
    "monthly_station_mean": (
        "station_id year_month season n_obs pm25_mean",
        [
            ("a", "2022-06", None, 1, 10),
            ("a", "2022-11", "2022-23", 4, 135),
            ("a", "2023-11", "2023-24", 1, 50),
            ("b", "2022-11", "2022-23", 2, 105),
        ],
    ),
    "season_rankings": (
        "season station_id rank_dirtiest",
        [("2022-23", "a", 1), ("2022-23", "b", 2), ("2023-24", "a", 1)],
    ),
    "like_for_like_seasons": (
        "station_id season pm25_mean",
        [("a", "2022-23", 135), ("a", "2023-24", 50), ("b", "2022-23", 105)],
    ),
    "exceedance_counts": (
        "station_id season days_gt_60 days_gt_120 days_gt_250 pct_days_gt_120",
        [
            ("a", "2022-23", 3, 1, 1, 25),
            ("a", "2023-24", 0, 0, 0, 0),
            ("b", "2022-23", 2, 1, 0, 50),
        ],
    ),
    "station_year_missingness": (
        "station_id file_year n_days pm25_null_pct",
        [("a", 2022, 5, 0), ("a", 2023, 1, 0), ("b", 2022, 3, 33.33)],
    ),
    "coverage_matrix": (
        "station_id calendar_days pm25_coverage_pct",
        [("a", 1, 100), ("a", 1, 100), ("a", 4, 100), ("b", 3, 67)],
    ),
    "stage_summary": (
        "active_stage n_station_days n_pm25_obs pm25_mean",
        [(0, 4, 4, 112.5), (2, 4, 3, 116.7)],
    ),
    "station_by_stage": (
        "station_id active_stage pm25_mean",
        [("a", 0, 123.3), ("a", 2, 110), ("b", 0, 80), ("b", 2, 130)],
    ),
    "stage_spells": (
        "event_id next_event_date days_stage_active",
        [("town-1", day("2022-11-20"), 10), ("town-2", None, 100)],
    ),
    "before_after": (
        "station_id pm25_before pm25_after pm25_delta",
        [("a", 160, 120, -40), ("b", 80, 130, 50)],
    ),
    "before_after_pooled": (
        "event_id pm25_before pm25_after pm25_delta",
        [("town-1", 133.3, 125, -8.3)],
    ),
    "direction_consistency": (
        "group_key n_fell n_rose",
        [("a", 1, 0), ("b", 0, 1), ("town-1", 1, 1)],
    ),
    "rolling_means": (
        "station_id n_obs_7 pm25_roll7",
        [
            *(
                ("a", n, mean)
                for n, mean in enumerate([10, 135, 110, 107.5, 110, 100], 1)
            ),
            ("b", 1, 80),
            ("b", 1, 80),
            ("b", 2, 105),
        ],
    ),
    "station_rollup": (
        "drill_level pm25_mean pm25_median",
        [
            ("city", 101.25, 90),
            ("network", 101.25, 90),
            ("role", 101.25, 90),
            ("station", 100, 80),
            ("station", 105, 105),
        ],
    ),
    "overlapping_events": (
        "event_id nearest_days windows_overlap neighbour_inside",
        [("town-1", 10, True, False), ("town-2", 10, True, False)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_summary_matches_hand_computed_values(spark, town, name):
    columns, expected = CASES[name]
    assert rows(COMMANDS[name](spark, town), *columns.split()) == expected


def test_delta_changes_sign_when_window_excludes_peak(spark, town):
    deltas = COMMANDS["before_after_by_width"](spark, town, [3, 5, 8])
    station_a_deltas = deltas.filter(
        "event_id = 'town-1' AND station_id = 'a' AND measure = 'pm25_ugm3'"
    )
    assert rows(
        station_a_deltas,
        "half_width",
        "n_before",
        "n_after",
        "mean_delta",
        "windows_overlap",
        "flips",
    ) == [
        (3, 1, 2, 50, False, True),
        (5, 1, 2, 50, True, True),
        (8, 2, 2, -50, True, False),
    ]


def test_delta_magnitudes_by_event(spark, town):
    event_stats = COMMANDS["magnitude_consistency"](spark, town).filter(
        "group_by = 'event'"
    )
    assert rows(
        event_stats,
        "half_width",
        "event_set",
        "n_fell",
        "delta_mean",
        "delta_std",
        "abs_mean",
    ) == [
        (3, "isolated", 0, 50, 0, 50),
        (5, "overlapping", 0, 50, 0, 50),
        (7, "overlapping", 1, 0, 70.71, 50),
    ]


def test_least_improved_station_ranks_first(spark, tmp_path):
    # Weather is identical before and after the event, so the adjustment has no effect. In "port" it is constant.
    weather_conditions = [
        (1.0, 30.0, 0.5),
        (7.0, 45.0, 0.1),
        (4.0, 80.0, 2.0),
        (9.0, 20.0, 3.0),
    ]
    deltas = {
        ("town", "a"): -30,
        ("town", "b"): 10,
        ("town", "c"): 10,
        ("port", "d"): 5,
    }
    readings = [
        make_reading(
            station_id,
            day("2022-11-10", sign * day_offset),
            100.0 + delta * (sign > 0),
            city,
            air_temp_c=temp,
            rh_pct=rh,
            wind_speed_ms=wind,
        )
        for (city, station_id), delta in deltas.items()
        for sign in (-1, 1)
        for day_offset, (temp, rh, wind) in enumerate(
            weather_conditions if city == "town" else weather_conditions[:1] * 7, 1
        )
    ]
    events = [
        *EVENTS,
        make_event(4, "2023-01-15", 1, 3),
        make_event(1, "2022-11-10", 0, 1, "port"),
    ]
    data_dir = write_tables(
        tmp_path,
        station_days=[*readings, make_reading("a", "2023-10-05", 45.0)],
        stage_events=events,
    )
    assert rows(COMMANDS["weakest_improvements"](spark, data_dir)) == [
        ("port", "d", 1, 1, 5, None, None, 1, 105, None),
        ("town", "a", 1, 8 / 28, -30, -30, -40, 2, 70, 3),
        ("town", "b", 1, 8 / 28, 10, 10, None, 2, 110, 1),
        ("town", "c", 1, 8 / 28, 10, 10, None, 2, 110, 1),
    ]
