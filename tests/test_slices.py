import pytest

from hazeline.operators.dashboard import filter_readings
from hazeline.operators.dimensions import enriched_panel
from hazeline.operators.slicers import Slicers, sliced_visuals
from hazeline.plans.dashboard import sliced_station_ranks
from hazeline.sources.tables import Tables
from tests.building import (
    make_event,
    make_dataframe,
    make_reading,
    make_station,
    write_tables,
)
from tests.comparing import rows

STATIONS = [
    make_station("a", geographic_role="centre"),
    make_station("b", selected="no"),
    make_station("c"),
]
LEVELS = {
    "2022-01-05": (3.0, 3.0, 1.0),
    "2022-11-05": (9.0, 8.0, 7.0),
    "2023-01-05": (4.0, 6.0, 5.0),
}
READINGS = [
    make_reading(station_id, obs_date, value)
    for obs_date, values in LEVELS.items()
    for station_id, value in zip("abc", values)
]


def test_station_ranks_filter_by_station_season_and_year(spark, tmp_path):
    data_dir = write_tables(tmp_path, stations=STATIONS, station_days=READINGS)
    assert rows(sliced_station_ranks(spark, data_dir)) == [
        ("a", 1, 4.0, 2),
        ("c", 1, 5.0, 1),
    ]
    filtered_ranks = sliced_station_ranks(
        spark, data_dir, ["a", "b", "c"], ["2021-22"], (2021, 2022)
    )
    assert rows(filtered_ranks, "station_id", "station_rank") == [
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]


def test_filter_readings_supports_arbitrary_columns(spark, tmp_path):
    events = [make_event(1, "2022-12-01", 0, 3)]
    tables = Tables(
        spark,
        write_tables(
            tmp_path, stations=STATIONS, station_days=READINGS, stage_events=events
        ),
    )
    panel = enriched_panel(tables.readings, tables.registry, tables.events)
    assert rows(
        filter_readings(panel, geographic_role=["centre"], active_stage=[3, 4]),
        "pm25_ugm3",
    ) == [(4.0,)]


@pytest.mark.parametrize(
    ("slicers", "n_readings", "n_cells"),
    [
        (Slicers(), 9, 45),
        (Slicers(station_ids=["a", "b"], years=(2022, 2022)), 4, 12),
        (Slicers(roles=["centre"], stages=[3]), 1, 8),
        (Slicers(seasons=["2021-22", "nonsense"]), 3, 0),
        (Slicers(in_season=False), 0, 0),
        (Slicers(directions=["escalation"], actions=["escalate"]), 9, 45),
        (Slicers(actions=["revoke"]), 9, 0),
    ],
)
def test_slicers_filter_only_applicable_visuals(spark, slicers, n_readings, n_cells):
    events = make_dataframe(
        spark,
        "stage_events",
        [
            make_event(
                1,
                "2023-01-02",
                1,
                3,
                event_direction="escalation",
                action_type="escalate",
            )
        ],
    )
    visuals = sliced_visuals(
        make_dataframe(spark, "station_days", READINGS),
        make_dataframe(spark, "stations", STATIONS),
        events,
        slicers,
    )
    row_counts = dict(rows(visuals.groupBy("visual").sum("n_rows")))
    assert [row_counts.get(visual, 0) for visual in ("card", "trend", "event")] == [
        n_readings,
        n_readings,
        n_cells,
    ]
