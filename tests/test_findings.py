"""Tests for the published event analysis and the dashboard's event drill-through page."""

from hazeline.operators.slicers import Slicers
from hazeline.plain_sql import load_sql
from hazeline.plans.dashboard import (
    event_drillthrough,
    event_drillthrough_window,
    sliced_dashboard,
)
from tests.building import make_event, make_reading, make_station, write_tables
from tests.comparing import rows

STATEMENTS = load_sql("hazeline.plans", "hazeline.jobs")


def test_event_filter_applies_to_drillthrough_and_windows_but_not_readings(
    spark, tmp_path
):
    pm25_by_date = {
        "2022-11-09": 100.0,
        "2022-11-10": 90.0,
        "2022-11-11": 70.005,
        "2022-11-28": None,
        "2022-12-02": 5.0,
    }
    data_dir = write_tables(
        tmp_path,
        stations=[make_station("a"), make_station("b")],
        station_days=[
            make_reading("b", "2022-06-01"),
            *(
                make_reading("a", obs_date, pm25)
                for obs_date, pm25 in pm25_by_date.items()
            ),
        ],
        stage_events=[
            make_event(1, "2022-11-10", 0, 1),
            make_event(2, "2022-12-01", 1, 0),
            make_event(3, "2022-12-05", 0, 1, verified="No"),
            make_event(1, "2022-11-10", 0, 1, city="port"),
        ],
    )
    drillthrough_df = event_drillthrough(spark, data_dir, ["town-1", "port-1"]).filter(
        "measure = 'pm25_ugm3'"
    )
    assert rows(drillthrough_df, "event_id", *drillthrough_df.columns[7:]) == [
        ("port-1", 0, 0, None, None, None, None, None),
        ("town-1", 30, 3, 100.0, 90.0, 70.01, -30.0, False),
    ]
    assert rows(event_drillthrough(spark, data_dir, ["town-3", "unknown"])) == []
    window_rows = rows(
        event_drillthrough_window(spark, data_dir, ["town-2"]),
        "event_id",
        "station_id",
        "rel_day",
        "stage",
    )
    expected_stages = {("a", -3): 1, ("a", 1): 0}
    assert window_rows == [
        ("town-2", station_id, rel_day, expected_stages.get((station_id, rel_day)))
        for station_id in "ab"
        for rel_day in range(-7, 8)
    ]

    unfiltered_df, filtered_df = (
        sliced_dashboard(spark, data_dir, Slicers(event_ids=ids))
        for ids in (None, ["town-2"])
    )
    assert rows(filtered_df.filter("visual != 'event'")) == rows(
        unfiltered_df.filter("visual != 'event'")
    )
    period_means = rows(filtered_df.filter("visual = 'event'"), "point", "pm25_mean")
    assert period_means == [("Event", None), ("Post", 5.0), ("Pre", None)]
