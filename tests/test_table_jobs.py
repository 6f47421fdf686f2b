"""Tests for the outputs, input validation and rerun behavior of jobs on stored tables."""

from pathlib import Path

import pandas as pd
import pytest

from hazeline.errors import DataError
from hazeline.jobs import panel, updates, warehouse
from hazeline.operators.before_after import before_after
from hazeline.sources.keyed_table import KeyedTable
from hazeline.sources.outputs import OutputFolder
from hazeline.sources.storage import Location
from hazeline.sources.tables import Tables
from tests.building import (
    day,
    days,
    make_event,
    make_dataframe,
    make_log_file,
    make_log_text,
    read_report,
    make_reading,
    make_log_record,
    make_station,
    update,
    write_tables,
)
from tests.comparing import rows


def test_warehouse_contains_only_accepted_cities_and_supports_sql(
    spark, awkward_dir, out_dir, tmp_path
):
    first_run_counts = rows(warehouse.publish_warehouse(spark, awkward_dir, out_dir))
    counts = warehouse.publish_warehouse(spark, awkward_dir, out_dir)
    assert rows(counts) == first_run_counts

    town_counts = counts.where("city = 'town'").first()
    expected_counts = {
        "enriched_readings": town_counts.n_station_days
        - spark.table("readings").where("station_id = 'mover'").count(),
        "season_state": town_counts.n_state_days,
        "event_windows": town_counts.n_window_rows,
    }
    assert {
        view: spark.table(view).where("city = 'town'").count()
        for view in expected_counts
    } == expected_counts
    assert rows(spark.sql("SELECT DISTINCT city FROM readings")) == [
        ("hamlet",),
        ("resort",),
        ("town",),
    ]
    assert (
        Tables(spark, out_dir).readings.dtypes
        == Tables(spark, awkward_dir).readings.dtypes
    )
    assert "port" in {row["city"] for row in read_report(out_dir, "refused_cities")}
    assert [row["station_id"] for row in read_report(out_dir, "unknown_stations")] == [
        "unlisted"
    ]

    custom_query_path = tmp_path / "stations_per_city.sql"
    custom_query_path.write_text(
        "SELECT city, count(*) AS n FROM station_dimension WHERE selected = 1 GROUP BY city"
    )
    report_counts = warehouse.run_sql_reports(
        spark,
        out_dir,
        str(tmp_path / "reports"),
        ["stage_spells", str(custom_query_path)],
    )
    n_events = sum(n for (n,) in rows(counts, "n_events"))
    assert rows(report_counts) == [("stage_spells", n_events), ("stations_per_city", 3)]


def test_large_report_is_split_into_multiple_files(spark, tmp_path, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    data_folder = OutputFolder(session, str(tmp_path / "data"))
    month_df = make_dataframe(
        session,
        "station_days",
        [
            make_reading("a", obs_date, 1.0)
            for obs_date in days("2022-11-01", "2022-11-30")
        ],
    )
    readings = month_df.drop("station_id").crossJoin(
        session.range(7000).selectExpr("string(id) AS station_id")
    )
    empty_tables = {
        name: make_dataframe(session, name, []) for name in ("stations", "stage_events")
    }
    data_folder.write_tables({"station_days": readings, **empty_tables})

    report_counts = warehouse.run_sql_reports(
        session, data_folder.root.path, out_dir, ["rolling_means"]
    )
    assert rows(report_counts) == [("rolling_means", 210_000)]
    assert sorted(
        len(pd.read_csv(part_file))
        for part_file in Path(out_dir, "rolling_means").glob("*.csv")
    ) == [10_000, 200_000]


def test_report_rows_are_counted_without_rereading_output(
    spark, awkward_dir, tmp_path, out_dir
):
    custom_queries = {
        "empty": "SELECT city, count(*) AS n FROM readings WHERE file_year < 0 GROUP BY city",
        "sorted": "SELECT id FROM range(100) ORDER BY id % 7",
        "first_three": "SELECT id FROM range(100) LIMIT 3",
        "line_breaks": r"SELECT * FROM VALUES (1, 'two\nlines'), (NULL, NULL) AS notes(id, note)",
        "one_column": "SELECT * FROM VALUES ('a'), (''), (NULL) AS notes(`pm2.5 note`)",
    }
    for name, query in custom_queries.items():
        (tmp_path / f"{name}.sql").write_text(query)
    names = [
        "rolling_means",
        *(str(tmp_path / f"{name}.sql") for name in custom_queries),
    ]

    report_counts = warehouse.run_sql_reports(spark, awkward_dir, out_dir, names)
    n_readings = Tables(spark, awkward_dir).readings.count()
    expected = dict(
        rolling_means=n_readings,
        empty=0,
        sorted=100,
        first_three=3,
        line_breaks=2,
        one_column=2,
    )
    assert report_counts.dtypes == [("report", "string"), ("n_rows", "bigint")]
    assert rows(report_counts) == sorted(expected.items())
    assert {name: len(read_report(out_dir, name)) for name in expected} == expected
    assert report_counts.inputFiles() == []


def test_publish_fails_on_duplicate_key_before_writing(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path / "data",
        stations=[make_station("a")],
        station_days=[
            make_reading("a", "2022-11-01", 1.0),
            make_reading("a", "2022-11-01", 2.0),
        ],
        log_files=[make_log_file(1, make_log_text([make_log_record()]))],
    )
    with pytest.raises(DataError, match="station_days"):
        warehouse.publish_warehouse(spark, data_dir, out_dir)
    assert not Path(out_dir).exists()


def test_export_is_readable_as_data_dir_with_same_rows(spark, awkward, out_dir):
    panel.export_station_days(spark, awkward.data_dir, out_dir)
    panel.export_station_days(spark, awkward.data_dir, out_dir)
    assert rows(Tables(spark, out_dir).readings) == rows(awkward.readings)


def test_key_violations_enforces_max_rows_and_strict_mode(spark, tmp_path, out_dir):
    batch = [
        update(1, "a", "2024-01-01", 0),
        update(2, "a", "2022-01-01", 0),
        update(3, "who", None, 0),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        stations=[make_station("a")],
        station_days=[make_reading("a", "2022-01-01")],
        reading_updates=batch,
    )
    with pytest.raises(DataError, match="limit of 2"):
        updates.key_violations(spark, data_dir, out_dir, max_rows=2)
    with pytest.raises(DataError, match="2 rows"):
        updates.key_violations(spark, data_dir, out_dir, strict=True, max_rows=3)
    assert rows(
        spark.read.parquet(f"{out_dir}/offending_rows.parquet"), "update_id", "rules"
    ) == [
        (2, "already_stored"),
        (3, "null_date unknown_station"),
    ]


def test_upsert_handles_interrupted_write_replay_and_stale_update(
    spark, tmp_path, out_dir
):
    def run_upsert(run_name: str, *messages: dict) -> list[tuple]:
        stored_readings = [
            make_reading("a", "2023-12-30", 1.0),
            make_reading("a", "2023-12-31", 2.0),
        ]
        data_dir = write_tables(
            tmp_path / run_name,
            stations=[make_station("a")],
            station_days=stored_readings,
            reading_updates=messages,
        )
        return rows(
            updates.upsert_readings(spark, data_dir, out_dir),
            "obs_date",
            "pm25_ugm3",
            "origin",
        )

    batch = [
        update(1, "a", "2023-12-31", 5),
        update(2, "a", "2024-01-01", 5, 7.0),
        update(3, None, None, 5),
    ]
    expected = [
        (day("2023-12-30"), 1.0, "kept"),
        (day("2023-12-31"), None, "updated"),
        (day("2024-01-01"), 7.0, "inserted"),
    ]
    assert run_upsert("first", *batch) == expected
    assert list(pd.read_parquet(f"{out_dir}/rejected_updates.parquet").reason) == [
        "null_station"
    ]

    Path(out_dir, "station_days/changes/version=1/_SUCCESS").unlink()
    assert run_upsert("after_a_stop", *batch) == expected
    assert (
        run_upsert("repeat", *batch, update(4, "a", "2024-01-01", 4, 99.0)) == expected
    )
    assert run_upsert("newer", update(5, "a", "2024-01-01", 6, 8.0))[2] == (
        day("2024-01-01"),
        8.0,
        "updated",
    )


def test_incremental_refresh_matches_full_rebuild(spark, awkward, out_dir):
    updates.refresh_before_after(spark, awkward.data_dir, out_dir)
    updates.upsert_readings(spark, awkward.data_dir, out_dir)
    rebuilt = before_after(Tables(spark, out_dir).readings, awkward.events)
    table = KeyedTable(
        Location(spark, out_dir) / "before_after",
        rebuilt.schema,
        ["event_id", "station_id"],
    )
    assert (
        rows(table.read())
        == rows(rebuilt)
        != rows(before_after(awkward.readings, awkward.events))
    )


def test_successive_incremental_refreshes_match_full_rebuild(spark, tmp_path, out_dir):
    city_by_station = {"a": "town", "b": "town", "c": "port"}
    readings = [
        make_reading(station_id, obs_date, float(obs_date.day), city)
        for station_id, city in city_by_station.items()
        for obs_date in days("2022-11-01", "2022-11-30")
    ]
    first_event = make_event(1, "2022-11-10", 0, 1)
    second_event = make_event(2, "2022-11-20", 1, 2)
    port_event = make_event(1, "2022-11-10", 0, 1, "port")
    runs = [
        (readings, [first_event, port_event], [update(1, "a", "2022-11-15", 5, 85.0)]),
        (
            readings,
            [first_event, port_event],
            [
                update(2, "b", "2022-11-15", 6, 50.0),
                update(3, "a", "2022-11-15", 1, 0.0),
            ],
        ),
        (readings, [first_event, second_event, port_event], []),
        (readings, [second_event, port_event], []),
        (readings[:60], [second_event, port_event], []),
    ]
    update_history, rewritten_stations = [], []
    for run_index, (stored_readings, events, batch) in enumerate(runs):
        input_tables = {
            "stations": [make_station(*pair) for pair in city_by_station.items()],
            "station_days": stored_readings,
            "stage_events": events,
        }
        updates.refresh_before_after(
            spark,
            write_tables(
                tmp_path / f"run{run_index}", **input_tables, reading_updates=batch
            ),
            out_dir,
        )

        update_history = sorted(
            update_history + batch, key=lambda message: message["issued_at"]
        )
        latest_values = {
            (row["station_id"], row["obs_date"]): row["pm25_ugm3"]
            for row in stored_readings + update_history
        }
        expected = [
            make_reading(station_id, obs_date, value, city_by_station[station_id])
            for (station_id, obs_date), value in latest_values.items()
        ]
        rebuilt = before_after(
            make_dataframe(spark, "station_days", expected),
            make_dataframe(spark, "stage_events", events),
        )
        table = KeyedTable(
            Location(spark, out_dir) / "before_after",
            rebuilt.schema,
            updates.COMPARISON_KEY,
        )
        assert rows(table.read()) == rows(rebuilt)
        rewritten_stations += (
            [
                {
                    station_id
                    for (station_id,) in rows(table.change(run_index), "station_id")
                }
            ]
            if run_index
            else []
        )
    assert rewritten_stations == [{"b"}, {"a", "b"}, {"a", "b"}, set()]


@pytest.mark.parametrize(
    "job", [warehouse.publish_warehouse, panel.export_station_days]
)
def test_job_does_not_overwrite_its_input_table(spark, out_dir, job):
    OutputFolder(spark, out_dir)
    write_tables(Path(out_dir), station_days=[make_reading("a", "2022-11-01", 1.0)])
    with pytest.raises(FileExistsError, match="also the input"):
        job(spark, out_dir, f"file://{out_dir}/")
    assert Tables(spark, out_dir).readings.count() == 1
