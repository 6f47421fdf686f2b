"""Streaming tests that restart queries between input batches and force a replay of the last micro-batch."""

import os
import time
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from hazeline.streaming.log_entries import stream_stage_state
from hazeline.streaming.readings import (
    stream_current_readings,
    stream_daily_trends,
    stream_plausibility_alerts,
)
from hazeline.streaming.runner import TriggerConfig
from hazeline.streaming.station_files import stream_station_files
from tests.building import (
    make_arrow_table,
    day,
    make_event,
    make_dataframe,
    make_raw_file_name,
    make_raw_text,
    make_station,
    update,
    write_files,
)
from tests.comparing import rows


@pytest.fixture(scope="module")
def registry(spark):
    return make_dataframe(spark, "stations", [make_station("a"), make_station("b")])


@pytest.fixture
def feed(tmp_path) -> Path:
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def delete_last_commit(out_dir: str) -> None:
    """Delete each stream's latest checkpoint commit to simulate a crash after writing its last batch."""
    commit_dirs = list(Path(out_dir, "checkpoints").glob("*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(commit.name) for commit in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_deliveries(
    feed: Path,
    out_dir: str,
    table_name: str,
    batches: Sequence,
    run_stream: Callable[[], DataFrame],
) -> DataFrame:
    for batch_index, batch in enumerate(batches):
        if batch_index:
            delete_last_commit(out_dir)
        pq.write_table(
            make_arrow_table(table_name, batch), feed / f"{batch_index}.parquet"
        )
        result = run_stream()
    return result


def test_stale_update_does_not_overwrite_newer_reading(spark, feed, registry, out_dir):
    batches = [
        [
            update(5, "a", "2024-01-01", 9, 50.0),
            update(1, "b", "2024-01-01", 1, 10.0),
            update(8, "x", "2024-01-01", 1),
        ],
        [
            update(6, "a", "2024-01-01", 2, 99.0),
            update(2, "b", "2024-01-01", 1),
            update(9, "a", None, 1),
        ],
    ]
    current = run_deliveries(
        feed,
        out_dir,
        "reading_updates",
        batches,
        lambda: stream_current_readings(spark, feed, registry, out_dir),
    )
    assert rows(current, "station_id", "update_id", "pm25_ugm3") == [
        ("a", 5, 50.0),
        ("b", 2, None),
    ]
    rejected = spark.read.parquet(f"{out_dir}/rejected_updates.parquet")
    assert rows(rejected, "update_id", "reason") == [
        (8, "unknown_station"),
        (9, "null_date"),
    ]


def test_correction_replaces_old_value_in_daily_and_rolling_aggregates(
    spark, feed, registry, out_dir
):
    batches = [
        [
            update(1, "a", "2024-01-01", 0, 200.0),
            update(2, "b", "2024-01-01", 0, 40.0),
            update(3, "a", "2024-01-07", 0, 130.0),
            update(4, "a", "2024-01-08", 0, 10.0),
        ],
        [update(5, "a", "2024-01-01", 1, 20.0), update(6, "b", "2022-05-05", 1)],
    ]
    trends = run_deliveries(
        feed,
        out_dir,
        "reading_updates",
        batches,
        lambda: stream_daily_trends(spark, feed, registry, out_dir),
    )
    assert rows(trends.drop("city")) == [
        (day("2022-05-05"), 0, 0, None, None),
        (day("2024-01-01"), 2, 0, 30.0, 30.0),
        (day("2024-01-07"), 1, 1, 130.0, 80.0),
        (day("2024-01-08"), 1, 0, 10.0, 70.0),
    ]


def test_redelivered_message_does_not_duplicate_alerts(spark, feed, out_dir):
    implausible_update = update(1, None, None, 0, -99.0, rh_pct=100.5, air_temp_c=55.0)
    batches = [
        [implausible_update, implausible_update],
        [implausible_update, update(2, "a", "2024-01-01", 900, -0.1)],
    ]
    alerts = run_deliveries(
        feed,
        out_dir,
        "reading_updates",
        batches,
        lambda: stream_plausibility_alerts(spark, feed, out_dir),
    )
    assert rows(alerts, "update_id", "measure", "reading") == [
        (1, "pm25_ugm3", -99.0),
        (1, "rh_pct", 100.5),
        (2, "pm25_ugm3", -0.1),
    ]


def test_late_event_fills_gap_in_stage_transitions(spark, feed, out_dir):
    batches = [
        [
            make_event(1, "2022-10-10", 0, 1),
            make_event(3, "2022-12-01", 4, 2),
            make_event(1, "2022-10-10", 2, 3, "port"),
        ],
        [
            make_event(9, "2022-11-01", 1, 4),
            make_event(3, "2022-12-01", 4, 2),
            make_event(4, "2023-01-01", 2, 0, verified="No"),
        ],
    ]
    stages = run_deliveries(
        feed,
        out_dir,
        "stage_events",
        batches,
        lambda: stream_stage_state(spark, feed, out_dir),
    )
    assert rows(stages) == [
        ("port", "2022-23", 1, 3, "port-1", day("2022-10-10"), 3, 1),
        ("town", "2022-23", 3, 2, "town-3", day("2022-12-01"), 4, 0),
    ]


def test_station_files_are_ingested_exactly_once(spark, feed, registry, out_dir):
    write_files(
        feed,
        {
            make_raw_file_name("a"): make_raw_text(
                ["2023-01-01,10", "2023-01-01,NA", "soon,1"]
            ),
            "copy[1].csv": "x",
        },
    )
    stream_station_files(spark, feed, registry, out_dir)
    delete_last_commit(out_dir)
    write_files(
        feed,
        {
            make_raw_file_name("a", 2022): make_raw_text(["2023-01-09,20"]),
            make_raw_file_name("b"): "Timestamp\n2023-02-01",
        },
    )
    os.utime(feed / make_raw_file_name("b"), (0, 0))
    monthly = stream_station_files(
        spark, feed, registry, out_dir, TriggerConfig(files_per_batch=1)
    )

    assert rows(monthly) == [("a", "2023-01", 3, 2, 15.0), ("b", "2023-02", 1, 0, None)]
    output_tables = ("station_rows", "undated_rows", "unresolved_files")
    assert [
        spark.read.parquet(f"{out_dir}/{name}.parquet").count()
        for name in output_tables
    ] == [4, 1, 1]


def test_new_file_with_old_modification_time_is_processed(spark, feed, out_dir):
    for file_index, mtime in enumerate([time.time(), 0]):
        path = feed / f"{file_index}.parquet"
        pq.write_table(
            make_arrow_table(
                "reading_updates", [update(file_index, "a", "2024-01-01", 0, -1.0)]
            ),
            path,
        )
        os.utime(path, (mtime, mtime))
        alerts = stream_plausibility_alerts(spark, feed, out_dir)
    assert rows(alerts, "update_id") == [(0,), (1,)]
