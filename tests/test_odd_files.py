"""Tests that unusual files and field values are never lost. Inputs are synthetic, and several are deliberately corrupted."""

import pytest

from hazeline.errors import DataError
from hazeline.jobs import deliveries, logs
from hazeline.sources import folders, listing
from hazeline.sources.event_logs import LOG_COLUMNS
from hazeline.streaming.runner import TriggerConfig
from hazeline.streaming.station_files import stream_station_files
from tests.building import (
    make_dataframe,
    make_log_text,
    make_raw_file_name,
    make_raw_text,
    read_report,
    make_log_record,
    make_station,
    write_files,
)
from tests.comparing import rows

VALID_FILES = {
    make_raw_file_name("a").replace("agency", "10:30 a%20b+c"): make_raw_text(
        ["2023-01-01,1"]
    ),
    make_raw_file_name("a").replace("agency", "x" * 217): make_raw_text(
        ["2023-01-02,2"]
    ),
}
VALID_FILES_WITH_UNSAFE_NAMES = {
    make_raw_file_name("a").replace("agency", "north/south"): make_raw_text(
        ["2023-01-03,3"]
    ),
    make_raw_file_name("a").replace("agency", "é" * 300): make_raw_text(
        ["2023-01-04,4"]
    ),
}
INVALID_FILES = {
    "_x.csv": "a,b",
    ".x.csv": "a",
    "y.csv._COPYING_": "a",
    "empty 1.csv": "",
    make_raw_file_name("a"): "",
    "old/z.csv": "z",
    "old/_d.csv": "d",
    "old/.e.csv": "e",
    "old/_SUCCESS": "",
    "old/older/oldest/empty.csv": "",
    "_late/f.csv": "f",
    ".trash/é ü/g.csv.gz": "g",
    "_day=1/h.csv": "h",
}


@pytest.fixture
def raw_dir(tmp_path) -> str:
    folder = tmp_path / "raw fïles 100%"
    encoded_files = {
        folders.encode_file_name(name): text
        for name, text in VALID_FILES_WITH_UNSAFE_NAMES.items()
    }
    for name, text in {
        **VALID_FILES,
        **encoded_files,
        **INVALID_FILES,
        "_SUCCESS": "",
    }.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


@pytest.fixture
def registry(spark):
    return make_dataframe(spark, "stations", [make_station("a")])


def test_read_folder_returns_every_file_with_its_original_name(spark, raw_dir):
    assert rows(folders.read_folder(spark, raw_dir)) == sorted(
        {**VALID_FILES, **VALID_FILES_WITH_UNSAFE_NAMES, **INVALID_FILES}.items()
    )


def test_ingest_loads_or_quarantines_every_file(spark, raw_dir, registry, out_dir):
    ingested_df = deliveries.ingest_station_files(spark, raw_dir, registry, out_dir)
    assert [name for _, name in rows(ingested_df, "obs_date", "source_file")] == [
        *VALID_FILES,
        *VALID_FILES_WITH_UNSAFE_NAMES,
    ]
    assert sorted(
        row["source_file"] for row in read_report(out_dir, "quarantined_files")
    ) == sorted(INVALID_FILES)


def test_stream_loads_or_quarantines_every_file_exactly_once(
    spark, raw_dir, registry, out_dir
):
    for _ in range(2):
        monthly_df = stream_station_files(
            spark, raw_dir, registry, out_dir, TriggerConfig(files_per_batch=3)
        )
    assert rows(monthly_df) == [("a", "2023-01", 4, 4, 2.5)]
    assert rows(
        spark.read.parquet(f"{out_dir}/unresolved_files.parquet"), "source_file"
    ) == [(name,) for name in sorted(INVALID_FILES)]


def test_listing_counts_files_and_bytes_and_does_not_broadcast_contents(spark, raw_dir):
    file_listing = listing.list_files(spark, raw_dir)
    expected_files = {**VALID_FILES, **VALID_FILES_WITH_UNSAFE_NAMES, **INVALID_FILES}
    assert (file_listing.n_files, file_listing.n_hidden) == (len(expected_files), 8)
    assert file_listing.n_bytes == sum(
        len(text.encode()) for text in expected_files.values()
    )
    joined_df = file_listing.contents().join(
        spark.range(10**9).selectExpr("string(id) AS path"), "path"
    )
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_spark_listing_fallback_raises_on_hidden_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(listing, "ARROW_SCHEMES", {})
    input_dir = write_files(tmp_path / "plain", {"a+b c.csv": "a", "_SUCCESS": ""})
    assert rows(folders.read_folder(spark, input_dir)) == [("a+b c.csv", "a")]
    with pytest.raises(DataError, match="hidden"):
        folders.read_folder(spark, write_files(tmp_path / "plain", {"_x.csv": "x"}))


def test_log_scan_preserves_special_characters(spark, tmp_path, out_dir):
    notes = [
        "a\x00b",
        "a￿b",
        "\x00",
        'a\x00,"b"￿\n',
        '"',
        '""',
        " ",
        "\\",
        "#",
        '"x", ' * 20_000,
    ]
    records = [make_log_record(notes=text, official_order_title=text) for text in notes]
    log_dir = write_files(
        tmp_path / "logs", {"1_town_v1.csv": make_log_text(records), ".DS_Store": "x"}
    )
    scanned_rows = rows(
        logs.scan_event_logs(spark, log_dir, out_dir), "row_no", *LOG_COLUMNS
    )
    assert [row[1:] for row in scanned_rows] == [
        tuple(record[name] for name in LOG_COLUMNS) for record in records
    ]
