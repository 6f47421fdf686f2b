"""Factories for synthetic rows, files and logs. Every field has a safe default."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hazeline.measures import RAW_HEADERS, TIMESTAMP_HEADER
from hazeline.sources.event_logs import LOG_COLUMNS
from hazeline.sources.tables import SCHEMAS

FULL_HEADER = (
    TIMESTAMP_HEADER,
    *RAW_HEADERS.values(),
    *(f"Unused {i}" for i in range(18)),
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(base_date: str | date, offset: int = 0) -> date:
    return date.fromisoformat(str(base_date)) + timedelta(days=offset)


def days(start: str, end: str) -> list[date]:
    return [day(start, offset) for offset in range((day(end) - day(start)).days + 1)]


def make_station(station_id: str, city: str = "town", **overrides) -> dict:
    defaults = {
        "file_token": station_id,
        "station_name": station_id.title(),
        "selected": "True",
    }
    return {"station_id": station_id, "city": city, **defaults, **overrides}


def make_reading(
    station_id: str,
    reading_date: str | date,
    pm25: float | None = None,
    city: str = "town",
    **overrides,
) -> dict:
    source = {"file_year": day(reading_date).year, "source_file": f"{station_id}.csv"}
    return {
        "station_id": station_id,
        "city": city,
        "obs_date": day(reading_date),
        "pm25_ugm3": pm25,
        **source,
        **overrides,
    }


def make_event(
    row_no: int,
    event_date: str | date,
    stage_from: int,
    stage_to: int,
    city: str = "town",
    **overrides,
) -> dict:
    return {
        "event_id": f"{city}-{row_no}",
        "city": city,
        "row_no": row_no,
        "effective_date": day(event_date),
        "season": "2022-23",
        "action_type": "other",
        "stage_from": stage_from,
        "stage_to": stage_to,
        "official_order_title": "An order",
        "official_source": "https://example.org/order",
        "verified": "Yes",
        **overrides,
    }


def update(
    update_id: int,
    station_id: str | None,
    reading_date: str | date | None,
    offset_hours: int,
    pm25=None,
    **overrides,
) -> dict:
    issued_at = datetime(2024, 1, 2, tzinfo=UTC) + timedelta(hours=offset_hours)
    key = {
        "update_id": update_id,
        "station_id": station_id,
        "obs_date": reading_date and day(reading_date),
    }
    return {**key, "issued_at": issued_at, "pm25_ugm3": pm25, **overrides}


def make_log_record(**overrides: str) -> dict:
    """Build a log record whose defaults pass every validation rule."""
    return {
        "event_id": "E1",
        "order_date": "2022-10-11",
        "effective_date": "2022-10-12",
        "season": "2022-23",
        "action_type": "invoke",
        "stage_from": "0",
        "stage_to": "1",
        "event_direction": "activation",
        "immediate_effect": "No",
        "official_order_title": "An order",
        "official_source": "https://example.org/order",
        "notes": "",
        "verified": "Yes",
        **overrides,
    }


def make_log_text(records: Iterable[Mapping[str, str]], line_end: str = "\n") -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, LOG_COLUMNS, lineterminator=line_end)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def make_log_file(
    log_id: int, text: str, city: str = "town", version_no: int = 1
) -> dict:
    return {"log_id": log_id, "city": city, "version_no": version_no, "csv_text": text}


def make_raw_file_name(token: str, year: int = 2023) -> str:
    return f"raw_data_data_{token},_town_-_agency_1D{'' if year == 2023 else '_22'}.csv"


def make_raw_text(
    lines: Iterable[str], header: Sequence[str] = FULL_HEADER, line_end: str = "\n"
) -> str:
    return "".join(line + line_end for line in (",".join(header), *lines))


def make_full_year_lines(year: int) -> list[str]:
    """Return one raw CSV line for each day of the year."""
    return [
        f"{obs_date},{obs_date.day * 3},90,20,50,1.5,180"
        for obs_date in days(f"{year}-01-01", f"{year}-12-31")
    ]


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields})
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write each table to the data directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def write_files(directory: Path, files: Mapping[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / name).write_bytes(text.encode())
    return str(directory)


def read_report(out_dir: str, name: str) -> list[dict]:
    """Read a CSV report without Spark, as a downstream tool would."""
    part_files = sorted(Path(out_dir, name).glob("*.csv"))
    assert part_files, f"{name} was not written"
    return [
        row
        for path in part_files
        for row in csv.DictReader(io.StringIO(path.read_bytes().decode(), newline=""))
    ]
