"""Synthetic test tables with every kind of corruption that their key constraints allow."""

import random
from pathlib import Path

from hazeline.measures import MEASURES, PM10, PM25, RH, TEMP, WIND, WIND_DIR
from hazeline.sources.event_logs import LOG_COLUMNS
from tests import building
from tests.building import (
    FULL_HEADER,
    day,
    days,
    make_event,
    make_log_file,
    make_log_text,
    make_raw_file_name,
    make_raw_text,
    make_station,
)

_MEASURE_RANGES = {
    PM25: (5, 320),
    PM10: (10, 500),
    TEMP: (2, 35),
    RH: (20, 100),
    WIND: (0, 6),
    WIND_DIR: (0, 360),
}
_EDGE_VALUES = (
    -99.0,
    -20.0,
    -10.0,
    0.0,
    55.0,
    60.0,
    100.0,
    120.0,
    250.0,
    360.0,
    999.0,
    0.05,
    0.125,
)

_EDGE_CASE_CELLS = (
    "",
    "NA",
    "NaN",
    " NA ",
    "nan",
    "1d",
    "<5",
    "7.",
    "+18",
    "2.5e1",
    ".5",
    "\t3 ",
    "-99",
    "1e999",
    "0x10",
)
_EDGE_CASE_TIMESTAMPS = (
    "",
    "2023",
    "2023-02-30",
    "2023-1-5",
    " 2023-03-04 ",
    "2023-03-05 24:00:00",
    "2021-12-31",
)
_EDGE_CASE_LOG_CELLS = {
    "event_id": ("", "E1", " E1", "e1"),
    "order_date": ("", "05-10-2022", "2022-1-5", "2022-02-29"),
    "effective_date": (
        "",
        " 2022-11-20",
        "2022-11-2",
        "20/11/2022",
        "2024-03-01",
        "2022",
    ),
    "season": ("", "2024-25", "2023-24", "2022-23 "),
    "action_type": ("", "Invoke", "escalate", "de_escalate", "revoke"),
    "stage_from": ("", "2.0", "2.5", "nan", "III", "4", "-0", "3e0"),
    "stage_to": ("", "5", "0", "4", " 3\t", "inf"),
    "event_direction": ("", "up", "escalation", "de_escalation", "full_revocation"),
    "immediate_effect": ("", "yes"),
    "official_order_title": ("", " ", "NA"),
    "official_source": ("", "notice board", "HTTP://x", "http://x"),
    "notes": ('a "b", c', "two\nlines", "two\r\n\r\nlines", "ends in \\", "#確認"),
    "verified": ("", "No", "Maybe", " Yes "),
}


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    building.write_tables(
        data_dir,
        stations=_generate_stations(),
        station_days=_generate_readings(rng),
        stage_events=_generate_events(rng),
        stage_names=[
            {"stage": stage, "stage_label": f"Level {stage}"}
            for stage in (0, 1, 2, 4, 9)
        ],
        reading_updates=_generate_updates(rng),
        station_files=_generate_station_files(rng),
        log_files=_generate_logs(rng),
        stored_panel=_generate_stored_panel(rng),
    )


def _generate_stored_panel(rng: random.Random) -> list[dict]:
    offsets = [*range(-7, 8)] * 3 + [8, -30]
    return [
        {
            "city": city,
            "event_id": event_id,
            "station_id": station_id,
            "rel_day": rel_day,
            "calendar_date": day("2022-10-10", rel_day),
        }
        for city in ("town", "Town", "port")
        for event_id in ("town-1", "town-2", "port-1", "ghost")
        for station_id in ("a", "b", "mover", "zzz", None)
        for rel_day in rng.sample(offsets, rng.choice((3, 20, len(offsets))))
    ]


def _generate_stations() -> list[dict]:
    return [
        make_station(
            "a", geographic_role="centre", latitude=" 10.5 ", longitude="179.9"
        ),
        make_station(
            "b",
            geographic_role="centre",
            latitude="10.5",
            longitude="-179.9",
            selected="TRUE\t",
        ),
        make_station(
            "twin",
            geographic_role="unknown",
            latitude="1.05e1",
            longitude="-179.9",
            selected=" true",
        ),
        make_station(
            "no_wind", latitude="10.5", longitude="-180", file_token="no wind+1"
        ),
        make_station("blank", geographic_role="all", latitude="NaN", longitude="3,5"),
        make_station(
            "mover",
            "port",
            geographic_role="harbour",
            latitude="95",
            longitude="10",
            selected="yes",
        ),
        make_station("stuck", "port", latitude="0", longitude="0", selected=None),
        make_station("once", "hamlet", latitude="1", longitude="1"),
        make_station("summer", "resort"),
        make_station("idle", "ghost"),
    ]


def _generate_measures(rng: random.Random) -> dict:
    def generate_value(low: float, high: float) -> float | None:
        typical_value = round(rng.uniform(low, high), rng.choice((0, 1, 2)))
        return rng.choices((typical_value, None, rng.choice(_EDGE_VALUES)), (16, 3, 1))[
            0
        ]

    return {
        measure: generate_value(*bounds) for measure, bounds in _MEASURE_RANGES.items()
    }


def _generate_readings(rng: random.Random) -> list[dict]:
    winter_dates = [
        *days("2021-12-28", "2022-01-06"),
        *days("2022-09-20", "2023-03-08"),
        *days("2023-12-15", "2024-01-08"),
        *days("2024-02-26", "2024-03-02"),
    ]

    def generate_series(
        station_id: str, city: str, dates: list, **overrides
    ) -> list[dict]:
        sampled_dates = (
            obs_date
            for obs_date in dates
            if rng.random() > 0.08 and obs_date != day("2022-11-05")
        )
        return [
            building.make_reading(station_id, obs_date, city=city)
            | _generate_measures(rng)
            | overrides
            for obs_date in sampled_dates
        ]

    rows = [
        *generate_series("a", "town", winter_dates),
        *generate_series("b", "town", winter_dates, source_file=' b, "é"\r\n.csv '),
        *generate_series(
            "no_wind", "town", winter_dates, wind_speed_ms=None, source_file=""
        ),
        *generate_series(
            "blank",
            "town",
            winter_dates[:60],
            **dict.fromkeys(MEASURES),
            source_file="\t ",
        ),
        *generate_series("unlisted", "town", winter_dates[20:90], file_year=2023),
        *generate_series("mover", "town", winter_dates[:55]),
        *generate_series("mover", "port", winter_dates[55:120]),
        *generate_series(
            "stuck", "port", winter_dates[125:], pm25_ugm3=40.25, rh_pct=50.0
        ),
        *generate_series(
            "summer", "resort", days("2022-06-01", "2022-06-20"), air_temp_c=21.3
        ),
        *generate_series("stray", "nowhere", winter_dates[30:45]),
        building.make_reading("once", "2022-11-03", 12.35, "hamlet"),
    ]
    rows += [row | {"station_id": "twin"} for row in rows if row["station_id"] == "b"]
    return [
        row | dict.fromkeys(MEASURES) if row["obs_date"] == day("2022-11-08") else row
        for row in rows
    ]


def _generate_events(rng: random.Random) -> list[dict]:
    rows = [
        make_event(1, "2022-01-01", 0, 2, season="2021-22"),
        make_event(2, "2022-09-25", 0, 1),
        make_event(4, "2022-11-03", 2, 4, event_id="a-late-entry"),
        make_event(3, "2022-11-03", 1, 2),
        make_event(5, "2022-11-05", 4, 3),
        make_event(6, "2022-11-19", 3, 3, verified="No"),
        make_event(7, "2022-11-19", 3, 1, season="2023-24"),
        make_event(8, "2022-12-04", 3, 0, season="winter"),
        make_event(9, "2023-03-03", 3, 0),
        make_event(10, "2023-12-31", 1, 2, season="2023-24"),
        make_event(11, "2024-01-01", 2, 4, season="2023-24"),
        make_event(12, "2025-06-01", 4, 0, season="2023-25"),
        make_event(1, "2022-10-01", 0, 1, "port"),
        make_event(2, "2023-02-28", 1, 3, "port"),
        make_event(1, "2022-11-03", 0, 1, "hamlet"),
        make_event(1, "2022-12-01", 0, 1, "resort"),
        make_event(1, "2022-10-20", 0, 2, "unmeasured"),
        make_event(1, "2022-10-20", 0, 2, "unchecked", verified="yes"),
    ]
    for row_no in range(3, 8):
        event_date = day("2022-11-01", rng.randrange(25))
        rows.append(
            make_event(row_no, event_date, rng.randrange(5), rng.randrange(5), "port")
        )
    return [
        row | {"event_direction": rng.choice(("escalation", "unknown", None))}
        for row in rows
    ]


def _generate_updates(rng: random.Random) -> list[dict]:
    station_ids = ("a", "a", "a", "b", "mover", "idle", "unlisted", "A", None)
    dates = (*days("2022-10-30", "2022-11-09"), *days("2024-01-07", "2024-01-12"), None)
    rows = [
        building.update(
            update_id, rng.choice(station_ids), rng.choice(dates), rng.randrange(4)
        )
        | _generate_measures(rng)
        for update_id in rng.sample(range(1000), 250)
    ]
    return rows + rng.sample(rows, 40)


def _generate_station_files(rng: random.Random) -> list[dict]:
    def generate_malformed_lines(year: int, time_suffix: str = "") -> list[str]:
        lines = []
        for obs_date in days(f"{year}-10-01", f"{year}-11-30"):
            cells = [
                f"{obs_date}{time_suffix}",
                *(
                    "NA" if value is None else str(value)
                    for value in _generate_measures(rng).values()
                ),
            ]
            if rng.random() < 0.15:
                cells[0] = rng.choice(_EDGE_CASE_TIMESTAMPS)
            cells[rng.randrange(1, 7)] = rng.choice(_EDGE_CASE_CELLS)
            lines += [",".join(cells[: rng.choice((7, 7, 7, 2))])] * rng.choice(
                (1, 1, 1, 1, 1, 2, 0)
            )
        return [*lines, "", " ", ",,"]

    reversed_columns = [
        ",".join(reversed(line.split(",")))
        for line in building.make_full_year_lines(2022)
    ]
    files = {
        make_raw_file_name("a", 2022): make_raw_text(
            generate_malformed_lines(2022, " 00:00:00")
        ),
        make_raw_file_name("a"): make_raw_text(
            generate_malformed_lines(2023), line_end="\r\n"
        ),
        make_raw_file_name("a").replace("agency", "other"): make_raw_text(
            generate_malformed_lines(2023)[:9]
        ),
        make_raw_file_name("b", 2022): make_raw_text(
            reversed_columns, FULL_HEADER[6::-1]
        ),
        make_raw_file_name("b"): make_raw_text(
            generate_malformed_lines(2023), FULL_HEADER[:5]
        ),
        make_raw_file_name("no wind+1", 2022): make_raw_text(
            generate_malformed_lines(2022), (*FULL_HEADER, FULL_HEADER[1])
        )[:-25],
        make_raw_file_name("twin"): make_raw_text([]).rstrip(),
        make_raw_file_name(
            "mover"
        ): "<html>Service unavailable</html>\n<p>Try again, later</p>",
        make_raw_file_name("stuck"): "",
        make_raw_file_name("stuck", 2022): make_raw_text(
            generate_malformed_lines(2022), ("timestamp", *FULL_HEADER[1:])
        ),
        make_raw_file_name("once", 2022): make_raw_text(
            building.make_full_year_lines(2022)
        ),
        make_raw_file_name("once"): make_raw_text(building.make_full_year_lines(2023)),
        make_raw_file_name("once").replace("_1D", "_1D_23"): make_raw_text(
            building.make_full_year_lines(2023)
        ),
        make_raw_file_name("once").replace(".csv", " (1).csv"): make_raw_text(
            building.make_full_year_lines(2023)
        ),
        make_raw_file_name("100%[new]"): make_raw_text(
            building.make_full_year_lines(2023)
        ),
    }
    return [{"file_name": name, "csv_text": text} for name, text in files.items()]


def _generate_logs(rng: random.Random) -> list[dict]:
    def generate_records(n_mutations: int) -> list[dict]:
        rows = [
            building.make_log_record(
                event_id=f"E{i}", effective_date=str(day("2022-10-05", 9 * i))
            )
            for i in range(6)
        ]
        for field in rng.choices(LOG_COLUMNS, k=n_mutations):
            rng.choice(rows)[field] = rng.choice(_EDGE_CASE_LOG_CELLS[field])
        return rows

    valid_records = [
        *generate_records(0),
        building.make_log_record(
            event_id="E9", effective_date="2024-1-2", stage_to="3.0", season="2023-24"
        ),
    ]
    texts = [
        *(
            make_log_text(
                generate_records(rng.randrange(1, 25)), rng.choice(("\n", "\r\n"))
            )
            for _ in range(40)
        ),
        "",
        make_log_text([]),
        make_log_text(valid_records).replace("notes", "Notes"),
        make_log_text(valid_records).replace("verified\n", "verified,\n"),
        make_log_text(valid_records).replace("season", '"season"')
        + "\n\n \nE7,2022-12-01\n"
        + "x," * 20,
    ]
    return [
        *(
            make_log_file(i, text, f"place {i % 30}/é", i)
            for i, text in enumerate(texts)
        ),
        make_log_file(100, make_log_text(generate_records(30)), "town", 1),
        make_log_file(101, make_log_text(valid_records), "town", 2),
        make_log_file(102, make_log_text(valid_records), "hamlet", 1),
        make_log_file(103, make_log_text(valid_records), "port", 1),
        make_log_file(104, make_log_text(valid_records[::-1]), "port", 2),
        make_log_file(105, make_log_text([]), "resort", 1),
    ]
