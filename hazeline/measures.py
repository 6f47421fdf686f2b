"""Column names and plausible ranges for the six station measures."""

from typing import NamedTuple

PM25 = "pm25_ugm3"
PM10 = "pm10_ugm3"
TEMP = "air_temp_c"
RH = "rh_pct"
WIND = "wind_speed_ms"
WIND_DIR = "wind_dir_deg"

POLLUTANTS = (PM25, PM10)
WEATHER = (TEMP, RH, WIND)
MEASURES = (*POLLUTANTS, *WEATHER, WIND_DIR)

# Prefixes of result columns, as in `pm25_mean`.
SHORT_NAMES = {
    PM25: "pm25",
    PM10: "pm10",
    TEMP: "temp",
    RH: "rh",
    WIND: "wind",
    WIND_DIR: "wind_dir",
}

# Column headers of the raw station files.
TIMESTAMP_HEADER = "Timestamp"
RAW_HEADERS = {
    PM25: "PM2.5 (µg/m³)",
    PM10: "PM10 (µg/m³)",
    TEMP: "AT (°C)",
    RH: "RH (%)",
    WIND: "WS (m/s)",
    WIND_DIR: "WD (deg)",
}


class Bounds(NamedTuple):
    """An inclusive range and the label for out-of-range values."""

    low: float
    high: float | None
    label: str

    def excludes(self, value: str) -> str:
        """Return a SQL predicate that is true if `value` is out of range, and null if it is null."""
        upper_bound_clause = "" if self.high is None else f" OR {value} > {self.high}"
        return f"({value} < {self.low}{upper_bound_clause})"


# Physically plausible ranges. Values outside them are flagged, never dropped or clipped.
PLAUSIBLE_BOUNDS = {
    PM25: Bounds(0, None, "negative concentration"),
    PM10: Bounds(0, None, "negative concentration"),
    TEMP: Bounds(-10, 55, "temperature out of [-10, 55] C"),
    RH: Bounds(0, 100, "RH out of [0, 100] %"),
    WIND: Bounds(0, None, "negative wind speed"),
    WIND_DIR: Bounds(0, 360, "wind direction out of [0, 360] deg"),
}
