"""Build the three warehouse tables, validate their constraints and count their rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.calendar import in_study_season
from hazeline.functions.text import is_blank
from hazeline.operators.dimensions import build_station_dimension
from hazeline.operators.joins import (
    broadcast_if_small,
    expand_to_stations,
    join_on_city,
    union_all,
)
from hazeline.operators.keys import (
    blocks_with_repeats,
    constraint_breaches,
    day_blocks,
    is_incomplete,
    with_match,
)
from hazeline.operators.log_loading import get_verified_events
from hazeline.operators.totals import city_day_totals, distinct_stations
from hazeline.operators.windows import VIEW_HALF_WIDTH, join_nearby_events
from hazeline.sources.tables import READING_KEY
from hazeline.study import Study

# Primary key and other non-nullable columns of each warehouse table.
CONSTRAINTS = {
    "station_dimension": (("station_id",), ("city", "station_name")),
    "station_days": (READING_KEY, ("city", "file_year", "source_file")),
    "stage_events": (
        ("city", "event_id"),
        ("effective_date", "season", "stage_from", "stage_to"),
    ),
}


def profile_readings(
    logs: DataFrame, readings: DataFrame, registry: DataFrame
) -> DataFrame:
    """Profile readings in one scan for filtering and validation, returning `day_blocks` for the cities in `logs`.

    `registered` is true or null, and `incomplete` flags rows that are missing a required value.
    """
    key, required = CONSTRAINTS["station_days"]
    blocks = day_blocks(
        readings, "city", is_incomplete([*key, *required]).alias("incomplete")
    )
    return with_match(
        join_on_city(blocks, logs.select("city")),
        registry,
        ["station_id"],
        "registered",
    )


def unknown_stations(profile: DataFrame) -> DataFrame:
    """Return row counts for unregistered stations, whose readings are excluded from the warehouse."""
    return (
        profile.filter("registered IS NULL")
        .groupBy("station_id", "city")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def build_warehouse_tables(
    logs: DataFrame, profile: DataFrame, readings: DataFrame, registry: DataFrame
) -> dict[str, DataFrame]:
    """Build the typed station, reading and event tables for the cities in the accepted `logs`."""
    # Filter readings by station; using the city alone as the join key would cause severe skew.
    registered_stations = broadcast_if_small(
        distinct_stations(profile.filter("registered"))
    )
    tables = {
        "station_dimension": build_station_dimension(
            expand_to_stations(logs.select("city"), registry)
        ),
        "station_days": readings.join(
            registered_stations, ["station_id", "city"], "left_semi"
        ),
        "stage_events": get_verified_events(logs),
    }
    return {
        name: _replace_blanks_with_null(name, table) for name, table in tables.items()
    }


def find_constraint_violations(
    tables: Mapping[str, DataFrame], profile: DataFrame
) -> DataFrame:
    """Return `table` and `description` for each key (or station, for readings) that violates `CONSTRAINTS`."""
    violations = {
        name: constraint_breaches(tables[name], *CONSTRAINTS[name])
        for name in ("station_dimension", "stage_events")
    }
    registered_blocks = profile.filter("registered")
    violations["station_days"] = (
        blocks_with_repeats(registered_blocks)
        .selectExpr("station_id", "'repeated' AS fault")
        .union(
            registered_blocks.filter("incomplete").selectExpr(
                "station_id", "'incomplete'"
            )
        )
    )
    return union_all(
        df.select(
            F.lit(name).alias("table"), F.to_json(F.struct("*")).alias("description")
        )
        for name, df in violations.items()
    )


def count_rows_by_city(
    stations: DataFrame, readings: DataFrame, events: DataFrame, study: Study
) -> DataFrame:
    """Count rows per city in the three tables and two views, without materializing the views."""
    daily_totals = city_day_totals(readings)
    windows = join_nearby_events(
        daily_totals, events.select("city", "effective_date"), VIEW_HALF_WIDTH
    )
    count_specs = {
        "n_stations": (stations, "1"),
        "n_station_days": (daily_totals, "n_rows"),
        "n_events": (events, "1"),
        "n_state_days": (daily_totals.filter(in_study_season("obs_date", study)), "1"),
        "n_window_rows": (windows, "n_rows"),
    }
    counts = union_all(
        df.selectExpr("city", f"'{name}' AS part", f"{count_expr} AS n")
        for name, (df, count_expr) in count_specs.items()
    )
    return counts.groupBy("city").agg(
        *(F.expr(f"sum(if(part = '{name}', n, 0))").alias(name) for name in count_specs)
    )


def _replace_blanks_with_null(table_name: str, df: DataFrame) -> DataFrame:
    key, required = CONSTRAINTS[table_name]
    nullable_columns = (
        column for column, dtype in df.drop(*key, *required).dtypes if dtype == "string"
    )
    return df.withColumns(
        {
            column: F.expr(f"if({is_blank(column)}, NULL, {column})")
            for column in nullable_columns
        }
    )
