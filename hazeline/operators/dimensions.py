"""Station and calendar dimensions, and the readings joined to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions import calendar
from hazeline.functions.text import is_true, parse_decimal
from hazeline.measures import MEASURES
from hazeline.operators.state import with_stage
from hazeline.study import DEFAULT_STUDY, Study


def build_station_dimension(registry: DataFrame) -> DataFrame:
    """Cast the registry columns: `selected` becomes 0 or 1, and unparseable coordinates become null."""
    return registry.selectExpr(
        "station_id",
        "city",
        "station_name",
        "display_name",
        "operating_agency",
        "geographic_role",
        f"int({is_true('selected')}) AS selected",
        "selection_reason",
        f"{parse_decimal('latitude')} AS latitude",
        f"{parse_decimal('longitude')} AS longitude",
    )


def with_role(rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add each station's `geographic_role` from the registry, defaulting to "unknown"."""
    roles = registry.select("station_id", "geographic_role")
    return rows.join(roles, "station_id", "left").fillna("unknown", ["geographic_role"])


def date_hierarchy(date_column: str = "obs_date") -> list[Column]:
    """Return the date part columns used for dashboard drill-down and sorting."""
    return [
        F.year(date_column).alias("cal_year"),
        F.quarter(date_column).alias("quarter_no"),
        F.concat(F.lit("Qtr "), F.quarter(date_column)).alias("quarter_label"),
        F.month(date_column).alias("month_no"),
        F.date_format(date_column, "MMMM").alias("month_name"),
        calendar.year_month(date_column).alias("year_month"),
        F.dayofmonth(date_column).alias("day_no"),
        calendar.day_of_week(date_column).alias("dow"),
        F.date_format(date_column, "EEEE").alias("day_name"),
    ]


def season_columns(season: Column) -> list[Column]:
    """Return the season label and a 0/1 `in_season` flag."""
    return [season.alias("season"), F.isnotnull(season).cast("int").alias("in_season")]


def build_date_dimension(readings: DataFrame) -> DataFrame:
    """Build one row per day of the calendar years that the readings span; `has_rows` marks days with data."""
    observed_dates = readings.select("obs_date").distinct()
    date_spine = observed_dates.selectExpr(
        "explode(sequence(year(min(obs_date)), year(max(obs_date)))) AS y"
    ).selectExpr(
        "explode(sequence(make_date(y, 1, 1), make_date(y, 12, 31))) AS obs_date"
    )
    return date_spine.join(
        observed_dates.withColumn("found", F.lit(True)), "obs_date", "left"
    ).select(
        "obs_date",
        *date_hierarchy(),
        *season_columns(calendar.season_label("obs_date")),
        F.isnotnull("found").alias("has_rows"),
    )


def build_reading_calendar(
    readings: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the distinct observation dates with their date parts and study season."""
    return (
        readings.select("obs_date")
        .distinct()
        .select(
            "obs_date",
            *date_hierarchy(),
            *season_columns(calendar.study_season("obs_date", study)),
        )
        .drop("quarter_no", "quarter_label", "month_name", "day_name")
    )


def enriched_panel(
    readings: DataFrame,
    registry: DataFrame,
    events: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return readings from registered stations, enriched with station, calendar and in-season stage columns."""
    stations = registry.select("station_id", "station_name", "geographic_role")
    return (
        with_stage(readings, events)
        .join(stations, "station_id")
        .select(
            "station_id",
            "city",
            "station_name",
            "geographic_role",
            "obs_date",
            "file_year",
            F.month("obs_date").alias("month_no"),
            calendar.year_month("obs_date").alias("year_month"),
            calendar.day_of_week("obs_date").alias("dow"),
            *season_columns(calendar.study_season("obs_date", study)),
            F.when(calendar.in_study_season("obs_date", study), F.col("stage")).alias(
                "active_stage"
            ),
            *MEASURES,
        )
    )
