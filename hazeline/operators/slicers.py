"""Compute the data for the dashboard's visuals under any slicer selection."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.functions import calendar
from hazeline.measures import PM25, POLLUTANTS, WEATHER
from hazeline.operators.dashboard import MINIMUM_COVERAGE
from hazeline.operators.joins import join_on_city, union_all
from hazeline.operators.state import city_calendar, with_stage
from hazeline.operators.totals import (
    mean_name,
    pooled_mean,
    station_counts,
    total_columns,
)
from hazeline.operators.windows import HALF_WIDTH, get_event_dates, explode_window_days
from hazeline.study import DEFAULT_STUDY, Study

_MEASURES = (*POLLUTANTS, *WEATHER)


@dataclass(frozen=True)
class Slicers:
    """The selected values for each slicer; None means no filter.

    `years` is an inclusive range of calendar years. Season and stage are defined only for study days in
    registered cities, so filtering on either drops all other rows. `directions`, `actions` and `event_ids`
    filter events only, and don't affect the cards or trends.
    """

    station_ids: Sequence[str] | None = None
    roles: Sequence[str] | None = None
    seasons: Sequence[str] | None = None
    in_season: bool | None = None
    years: tuple[int, int] | None = None
    stages: Sequence[int] | None = None
    directions: Sequence[str] | None = None
    actions: Sequence[str] | None = None
    event_ids: Sequence[str] | None = None


def sliced_visuals(
    readings: DataFrame,
    registry: DataFrame,
    events: DataFrame,
    slicers: Slicers,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compute each city's `card`, daily `trend` and per-period `event` averages for the slicer selection.

    A single aggregation produces the daily totals and the card's stations. The event visual is derived from
    the same totals and matches the dense panel; a station with no row on a day counts as a missing value.
    """
    station_readings = _filter_by_choices(readings, station_id=slicers.station_ids)
    if slicers.roles is not None:
        station_readings = station_readings.join(
            _filter_by_choices(registry, geographic_role=slicers.roles),
            "station_id",
            "left_semi",
        )
    day_keys = ["city", "obs_date"]
    station_keys = ["city", "station_id"]
    grouped = _apply_state_filters(
        station_readings, registry, events, slicers, study
    ).groupingSets([day_keys, station_keys], *day_keys, "station_id")
    totals = checkpoint(grouped.agg(*total_columns(_MEASURES)))
    daily_totals = totals.filter("obs_date IS NOT NULL").drop("station_id")

    card_df = join_on_city(daily_totals, station_counts(totals)).selectExpr(
        "*", "'card' AS visual", "'all' AS point"
    )
    # Each station has one row per day, so the daily row count equals the station count.
    trend_df = daily_totals.selectExpr(
        "*", "n_rows AS n_stations", "'trend' AS visual", "string(obs_date) AS point"
    )
    event_dates = get_event_dates(
        _filter_by_choices(
            events,
            event_direction=slicers.directions,
            action_type=slicers.actions,
            event_id=slicers.event_ids,
        )
    )
    window_days = _apply_state_filters(
        explode_window_days(event_dates, HALF_WIDTH), registry, events, slicers, study
    )
    event_df = (
        join_on_city(window_days, station_counts(station_readings))
        .join(daily_totals, day_keys, "left")
        .withColumns(
            {
                "n_rows": F.col("n_stations"),
                "visual": F.lit("event"),
                "point": calendar.period_label("rel_day"),
            }
        )
    )

    unit_weight = F.lit(1).alias("n_events")
    mean_cols = [mean_name(measure) for measure in _MEASURES]
    return (
        union_all(
            [
                card_df.select("*", unit_weight),
                trend_df.select("*", unit_weight),
                event_df.select(*card_df.columns, "n_events"),
            ]
        )
        .groupBy("city", "visual", "point")
        .agg(
            F.expr("sum(n_events * n_rows)").alias("n_rows"),
            F.max("n_stations").alias("n_stations"),
            F.expr(
                "coalesce(sum(n_events * pm25_n), 0) / sum(n_events * n_rows)"
            ).alias("completeness"),
            *(
                pooled_mean(measure, "n_events").alias(name)
                for measure, name in zip(_MEASURES, mean_cols)
            ),
        )
        .selectExpr(
            f"* EXCEPT ({', '.join(mean_cols[1:])})",
            f"if(completeness >= {MINIMUM_COVERAGE}, {mean_name(PM25)}, NULL) AS pm25_guarded",
            *mean_cols[1:],
        )
    )


def _filter_by_choices(df: DataFrame, **choices: Sequence | None) -> DataFrame:
    for column, values in choices.items():
        if values is not None:
            df = df.filter(F.col(column).isin(list(values)))
    return df


def _apply_date_filters(df: DataFrame, slicers: Slicers) -> DataFrame:
    """Apply the date-only slicers, using range predicates where possible to enable data skipping."""
    if slicers.seasons is not None:
        df = df.filter(calendar.in_seasons("obs_date", slicers.seasons))
    if slicers.in_season is not None:
        df = df.filter(
            F.isnotnull(calendar.season_year("obs_date")) == slicers.in_season
        )
    if slicers.years is not None:
        start_year, end_year = slicers.years
        df = df.filter(
            F.col("obs_date").between(date(start_year, 1, 1), date(end_year, 12, 31))
        )
    return df


def _apply_state_filters(
    df: DataFrame,
    registry: DataFrame,
    events: DataFrame,
    slicers: Slicers,
    study: Study,
) -> DataFrame:
    df = _apply_date_filters(df, slicers)
    if slicers.seasons is None and slicers.in_season is None and slicers.stages is None:
        return df
    selected_days = _filter_by_choices(
        with_stage(
            _apply_date_filters(city_calendar(registry, study), slicers), events
        ),
        stage=slicers.stages,
    )
    return df.join(selected_days, ["city", "obs_date"], "left_semi")
