"""Pollution and weather profiles for the days around stage changes.

Results match the dense panel without materializing it: means are computed from city-day
totals, and missing cells are counted rather than stored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.functions.calendar import PERIODS, period_label
from hazeline.functions.columns import explode_labelled_rows, coalesce_zero
from hazeline.functions.numbers import percent, rounded
from hazeline.measures import MEASURES, PM25, POLLUTANTS, SHORT_NAMES, WEATHER
from hazeline.operators.joins import join_on_city
from hazeline.operators.quantiles import Pools, split_by_group_size
from hazeline.operators.stage_log import event_spacing
from hazeline.operators.totals import (
    city_day_totals,
    mean_name,
    mean_from_totals,
    pooled_mean,
    station_counts,
)
from hazeline.operators.windows import (
    HALF_WIDTH,
    get_event_dates,
    join_nearby_events,
    filter_to_window_ranges,
    explode_window_days,
)


def event_trajectory(
    readings: DataFrame, events: DataFrame, half_width: int = 14
) -> DataFrame:
    """Return city-wide mean PM2.5 per event for each window day that has readings."""
    event_dates = events.select("city", "event_id", "effective_date")
    return join_nearby_events(
        city_day_totals(readings, [PM25]), event_dates, half_width
    ).select(
        "city",
        "event_id",
        "rel_day",
        F.col("pm25_n").alias("n_stations_reporting"),
        rounded(mean_from_totals(PM25), 1).alias("pm25_mean"),
    )


def event_profiles(
    readings: DataFrame,
    events: DataFrame,
    measures: Sequence[str] = (*POLLUTANTS, *WEATHER),
    half_width: int = HALF_WIDTH,
) -> DataFrame:
    """Average each measure across stations, per event and relative day."""
    event_dates = events.select("city", "event_id", "effective_date")
    return _window_totals(readings, event_dates, measures, half_width).select(
        "city",
        "event_id",
        "rel_day",
        *(mean_from_totals(m).alias(mean_name(m)) for m in measures),
    )


def covariate_profile(
    readings: DataFrame,
    events: DataFrame,
    measures: Sequence[str] = (PM25, *WEATHER),
    half_width: int = HALF_WIDTH,
) -> DataFrame:
    """Average each measure across all events and stations, per city and relative day."""
    return (
        _window_totals(readings, get_event_dates(events), measures, half_width)
        .groupBy("city", "rel_day")
        .agg(*(pooled_mean(m, weight="n_events").alias(mean_name(m)) for m in measures))
    )


def event_missingness(
    readings: DataFrame, events: DataFrame, half_width: int = HALF_WIDTH
) -> DataFrame:
    """Return the null count and percentage per event and measure; absent days count as missing."""
    event_dates = events.select("city", "event_id", "effective_date")
    non_null_counts = (
        join_nearby_events(city_day_totals(readings, MEASURES), event_dates, half_width)
        .groupBy("city", "event_id")
        .agg(*(F.sum(f"{SHORT_NAMES[m]}_n").alias(m) for m in MEASURES))
    )
    return (
        join_on_city(event_dates, station_counts(readings))
        .join(non_null_counts, ["city", "event_id"], "left")
        .select(
            "city",
            "event_id",
            (F.col("n_stations") * (2 * half_width + 1)).alias("n_cells"),
            explode_labelled_rows(
                ["measure", "n_filled"], {m: [coalesce_zero(m)] for m in MEASURES}
            ),
        )
        .selectExpr(
            "city", "event_id", "measure", "n_cells", "n_cells - n_filled AS null_count"
        )
        .withColumn("null_pct", rounded(percent("null_count", "n_cells"), 1))
    )


def event_matrix(
    readings: DataFrame, events: DataFrame, half_width: int = HALF_WIDTH
) -> DataFrame:
    """Collect per-event PM2.5 means into an array per city and relative day, with their range as `spread`."""
    event_mean = F.struct("event_id", rounded("pm25_mean", 1).alias("mean"))
    return (
        event_profiles(readings, events, [PM25], half_width)
        .groupBy("city", "rel_day")
        .agg(
            F.sort_array(F.collect_list(event_mean)).alias("events"),
            rounded(F.max("pm25_mean") - F.min("pm25_mean"), 1).alias("spread"),
        )
        .selectExpr(
            "city",
            "rel_day",
            "events.event_id AS event_ids",
            "events.mean AS pm25_means",
            "spread",
        )
    )


def pooled_profile(
    readings: DataFrame,
    events: DataFrame,
    measures: Sequence[str] = POLLUTANTS,
    half_width: int = HALF_WIDTH,
) -> DataFrame:
    """Return each city's profile pooled across events, with a band of one standard deviation."""
    cities, pools = pool_window_cells(readings, events, measures, half_width)
    expected_groups = cross_join_values(
        cities.select("city"),
        measure=measures,
        rel_day=range(-half_width, half_width + 1),
    )
    return format_statistics(
        expected_groups, pools.describe(["city", "rel_day"])
    ).withColumns(
        {
            "band_low": rounded(F.expr("mean - std"), 2),
            "band_high": rounded(F.expr("mean + std"), 2),
        }
    )


def period_stats(
    readings: DataFrame,
    events: DataFrame,
    measures: Sequence[str] = POLLUTANTS,
    half_width: int = HALF_WIDTH,
) -> DataFrame:
    """Return the count, mean, median and standard deviation before, on and after each city's event days."""
    cities, pools = pool_window_cells(readings, events, measures, half_width)
    expected_groups = cross_join_values(
        cities.select("city"), measure=measures, period=PERIODS
    )
    return format_statistics(expected_groups, pools.describe(["city", "period"]))


def weather_by_period(
    readings: DataFrame, events: DataFrame, half_width: int = HALF_WIDTH
) -> tuple[DataFrame, DataFrame]:
    """Return weather `period_stats` pivoted by period, and the matching box plot statistics."""
    cities, pools = pool_window_cells(readings, events, WEATHER, half_width)
    expected_groups = cross_join_values(cities.select("city"), measure=WEATHER)
    pivoted = pivot_periods(
        expected_groups,
        pools.describe(["city", "period"]),
        ["city", "measure"],
        PERIODS,
    )
    return pivoted, pools.box_plot(["city", "period"])


def period_box_stats(
    readings: DataFrame,
    events: DataFrame,
    measures: Sequence[str] = WEATHER,
    half_width: int = HALF_WIDTH,
) -> DataFrame:
    """Return box plot statistics before, on and after each city's event days."""
    _, pools = pool_window_cells(readings, events, measures, half_width)
    return pools.box_plot(["city", "period"])


def pool_window_cells(
    readings: DataFrame,
    events: DataFrame,
    measures: Sequence[str],
    half_width: int,
    by_spacing: bool = False,
) -> tuple[DataFrame, Pools]:
    """Return event and station counts for cities that have both, and those cities' pooled window cells.

    Cells can be grouped by `rel_day` and `period`, and by the event's `nearest_days` if `by_spacing` is set.
    """
    event_counts = events.groupBy("city").agg(F.count("*").alias("n_events"))
    cities = checkpoint(event_counts.join(station_counts(readings), "city"))
    pools = split_by_group_size(
        readings,
        ["city"],
        measures,
        detail=["rel_day", "nearest_days"] if by_spacing else ["rel_day"],
        prepare=lambda df: join_nearby_events(df, event_spacing(events), half_width),
        weight="n_events",
        sizes=cities.selectExpr(
            "city", f"n_events * n_stations * {2 * half_width + 1} AS n_rows"
        ),
    )
    return cities, pools.transform(
        lambda df: df.withColumn("period", period_label("rel_day"))
    )


def cross_join_values(df: DataFrame, **column_values: Sequence) -> DataFrame:
    """Cross join `df` with the given values, adding one column per keyword argument."""
    for name, values in column_values.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df


def pivot_periods(
    expected_groups: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    periods: Sequence[str],
) -> DataFrame:
    """Pivot `stats` into columns such as `pre_count` and `post_median` for each expected group."""
    columns = []
    for period in periods:
        agg_template = f"max({{}}) FILTER (WHERE period = '{period}')"
        columns.append(
            F.expr(agg_template.format("n_values")).alias(f"{period.lower()}_count")
        )
        columns += [
            rounded(F.expr(agg_template.format(name)), 2).alias(
                f"{period.lower()}_{name}"
            )
            for name in ("mean", "median", "std")
        ]
    pivoted = expected_groups.join(
        stats.groupBy(*keys).agg(*columns), list(keys), "left"
    )
    return pivoted.fillna(0, [f"{period.lower()}_count" for period in periods])


def format_statistics(expected_groups: DataFrame, stats: DataFrame) -> DataFrame:
    """Return rounded statistics for each expected group, including empty groups."""
    return expected_groups.join(stats, expected_groups.columns, "left").select(
        *expected_groups.columns,
        coalesce_zero("n_values").alias("n_values"),
        *(rounded(name, 2).alias(name) for name in ("mean", "median", "std")),
    )


def _window_totals(
    readings: DataFrame,
    event_dates: DataFrame,
    measures: Sequence[str],
    half_width: int,
) -> DataFrame:
    """Return city-day totals for every day of each event window, excluding cities with no readings."""
    events_with_readings = join_on_city(event_dates, readings.select("city").distinct())
    totals = city_day_totals(
        filter_to_window_ranges(readings, event_dates, half_width), measures
    )
    return explode_window_days(events_with_readings, half_width).join(
        totals, ["city", "obs_date"], "left"
    )
