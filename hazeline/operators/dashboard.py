"""Dashboard measures, precomputed for every slicer selection and drill level."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.functions import calendar
from hazeline.functions.columns import explode_labelled_rows, coalesce_zero
from hazeline.functions.numbers import percent, rounded
from hazeline.measures import PM25, POLLUTANTS, SHORT_NAMES, WEATHER
from hazeline.operators.before_after import after, before
from hazeline.operators.dimensions import with_role
from hazeline.operators.joins import union_all
from hazeline.operators.ordering import with_ranks
from hazeline.operators.quantiles import (
    describe_global,
    describe_bounded,
    split_by_group_size,
)
from hazeline.operators.totals import (
    city_day_totals,
    mean_name,
    mean_from_totals,
    pooled_mean,
    distinct_stations,
    totals,
)
from hazeline.operators.windows import HALF_WIDTH, join_nearby_events
from hazeline.study import DEFAULT_STUDY, Study

# Thresholds on the fraction of rows with PM2.5: a mean gets a caveat below the first and is suppressed below the second.
GOOD_COVERAGE = 0.8
MINIMUM_COVERAGE = 0.5


def filter_readings(
    readings: DataFrame,
    stations: DataFrame | None = None,
    seasons: Sequence[str] | None = None,
    years: tuple[int, int] | None = None,
    **column_filters: Sequence,
) -> DataFrame:
    """Apply the dashboard's slicers; a slicer set to None applies no filter.

    `stations` is any DataFrame of station ids, such as the filtered registry. `column_filters` maps other
    columns to their allowed values, such as `active_stage=[3, 4]` on the enriched panel.
    """
    if seasons is not None:
        readings = readings.filter(calendar.in_seasons("obs_date", seasons))
    if years is not None:
        readings = readings.filter(F.col("file_year").between(*years))
    for column, values in column_filters.items():
        readings = readings.filter(F.col(column).isin(*values))
    return (
        readings
        if stations is None
        else readings.join(stations, "station_id", "left_semi")
    )


def network_ranks(readings: DataFrame) -> DataFrame:
    """Dense-rank stations by mean PM2.5 across all cities."""
    means = readings.groupBy("station_id").agg(
        F.count("*").alias("n_rows"), rounded(F.avg(PM25), 6).alias("pm25_mean")
    )
    ranked = with_ranks(
        means.withColumn("scope", F.lit("network")),
        ["scope"],
        "pm25_mean",
        "station_id",
    )
    return ranked.selectExpr(*means.columns, "int(dense_rank) AS station_rank")


def selection_measures(readings: DataFrame, events: DataFrame) -> DataFrame:
    """Compute counts, summary statistics and coverage-guarded means for every city, season and year selection.

    Guarded means for both pollutants are suppressed when coverage of PM2.5, the primary outcome, is too low.
    """
    keys = ["city", "season_choice", "year_choice"]
    rows = readings.withColumn("season_year", calendar.season_year("obs_date"))
    measures = (*POLLUTANTS, *WEATHER)
    station_totals = checkpoint(
        totals(rows, ["city", "station_id", "season_year", "file_year"], measures)
    )
    medians = (
        split_by_group_size(
            rows,
            ["city"],
            POLLUTANTS,
            detail=["season_year", "file_year"],
            sizes=_count_rows_by_city(station_totals),
        )
        .transform(_expand_slicer_choices)
        .describe(keys)
        .groupBy(*keys)
        .agg(
            *(
                F.expr(f"max(median) FILTER (WHERE measure = '{m}')").alias(
                    f"{SHORT_NAMES[m]}_median"
                )
                for m in POLLUTANTS
            )
        )
    )
    summary_stats = (
        _expand_slicer_choices(station_totals)
        .groupBy(*keys)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("station_id").alias("n_stations"),
            F.expr("sum(pm25_n) / sum(n_rows)").alias("completeness"),
            F.max("pm25_max").alias("pm25_max"),
            F.max("pm10_max").alias("pm10_max"),
            *(pooled_mean(measure).alias(mean_name(measure)) for measure in measures),
        )
    )
    status = F.expr(f"""CASE WHEN completeness >= {GOOD_COVERAGE} THEN 'good'
                 WHEN completeness >= {MINIMUM_COVERAGE} THEN 'warning'
                 ELSE 'critical' END""")
    pollutant_columns = []
    for prefix in map(SHORT_NAMES.get, POLLUTANTS):
        guarded_mean = F.expr(
            f"if(completeness >= {MINIMUM_COVERAGE}, {prefix}_mean, NULL)"
        )
        pollutant_columns += [
            f"{prefix}_mean",
            guarded_mean.alias(f"{prefix}_guarded"),
            f"{prefix}_median",
            f"{prefix}_max",
        ]
    return (
        summary_stats.join(medians, keys)
        .join(events.groupBy("city").count(), "city", "left")
        .select(
            *keys,
            "n_rows",
            "n_stations",
            coalesce_zero("count").alias("n_events"),
            "completeness",
            status.alias("status"),
            *pollutant_columns,
            *map(mean_name, WEATHER),
        )
    )


def event_window_measures(
    readings: DataFrame,
    events: DataFrame,
    registry: DataFrame,
    half_width: int = HALF_WIDTH,
) -> DataFrame:
    """Compute network-wide means before and after events, by event direction and station role."""
    keys = ["event_direction", "geographic_role"]
    event_counts = (
        events.fillna("unknown", ["event_direction"])
        .groupBy("city", "effective_date", "event_direction")
        .agg(F.count("*").alias("n_events"))
    )
    cell_counts = (
        with_role(distinct_stations(readings), registry)
        .groupBy("city", "geographic_role")
        .agg(F.count("*").alias("n_stations"))
        .join(event_counts, "city")
        .groupBy(*keys)
        .agg(
            F.expr(f"sum(n_stations * n_events) * {2 * half_width + 1}").alias(
                "n_cells"
            )
        )
    )

    sums, means = [], []
    for measure in POLLUTANTS:
        for period, period_filter in (("pre", before), ("post", after)):
            name = f"{SHORT_NAMES[measure]}_{period}"
            sums += [
                F.sum(period_filter(f"n_events * {measure}")).alias(f"{name}_sum"),
                F.sum(period_filter(f"nvl2({measure}, n_events, 0)")).alias(
                    f"{name}_n"
                ),
            ]
            means.append(
                F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_n")).alias(name)
            )
    station_totals = (
        join_nearby_events(readings, event_counts, half_width)
        .groupBy("station_id", "event_direction")
        .agg(*sums)
    )
    return cell_counts.join(
        with_role(station_totals, registry).groupBy(*keys).agg(*means), keys, "left"
    )


def selection_captions(readings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Build each station's dashboard captions, per season and for `All Seasons`."""
    labels = F.array_compact(
        F.array(calendar.format_season("season_year"), F.lit("All Seasons"))
    )
    selections = (
        readings.groupBy(
            "station_id", calendar.season_year("obs_date").alias("season_year")
        )
        .agg(
            F.min("obs_date").alias("first"),
            F.max("obs_date").alias("last"),
            F.count("*").alias("n_rows"),
            F.count(PM25).alias("n_obs"),
        )
        .withColumn("season_label", F.explode(labels))
        .groupBy("station_id", "season_label")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            percent(F.sum("n_obs"), F.sum("n_rows")).alias("coverage"),
        )
    )
    month_range = F.concat_ws(
        " – ", F.date_format("first", "MMM yyyy"), F.date_format("last", "MMM yyyy")
    )
    caveat = F.format_string(
        "Coverage %d%% for this selection", rounded("coverage", 0).cast("int")
    )
    truncated_seasons = [
        season.label for season in study.seasons if season.last_day > study.last_day
    ]
    data_end = F.date_format(F.lit(study.last_day), "d MMM yyyy")
    truncation_note = F.concat(F.lit("Season truncated — data ends "), data_end)
    return selections.select(
        "station_id",
        "season_label",
        month_range.alias("date_coverage"),
        F.date_format("last", "d MMMM yyyy").alias("data_as_of"),
        F.when(F.col("coverage") < 100 * GOOD_COVERAGE, caveat).alias(
            "coverage_caveat"
        ),
        F.when(F.col("season_label").isin(truncated_seasons), truncation_note).alias(
            "truncation_note"
        ),
    )


def calendar_rollup(readings: DataFrame) -> DataFrame:
    """Aggregate PM2.5 per city at each level of the date hierarchy, and per season."""
    periods = explode_labelled_rows(
        ["drill_level", "period"],
        {
            "all": [F.lit("all")],
            "year": [F.date_format("month", "yyyy")],
            "quarter": [F.date_format("month", "yyyy-'Q'Q")],
            "month": [calendar.year_month("month")],
            "season": [calendar.season_label("month")],
        },
    )
    month = calendar.month_start("obs_date").alias("month")
    period_stats = (
        totals(readings, ["city", "station_id", month], [PM25])
        .select("*", periods)
        .filter("period IS NOT NULL")
        .groupBy("city", "drill_level", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("station_id").alias("n_stations"),
            F.expr("sum(pm25_n) / sum(n_rows)").alias("completeness"),
            pooled_mean(PM25).alias("pm25_mean"),
            F.max("pm25_max").alias("pm25_max"),
        )
    )
    # Each station has one row per day, so the daily level needs no distinct count.
    daily_stats = city_day_totals(readings, [PM25]).select(
        "city",
        F.lit("day").alias("drill_level"),
        F.expr("string(obs_date)").alias("period"),
        "n_rows",
        F.col("n_rows").alias("n_stations"),
        F.expr("pm25_n / n_rows").alias("completeness"),
        mean_from_totals(PM25).alias("pm25_mean"),
        "pm25_max",
    )
    return period_stats.unionByName(daily_stats)


def station_rollup(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Aggregate PM2.5 for the network, each city, each role within a city, and each station."""
    hierarchy_keys = ("city", "geographic_role", "station_id")
    add_role = partial(with_role, registry=registry)
    role_and_city_levels = explode_labelled_rows(
        ["drill_level", "geographic_role"],
        {"role": ["geographic_role"], "city": [F.lit("all")]},
    )
    station_stats = checkpoint(
        add_role(describe_bounded(readings, ["city", "station_id"], [PM25]))
    )
    city_stats = (
        split_by_group_size(
            readings,
            ["city"],
            [PM25],
            detail=["geographic_role"],
            prepare=add_role,
            sizes=_count_rows_by_city(station_stats),
        )
        .transform(
            lambda rows: rows.select(
                *rows.drop("geographic_role").columns, role_and_city_levels
            )
        )
        .describe(["drill_level", "city", "geographic_role"])
    )
    network_stats = describe_global(readings, [PM25])
    level_stats = (
        network_stats.withColumn("drill_level", F.lit("network")),
        city_stats,
        station_stats.withColumn("drill_level", F.lit("station")),
    )
    return union_all(
        stats.selectExpr(
            "drill_level",
            *(
                key if key in stats.columns else f"'all' AS {key}"
                for key in hierarchy_keys
            ),
            "n_rows",
            "n_values / n_rows AS completeness",
            "mean AS pm25_mean",
            "median AS pm25_median",
            "max_value AS pm25_max",
        )
        for stats in level_stats
    )


def _count_rows_by_city(group_counts: DataFrame) -> DataFrame:
    return group_counts.groupBy("city").agg(F.sum("n_rows").alias("n_rows"))


def _expand_slicer_choices(rows: DataFrame) -> DataFrame:
    """Explode each row into every combination of its season or `all` and its year or `all`."""
    season = F.coalesce(calendar.format_season("season_year"), F.lit("off"))
    return rows.withColumn(
        "season_choice", F.explode(F.array(season, F.lit("all")))
    ).withColumn("year_choice", F.expr("explode(array(string(file_year), 'all'))"))
