"""Before/after comparisons for each stage change.

Results are descriptive, not causal: weather and seasonality are confounders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.functions import calendar
from hazeline.functions.columns import explode_labelled_rows
from hazeline.functions.numbers import quantile, rounded, sorted_values
from hazeline.measures import PM25, POLLUTANTS
from hazeline.operators.state import with_stage
from hazeline.operators.totals import city_day_totals
from hazeline.operators.windows import HALF_WIDTH, join_nearby_events
from hazeline.study import DEFAULT_STUDY, Study

# Event attributes included in each before/after row.
EVENT_COLUMNS = ("city", "event_id", "event_direction", "stage_from", "stage_to")


def before(value: str) -> Column:
    """Return `value` on days before the event, otherwise null."""
    return F.expr(f"if(rel_day < 0, {value}, NULL)")


def after(value: str) -> Column:
    """Return `value` on days after the event, otherwise null."""
    return F.expr(f"if(rel_day > 0, {value}, NULL)")


def mean_change(value: str) -> Column:
    """Return an aggregate expression for the post-event mean minus the pre-event mean."""
    return F.avg(after(value)) - F.avg(before(value))


def pm25_comparison(mean_before: Column, mean_after: Column) -> list[Column]:
    """Return both means and their difference, rounded only after subtracting."""
    return [
        rounded(mean_before, 1).alias("pm25_before"),
        rounded(mean_after, 1).alias("pm25_after"),
        rounded(mean_after - mean_before, 1).alias("pm25_delta"),
    ]


def join_before_after_events(
    rows: DataFrame, events: DataFrame, half_width: int = HALF_WIDTH
) -> DataFrame:
    """Join rows to events within `half_width` days, excluding the event day itself."""
    event_details = events.select(*EVENT_COLUMNS, "effective_date")
    return join_nearby_events(rows, event_details, half_width).filter("rel_day != 0")


def before_after(
    readings: DataFrame, events: DataFrame, half_width: int = HALF_WIDTH
) -> DataFrame:
    """Compute mean PM2.5 before and after each event, for each station with a row in either period."""
    return (
        join_before_after_events(readings, events, half_width)
        .groupBy(*EVENT_COLUMNS, "station_id")
        .agg(*pm25_comparison(F.avg(before(PM25)), F.avg(after(PM25))))
    )


def before_after_pooled(
    readings: DataFrame, events: DataFrame, half_width: int = HALF_WIDTH
) -> DataFrame:
    """Compare means pooled over a city's readings; `shown_delta` is the difference of the rounded means."""
    means = [
        F.try_divide(F.sum(period("pm25_sum")), F.sum(period("pm25_n")))
        for period in (before, after)
    ]
    return (
        join_before_after_events(city_day_totals(readings, [PM25]), events, half_width)
        .groupBy("city", "event_id", "event_direction")
        .agg(*pm25_comparison(*means))
        .withColumn("shown_delta", rounded(F.expr("pm25_after - pm25_before"), 1))
    )


def before_after_inclusive(
    readings: DataFrame,
    events: DataFrame,
    measures: Sequence[str] = POLLUTANTS,
    half_width: int = HALF_WIDTH,
) -> DataFrame:
    """Compare means and medians per event, station and measure, counting the event day as after."""

    def build_aggregates(measure: str) -> list[Column]:
        period_columns = before(measure), F.expr(f"if(rel_day >= 0, {measure}, NULL)")
        return [
            aggregate(column)
            for aggregate in (F.count, F.avg, sorted_values)
            for column in period_columns
        ]

    stat_columns = [
        f"{stat}_{period}"
        for stat in ("n", "mean", "sorted")
        for period in ("before", "after")
    ]
    period_stats = (
        join_nearby_events(
            readings, events.select("city", "event_id", "effective_date"), half_width
        )
        .groupBy("city", "event_id", "station_id")
        .agg(
            explode_labelled_rows(
                ["measure", *stat_columns], {m: build_aggregates(m) for m in measures}
            )
        )
        .withColumns(
            {
                f"median_{period}": quantile(f"sorted_{period}", 0.5)
                for period in ("before", "after")
            }
        )
    )
    comparison_columns = []
    for stat in ("mean", "median"):
        comparison_columns += [
            rounded(f"{stat}_before", 1).alias(f"{stat}_before"),
            rounded(f"{stat}_after", 1).alias(f"{stat}_after"),
            rounded(F.expr(f"{stat}_after - {stat}_before"), 1).alias(f"{stat}_delta"),
        ]
    return period_stats.select(
        "city",
        "event_id",
        "station_id",
        "measure",
        "n_before",
        "n_after",
        *comparison_columns,
    )


def direction_consistency(comparisons: DataFrame) -> DataFrame:
    """Count the PM2.5 deltas in a `before_after` table by sign, per event and per station."""
    groups = explode_labelled_rows(
        ["group_by", "group_key"], {"event": ["event_id"], "station": ["station_id"]}
    )
    return (
        comparisons.select("city", "pm25_delta", groups)
        .groupBy("city", "group_by", "group_key")
        .agg(
            F.expr("count_if(pm25_delta < 0)").alias("n_fell"),
            F.expr("count_if(pm25_delta > 0)").alias("n_rose"),
            F.expr("count_if(pm25_delta = 0)").alias("n_level"),
            F.expr("count_if(pm25_delta IS NULL)").alias("n_unknown"),
        )
    )


def panel_before_after(
    panel: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare mean PM2.5 for every event and station in a dense panel, with counts and the event-day stage."""
    comparisons = panel.groupBy("city", "event_id", "station_id", "effective_date").agg(
        F.count(before(PM25)).alias("n_before"),
        F.count(after(PM25)).alias("n_after"),
        *pm25_comparison(F.avg(before(PM25)), F.avg(after(PM25))),
    )
    return with_stage(comparisons, events, day="effective_date").select(
        "city",
        "event_id",
        "station_id",
        "effective_date",
        F.when(calendar.in_study("effective_date", study), F.col("stage")).alias(
            "stage"
        ),
        "n_before",
        "n_after",
        "pm25_before",
        "pm25_after",
        "pm25_delta",
    )
