"""Sensitivity of the pre/post comparison to window width and overlapping events.

Readings are joined to events once, at the maximum width; narrower windows are filtered from that result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.measures import PM25, WEATHER
from hazeline.operators.event_profiles import (
    covariate_profile,
    cross_join_values,
    pivot_periods,
    pool_window_cells,
)
from hazeline.operators.stage_log import event_spacing
from hazeline.operators.totals import mean_name

# Days on each side of an event: the standard comparison, and the full sweep.
WIDTHS = (5, 7, 10)
SWEEP_WIDTHS = tuple(range(3, 15))

_PERIODS = ("Pre", "Post")


def window_sensitivity(
    readings: DataFrame,
    events: DataFrame,
    widths: Sequence[int] = WIDTHS,
    measures: Sequence[str] = (PM25, *WEATHER),
) -> DataFrame:
    """Compute pre- and post-event statistics per city, window width and measure."""
    cities, pools = pool_window_cells(readings, events, measures, max(widths))
    per_width = pools.transform(
        lambda df: _expand_by_width(df.filter("rel_day != 0"), widths)
    )
    stats = per_width.describe(["city", "half_width", "period"])
    keys = ["city", "half_width", "measure"]
    expected_groups = cross_join_values(
        cities, half_width=widths, measure=measures
    ).selectExpr(*keys, "n_events * n_stations * (2 * half_width + 1) AS total_rows")
    return pivot_periods(expected_groups, stats, keys, _PERIODS)


def profile_by_width(
    readings: DataFrame,
    events: DataFrame,
    widths: Sequence[int] = WIDTHS,
    measures: Sequence[str] = (PM25, *WEATHER),
) -> DataFrame:
    """Compute means per city and relative day, repeated for every window width that includes the day."""
    widest_profile = covariate_profile(readings, events, measures, max(widths))
    return _expand_by_width(widest_profile, widths).select(
        "city", "half_width", "rel_day", *map(mean_name, measures)
    )


def isolated_event_sensitivity(
    readings: DataFrame, events: DataFrame, widths: Sequence[int] = SWEEP_WIDTHS
) -> DataFrame:
    """Compute pre- and post-event PM2.5 statistics per width, for all events and for non-overlapping events."""
    _, pools = pool_window_cells(
        readings.filter(F.isnotnull(PM25)), events, [PM25], max(widths), by_spacing=True
    )
    per_event_set = pools.transform(
        lambda df: _expand_by_event_set(
            _expand_by_width(df.filter("rel_day != 0"), widths)
        )
    )
    keys = ["city", "half_width", "event_set"]
    stats = per_event_set.describe([*keys, "period"])
    expected_groups = (
        _expand_by_event_set(
            cross_join_values(event_spacing(events), half_width=widths)
        )
        .groupBy(*keys)
        .agg(F.sum("n_events").alias("n_events"))
    )
    return pivot_periods(expected_groups, stats, keys, _PERIODS)


def _expand_by_width(df: DataFrame, widths: Sequence[int]) -> DataFrame:
    return cross_join_values(df, half_width=widths).filter("abs(rel_day) <= half_width")


def _expand_by_event_set(df: DataFrame) -> DataFrame:
    return cross_join_values(df, event_set=("all", "isolated")).filter(
        "event_set = 'all' OR nearest_days IS NULL OR nearest_days > 2 * half_width"
    )
