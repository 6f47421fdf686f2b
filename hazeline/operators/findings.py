"""Event analysis tables and per-city headline findings, computed from a stored master panel.

The queries in `event_profiles` produce the same tables without materializing the panel. Published analyses use
the stored panel instead, so that every figure can be traced to its source cells.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.functions.calendar import PERIODS, period_label
from hazeline.functions.columns import explode_labelled_rows
from hazeline.functions.numbers import percent, rounded
from hazeline.measures import MEASURES, PM25, POLLUTANTS, SHORT_NAMES, WEATHER
from hazeline.operators.before_after import pm25_comparison
from hazeline.operators.event_profiles import (
    cross_join_values,
    pivot_periods,
    format_statistics,
)
from hazeline.operators.quantiles import Pools, split_by_group_size
from hazeline.operators.sensitivity import WIDTHS
from hazeline.operators.totals import mean_name, mean_from_totals, pooled_mean, totals
from hazeline.operators.windows import HALF_WIDTH

CAVEAT = "Descriptive only: not adjusted for weather, and no estimate of an effect."


class PanelAnalysis:
    """Analysis tables for a dense panel. Only medians and standard deviations rescan it; the rest use its totals."""

    def __init__(self, panel: DataFrame):
        self.panel = panel
        self.days = checkpoint(totals(panel, ["city", "event_id", "rel_day"], MEASURES))

    @cached_property
    def cities(self) -> DataFrame:
        """Per-city `n_events`, `n_stations`, cell count (`n_rows`) and PM2.5 `completeness`."""
        return self.days.groupBy("city").agg(
            F.expr("count_if(rel_day = 0) AS n_events"),
            F.max("n_rows").alias("n_stations"),
            F.sum("n_rows").alias("n_rows"),
            (F.sum("pm25_n") / F.sum("n_rows")).alias("completeness"),
        )

    def event_profiles(self) -> DataFrame:
        means = (
            mean_from_totals(measure).alias(mean_name(measure))
            for measure in (*POLLUTANTS, *WEATHER)
        )
        return self.days.select("city", "event_id", "rel_day", *means)

    def event_missingness(self) -> DataFrame:
        null_counts = {
            measure: [F.expr(f"sum(n_rows - {SHORT_NAMES[measure]}_n)")]
            for measure in MEASURES
        }
        counts = self.days.groupBy("city", "event_id").agg(
            F.sum("n_rows").alias("n_cells"),
            explode_labelled_rows(["measure", "null_count"], null_counts),
        )
        return counts.withColumn(
            "null_pct", rounded(percent("null_count", "n_cells"), 1)
        )

    def event_spread(self) -> DataFrame:
        """Return the range of mean PM2.5 across events, per city and relative day."""
        spread = rounded(F.max("pm25_mean") - F.min("pm25_mean"), 1).alias("spread")
        return self.event_profiles().groupBy("city", "rel_day").agg(spread)

    def event_changes(self) -> DataFrame:
        """Compare city-wide PM2.5 before and after each event; `shown_delta` is the difference of the rounded means."""
        means = (
            pooled_mean(PM25, weight=f"if(rel_day {op} 0, 1, NULL)") for op in "<>"
        )
        changes = self.days.groupBy("city", "event_id").agg(*pm25_comparison(*means))
        return changes.withColumn(
            "shown_delta", rounded(F.expr("pm25_after - pm25_before"), 1)
        )

    def weather_profile(self) -> DataFrame:
        means = (
            pooled_mean(measure).alias(mean_name(measure))
            for measure in (PM25, *WEATHER)
        )
        return self.days.groupBy("city", "rel_day").agg(*means)

    def pooled_profile(self) -> DataFrame:
        expected_groups = cross_join_values(
            self.days.select("city", "rel_day").distinct(), measure=POLLUTANTS
        )
        return format_statistics(
            expected_groups, self._pools(POLLUTANTS).describe(["city", "rel_day"])
        ).withColumns(
            {
                "band_low": rounded(F.expr("mean - std"), 2),
                "band_high": rounded(F.expr("mean + std"), 2),
            }
        )

    def period_stats(self) -> DataFrame:
        expected_groups = cross_join_values(
            self.cities.select("city"), measure=POLLUTANTS, period=PERIODS
        )
        return format_statistics(
            expected_groups, self._pools(POLLUTANTS).describe(["city", "period"])
        )

    def weather_period_table(self) -> DataFrame:
        expected_groups = cross_join_values(self.cities.select("city"), measure=WEATHER)
        stats = self._pools(WEATHER).describe(["city", "period"])
        return pivot_periods(expected_groups, stats, ["city", "measure"], PERIODS)

    def _pools(self, measures: tuple[str, ...]) -> Pools:
        pools = split_by_group_size(
            self.panel,
            ["city"],
            measures,
            detail=["rel_day"],
            sizes=self.cities.select("city", "n_rows"),
        )
        return pools.transform(
            lambda df: df.withColumn("period", period_label("rel_day"))
        )


def city_findings(
    cities: DataFrame,
    sensitivity: DataFrame,
    changes: DataFrame,
    spread: DataFrame,
    overlaps: DataFrame,
) -> DataFrame:
    """Summarise each city's PM2.5 and weather changes, sensitivity to window width, and variation across events.

    A gap is the published post-event mean minus the pre-event mean, so readers can check it against the tables.
    """

    def get_published_value(
        expression: str, measure: str = PM25, width: int = HALF_WIDTH
    ) -> Column:
        return F.expr(
            f"max({expression}) FILTER (WHERE measure = '{measure}' AND half_width = {width})"
        )

    pm25_gaps = {f"gap_{width}": (PM25, width) for width in WIDTHS}
    weather_gaps = {
        f"{SHORT_NAMES[measure]}_gap": (measure, HALF_WIDTH) for measure in WEATHER
    }
    city_gaps = sensitivity.groupBy("city").agg(
        get_published_value("pre_mean").alias("pm25_pre"),
        get_published_value("post_mean").alias("pm25_post"),
        *(
            rounded(get_published_value("post_mean - pre_mean", *spec), 2).alias(name)
            for name, spec in (pm25_gaps | weather_gaps).items()
        ),
    )
    summaries = (
        city_gaps.withColumn(
            "direction_holds", F.abs(sum(map(F.signum, pm25_gaps))) == len(pm25_gaps)
        ),
        changes.groupBy("city").agg(
            F.expr("count_if(shown_delta < 0) AS n_fell"),
            F.expr("count_if(shown_delta > 0) AS n_rose"),
        ),
        overlaps.groupBy("city").agg(
            F.count_if("windows_overlap").alias("n_overlapping")
        ),
        spread.groupBy("city").agg(F.max("spread").alias("max_spread")),
    )
    for summary in summaries:
        cities = cities.join(summary, "city")
    return cities.select(
        *(
            "city",
            "n_events",
            "n_stations",
            "completeness",
            "pm25_pre",
            "pm25_post",
            *pm25_gaps,
            "direction_holds",
        ),
        *(*weather_gaps, "n_fell", "n_rose", "n_overlapping", "max_spread"),
    )
