"""Data for the dashboard's drill-through page for a single stage change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.columns import explode_labelled_rows, coalesce_zero
from hazeline.functions.numbers import rounded
from hazeline.measures import POLLUTANTS, SHORT_NAMES, WEATHER
from hazeline.operators.joins import join_on_city
from hazeline.operators.stage_log import transition_label
from hazeline.operators.totals import city_day_totals, pooled_mean, station_counts
from hazeline.operators.windows import HALF_WIDTH, join_nearby_events

PAGE_MEASURES = (*POLLUTANTS, *WEATHER)
_PERIODS = {
    "pre_mean": "rel_day < 0",
    "event_mean": "rel_day = 0",
    "post_mean": "rel_day > 0",
}


def event_pages(
    readings: DataFrame, events: DataFrame, half_width: int = HALF_WIDTH
) -> DataFrame:
    """Return each event's official order with the pre-event, event-day and post-event means and `change` per measure.

    Statistics cover the event's `n_cells` in the dense panel but are computed from city-day totals. `with_stage`
    indicates whether the measure changed in the same direction as the stage; it is null if either is unchanged.
    Events in cities without readings are retained with `n_cells` set to 0.
    """
    stats_by_measure = {
        measure: F.struct(
            F.sum(f"{SHORT_NAMES[measure]}_n").alias("n_values"),
            *(
                pooled_mean(measure, weight=f"if({condition}, 1, NULL)").alias(name)
                for name, condition in _PERIODS.items()
            ),
        )
        for measure in PAGE_MEASURES
    }
    event_dates = events.select("city", "event_id", "effective_date")
    window_totals = join_nearby_events(
        city_day_totals(readings, PAGE_MEASURES), event_dates, half_width
    )
    event_stats = window_totals.groupBy("city", "event_id").agg(
        *(stats.alias(measure) for measure, stats in stats_by_measure.items())
    )

    pages = join_on_city(events, station_counts(readings), "left").join(
        event_stats, ["city", "event_id"], "left"
    )
    change = rounded(F.expr("own.post_mean - own.pre_mean"), 2)
    sign_agreement = F.signum(change) * F.signum(F.expr("stage_to - stage_from"))
    unpivoted_measures = explode_labelled_rows(
        ["measure", "own"], {measure: [measure] for measure in PAGE_MEASURES}
    )
    return pages.select("*", unpivoted_measures).select(
        *event_dates.columns,
        "action_type",
        "official_order_title",
        transition_label().alias("transition"),
        "measure",
        (coalesce_zero("n_stations") * (2 * half_width + 1)).alias("n_cells"),
        coalesce_zero("own.n_values").alias("n_values"),
        *(rounded(f"own.{name}", 2).alias(name) for name in _PERIODS),
        change.alias("change"),
        F.when(sign_agreement != 0, sign_agreement > 0).alias("with_stage"),
    )
