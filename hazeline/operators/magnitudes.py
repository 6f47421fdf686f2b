"""Magnitude of each station's change around an event, and its sensitivity to the window width."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import repartition_for_compute
from hazeline.functions.columns import evaluate_once, explode_labelled_rows
from hazeline.functions.numbers import quantile_sql, rounded, rounded_sql
from hazeline.measures import POLLUTANTS
from hazeline.operators.event_profiles import cross_join_values
from hazeline.operators.sensitivity import SWEEP_WIDTHS
from hazeline.operators.stage_log import event_spacing
from hazeline.operators.windows import HALF_WIDTH, join_nearby_events

CONSISTENCY_WIDTHS = (3, 5, 7)


def changes_by_width(
    readings: DataFrame,
    events: DataFrame,
    widths: Sequence[int] = SWEEP_WIDTHS,
    measures: Sequence[str] = POLLUTANTS,
) -> DataFrame:
    """Compare readings before each event with those from the event day on, per station, width and measure.

    `flips` marks a change with the opposite sign to that at the default width. Readings are joined to events
    once and collected into a small array per event, station and measure, which is then filtered for each width.
    """
    if not widths or min(widths) < 1:
        raise ValueError("every width must be at least one day")
    keys = ["city", "event_id", "station_id"]
    events_with_spacing = events.join(
        event_spacing(events), ["city", "effective_date"]
    ).select("city", "event_id", "season", "effective_date", "nearest_days")
    measure_aggs = {
        m: [
            F.expr(
                f"sort_array(collect_list(nvl2({m}, struct({m} AS value, rel_day), NULL)))"
            )
        ]
        for m in measures
    }
    windows = (
        repartition_for_compute(
            join_nearby_events(readings, events_with_spacing, max(*widths, HALF_WIDTH)),
            *keys,
        )
        .groupBy(*keys, "season", "nearest_days")
        .agg(
            F.min(F.abs("rel_day")).alias("closest"),
            explode_labelled_rows(["measure", "days"], measure_aggs),
        )
    )

    def slice_sql(start_day: str, end_day: str) -> str:
        return f"filter(days, day -> day.rel_day >= {start_day} AND day.rel_day <= {end_day}).value"

    def mean_sql(values: str) -> str:
        return f"try_divide(aggregate({values}, 0D, (total, value) -> total + value), size({values}))"

    standard_delta = f"{mean_sql(slice_sql('0', str(HALF_WIDTH)))} - {mean_sql(slice_sql(str(-HALF_WIDTH), '-1'))} AS standard_delta"
    median_delta = f"{quantile_sql('later', 0.5)} - {quantile_sql('earlier', 0.5)} AS median_change"
    mean_delta = rounded_sql("mean_later - mean_earlier", 1)
    return (
        cross_join_values(
            windows.select("*", evaluate_once(standard_delta)),
            half_width=sorted(set(widths)),
        )
        .filter("closest <= half_width")
        .select(
            "*",
            evaluate_once(
                f"{slice_sql('-half_width', '-1')} AS earlier",
                f"{slice_sql('0', 'half_width')} AS later",
            ),
        )
        .select(
            "*",
            evaluate_once(
                f"{mean_sql('earlier')} AS mean_earlier",
                f"{mean_sql('later')} AS mean_later",
                median_delta,
            ),
        )
        .selectExpr(
            *keys,
            "season",
            "half_width",
            "measure",
            "bigint(size(earlier)) AS n_before",
            "bigint(size(later)) AS n_after",
            f"{rounded_sql('mean_earlier', 1)} AS mean_before",
            f"{rounded_sql('mean_later', 1)} AS mean_after",
            f"{mean_delta} AS mean_delta",
            f"{rounded_sql('median_change', 1)} AS median_delta",
            "(nearest_days <= 2 * half_width) IS TRUE AS windows_overlap",
            f"{mean_delta} * {rounded_sql('standard_delta', 1)} < 0 AS flips",
        )
    )


def magnitude_consistency(changes: DataFrame) -> DataFrame:
    """Summarise `changes_by_width` per event, station and season, separating overlapping and isolated events.

    Deltas are rounded to one decimal, so the median tracks only a few thousand distinct values at any group size.
    """
    overlap_label = F.expr("if(windows_overlap, 'overlapping', 'isolated')")
    all_label = F.lit("all")
    groups = explode_labelled_rows(
        ["group_by", "group_key", "event_sets"],
        {
            "event": ["event_id", F.array(overlap_label)],
            "station": ["station_id", F.array(overlap_label, all_label)],
            "season": ["season", F.array(overlap_label, all_label)],
        },
    )
    agg_funcs = {
        "mean": F.avg,
        "median": F.median,
        "std": F.stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    return (
        changes.filter("n_before > 0 AND n_after > 0")
        .select("city", "measure", "half_width", "mean_delta", groups)
        .withColumn("event_set", F.explode("event_sets"))
        .groupBy("city", "measure", "half_width", "group_by", "group_key", "event_set")
        .agg(
            F.count("*").alias("n_deltas"),
            F.expr("count_if(mean_delta < 0)").alias("n_fell"),
            F.expr("count_if(mean_delta > 0)").alias("n_rose"),
            *(
                rounded(agg_func("mean_delta"), 2).alias(f"delta_{name}")
                for name, agg_func in agg_funcs.items()
            ),
            rounded(F.avg(F.abs("mean_delta")), 2).alias("abs_mean"),
        )
    )
