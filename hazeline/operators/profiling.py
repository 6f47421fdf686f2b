"""Data profiling for readings: row counts, column statistics, label frequencies and invalid values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.execution import parquet_checkpoint
from hazeline.functions import calendar
from hazeline.functions.columns import explode_labelled_rows
from hazeline.functions.numbers import null_count, percent, rounded
from hazeline.functions.text import STAGES
from hazeline.measures import MEASURES, PM25
from hazeline.operators.joins import union_all
from hazeline.operators.state import with_daily_state
from hazeline.operators.totals import city_day_totals, station_counts, totals
from hazeline.study import DEFAULT_STUDY, Study

# Values that a working sensor cannot produce. The temperature limits are wider than the plausible range.
INVALID_VALUE_RULES = {
    "pm25_negative": "pm25_ugm3 < 0",
    "pm10_negative": "pm10_ugm3 < 0",
    "rh_negative": "rh_pct < 0",
    "rh_above_100": "rh_pct > 100",
    "wind_negative": "wind_speed_ms < 0",
    "temp_too_low": "air_temp_c < -20",
    "temp_too_high": "air_temp_c > 60",
    "wind_dir_out_of_range": "wind_dir_deg < 0 OR wind_dir_deg > 360",
}


def count_missing_cells() -> Column:
    """Return an aggregate expression for the total null count across all measures."""
    return F.expr(" + ".join(f"count_if({measure} IS NULL)" for measure in MEASURES))


def date_range() -> list[Column]:
    """Return aggregate expressions for `first_date` and `last_date`."""
    return [F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date")]


def rule_violations(
    df: DataFrame, rules: Mapping[str, str] = INVALID_VALUE_RULES
) -> DataFrame:
    """Count the rows matching each named SQL predicate in a single scan."""
    counts = {
        name: [F.count_if(F.expr(condition))] for name, condition in rules.items()
    }
    return df.agg(explode_labelled_rows(["rule", "violations"], counts))


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and null statistics, plus distinct counts for non-double columns."""
    column_aggs = {
        name: [F.lit(dtype), null_count(name), F.count("*")]
        for name, dtype in df.dtypes
    }
    column_stats = df.agg(
        explode_labelled_rows(
            ["column_name", "data_type", "null_count", "n_rows"], column_aggs
        )
    )
    # Separate scans each read one column, whereas a single multi-distinct aggregate would replicate every row.
    distinct_counts = union_all(
        df.agg(
            F.lit(name).alias("column_name"), F.count_distinct(name).alias("n_distinct")
        )
        for name, dtype in df.dtypes
        if dtype != "double"
    )
    return column_stats.join(distinct_counts, "column_name", "left").select(
        "column_name",
        "data_type",
        "null_count",
        rounded(percent("null_count", "n_rows"), 2).alias("null_pct"),
        "n_distinct",
    )


def profile_panel(
    readings: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Profile each city's readings: size, date range, missing and invalid values, and panel balance."""
    invalid_count = F.expr(
        " + ".join(f"count_if({rule})" for rule in INVALID_VALUE_RULES.values())
    )
    station_stats = (
        readings.groupBy("city", "station_id", "file_year")
        .agg(
            F.count("*").alias("n"),
            count_missing_cells().alias("missing"),
            invalid_count.alias("impossible"),
        )
        .withColumn(
            "station_rows", F.sum("n").over(Window.partitionBy("city", "station_id"))
        )
        .groupBy("city")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count_distinct("station_id").alias("n_stations"),
            F.count_distinct("file_year").alias("n_years"),
            F.sum("missing").alias("missing_cells"),
            F.sum("impossible").alias("impossible_values"),
            F.expr("min(station_rows) = max(station_rows)").alias("balanced"),
        )
    )
    event_days = (
        events.filter(calendar.in_study("effective_date", study))
        .selectExpr("city", "effective_date AS obs_date", "true AS has_event")
        .distinct()
    )
    date_stats = (
        readings.select("city", "obs_date")
        .distinct()
        .join(event_days, ["city", "obs_date"], "left")
        .groupBy("city")
        .agg(
            F.count("*").alias("n_dates"),
            *date_range(),
            F.count("has_event").alias("n_event_dates"),
        )
    )
    return station_stats.join(date_stats, "city").select(
        "city",
        "n_rows",
        "n_stations",
        "n_years",
        "n_dates",
        "first_date",
        "last_date",
        "n_event_dates",
        "missing_cells",
        "impossible_values",
        "balanced",
    )


def overview(daily_state: DataFrame, row_count_sql: str = "1") -> DataFrame:
    """Summarise row counts, date range and stages per city, weighting each input row by `row_count_sql`."""
    stages = (F.expr(f"if(any(stage = {stage}), '{stage}', NULL)") for stage in STAGES)
    return daily_state.groupBy("city").agg(
        F.expr(f"sum({row_count_sql})").alias("n_rows"),
        *date_range(),
        F.concat_ws(" ", *stages).alias("stages"),
        F.expr(f"sum(if(is_event_day = 1, {row_count_sql}, 0))").alias(
            "n_event_day_rows"
        ),
        F.expr(f"sum(nvl2(season, {row_count_sql}, 0))").alias("n_in_season_rows"),
    )


def merged_overview(
    readings: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the merged table's `overview` with station counts. State is looked up once per city and day."""
    return station_counts(readings).join(
        overview(with_daily_state(city_day_totals(readings), events, study), "n_rows"),
        "city",
    )


def panel_labels(
    readings: DataFrame, events: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count each city's rows for every station, event date, year, season and stage.

    A null season or stage is reported as a null `value`. Readings are aggregated before the join to daily state.
    """

    def unpivot_labels(counts: DataFrame, **labels: str) -> DataFrame:
        string_exprs = {
            label: [F.expr(f"string({value})")] for label, value in labels.items()
        }
        return counts.select(
            "city", "n_rows", explode_labelled_rows(["label", "value"], string_exprs)
        )

    daily_state = with_daily_state(city_day_totals(readings), events, study)
    return (
        unpivot_labels(
            totals(readings, ["city", "station_id", "file_year"], []),
            station="station_id",
            year="file_year",
        )
        .union(
            unpivot_labels(
                daily_state,
                event_date="if(is_event_day = 1, obs_date, NULL)",
                season="season",
                stage="stage",
            )
        )
        .filter("label != 'event_date' OR value IS NOT NULL")
        .groupBy("city", "label", "value")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def preview(
    df: DataFrame, order: Sequence[str] = ("station_id", "obs_date"), top: int = 5
) -> DataFrame:
    """Return each city's first `top` rows by `order` without a full sort.

    Rows sharing all but the last `order` column are hashed into `top` buckets. Each bucket's minimum is the
    sort key of a distinct row, so the city's `top`-th minimum is an upper bound on the keys in the result.
    """

    def top_n_per_city(candidates: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy("city").orderBy(*order))
        return candidates.withColumn("place", row_number).filter(F.col("place") <= top)

    *prefix_cols, last_col = "city", *order
    minima = df.groupBy(*prefix_cols, F.pmod(F.xxhash64(last_col), max(top, 1))).agg(
        F.min(last_col).alias(last_col)
    )
    # A struct join key makes the join null-safe.
    join_key = F.struct(*prefix_cols)
    bound = F.max(F.when(F.col("place") == top, F.col(last_col)))
    bounds = parquet_checkpoint(
        top_n_per_city(minima)
        .groupBy(join_key.alias("_group"))
        .agg(bound.alias("_bound"))
    )
    within_bound = (join_key == F.col("_group")) & F.coalesce(
        F.col(last_col) <= F.col("_bound"), F.lit(True)
    )
    return top_n_per_city(df.join(bounds, within_bound, "left_semi"))


def source_file_summary(readings: DataFrame) -> DataFrame:
    """Return control totals per source file, for reconciling two copies of the readings."""
    return readings.groupBy("source_file").agg(
        F.count("*").alias("n_rows"),
        *date_range(),
        count_missing_cells().alias("missing_cells"),
        F.min(PM25).alias("pm25_min"),
        F.max(PM25).alias("pm25_max"),
    )
