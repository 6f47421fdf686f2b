"""Baselines for event comparisons: placebo dates and weather-matched days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.execution import repartition_for_compute
from hazeline.functions.calendar import season_year
from hazeline.functions.numbers import TOLERANCE, rounded
from hazeline.measures import PM25, WEATHER
from hazeline.operators.totals import city_day_totals
from hazeline.operators.weather import filter_valid_readings
from hazeline.operators.windows import HALF_WIDTH, with_event_proximity


def is_ordinary_day() -> Column:
    """Return a predicate for `with_event_proximity` rows that are in season with no event nearby."""
    return F.col("event_free") & F.isnotnull(season_year("obs_date"))


def placebo_benchmark(
    readings: DataFrame, events: DataFrame, half_width: int = HALF_WIDTH
) -> DataFrame:
    """Rank each event's city-wide PM2.5 change against the changes around in-season placebo dates.

    A placebo date's window does not overlap any event window. Events and placebos are ranked together
    in one partition per city, which avoids a pairwise join.
    """
    city_window = Window.partitionBy("city")
    date_window = city_window.orderBy(F.unix_date("obs_date"))

    def rolling_mean(start_offset: int, end_offset: int) -> Column:
        range_window = date_window.rangeBetween(start_offset, end_offset)
        return F.sum("pm25_sum").over(range_window) / F.sum("pm25_n").over(range_window)

    # Fill date gaps: a date without readings still has a delta if there are readings shortly before and after.
    gap_end = F.least(
        F.date_sub(F.lead("obs_date").over(date_window), 1),
        F.date_add("obs_date", half_width),
    )
    daily_deltas = (
        city_day_totals(readings.filter(F.isnotnull(PM25)), [PM25])
        .withColumn("gap_end", gap_end)
        .selectExpr("*", "explode(sequence(obs_date, gap_end)) AS day")
        .selectExpr(
            "city",
            "day AS obs_date",
            "if(day = obs_date, pm25_sum, NULL) AS pm25_sum",
            "if(day = obs_date, pm25_n, NULL) AS pm25_n",
        )
        .withColumn(
            "change", rolling_mean(1, half_width) - rolling_mean(-half_width, -1)
        )
        .filter("change IS NOT NULL")
        .select("city", "obs_date", rounded("change", 1).alias("pm25_delta"))
    )
    benchmarks = (
        with_event_proximity(daily_deltas, events, 2 * half_width)
        .withColumn("placebo", F.when(is_ordinary_day(), F.col("pm25_delta")))
        .filter("on_event_day OR placebo IS NOT NULL")
        .select(
            "city",
            F.col("obs_date").alias("effective_date"),
            "pm25_delta",
            F.count("placebo").over(city_window).alias("n_placebo"),
            F.count("placebo")
            .over(city_window.orderBy("pm25_delta"))
            .alias("n_at_or_below"),
            F.median("placebo").over(city_window).alias("placebo_median"),
        )
    )
    return events.join(benchmarks, ["city", "effective_date"]).select(
        "city", "event_id", "pm25_delta", "n_placebo", "n_at_or_below", "placebo_median"
    )


def matched_day_baseline(
    readings: DataFrame, events: DataFrame, buffer_days: int = HALF_WIDTH
) -> DataFrame:
    """Match each station's event day to its in-season day with the most similar weather.

    Candidates are more than `buffer_days` days from every event. Distance is Euclidean, scaled by the
    station's standard deviations, with ties broken by earliest date. Each station's candidates are
    collected into one array, bounded by the date range, and searched with array functions.
    """
    reading_struct = F.struct("obs_date", "city", PM25, *WEATHER)
    weights = [
        F.expr(f"coalesce(try_divide(1, var_samp({m})), 0) AS {m}_weight")
        for m in WEATHER
    ]
    flagged_readings = with_event_proximity(
        filter_valid_readings(readings), events, buffer_days
    )
    stations = (
        repartition_for_compute(
            flagged_readings.filter(F.col("on_event_day") | is_ordinary_day()),
            "station_id",
        )
        .groupBy("station_id")
        .agg(
            F.collect_list(F.when(F.col("on_event_day"), reading_struct)).alias(
                "event_days"
            ),
            F.sort_array(
                F.collect_list(F.when(is_ordinary_day(), reading_struct))
            ).alias("candidates"),
        )
        .join(
            filter_valid_readings(readings).groupBy("station_id").agg(*weights),
            "station_id",
        )
    )
    squared_distance = " + ".join(
        f"{m}_weight * pow(other.{m} - {m}, 2)" for m in WEATHER
    )
    distances = f"transform(candidates, other -> if(other.city = city, sqrt({squared_distance}), NULL))"
    nearest_position = (
        f"array_position(transform(distances, d -> d - distance <= {TOLERANCE}), true)"
    )
    matches = (
        stations.selectExpr("*", "inline(event_days)")
        .withColumn("distances", F.expr(distances))
        .withColumn("distance", F.array_min("distances"))
        .withColumn("match", F.expr(f"get(candidates, int({nearest_position}) - 1)"))
        .selectExpr(
            "city",
            "obs_date AS effective_date",
            "station_id",
            PM25,
            "match.obs_date AS matched_date",
            f"match.{PM25} AS matched_pm25",
            "distance",
        )
    )
    return events.join(matches, ["city", "effective_date"]).select(
        "city",
        "event_id",
        "station_id",
        PM25,
        "matched_date",
        "matched_pm25",
        "distance",
    )
