"""Missing data analysis for readings: null values in existing rows, and dates with no row."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazeline.functions import calendar
from hazeline.functions.columns import explode_labelled_rows
from hazeline.functions.numbers import null_count, percent, rounded
from hazeline.measures import MEASURES, PM25, SHORT_NAMES, WEATHER, WIND_DIR
from hazeline.operators.totals import station_counts
from hazeline.study import DEFAULT_STUDY, Study

MISSINGNESS_BOARDS = {"pm25": (PM25,), "weather": (*WEATHER, WIND_DIR)}

_NULL_COUNT_COLUMNS = {measure: f"{SHORT_NAMES[measure]}_nulls" for measure in MEASURES}


def null_counts(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `n_rows` and each measure's null count (e.g. `pm25_nulls`) per group."""
    return readings.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        *(null_count(m).alias(name) for m, name in _NULL_COUNT_COLUMNS.items()),
    )


def null_percentages(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the unrounded `null_pct` per group and measure."""
    unpivoted_counts = explode_labelled_rows(
        ["measure", "n_nulls"], {m: [name] for m, name in _NULL_COUNT_COLUMNS.items()}
    )
    return (
        null_counts(readings, keys)
        .select(*keys, "n_rows", unpivoted_counts)
        .select(*keys, "measure", percent("n_nulls", "n_rows").alias("null_pct"))
    )


def station_year_missingness(readings: DataFrame) -> DataFrame:
    """Return each measure's null percentage per station and source file year."""
    return null_counts(readings, ["station_id", "file_year"]).select(
        "station_id",
        "file_year",
        F.col("n_rows").alias("n_days"),
        *(
            rounded(percent(name, "n_rows"), 2).alias(
                f"{SHORT_NAMES[measure]}_null_pct"
            )
            for measure, name in _NULL_COUNT_COLUMNS.items()
        ),
    )


def missingness_by_group(readings: DataFrame) -> DataFrame:
    """Compute each city's null counts by station and by year in a single scan."""
    groups = explode_labelled_rows(
        ["group_by", "group_key"],
        {"station": ["station_id"], "year": [F.expr("string(file_year)")]},
    )
    count_cols = ["n_rows", *_NULL_COUNT_COLUMNS.values()]
    return (
        null_counts(readings, ["city", "station_id", "file_year"])
        .select("city", groups, *count_cols)
        .groupBy("city", "group_by", "group_key")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def worst_missingness(
    null_pcts: DataFrame,
    top: int = 5,
    measure_groups: Mapping[str, Sequence[str]] = MISSINGNESS_BOARDS,
) -> DataFrame:
    """Return the `top` (station, year, measure) rows by `null_pct` for each city and measure group (`board`)."""
    group_label = F.coalesce(
        *(
            F.when(F.col("measure").isin(*measures), name)
            for name, measures in measure_groups.items()
        )
    )
    # Spark keeps only the top rows of each map task before this window's shuffle.
    rank_window = Window.partitionBy("city", "board").orderBy(
        F.desc("null_pct"), "station_id", "file_year", "measure"
    )
    return (
        null_pcts.withColumns(
            {"board": group_label, "null_pct": rounded("null_pct", 2)}
        )
        .filter("board IS NOT NULL")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .select(
            "city", "board", "place", "station_id", "file_year", "measure", "null_pct"
        )
    )


def screen_stations(readings: DataFrame, max_null_pct: float = 100) -> DataFrame:
    """Find each station's worst year and measure by null percentage; set `excluded` at or above `max_null_pct`."""
    worst = F.expr("min(struct(0 - null_pct AS rank, file_year, measure, null_pct))")
    return (
        null_percentages(readings, ["station_id", "file_year"])
        .groupBy("station_id")
        .agg(worst.alias("worst"))
        .selectExpr(
            "station_id",
            "worst.null_pct AS worst_null_pct",
            "worst.file_year AS worst_year",
            "worst.measure AS worst_measure",
            f"worst.null_pct >= {max_null_pct} AS excluded",
        )
    )


def coverage_matrix(readings: DataFrame) -> DataFrame:
    """Return the percentage of rows with non-null PM2.5 per station and month."""
    return (
        readings.groupBy(
            "station_id", calendar.month_start("obs_date").alias("year_month")
        )
        .agg(
            F.count("*").alias("calendar_days"),
            F.count(PM25).alias("pm25_days"),
            rounded(percent(F.count(PM25), F.count("*")), 0).alias("pm25_coverage_pct"),
        )
        .withColumn("year_month", calendar.year_month("year_month"))
    )


def check_monthly_row_counts(readings: DataFrame) -> DataFrame:
    """Compare each city's monthly row count with the expected one row per station and day."""
    return (
        readings.groupBy("city", calendar.month_start("obs_date").alias("month"))
        .agg(F.count("*").alias("observed_rows"))
        .join(station_counts(readings), "city")
        .withColumn("days_in_month", F.dayofmonth(F.last_day("month")))
        .select(
            "city",
            calendar.year_month("month").alias("year_month"),
            "observed_rows",
            "days_in_month",
            F.expr("days_in_month * n_stations").alias("expected_rows"),
            F.expr("observed_rows = days_in_month * n_stations").alias(
                "matches_expected"
            ),
        )
    )


def missing_days(
    df: DataFrame, keys: Sequence[str], study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the study dates on which each group has no row, as `missing_date`."""
    missing_dates = F.array_except(
        calendar.study_days(study), F.collect_set("obs_date")
    )
    return df.groupBy(*keys).agg(F.explode(missing_dates).alias("missing_date"))


def calendar_gaps(readings: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return each station's missing dates, flagged `city_wide` if no station in the city has a row that day."""
    covered_dates = readings.selectExpr(
        "city", "obs_date AS missing_date", "true AS covered"
    ).distinct()
    return (
        missing_days(readings, ["city", "station_id"], study)
        .join(covered_dates, ["city", "missing_date"], "left")
        .selectExpr(
            "city", "station_id", "missing_date", "covered IS NULL AS city_wide"
        )
    )


def outage_days(readings: DataFrame) -> DataFrame:
    """Return rows with all measures null, flagged `city_wide` if that holds for all the city's rows that day."""
    all_measures_null = F.expr(
        " AND ".join(f"{measure} IS NULL" for measure in MEASURES)
    )
    city_outage_flags = readings.groupBy("city", "obs_date").agg(
        F.bool_and(all_measures_null).alias("silent")
    )
    return (
        readings.filter(all_measures_null)
        .join(city_outage_flags.filter("silent"), ["city", "obs_date"], "left")
        .selectExpr("city", "station_id", "obs_date", "silent IS NOT NULL AS city_wide")
    )
