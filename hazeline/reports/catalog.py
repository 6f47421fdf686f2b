"""Catalog of built-in reports, each defined by a Spark SQL file in this package."""

from collections.abc import Mapping
from importlib import resources
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazeline.functions.columns import coalesce_zero
from hazeline.functions.numbers import rounded
from hazeline.operators.joins import union_all
from hazeline.sources.storage import Location

_FILES = resources.files(__package__)

STANDING_REPORTS = tuple(
    sorted(
        file.name.removesuffix(".sql")
        for file in _FILES.iterdir()
        if file.name.endswith(".sql")
    )
)

# The column summed for each report's control total. Unlisted reports default to `pm25_mean`.
CONTROL_COLUMNS = {
    "before_after": "pm25_delta",
    "coverage_matrix": "pm25_days",
    "exceedance_counts": "days_gt_120",
    "reporting_by_day": "active_stage",
    "rolling_means": "pm25_roll7",
    "stage_spells": "days_stage_active",
    "station_year_missingness": "pm25_null_pct",
    "weather_by_stage": "wind_mean",
}


def load_report(spark: SparkSession, name: str) -> tuple[str, DataFrame]:
    """Return a report's title and DataFrame. `name` is a built-in report name or a `.sql` file path."""
    if name.endswith(".sql"):
        return PurePosixPath(name).stem, spark.sql(Location(spark, name).read_text())
    if name not in STANDING_REPORTS:
        raise FileNotFoundError(
            f"no report is called {name}; choose from {', '.join(STANDING_REPORTS)}"
        )
    return name, spark.sql((_FILES / f"{name}.sql").read_text(encoding="utf-8"))


def control_totals(
    saved_reports: Mapping[str, DataFrame], cities: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute `n_rows` and `control_total` for each saved built-in report and each city in `cities`.

    Rows without a city are attributed to their station's city.
    """
    report_names = [name for name in saved_reports if name in STANDING_REPORTS]
    city_reports_df = cities.withColumn(
        "report", F.explode(F.lit(report_names).cast("array<string>"))
    )
    # Start with an empty DataFrame so the union is valid even if no built-in report was saved.
    metric_dfs = [
        city_reports_df.limit(0).selectExpr(
            "report", "city", "string(NULL) AS station_id", "0D AS figure"
        )
    ]
    for name in report_names:
        key_exprs = (
            ("city", "NULL AS station_id")
            if "city" in saved_reports[name].columns
            else ("NULL AS city", "station_id")
        )
        metric_expr = f"double({CONTROL_COLUMNS.get(name, 'pm25_mean')}) AS figure"
        metric_dfs.append(
            saved_reports[name].selectExpr(
                f"'{name}' AS report", *key_exprs, metric_expr
            )
        )
    totals_df = (
        union_all(metric_dfs)
        .groupBy("report", "city", "station_id")
        .agg(F.count("*").alias("n_rows"), F.sum("figure").alias("total"))
        .join(
            registry.selectExpr("station_id", "city AS station_city"),
            "station_id",
            "left",
        )
        .groupBy(F.coalesce("city", "station_city").alias("city"), "report")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            rounded(F.sum("total"), 2).alias("control_total"),
        )
    )
    return city_reports_df.join(totals_df, ["city", "report"], "left").withColumn(
        "n_rows", coalesce_zero("n_rows")
    )
