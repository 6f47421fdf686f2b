"""Partial weather adjustment of PM2.5.

The models use only temperature, humidity and wind speed. They omit mixing height and pollution
transported from elsewhere, so their residuals should not be interpreted as a policy effect.

Each fit is a single aggregation: Spark computes each group's covariances, and the 3 x 3 normal
equations are solved in column expressions. No group is ever collected into a single task.
"""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.functions.numbers import rounded
from hazeline.measures import PLAUSIBLE_BOUNDS, PM25, RH, TEMP, WEATHER, WIND
from hazeline.operators.before_after import (
    after,
    before,
    join_before_after_events,
    mean_change,
)
from hazeline.operators.joins import join_on_city
from hazeline.operators.windows import HALF_WIDTH

COEFFICIENTS = ("temp_coef", "rh_coef", "wind_coef")

# A correlation matrix determinant or unexplained variance fraction below this is floating-point noise.
_NUMERICAL_TOLERANCE = 1e-12

# The station model. Slopes are shrunk as if `_SHRINKAGE_DAYS` extra days had shown no correlation with the weather.
STATION_MODEL_FORM = "ln(1 + pm25) = intercept + temp_coef * temp + rh_coef * rh + wind_coef * ln(1 + wind)"
_STATION_TARGET = f"log1p({PM25})"
_STATION_PREDICTORS = (TEMP, RH, f"log1p({WIND})")
_SHRINKAGE_DAYS = 5.0


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep rows whose PM2.5 and weather values are all non-null and within plausible bounds."""
    return readings.filter(
        " AND ".join(f"NOT {PLAUSIBLE_BOUNDS[m].excludes(m)}" for m in (PM25, *WEATHER))
    )


def fit_city_models(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of PM2.5 on weather per city; the fit is null if it isn't unique."""
    models = _fit_least_squares(filter_valid_readings(readings), "city", PM25, WEATHER)
    city_models = (
        readings.select("city")
        .distinct()
        .join(models, "city", "left")
        .fillna(0, ["n_obs"])
    )
    return city_models.select("city", "n_obs", "intercept", *COEFFICIENTS, "rmse", "r2")


def compute_adjusted_before_after(
    readings: DataFrame,
    events: DataFrame,
    models: DataFrame,
    half_width: int = HALF_WIDTH,
) -> DataFrame:
    """Compute each station's raw and weather-adjusted PM2.5 change around each event.

    The models from `fit_city_models` are linear, so they are applied to the change in mean weather.
    They are joined by event, since joining by city would put all of a large city's stations in one task.
    """
    weather_effect = " + ".join(
        f"{coef} * {measure}" for coef, measure in zip(COEFFICIENTS, WEATHER)
    )
    event_models = join_on_city(events.select("city", "event_id"), models)
    return (
        join_before_after_events(filter_valid_readings(readings), events, half_width)
        .groupBy("city", "event_id", "station_id")
        .agg(
            F.count(before(PM25)).alias("n_before"),
            F.count(after(PM25)).alias("n_after"),
            *(mean_change(measure).alias(measure) for measure in (PM25, *WEATHER)),
        )
        .filter("n_before > 0 AND n_after > 0")
        .join(event_models, ["city", "event_id"], "left")
        .select(
            "city",
            "event_id",
            "station_id",
            "n_before",
            "n_after",
            rounded(PM25, 1).alias("raw_delta"),
            F.expr(f"{PM25} - ({weather_effect})").alias("adjusted_delta"),
        )
    )


def fit_station_models(readings: DataFrame, cutoff_date: date) -> DataFrame:
    """Fit `STATION_MODEL_FORM` to each station's valid readings before `cutoff_date`.

    The model uses log transforms because weather affects pollution multiplicatively.
    """
    training = filter_valid_readings(readings).filter(F.col("obs_date") < cutoff_date)
    models = _fit_least_squares(
        training, "station_id", _STATION_TARGET, _STATION_PREDICTORS, _SHRINKAGE_DAYS
    )
    return models.select(
        "station_id",
        "n_obs",
        "intercept",
        *COEFFICIENTS,
        "rmse",
        "r2",
        "baseline",
        "lowest",
        "highest",
    )


def compute_adjusted_series(
    readings: DataFrame, models: DataFrame, start_date: date
) -> DataFrame:
    """Compute the `expected` PM2.5 and its `residual` for valid readings on or after `start_date`.

    Predictions are clipped to the range of each station's training data.
    """
    linear_terms = " + ".join(
        f"{coef} * {term}" for coef, term in zip(COEFFICIENTS, _STATION_PREDICTORS)
    )
    expected = F.expr(
        f"least(greatest(expm1(intercept + {linear_terms}), lowest), highest)"
    )
    return (
        filter_valid_readings(readings)
        .filter(F.col("obs_date") >= start_date)
        .join(models, "station_id")
        .select("station_id", "obs_date", PM25, "baseline", expected.alias("expected"))
        .selectExpr("*", f"{PM25} - expected AS residual")
    )


def compute_residual_diagnostics(series: DataFrame) -> DataFrame:
    """Evaluate the predictions from `compute_adjusted_series` against a station-mean baseline."""
    correlation = "try_divide(covar_pop(residual, expected), stddev_pop(residual) * stddev_pop(expected))"
    return series.selectExpr(
        "count(*) AS n_rows",
        f"1 - try_divide(avg(residual * residual), var_pop({PM25})) AS r2",
        "avg(abs(residual)) AS mean_abs_residual",
        f"avg(abs({PM25} - baseline)) AS baseline_mean_abs_residual",
        "avg(residual) AS mean_residual",
        "stddev_samp(residual) AS residual_std",
        "skewness(residual) AS residual_skewness",
        f"{correlation} AS residual_expected_corr",
    )


def _fit_least_squares(
    df: DataFrame,
    key: str,
    target: str,
    predictors: Sequence[str],
    shrinkage: float = 0.0,
) -> DataFrame:
    """Regress `target` on three `predictors` per `key`, with an optional ridge penalty.

    Without a penalty, constant or collinear predictors produce nulls. With one, a solution always exists.
    """
    # Variables 1 to 3 are the predictors: m is a mean, s a standard deviation, r a correlation.
    variables = dict(zip("123y", (*predictors, target)))
    pairs = list(combinations(variables, 2))
    moments = df.groupBy(key).agg(
        F.count("*").alias("n_obs"),
        F.avg(PM25).alias("baseline"),
        F.min(PM25).alias("lowest"),
        F.max(PM25).alias("highest"),
        *(F.expr(f"avg({x}) AS m{i}") for i, x in variables.items()),
        *(
            F.expr(f"if(min({x}) = max({x}), 0, stddev_pop({x})) AS s{i}")
            for i, x in variables.items()
        ),
        *(
            F.expr(f"covar_pop({variables[i]}, {variables[j]}) AS c{i}{j}")
            for i, j in pairs
        ),
    )
    has_unique_solution = (
        "true"
        if shrinkage
        else f"n_obs > 3 AND least(s1, s2, s3) > 0 AND det > {_NUMERICAL_TOLERANCE}"
    )
    return (
        moments.selectExpr(
            "*",
            f"1 + {shrinkage}D / n_obs AS d",
            *(
                f"coalesce(try_divide(c{i}{j}, s{i} * s{j}), 0) AS r{i}{j}"
                for i, j in pairs
            ),
        )
        # Cofactors k of the correlation matrix, whose diagonal is d.
        .selectExpr(
            "*",
            "d * d - r23 * r23 AS k11",
            "d * d - r13 * r13 AS k22",
            "d * d - r12 * r12 AS k33",
            "r13 * r23 - d * r12 AS k12",
            "r12 * r23 - d * r13 AS k13",
            "r12 * r13 - d * r23 AS k23",
        )
        .selectExpr("*", "d * k11 + r12 * k12 + r13 * k13 AS det")
        .withColumn("det", F.expr(f"if({has_unique_solution}, det, NULL)"))
        # Standardized coefficients b: standard deviations of the target per standard deviation of the predictor.
        .selectExpr(
            "*",
            "(k11 * r1y + k12 * r2y + k13 * r3y) / det AS b1",
            "(k12 * r1y + k22 * r2y + k23 * r3y) / det AS b2",
            "(k13 * r1y + k23 * r2y + k33 * r3y) / det AS b3",
        )
        .selectExpr(
            "*",
            *(
                f"b{i} * sy / if(s{i} > 0, s{i}, 1) AS {name}"
                for i, name in zip("123", COEFFICIENTS)
            ),
            "1 - (b1 * r1y + b2 * r2y + b3 * r3y) - (d - 1) * (b1 * b1 + b2 * b2 + b3 * b3) AS rest",
        )
        .selectExpr(
            "*",
            "my - (temp_coef * m1 + rh_coef * m2 + wind_coef * m3) AS intercept",
            f"sy * sqrt(if(rest < {_NUMERICAL_TOLERANCE}, 0, rest)) AS rmse",
            "if(sy > 0, 1 - abs(rest), NULL) AS r2",
        )
    )
