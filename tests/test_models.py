"""Tests for the fitted models, using dense linear algebra reference solutions and held-out days."""

import random
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from hazeline.jobs.models import (
    ADJUSTMENT_LABEL,
    weather_adjusted_series,
    weather_regression,
)
from hazeline.measures import PM10, PM25, RH, TEMP, WEATHER, WIND
from hazeline.operators import weather
from hazeline.operators.levels import coverage_adjusted_levels
from hazeline.operators.synthetic_control import (
    RIDGE,
    solve_donor_weights,
    synthetic_control,
)
from hazeline.plans.baselines import weather_adjusted_before_after
from tests.building import (
    day,
    days,
    make_event,
    make_dataframe,
    read_report,
    make_reading,
)
from tests.comparing import rows

SPLIT_DATE = date(2023, 1, 1)


@pytest.fixture(params=["sample", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def collect_valid_readings(tables) -> pd.DataFrame:
    pdf = tables.readings.toArrow().to_pandas()
    return pdf[
        (pdf[PM25] >= 0)
        & (pdf[WIND] >= 0)
        & pdf[TEMP].between(-10, 55)
        & pdf[RH].between(0, 100)
    ]


def fit_least_squares(pdf: pd.DataFrame) -> tuple[np.ndarray, pd.Series] | None:
    """Regress PM2.5 on weather and return the coefficients and residuals, or None if the fit is not unique."""
    design_matrix = np.column_stack([np.ones(len(pdf)), pdf[list(WEATHER)]])
    if len(pdf) < 4 or np.linalg.matrix_rank(design_matrix) < 4:
        return None
    coefficients = np.linalg.lstsq(design_matrix, pdf[PM25])[0]
    return coefficients, pdf[PM25] - design_matrix @ coefficients


def test_city_models_match_dense_least_squares(spark, tables, out_dir):
    readings_pdf = collect_valid_readings(tables)
    models = weather_regression(spark, tables.data_dir, out_dir).collect()
    assert sorted((model.city,) for model in models) == rows(
        tables.readings.select("city").distinct()
    )
    for city, n_obs, *actual in models:
        city_pdf = readings_pdf[readings_pdf.city == city]
        expected = [None] * 6
        if fit := fit_least_squares(city_pdf):
            coefficients, residuals = fit
            mse = np.mean(residuals**2)
            expected = [
                *coefficients,
                np.sqrt(mse),
                1 - mse / city_pdf[PM25].var(ddof=0),
            ]
        assert (n_obs, actual) == (len(city_pdf), pytest.approx(expected, abs=1e-8))


def test_degenerate_fits(spark):
    weather_samples = [
        (1.0, 30.0, 0.5),
        (7.0, 45.0, 0.1),
        (4.0, 80.0, 2.0),
        (9.0, 20.0, 3.0),
        (2.5, 61.0, 1.1),
    ]
    series_by_city = {
        "collinear": [(t * w, t, 0.1 * t + 30.3, w) for t, _, w in weather_samples],
        "exact": [(3 + 2 * t + h - w, t, h, w) for t, h, w in weather_samples],
        "flat": [(12.3, *values) for values in weather_samples],
        "too few": [(t * w, t, h, w) for t, h, w in weather_samples[:3]],
    }
    readings = [
        make_reading(
            city, day("2022-01-01", offset), pm25, city, **dict(zip(WEATHER, values))
        )
        for city, series in series_by_city.items()
        for offset, (pm25, *values) in enumerate(series)
    ]
    assert [
        model[2:]
        for model in rows(
            weather.fit_city_models(make_dataframe(spark, "station_days", readings))
        )
    ] == [
        (None,) * 6,
        pytest.approx((3, 2, 1, -1, 0, 1)),
        pytest.approx((12.3, 0, 0, 0, 0, None)),
        (None,) * 6,
    ]


def test_adjusted_changes_match_change_in_residuals(spark, tables):
    readings_pdf = collect_valid_readings(tables)
    expected = {}
    for event in tables.events.collect():
        city_pdf = readings_pdf[readings_pdf.city == event.city]
        fit = fit_least_squares(city_pdf)
        offsets = [
            (obs_date - event.effective_date).days for obs_date in city_pdf.obs_date
        ]
        for station_id, station_pdf in city_pdf.assign(
            offset=offsets, rest=fit[1] if fit else 0
        ).groupby("station_id"):
            before_pdf = station_pdf[station_pdf.offset.between(-7, -1)]
            after_pdf = station_pdf[station_pdf.offset.between(1, 7)]
            if len(before_pdf) and len(after_pdf):
                expected[event.event_id, station_id] = (
                    len(before_pdf),
                    len(after_pdf),
                    pytest.approx(
                        after_pdf[PM25].mean() - before_pdf[PM25].mean(),
                        abs=0.05 + 1e-9,
                    ),
                    (
                        pytest.approx(after_pdf.rest.mean() - before_pdf.rest.mean())
                        if fit
                        else None
                    ),
                )
    changes = weather_adjusted_before_after(spark, tables.data_dir).collect()
    assert {(row.event_id, row.station_id): row[3:] for row in changes} == expected


def test_weather_model_outperforms_station_mean_on_held_out_days(
    spark, sample, out_dir
):
    adjusted_pdf = (
        weather_adjusted_series(spark, sample.data_dir, out_dir).toArrow().to_pandas()
    )
    assert (
        adjusted_pdf.residual.abs().mean()
        <= 0.8 * (adjusted_pdf[PM25] - adjusted_pdf.baseline).abs().mean()
    )
    assert float(read_report(out_dir, "model_report")[0]["r2"]) > 0.3
    assert set(pd.read_parquet(f"{out_dir}/adjusted_series.parquet").adjustment) == {
        ADJUSTMENT_LABEL
    }


def test_all_held_out_rows_are_scored_without_target_leakage(tables):
    def fit_and_score(readings_df) -> pd.DataFrame:
        adjusted_df = weather.compute_adjusted_series(
            readings_df, weather.fit_station_models(readings_df, SPLIT_DATE), SPLIT_DATE
        )
        return adjusted_df.orderBy("station_id", "obs_date").toArrow().to_pandas()

    readings_pdf = collect_valid_readings(tables)
    adjusted_pdf = fit_and_score(tables.readings)
    train_means = (
        readings_pdf[readings_pdf.obs_date < SPLIT_DATE]
        .groupby("station_id")[PM25]
        .mean()
    )
    assert (
        len(adjusted_pdf)
        == (
            (readings_pdf.obs_date >= SPLIT_DATE)
            & readings_pdf.station_id.isin(train_means.index)
        ).sum()
    )
    assert list(adjusted_pdf.baseline) == pytest.approx(
        list(train_means[adjusted_pdf.station_id])
    )
    assert np.isfinite(adjusted_pdf.expected).all()

    tripled_columns = {
        m: F.expr(f"if(obs_date >= '{SPLIT_DATE}', 3 * {m}, {m})") for m in (PM25, PM10)
    }
    assert list(
        fit_and_score(tables.readings.withColumns(tripled_columns)).expected
    ) == pytest.approx(list(adjusted_pdf.expected))


def solve_dense_levels(city_pdf: pd.DataFrame) -> pd.Series:
    """Solve for a city's daily levels using the full design matrix; the minimum-norm station effects sum to zero."""
    date_dummies, station_dummies = (
        pd.get_dummies(city_pdf[key], dtype=float) for key in ("obs_date", "station_id")
    )
    demeaned_dummies = station_dummies - station_dummies.groupby(
        city_pdf.obs_date
    ).transform("mean")
    station_effects = np.linalg.lstsq(demeaned_dummies, city_pdf[PM25], rcond=1e-10)[0]
    return (
        date_dummies.T
        @ (city_pdf[PM25] - station_dummies @ station_effects)
        / date_dummies.sum()
    )


def assert_levels_are_least_squares(readings_df, stations_per_shard: int) -> None:
    expected = []
    for city, city_pdf in (
        readings_df.toArrow().to_pandas().dropna(subset=PM25).groupby("city")
    ):
        daily_pdf = (
            city_pdf.groupby("obs_date")[PM25]
            .agg(["count", "mean"])
            .assign(level=solve_dense_levels(city_pdf))
        )
        for obs_date, count, *metrics in daily_pdf.itertuples():
            expected.append(
                (
                    city,
                    obs_date,
                    count,
                    *(pytest.approx(metric, abs=1e-8) for metric in metrics),
                )
            )
    assert (
        rows(coverage_adjusted_levels(readings_df, stations_per_shard, fan_in=3))
        == expected
    )


def test_adjusted_levels_match_dense_least_squares(tables):
    assert_levels_are_least_squares(tables.readings, stations_per_shard=2)


@pytest.mark.parametrize("stations_per_shard", [10, 1000])
def test_adjusted_levels_with_more_stations_than_days_and_disconnected_components(
    spark, stations_per_shard
):
    rng = random.Random(11)
    offsets_by_station = {
        f"crowd{k}": rng.sample(range(9), rng.randint(1, 5)) for k in range(120)
    }
    offsets_by_station |= {f"chain{k}": [20 + k, 21 + k] for k in range(8)} | {
        "alone": [40, 45]
    }
    readings = [
        make_reading(station_id, day("2022-01-01", offset), rng.uniform(-99, 300))
        for station_id, day_offsets in offsets_by_station.items()
        for offset in day_offsets
    ]
    assert_levels_are_least_squares(
        make_dataframe(spark, "station_days", readings), stations_per_shard
    )


@pytest.mark.parametrize("seed", range(12))
def test_donor_weights_match_exhaustive_subset_search(seed):
    residuals = np.random.default_rng(seed).normal(seed % 3, 1, size=(8, 2 + seed % 5))
    residuals[1] = residuals[0]
    gram = residuals @ residuals.T
    gram = gram / gram.diagonal().mean() + RIDGE * np.eye(8)
    feasible_weights = []
    for donor_indices in (
        list(subset) for size in range(1, 9) for subset in combinations(range(8), size)
    ):
        weights = np.zeros(8)
        weights[donor_indices] = np.linalg.solve(
            gram[np.ix_(donor_indices, donor_indices)], np.ones(len(donor_indices))
        )
        if weights.min() >= 0:
            feasible_weights.append(weights / weights.sum())
    assert solve_donor_weights(residuals) == pytest.approx(
        min(feasible_weights, key=lambda w: w @ gram @ w), abs=1e-6
    )


def test_synthetic_control_recovers_known_drop(spark):
    event_date = day("2022-12-15")

    def simulate_pm25(obs_date: date) -> float:
        baseline = 100 + 40 * np.sin(2 * np.pi * obs_date.toordinal() / 20)
        return float(baseline - (25 if 0 < (obs_date - event_date).days <= 7 else 0))

    winter_dates = [
        obs_date
        for obs_date in days("2022-10-01", "2023-02-28")
        if obs_date not in (event_date, day(event_date, -2))
    ]
    readings = [
        make_reading("a", obs_date, simulate_pm25(obs_date))
        for obs_date in winter_dates
    ]
    readings += [
        make_reading("b", obs_date, 50.0, "port")
        for obs_date in days("2022-12-10", "2022-12-20")
    ]
    events = [
        make_event(1, event_date, 0, 1),
        make_event(2, "2024-01-01", 1, 0),
        make_event(1, event_date, 0, 1, "port"),
    ]
    fits_df = synthetic_control(
        make_dataframe(spark, "station_days", readings),
        make_dataframe(spark, "stage_events", events),
    )

    without_donors, fit, without_readings = fits_df.orderBy("event_id").collect()
    assert [without_donors.status, fit.status, without_readings.status] == [
        "no_donors",
        "fitted",
        "too_few_readings",
    ]
    assert (
        without_donors.n_donors,
        without_donors.observed_after,
        without_donors.gap,
    ) == (0, 50.0, None)
    assert (fit.gap, fit.pre_rmse) == pytest.approx((-25, 0), abs=1)
    assert sum(fit.donor_weights) == pytest.approx(1)
    assert all(
        abs((donor_date - event_date).days) > 14 for donor_date in fit.donor_dates
    )


def test_placebos_distinguish_drop_from_noise(spark):
    event_date = day("2022-12-15")
    winter_dates = days("2022-10-01", "2023-02-28")
    rng = np.random.default_rng(1)
    drop_by_city = {f"city {i}": 40 * (i % 2) for i in range(60)}
    readings = [
        make_reading(
            city,
            obs_date,
            150
            + 30 * np.sin(obs_date.toordinal() / 5)
            + rng.normal(0, 10)
            - drop * (0 < (obs_date - event_date).days <= 7),
            city,
        )
        for city, drop in drop_by_city.items()
        for obs_date in winter_dates
    ]
    events_df = make_dataframe(
        spark,
        "stage_events",
        [make_event(1, event_date, 0, 1, city) for city in drop_by_city],
    )
    fits_pdf = (
        synthetic_control(make_dataframe(spark, "station_days", readings), events_df)
        .toArrow()
        .to_pandas()
    )

    effect_pdf, no_effect_pdf = (
        fits_pdf[fits_pdf.city.map(drop_by_city) == drop] for drop in (40, 0)
    )
    assert fits_pdf.n_placebos.min() >= 10
    assert np.sqrt(np.mean(no_effect_pdf.gap**2)) == pytest.approx(
        no_effect_pdf.placebo_rmse.mean(), rel=0.3
    )
    assert (effect_pdf.gap < -2 * effect_pdf.placebo_rmse).all() and (
        effect_pdf.placebo_p < 0.1
    ).all()
    assert (no_effect_pdf.placebo_p < 0.1).mean() < 0.25
