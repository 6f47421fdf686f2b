"""Synthetic control baselines for each event, built from the same city's event-free weeks.

Every station is under the same stage, so there is no untreated location to compare with; untreated
*periods* serve as donors instead. As in the synthetic control method (Abadie, Diamond and
Hainmueller, 2010), weights are non-negative, sum to one and are fitted on pre-event days only.
A weighted average can't extrapolate beyond its donors, so interpret a gap alongside its `pre_rmse`
and the `placebo_rmse`: the size of the gaps that the same method estimates on dates with no event.

Spark aggregates the readings to one row per city and day; NumPy then fits each city's events.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hazeline.execution import repartition_for_compute
from hazeline.measures import PM25
from hazeline.operators.baselines import is_ordinary_day
from hazeline.operators.windows import HALF_WIDTH, with_event_proximity

# Pickle this module's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Minimum number of pre-event days with readings. At least one post-event day is also required.
MIN_DAYS_BEFORE = 3
# L2 penalty on the weights, relative to the donors' average squared error. It makes the solution unique.
RIDGE = 1e-3

_FIT_SCHEMA = pa.schema(
    {
        "city": pa.string(),
        "effective_date": pa.date32(),
        "n_donors": pa.int32(),
        "pre_rmse": pa.float64(),
        "observed_after": pa.float64(),
        "baseline_after": pa.float64(),
        "n_placebos": pa.int32(),
        "placebo_rmse": pa.float64(),
        "placebo_p": pa.float64(),
        "donor_dates": pa.list_(pa.date32()),
        "donor_weights": pa.list_(pa.float64()),
    }
)


def synthetic_control(
    readings: DataFrame, events: DataFrame, half_width: int = HALF_WIDTH
) -> DataFrame:
    """Compute the observed and baseline PM2.5 after each event, and the `gap` between them.

    A donor is an in-season date whose window is complete and overlaps no event's window.
    `pre_rmse` measures the pre-event fit. `status` explains why a baseline is null.
    `placebo_p` is the fraction of gaps at least as large as the event's, among the placebos and the event itself.
    """
    centered_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-half_width, half_width)
    )
    event_days = events.selectExpr(
        "city", "effective_date AS obs_date", f"double(NULL) AS {PM25}"
    )
    daily_means = (
        readings.where(F.col(PM25) >= 0)
        .select(*event_days.columns)
        .unionByName(event_days)
        .groupBy("city", "obs_date")
        .agg(F.avg(PM25).alias("level"))
    )
    is_donor = is_ordinary_day() & (
        F.count("level").over(centered_window) == 2 * half_width + 1
    )
    flagged_days = repartition_for_compute(
        with_event_proximity(daily_means, events, 2 * half_width), "city"
    ).select("city", "obs_date", "level", "on_event_day", is_donor.alias("is_donor"))

    def fit_city(city_days: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_fit_events(city_days, half_width)), _FIT_SCHEMA
        )

    fits = flagged_days.groupBy("city").applyInArrow(
        fit_city, from_arrow_schema(_FIT_SCHEMA)
    )
    return events.join(fits, ["city", "effective_date"], "left").selectExpr(
        "city",
        "event_id",
        "effective_date",
        """CASE WHEN n_donors IS NULL THEN 'too_few_readings' WHEN n_donors = 0 THEN 'no_donors'
                ELSE 'fitted' END AS status""",
        "n_donors",
        "pre_rmse",
        "observed_after",
        "baseline_after",
        "observed_after - baseline_after AS gap",
        "n_placebos",
        "placebo_rmse",
        "placebo_p",
        "donor_dates",
        "donor_weights",
    )


def solve_donor_weights(residuals: np.ndarray) -> np.ndarray:
    """Find the simplex weights that minimize the norm of the weighted sum of the rows of `residuals`.

    Uses an active-set method (Wolfe, 1976): add the donor with the lowest gradient, solve on the
    active set, and backtrack to drop any donor whose weight would become negative.
    """
    gram = residuals @ residuals.T
    gram = gram / (gram.diagonal().mean() or 1.0) + RIDGE * np.eye(len(gram))
    weights = np.zeros(len(gram))
    weights[gram.diagonal().argmin()] = 1.0
    loss = np.inf
    while True:
        gradient = gram @ weights
        previous_loss, loss = loss, weights @ gradient
        entering_idx = gradient.argmin()
        if (
            gradient[entering_idx] >= loss * (1 - 1e-9)
            or weights[entering_idx] > 0
            or loss >= previous_loss
        ):
            return weights
        active_set = np.append(np.flatnonzero(weights > 0), entering_idx)
        while True:
            candidate = np.linalg.solve(
                gram[active_set][:, active_set], np.ones(len(active_set))
            )
            candidate /= candidate.sum()
            if candidate.min() >= 0:
                weights[active_set] = candidate
                break
            current = weights[active_set]
            negative_indices = np.flatnonzero(candidate < 0)
            step_sizes = current[negative_indices] / (
                current[negative_indices] - candidate[negative_indices]
            )
            weights[active_set] = current + step_sizes.min() * (candidate - current)
            leaving_idx = negative_indices[step_sizes.argmin()]
            weights[active_set[leaving_idx]] = 0.0
            active_set = np.delete(active_set, leaving_idx)


def _fit_events(city_days: pa.Table, half_width: int) -> Iterator[dict]:
    """Yield a fit for each event date with enough readings in one city's daily series."""
    city_days = city_days.sort_by("obs_date")
    dates = city_days["obs_date"].to_numpy()
    offsets = (dates - dates[0]).astype(int)
    series = np.full(offsets[-1] + 2 * half_width + 1, np.nan)
    series[offsets + half_width] = city_days["level"].to_numpy()
    windows = np.lib.stride_tricks.sliding_window_view(series, 2 * half_width + 1)[
        offsets
    ]

    is_donor = city_days["is_donor"].to_numpy()
    is_event = city_days["on_event_day"].to_numpy()
    donors = windows[is_donor]
    donor_dates = dates[is_donor]
    placebo_gaps = (
        _placebo_gaps(donors, offsets[is_donor], half_width) if is_event.any() else []
    )
    rel_day = np.arange(-half_width, half_width + 1)
    for effective_date, observed in zip(dates[is_event].tolist(), windows[is_event]):
        has_reading = ~np.isnan(observed)
        pre = has_reading & (rel_day < 0)
        post = has_reading & (rel_day > 0)
        if pre.sum() < min(MIN_DAYS_BEFORE, half_width) or not post.any():
            continue
        fit = {
            "city": city_days["city"][0].as_py(),
            "effective_date": effective_date,
            "n_donors": len(donors),
            "n_placebos": len(placebo_gaps),
            "observed_after": observed[post].mean(),
        }
        if len(donors):
            residuals = donors - observed
            weights = solve_donor_weights(residuals[:, pre])
            weighted_residuals = weights @ residuals
            fit["pre_rmse"] = np.sqrt(np.mean(weighted_residuals[pre] ** 2))
            fit["baseline_after"] = (
                fit["observed_after"] + weighted_residuals[post].mean()
            )
            fit["donor_dates"] = donor_dates[weights > 0].tolist()
            fit["donor_weights"] = weights[weights > 0].tolist()
            if len(placebo_gaps):
                fit["placebo_rmse"] = np.sqrt(np.mean(placebo_gaps**2))
                fit["placebo_p"] = (
                    1
                    + np.sum(abs(placebo_gaps) >= abs(weighted_residuals[post].mean()))
                ) / (1 + len(placebo_gaps))
        yield fit


def _placebo_gaps(
    donors: np.ndarray, day_offsets: np.ndarray, half_width: int
) -> np.ndarray:
    """Compute gaps for donors treated as placebo events, fitting each on donors whose windows don't overlap its own.

    Placebo dates are more than `half_width` days apart, so their post-event periods never overlap.
    """
    gaps, last_offset = [], -np.inf
    for offset, observed in zip(day_offsets, donors):
        residuals = donors[abs(day_offsets - offset) > 2 * half_width] - observed
        if offset - last_offset > half_width and len(residuals):
            gaps.append(
                -(solve_donor_weights(residuals[:, :half_width]) @ residuals)[
                    half_width + 1 :
                ].mean()
            )
            last_offset = offset
    return np.array(gaps)
