"""Estimate a city-wide daily PM2.5 level that stays stable when a high- or low-pollution station has no data.

The model is `pm25 = level[date] + offset[station]`, fitted by least squares. Offsets can be
eliminated per station, which leaves normal equations in the daily levels alone:

    (diag(n) - F'F) level = deviation

where `n` counts each date's stations, `deviation` sums their deviations from their own means, and
`F` has one row per station: an indicator of its reporting dates, scaled to unit norm. All three terms
are additive over stations, and QR decomposition limits `F` to at most as many rows as dates. Each city
is therefore summarised in parallel shards, and the bounded summaries are merged by tree reduction.
"""

import math
import sys
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.measures import PM25
from hazeline.operators.joins import broadcast_if_small
from hazeline.operators.totals import station_counts

# Pickle this module's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATIONS_PER_SHARD = 2000
MERGE_FAN_IN = 64

_SUMMARY_SCHEMA = """
    city string, shard bigint, days array<int>, sums array<double>, factor array<double>, groups array<int>"""
_LEVEL_SCHEMA = "city string, obs_date date, n_stations bigint, raw_mean double, adjusted_level double"

_Key = tuple[pa.Scalar, ...]
_Batches = Iterator[pa.RecordBatch]


class _Summary(NamedTuple):
    """Normal equations for a subset of a city's stations; every array has one column per day in `days`."""

    days: np.ndarray
    # Rows: station count, then the sums of values, deviations, 1 / n and value / n, where n is
    # a station's number of days. The last two encode the sum-to-zero constraint on the offsets.
    sums: np.ndarray
    factor: np.ndarray
    # Connected component labels: days linked through shared stations have the same label.
    groups: np.ndarray


def coverage_adjusted_levels(
    readings: DataFrame,
    stations_per_shard: int = STATIONS_PER_SHARD,
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Return `n_stations`, `raw_mean` and `adjusted_level` for each city and date with PM2.5 data.

    Offsets sum to zero within each connected component of stations, which makes the levels unique.
    """
    pm25_readings = readings.filter(F.isnotnull(PM25))
    shard_counts = station_counts(pm25_readings).selectExpr(
        "city", f"ceil(n_stations / {stations_per_shard}) AS n_shards"
    )
    large_cities = checkpoint(shard_counts.filter("n_shards > 1"))
    stations = (
        pm25_readings.groupBy("city", "station_id")
        .agg(
            F.collect_list(F.struct(F.unix_date("obs_date").alias("day"), PM25)).alias(
                "series"
            )
        )
        .join(broadcast_if_small(large_cities), "city", "left")
        .selectExpr(
            "city",
            "coalesce(pmod(xxhash64(station_id), n_shards), 0) AS shard",
            "series.day AS days",
            f"series.{PM25} AS values",
        )
    )
    summaries = stations.groupBy("city", "shard").applyInArrow(
        _summarise_shard, _SUMMARY_SCHEMA
    )
    n_shards = large_cities.agg(F.max("n_shards")).first()[0] or 1
    while n_shards > fan_in:
        n_shards = math.ceil(n_shards / fan_in)
        parent_shards = summaries.withColumn("shard", F.expr(f"shard div {fan_in}"))
        summaries = parent_shards.groupBy("city", "shard").applyInArrow(
            _merge_shards, _SUMMARY_SCHEMA
        )
    return summaries.groupBy("city").applyInArrow(_solve_city, _LEVEL_SCHEMA)


def _summarise_shard(key: _Key, stations: _Batches) -> _Batches:
    yield _pack(key, reduce(_merge_summaries, map(_summarise_stations, stations)))


def _merge_shards(key: _Key, summaries: _Batches) -> _Batches:
    yield _pack(key, reduce(_merge_summaries, _unpack(summaries)))


def _solve_city(key: _Key, summaries: _Batches) -> _Batches:
    summary = reduce(_merge_summaries, _unpack(summaries))
    n_stations, pm25_sum = summary.sums[:2]
    yield pa.record_batch(
        {
            "city": pa.repeat(key[0], len(summary.days)),
            "obs_date": pa.array(summary.days).cast(pa.date32()),
            "n_stations": n_stations.astype(np.int64),
            "raw_mean": pm25_sum / n_stations,
            "adjusted_level": _solve_levels(summary),
        }
    )


def _pack(key: _Key, summary: _Summary) -> pa.RecordBatch:
    arrays = (
        pa.ListArray.from_arrays([0, array.size], array.ravel()) for array in summary
    )
    city, shard = (pa.repeat(part, 1) for part in key)
    return pa.record_batch(
        {"city": city, "shard": shard, **dict(zip(summary._fields, arrays))}
    )


def _unpack(batches: _Batches) -> Iterator[_Summary]:
    for batch in batches:
        for row in zip(*(batch[name] for name in _Summary._fields)):
            days, sums, factor, groups = (cell.values.to_numpy() for cell in row)
            yield _Summary(
                days, sums.reshape(-1, len(days)), factor.reshape(-1, len(days)), groups
            )


def _summarise_stations(stations: pa.RecordBatch) -> _Summary:
    days_per_station = stations["days"].value_lengths().to_numpy()
    station_idx = np.repeat(np.arange(len(stations)), days_per_station)
    days, day_idx = np.unique(
        stations["days"].flatten().to_numpy(), return_inverse=True
    )
    value = stations["values"].flatten().to_numpy()
    weight = 1.0 / days_per_station[station_idx]
    deviation = value - np.bincount(station_idx, value * weight)[station_idx]

    terms = (np.ones_like(value), value, deviation, weight, value * weight)
    sums = np.array([np.bincount(day_idx, term) for term in terms])
    factor = np.zeros((len(stations), len(days)))
    factor[station_idx, day_idx] = np.sqrt(weight)
    groups = _label_connected_days(
        len(days), np.split(day_idx, np.cumsum(days_per_station)[:-1])
    )
    return _Summary(days, sums, _compress_factor(factor), groups)


def _merge_summaries(left: _Summary, right: _Summary) -> _Summary:
    days = np.union1d(left.days, right.days)
    sums = np.zeros((len(left.sums), len(days)))
    factors = []
    connected_sets = []
    for summary in (left, right):
        day_idx = np.searchsorted(days, summary.days)
        sums[:, day_idx] += summary.sums
        factors.append(np.zeros((len(summary.factor), len(days))))
        factors[-1][:, day_idx] = summary.factor
        connected_sets += [
            day_idx[summary.groups == label] for label in np.unique(summary.groups)
        ]
    return _Summary(
        days,
        sums,
        _compress_factor(np.vstack(factors)),
        _label_connected_days(len(days), connected_sets),
    )


def _compress_factor(factor: np.ndarray) -> np.ndarray:
    """Return a matrix with the same Gram matrix `F'F` and no more rows than columns."""
    return np.linalg.qr(factor, mode="r") if len(factor) > factor.shape[1] else factor


def _label_connected_days(n_days: int, connected_sets: list[np.ndarray]) -> np.ndarray:
    labels = np.arange(n_days, dtype=np.int32)
    for members in connected_sets:
        member_labels = labels[members]
        if member_labels.min() != member_labels.max():
            labels[np.isin(labels, member_labels)] = member_labels.min()
    return labels


def _solve_levels(summary: _Summary) -> np.ndarray:
    n_stations, _, deviation, weight, weighted_value = summary.sums
    component_idx = np.unique(summary.groups, return_inverse=True)[1]
    sqrt_n = np.sqrt(n_stations)

    # Levels are identified only up to a constant per component. Projecting out that null space makes
    # the system nonsingular, and the Woodbury identity solves it in the factor's smaller dimension.
    null_basis = np.zeros((len(sqrt_n), component_idx.max() + 1))
    null_basis[np.arange(len(sqrt_n)), component_idx] = (
        sqrt_n / np.sqrt(np.bincount(component_idx, n_stations))[component_idx]
    )
    scaled_factor = summary.factor / sqrt_n
    scaled_factor -= scaled_factor @ null_basis @ null_basis.T
    rhs = deviation / sqrt_n
    inner_solution = np.linalg.solve(
        np.eye(len(scaled_factor)) - scaled_factor @ scaled_factor.T,
        scaled_factor @ rhs,
    )
    level = (rhs + scaled_factor.T @ inner_solution) / sqrt_n

    mean_offset = np.bincount(
        component_idx, weighted_value - weight * level
    ) / np.bincount(component_idx, weight)
    return level + mean_offset[component_idx]
