"""Tests that operators which partition large groups match single-task results."""

import math
import random
from itertools import accumulate

import numpy as np
import pytest

from hazeline.operators import joins, profiling, quantiles, sketches
from hazeline.operators.distributions import TAIL_QUANTILES
from hazeline.operators.nearest import EARTH_RADIUS_KM, find_nearest_in_city
from hazeline.operators.ordering import (
    materialize_range_slices,
    with_ranks,
    with_running_total,
)
from tests.comparing import rows
from tests.metrics import collect_plan_metric


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_ranks_handle_ties_across_range_partitions(spark, slices):
    rng = random.Random(slices)
    scores = [None, None, 5.0, 5.0, 5.0, 5.0, *map(float, range(-3, 9))]
    data = [
        (rng.choice(["big"] * 5 + ["small", None]), rng.choice(scores), name)
        for name in range(300)
    ]

    expected = []
    for group in {row[0] for row in data}:
        sorted_rows = sorted(
            (math.inf if s is None else -s, name) for g, s, name in data if g == group
        )
        sort_keys = [key for key, _ in sorted_rows]
        for row_number, (key, name) in enumerate(sorted_rows, 1):
            expected.append(
                (
                    name,
                    row_number,
                    sort_keys.index(key) + 1,
                    len(set(sort_keys[:row_number])),
                )
            )

    ranked_df = with_ranks(
        spark.createDataFrame(data, "g string, s double, name int"),
        ["g"],
        "s",
        "name",
        slices,
    )
    assert rows(ranked_df, "name", "place", "rank", "dense_rank") == sorted(expected)


@pytest.mark.parametrize("top", [1, 5])
def test_preview_is_exact_with_sparse_stations_duplicates_and_nulls(spark, top):
    rng = random.Random(top)
    data, expected = [], []
    for city in [None, *map(str, range(60))]:
        stations, days = (
            [None, *range(rng.choice([1, 3, 40]))][rng.randrange(2) :] for _ in range(2)
        )
        city_rows = [
            (city, rng.choice(stations), rng.choice(days))
            for _ in range(rng.choice([1, 4, 12, 80]))
        ]
        sorted_rows = sorted(
            city_rows,
            key=lambda row: [-1 if value is None else value for value in row[1:]],
        )
        data += city_rows
        expected += [
            (*row, row_number) for row_number, row in enumerate(sorted_rows[:top], 1)
        ]

    preview_df = profiling.preview(
        spark.createDataFrame(data, "city string, station_id int, obs_date int"),
        top=top,
    )
    assert rows(preview_df) == rows(spark.createDataFrame(expected, preview_df.schema))


def test_preview_avoids_full_table_sort(spark):
    df = spark.range(400_000, numPartitions=1).selectExpr(
        "string(id % 50) AS city",
        "string(id % 100) AS station_id",
        "date_from_unix_date(int(id div 100)) AS obs_date",
        "sha1(string(id % 100)) AS source_file",
    )
    assert (
        max(collect_plan_metric(profiling.preview(df), "Sort", "peakMemory"))
        < 16_000_000
    )


def test_running_totals_continue_across_range_partitions(spark):
    amounts_df = spark.range(200).selectExpr("id % 2 AS parity", "id", "id AS amount")
    totals_df = with_running_total(
        materialize_range_slices(amounts_df, ["parity", "id"], 9),
        ["parity"],
        "id",
        "amount",
    ).where("parity = 1")
    assert rows(totals_df, "running_total", "group_total") == [
        (n, 10_000) for n in accumulate(range(1, 200, 2))
    ]


@pytest.mark.parametrize(
    ("in_memory_rows", "broadcast_rows"), [(10_000, 10), (50, 10), (0, 1)]
)
def test_weighted_statistics_match_numpy(
    spark, monkeypatch, in_memory_rows, broadcast_rows
):
    monkeypatch.setattr(quantiles, "IN_MEMORY_ROWS", in_memory_rows)
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(0, 50) for _ in range(300)],
        "far from zero": [1e7 + rng.random() for _ in range(100)],
        "stuck": [4.2] * 90 + [None, 900.0],
        "pair": [1.0, 2.0],
        "empty": [None] * 60,
    }
    data = [
        (group, value, rng.randint(1, 3))
        for group, values in groups.items()
        for value in values
    ]
    groups_by_size = quantiles.split_by_group_size(
        spark.createDataFrame(data, "g string, v double, w int"),
        ["g"],
        ["v"],
        weight="w",
    )
    stats_df = groups_by_size.describe(["g"], {"p10": 0.1, "median": 0.5})

    results = {
        row[0]: row[1:]
        for row in rows(stats_df, "g", "n_values", "mean", "std", "p10", "median")
    }
    assert results.pop("empty") == (0, None, None, None, None)
    assert len(results) == 4
    for group, result in results.items():
        values = [
            v
            for g, v, weight in data
            if g == group and v is not None
            for _ in range(weight)
        ]
        expected = (
            len(values),
            np.mean(values),
            np.std(values, ddof=1),
            *np.quantile(values, [0.1, 0.5]),
        )
        assert result == pytest.approx(expected, abs=1e-6, rel=0)


def test_global_quantiles_match_numpy_across_many_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "23")
    values = [float(n * n % 61) for n in range(90)]
    probabilities = {f"p{percent}": percent / 100 for percent in range(0, 101, 7)}
    stats_df = quantiles.describe_global(
        session.createDataFrame([(v,) for v in [*values, None]], "v double"),
        ["v"],
        probabilities,
    )
    assert rows(stats_df, *probabilities) == [
        pytest.approx(tuple(np.quantile(values, list(probabilities.values()))))
    ]


@pytest.mark.parametrize("n_keys", [5, 50])
def test_join_keys_are_computed_once_above_and_below_broadcast_threshold(
    spark, monkeypatch, n_keys
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 10)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    keys_df = joins.broadcast_if_small(
        spark.range(n_keys).mapInArrow(count_rows, "id long")
    )
    assert spark.range(100).join(keys_df, "id").count() == n_rows_read.value == n_keys


def haversine_km(a: tuple, b: tuple) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(haversine))


def test_nearest_station_grid_search_matches_brute_force(spark):
    rng = random.Random(5)

    def sample_nearby_points(
        latitude: float, longitude: float, count: int
    ) -> list[tuple]:
        offsets = ((rng.gauss(0, 0.05), rng.gauss(0, 0.05)) for _ in range(count))
        return [
            (latitude + lat_offset, (longitude + lon_offset + 180) % 360 - 180)
            for lat_offset, lon_offset in offsets
        ]

    # Edge cases: a cluster on the antimeridian, two co-located stations, two equidistant ones, and distant outliers.
    sites = [
        *sample_nearby_points(-17, 180, 400),
        (40.0, 10.0),
        (40.0, 10.0),
        (0.0, 1.0),
        (0.0, -1.0),
        (90.0, 5.0),
    ]
    query_points = [
        *sample_nearby_points(-17, 180, 60),
        (40.0, 10.0),
        (0.0, 0.0),
        (89.0, -170.0),
        (-30.0, 150.0),
        (17.0, 0.0),
    ]
    schema = "city string, station_id int, latitude double, longitude double"
    candidates = [
        ("town", station_id, *site) for station_id, site in enumerate(sites)
    ] + [("port", -1, 0.0, 0.0)]
    origins = [
        ("town", station_id, *point) for station_id, point in enumerate(query_points)
    ] + [("hamlet", -1, 0.0, 0.0)]

    matches = rows(
        find_nearest_in_city(
            spark.createDataFrame(origins, schema),
            spark.createDataFrame(candidates, schema),
            8,
        )
    )
    assert len(matches) == len(query_points)
    for station_id, nearest_id, distance in matches:
        distances = [haversine_km(query_points[station_id], site) for site in sites]
        assert nearest_id == next(
            k
            for k, site_distance in enumerate(distances)
            if site_distance <= min(distances) + 1e-9
        )
        assert distance == pytest.approx(min(distances), abs=1e-8)


@pytest.fixture(scope="module")
def many_readings(spark):
    """Generate readings across two months, far exceeding sketch capacity; a third share the same value."""
    return spark.range(600_000, numPartitions=12).selectExpr(
        "string(id div 20) AS station_id",
        "string(id div 700) AS city",
        "date_add(DATE '2022-01-20', int(id % 20)) AS obs_date",
        "CASE WHEN id % 3 = 0 THEN 40D WHEN id % 50 != 1 THEN exp(4 + randn(1)) END AS pm25_ugm3",
        "double(NULL) AS pm10_ugm3",
    )


@pytest.fixture(params=["many", "awkward"])
def readings_by_period(request, many_readings, awkward):
    readings_df = many_readings if request.param == "many" else awkward.readings
    readings_pdf = (
        readings_df.selectExpr("*", "date_format(obs_date, 'yyyy-MM') AS period")
        .toArrow()
        .to_pandas()
    )
    return readings_df, {
        "all": readings_pdf,
        **dict(list(readings_pdf.groupby("period"))),
    }


def test_approx_quantiles_are_within_rank_error_tolerance(readings_by_period):
    readings_df, pdf_by_period = readings_by_period
    measures = ["pm25_ugm3", "pm10_ugm3"]
    estimates = sketches.approx_measure_quantiles(readings_df, measures).collect()
    assert len(estimates) == sum(
        pdf[measure].notna().any()
        for pdf in pdf_by_period.values()
        for measure in measures
    )
    for row in estimates:
        values = np.sort(pdf_by_period[row.period][row.measure].dropna())
        assert row.n_values == len(values)
        for name, probability in TAIL_QUANTILES.items():
            lower_index = max(math.floor((probability - 0.001) * len(values)) - 1, 0)
            upper_index = min(
                math.ceil((probability + 0.001) * len(values)), len(values) - 1
            )
            assert values[lower_index] <= row[name] <= values[upper_index]


def test_approx_distinct_counts_are_within_five_percent(readings_by_period):
    readings_df, pdf_by_period = readings_by_period
    estimates = sketches.approx_reporting_stations(readings_df).collect()
    assert len(estimates) == len(pdf_by_period)
    for period, n_obs, *approx_counts in estimates:
        pdf = pdf_by_period[period].dropna(subset="pm25_ugm3")
        exact_counts = [
            pdf.station_id.nunique(),
            pdf.city.nunique(),
            pdf[pdf.pm25_ugm3 > 250].station_id.nunique(),
        ]
        assert n_obs == len(pdf)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05)
