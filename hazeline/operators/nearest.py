"""Nearest-neighbour search for stations to replace excluded ones, without comparing all pairs in a city.

Stations are mapped to points on the unit sphere and indexed in a hierarchical grid. Each search
starts with its whole city as one cell. Cells with too many sites to scan are repeatedly subdivided,
and any cell whose minimum distance exceeds another cell's maximum distance is pruned. The result
is exact, even for a station whose coordinates put it far outside its city.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazeline.execution import checkpoint
from hazeline.functions.numbers import TOLERANCE
from hazeline.operators.dimensions import build_station_dimension
from hazeline.operators.joins import broadcast_if_small, union_all

EARTH_RADIUS_KM = 6371.0
# Maximum number of sites a search scans per cell; larger cells are subdivided.
SITES_PER_CELL = 128

# Cells per Earth radius at each grid level. The first level holds a whole city; cell edges then
# range from 1,600 km down to less than a millimetre.
_GRID_SCALES = (0, *(2**bits for bits in range(2, 36, 3)))
_AXES = ("x", "y", "z")
_PARENT_KEYS = ["city", "parent"]


def find_replacement_stations(
    screening_results: DataFrame, registry: DataFrame
) -> DataFrame:
    """Match each excluded station to the nearest non-excluded station with valid coordinates in its city."""
    has_valid_coords = (
        "(abs(latitude) <= 90 AND abs(longitude) <= 180) IS TRUE AS located"
    )
    stations = checkpoint(
        build_station_dimension(registry)
        .join(screening_results, "station_id")
        .selectExpr(
            "city", "station_id", "latitude", "longitude", "excluded", has_valid_coords
        )
    )
    excluded = stations.filter("excluded")
    candidates = stations.filter("located AND NOT excluded")
    return excluded.join(
        find_nearest_in_city(excluded.filter("located"), candidates),
        "station_id",
        "left",
    ).selectExpr("city", "station_id", "nearest_id AS replacement_id", "distance_km")


def find_nearest_in_city(
    origins: DataFrame, candidates: DataFrame, sites_per_cell: int = SITES_PER_CELL
) -> DataFrame:
    """Return `station_id`, `nearest_id` and `distance_km` for each origin whose city has a candidate.

    Both inputs must have `city`, `station_id`, `latitude` and `longitude`. Ties are broken by the smallest ID.
    """
    sites = (
        candidates.groupBy("city", "latitude", "longitude")
        .agg(F.min("station_id").alias("nearest_id"))
        .select("city", "nearest_id", _unit_vector().alias("site"))
    )
    query_points = origins.select("city", "station_id", _unit_vector().alias("origin"))
    to_split = query_points.withColumn("cell", _grid_cell_key("origin", 0))

    candidate_pairs = []
    for parent_scale, scale in zip((0, *_GRID_SCALES), _GRID_SCALES):
        queries = to_split.withColumnRenamed("cell", "parent")
        cells = _build_grid_cells(sites, parent_scale, scale)
        if scale:
            # At coarse levels, a large city's queries share a few cells, which would skew a shuffle join.
            cells = broadcast_if_small(
                cells.join(queries.select(*_PARENT_KEYS).distinct(), _PARENT_KEYS)
            )
        candidate_cells = checkpoint(_prune_cells(queries, cells))
        needs_split = F.lit(scale != _GRID_SCALES[-1]) & (
            F.col("n_sites") > sites_per_cell
        )
        indexed_sites = sites.withColumn("cell", _grid_cell_key("site", scale))
        candidate_pairs.append(
            candidate_cells.filter(~needs_split).join(indexed_sites, ["city", "cell"])
        )
        to_split = candidate_cells.filter(needs_split).drop("n_sites")
        if to_split.isEmpty():
            break

    return (
        union_all(candidate_pairs)
        .select("station_id", "nearest_id", _great_circle_km().alias("distance_km"))
        .withColumn(
            "least", F.min("distance_km").over(Window.partitionBy("station_id"))
        )
        .filter(f"distance_km - least <= {TOLERANCE}")
        .groupBy("station_id")
        .agg(F.min(F.struct("nearest_id", "distance_km")).alias("nearest"))
        .select("station_id", "nearest.*")
    )


def _build_grid_cells(sites: DataFrame, parent_scale: int, scale: int) -> DataFrame:
    """Return the non-empty cells at one grid level, each with the count and bounding box of its sites."""
    return sites.groupBy(
        "city",
        _grid_cell_key("site", parent_scale).alias("parent"),
        _grid_cell_key("site", scale).alias("cell"),
    ).agg(
        F.count("*").alias("n_sites"),
        *(F.min(f"site.{axis}").alias(f"{axis}_low") for axis in _AXES),
        *(F.max(f"site.{axis}").alias(f"{axis}_high") for axis in _AXES),
    )


def _prune_cells(queries: DataFrame, cells: DataFrame) -> DataFrame:
    """Keep each query's cells whose minimum distance does not exceed the smallest maximum distance."""
    min_dist_sq = " + ".join(
        f"pow(greatest({a}_low - origin.{a}, origin.{a} - {a}_high, 0), 2)"
        for a in _AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest(origin.{a} - {a}_low, {a}_high - origin.{a}), 2)" for a in _AXES
    )
    upper_bound = F.min(F.expr(f"sqrt({max_dist_sq})")).over(
        Window.partitionBy("station_id")
    )
    return (
        queries.join(cells, _PARENT_KEYS)
        .withColumn("bound", upper_bound)
        .filter(f"sqrt({min_dist_sq}) <= bound + {TOLERANCE}")
        .select("city", "station_id", "origin", "cell", "n_sites")
    )


def _unit_vector() -> Column:
    return F.expr("""struct(cos(radians(latitude)) * cos(radians(longitude)) AS x,
                  cos(radians(latitude)) * sin(radians(longitude)) AS y,
                  sin(radians(latitude)) AS z)""")


def _grid_cell_key(point_col: str, scale: int) -> Column:
    return F.struct(
        *(F.expr(f"floor({point_col}.{axis} * {scale}) AS {axis}") for axis in _AXES)
    )


def _great_circle_km() -> Column:
    """Return the great-circle distance between two unit vectors, using a formula stable at all distances."""
    diff_norm_sq, sum_norm_sq = (
        " + ".join(f"pow(origin.{axis} {sign} site.{axis}, 2)" for axis in _AXES)
        for sign in "-+"
    )
    return F.expr(
        f"{2 * EARTH_RADIUS_KM}D * atan2(sqrt({diff_norm_sq}), sqrt({sum_norm_sq}))"
    )
