"""Exact nearest-neighbour search from points to sites, without a cross join.

Space is partitioned into a grid of cubes, and each point is compared with the sites in cubes within its search radius.
Dense cubes are subdivided, and a point searches only the subcubes that could contain a site at least as close as a
known candidate. This keeps the work per point small even under heavy spatial skew, such as a cluster in one harbour.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreledger.functions.geo import chord_km, great_circle_km, cartesian_point
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import skew_join
from shoreledger.sources.workspace import checkpoint_eagerly, staged

SITES_PER_CUBE = 256

_SUBDIVISIONS_PER_AXIS = 4

# Well above coordinate rounding error. Pads distance bounds and sets the cube size at which subdivision stops.
_TOLERANCE_KM = 1e-9


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    site_key: Sequence[str],
    radius_km: float,
    sites_per_cube: int = SITES_PER_CUBE,
) -> DataFrame:
    """Add the `site_key` columns and `distance_km` of the nearest site within the radius, or nulls if there is none.

    Both inputs must have valid `lat` and `lon` columns. Ties are broken by the smallest site key.
    """
    # Deduplicate by position: co-located points share one search, and only one co-located site can win the tie-break.
    query_points = (
        points.select("lat", "lon").distinct().select(cartesian_point().alias("probe"))
    )
    distinct_sites = aggregate_by(
        sites, ["lat", "lon"], key=f"min(struct({', '.join(site_key)}))"
    )
    max_chord_km = chord_km(radius_km) + _TOLERANCE_KM
    site_points = staged(distinct_sites.select(cartesian_point().alias("site"), "key"))
    candidates, cube_sites = _find_candidate_cubes(
        query_points, site_points, max_chord_km, sites_per_cube
    )

    # A numeric aggregate avoids a sort. Only near ties then need an exact distance and a tie-break by key.
    chord_sql = _chord_distance_km_sql("probe", "site")
    per_cube = aggregate_by(
        skew_join(candidates, cube_sites, ["cube"], "inner"),
        ["probe", "cube"],
        least=f"min({chord_sql})",
    )
    bounded = per_cube.withColumn(
        "bound", F.min("least").over(Window.partitionBy("probe")) + _TOLERANCE_KM
    )
    candidate_sites = skew_join(
        bounded.filter(f"least <= least(bound, {max_chord_km}D)"),
        cube_sites,
        ["cube"],
        "inner",
    )
    distances = candidate_sites.filter(f"{chord_sql} <= bound").select(
        "probe.lat",
        "probe.lon",
        "key",
        great_circle_km("probe", "site").alias("distance_km"),
    )
    nearest = aggregate_by(
        distances.filter(F.col("distance_km") <= radius_km),
        ["lat", "lon"],
        best="min(struct(distance_km, key))",
    )
    return skew_join(
        points,
        nearest.select("lat", "lon", "best.key.*", "best.distance_km"),
        ["lat", "lon"],
    )


def _find_candidate_cubes(
    query_points: DataFrame, sites: DataFrame, max_chord_km: float, sites_per_cube: int
) -> tuple[DataFrame, DataFrame]:
    """Return the cubes to search for each query point's nearest site within `max_chord_km`, and the sites of each leaf cube."""
    side_km = 2 * max_chord_km
    sites = sites.selectExpr("*", f"{_site_cube_id_sql(side_km)} AS cube")
    candidates = _find_cubes_in_radius(query_points, max_chord_km, side_km)
    candidates_by_level = [candidates]
    sites_by_level = []
    while side_km > _TOLERANCE_KM:
        dense_cubes = checkpoint_eagerly(
            sites.groupBy("cube")
            .count()
            .filter(F.col("count") > sites_per_cube)
            .select("cube")
        )
        if dense_cubes.isEmpty():
            break
        sites_by_level.append(skew_join(sites, dense_cubes, ["cube"], "left_anti"))
        side_km /= _SUBDIVISIONS_PER_AXIS
        subdivided = staged(
            skew_join(sites, dense_cubes, ["cube"], "left_semi").selectExpr(
                "*", f"{_site_cube_id_sql(side_km)} AS part"
            )
        )
        candidates = staged(
            _refine_candidate_cubes(candidates, subdivided, max_chord_km)
        )
        candidates_by_level.append(candidates)
        sites = subdivided.selectExpr("site", "key", "part AS cube")
    return reduce(DataFrame.unionByName, candidates_by_level), reduce(
        DataFrame.unionByName, [*sites_by_level, sites]
    )


def _site_cube_id_sql(side_km: float) -> str:
    """Return SQL for a site's cube ID, a hash of the cube's size and position. Collisions only add extra candidates."""
    return f"xxhash64({side_km}D, {', '.join(f'floor(site.{axis} / {side_km}D)' for axis in 'xyz')})"


def _find_cubes_in_radius(
    query_points: DataFrame, max_chord_km: float, side_km: float
) -> DataFrame:
    for axis in "xyz":
        first_index, last_index = (
            f"floor((probe.{axis} {sign} {max_chord_km}D) / {side_km}D)"
            for sign in "-+"
        )
        query_points = query_points.selectExpr(
            "*", f"explode(sequence({first_index}, {last_index})) AS {axis}"
        )
    return query_points.selectExpr("probe", f"xxhash64({side_km}D, x, y, z) AS cube")


def _refine_candidate_cubes(
    candidates: DataFrame, sites: DataFrame, max_chord_km: float
) -> DataFrame:
    """Replace each candidate cube with the subcubes that may contain the query point's nearest site."""
    bbox_aggregates = {
        f"{func}_{axis}": f"{func}(site.{axis})"
        for axis in "xyz"
        for func in ("min", "max")
    }
    bounding_boxes = staged(
        aggregate_by(sites, ["cube", "part"], some_site="min(site)", **bbox_aggregates)
    )
    squared_gaps = (
        f"pow(greatest(min_{axis} - probe.{axis}, probe.{axis} - max_{axis}, 0D), 2)"
        for axis in "xyz"
    )
    min_distance_sql = f"sqrt({' + '.join(squared_gaps)})"
    # Each candidate matches dozens of subcubes. Join twice, to compute the bound and to apply it, to avoid shuffling the pairs.
    per_cube = aggregate_by(
        skew_join(candidates, bounding_boxes, ["cube"], "inner").filter(
            f"{min_distance_sql} <= {max_chord_km}D"
        ),
        ["probe", "cube"],
        least=f"min({min_distance_sql})",
        seen=f"min({_chord_distance_km_sql('probe', 'some_site')})",
    )
    bounded = per_cube.withColumn(
        "bound", F.min("seen").over(Window.partitionBy("probe")) + _TOLERANCE_KM
    )
    subcubes = skew_join(
        bounded.filter("least <= bound"), bounding_boxes, ["cube"], "inner"
    )
    return subcubes.filter(
        f"{min_distance_sql} <= least(bound, {max_chord_km}D)"
    ).selectExpr("probe", "part AS cube")


def _chord_distance_km_sql(point_a: str, point_b: str) -> str:
    return f"sqrt({' + '.join(f'pow({point_a}.{axis} - {point_b}.{axis}, 2)' for axis in 'xyz')})"
