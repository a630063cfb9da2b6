"""Cluster events into connected components by spatiotemporal proximity.

Events are bucketed into grid cells small enough that all events in a cell are linked, so a dense burst collapses to a
single graph node. One link is enough to connect two neighbouring cells. Small cell pairs are compared event by event;
larger ones are subdivided, and subcell pairs whose bounding boxes are too far apart are pruned.
"""

import math
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreledger.functions.geo import chord_km, great_circle_km, cartesian_point
from shoreledger.functions.times import to_micros
from shoreledger.operators.components import with_component
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import skew_join
from shoreledger.sources.workspace import checkpoint_eagerly, staged

# Maximum pairwise event comparisons for a cell pair before it is subdivided.
MAX_COMPARISONS = 4_096

# Safety margin for distance bounds, well above the floating-point error of a coordinate.
_TOLERANCE_KM = 1e-9

# After this many subdivisions a cell is smaller than the precision of coordinates and timestamps.
_MAX_DEPTH = 40


@dataclass(frozen=True)
class _ProximityGrid:
    """Distance and time thresholds for linking events, and the grid derived from them."""

    radius_km: float
    gap_micros: int

    def cell(self, depth: int) -> str:
        """Return SQL for the id of the cell containing an event's `spot` after `depth` subdivisions."""
        cell_size_km = (
            (chord_km(self.radius_km) - _TOLERANCE_KM) / math.sqrt(3) / 2**depth
        )
        indices = [f"floor(spot.{axis} / {cell_size_km}D)" for axis in "xyz"]
        return f"concat_ws(':', {_time_bucket_sql('spot.t', max(self.gap_micros >> depth, 1))}, {', '.join(indices)})"

    def links(self, left: str, right: str) -> Column:
        """Return a predicate for whether two points are within both the time and distance thresholds."""
        within_gap = F.expr(f"abs({left}.t - {right}.t) <= {self.gap_micros}")
        return within_gap & (great_circle_km(left, right) <= self.radius_km)

    def may_link_boxes(self) -> str:
        """Return a SQL predicate for whether the bounding boxes of cells `a` and `b` are close enough for a link."""
        gaps = {
            axis: f"greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0)"
            for axis in "xyzt"
        }
        distance = f"sqrt({' + '.join(f'pow({gaps[axis]}, 2)' for axis in 'xyz')})"
        return f"{gaps['t']} <= {self.gap_micros} AND {distance} <= {chord_km(self.radius_km) + _TOLERANCE_KM}D"


def with_proximity_component(
    events: DataFrame,
    time_col: str,
    radius_km: float,
    gap: timedelta,
    max_comparisons: int = MAX_COMPARISONS,
) -> DataFrame:
    """Add `component`, the connected component id shared by directly or transitively linked events.

    Events must have valid `lat` and `lon` and a non-null `time_col`. Two events are linked if they are within both
    `radius_km` and `gap` of each other.
    """
    grid = _ProximityGrid(radius_km, to_micros(gap))
    with_points = events.withColumn(
        "spot", cartesian_point().withField("t", F.unix_micros(time_col))
    )
    with_cells = checkpoint_eagerly(
        with_points.selectExpr("*", f"{grid.cell(0)} AS cell")
    )
    edges = _find_linked_cells(
        with_cells.select("cell", "spot").distinct(), grid, max_comparisons
    )
    return with_component(with_cells, "cell", edges).drop("cell", "spot")


def _find_linked_cells(
    points: DataFrame, grid: _ProximityGrid, max_comparisons: int
) -> DataFrame:
    """Return the edges (`one`, `other`) between cells that have at least one pair of linked events."""
    pairs = _find_neighbour_pairs(_compute_bounding_boxes(points, ["cell"]), grid)
    edge_dfs = []
    for depth in count(1):
        is_small = F.expr(
            f"double(a.n) * b.n <= {max_comparisons} OR {depth} > {_MAX_DEPTH}"
        )
        verdict = (
            F.when(grid.links("a.some", "b.some"), "linked")
            .when(is_small, "compare")
            .otherwise("cut")
        )
        pairs = staged(
            pairs.filter(grid.may_link_boxes()).withColumn("verdict", verdict)
        )
        point_pairs = _expand_cell_pairs(
            pairs.filter("verdict = 'compare'"),
            points.selectExpr("cell", "spot AS content"),
        )
        linked = pairs.filter("verdict = 'linked'").select("one", "other")
        edge_dfs.append(
            linked.union(
                point_pairs.filter(grid.links("a", "b")).select("one", "other")
            ).distinct()
        )
        unresolved = pairs.filter("verdict = 'cut'")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, edge_dfs)

        edge_dfs[-1] = staged(edge_dfs[-1])
        unresolved = staged(
            skew_join(unresolved, edge_dfs[-1], ["one", "other"], "left_anti")
        )
        cells_to_split = unresolved.selectExpr(
            "explode(array(a.cell, b.cell)) AS cell"
        ).distinct()
        points = skew_join(points, cells_to_split, ["cell"], "left_semi")
        points = staged(
            points.selectExpr("cell AS parent", f"{grid.cell(depth)} AS cell", "spot")
        )
        pairs = _expand_cell_pairs(
            unresolved,
            _compute_bounding_boxes(points, ["parent", "cell"]).selectExpr(
                "parent AS cell", "box AS content"
            ),
        )


def _compute_bounding_boxes(points: DataFrame, keys: list[str]) -> DataFrame:
    """Return a `box` struct per cell with its id, point count, bounds and a representative point."""
    bounds = {
        f"{agg}_{axis}": f"{agg}(spot.{axis})"
        for axis in "xyzt"
        for agg in ("min", "max")
    }
    cells = aggregate_by(points, keys, n="count(*)", some="min(spot)", **bounds)
    return cells.selectExpr(*keys, f"struct(cell, n, some, {', '.join(bounds)}) AS box")


def _find_neighbour_pairs(boxes: DataFrame, grid: _ProximityGrid) -> DataFrame:
    """Return each pair of neighbouring cells once, joining on coarse blocks that hold a bounded number of cells."""
    margin = grid.radius_km + _TOLERANCE_KM
    block_km = 4 * grid.radius_km
    block_micros = 4 * grid.gap_micros
    bucketed = boxes.selectExpr(
        "box AS b",
        *(f"floor(box.some.{axis} / {block_km}D) AS {axis}" for axis in "xyz"),
        f"{_time_bucket_sql('box.some.t', block_micros)} AS t",
    )
    # Search two margins out: one from the box to a linked event, and one more to its cell's representative point.
    block_ranges = {
        axis: (
            f"floor((a.min_{axis} - {2 * margin}D) / {block_km}D)",
            f"floor((a.max_{axis} + {2 * margin}D) / {block_km}D)",
        )
        for axis in "xyz"
    }
    block_ranges["t"] = (
        _time_bucket_sql("a.some.t", block_micros),
        _time_bucket_sql(f"(a.max_t + {2 * grid.gap_micros})", block_micros),
    )
    probes = boxes.selectExpr("box AS a")
    for axis, (first, last) in block_ranges.items():
        probes = probes.selectExpr("*", f"explode(sequence({first}, {last})) AS {axis}")
    pairs = probes.join(bucketed, list(block_ranges)).filter(
        "a.some.t < b.some.t OR (a.some.t = b.some.t AND a.cell < b.cell)"
    )
    return pairs.selectExpr("a.cell AS one", "b.cell AS other", "a", "b")


def _expand_cell_pairs(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """Expand each pair of cells `a` and `b` into the cross product of their `content` values."""
    expanded = pairs.selectExpr("one", "other", "a.cell AS a_cell", "b.cell AS b_cell")
    for side in "ab":
        side_contents = contents.selectExpr(
            f"cell AS {side}_cell", f"content AS {side}"
        )
        expanded = skew_join(expanded, side_contents, [f"{side}_cell"], "inner")
    return expanded.select("one", "other", "a", "b")


def _time_bucket_sql(time_expr: str, bucket_micros: int) -> str:
    return f"({time_expr} - pmod({time_expr}, {bucket_micros})) DIV {bucket_micros}"
