"""Resolve each station's canonical name and coordinates by majority vote over its readings.

All plans build on two count tables, one for names and one for coordinates. Pre-aggregation reduces a high-volume
station to a few rows before any shuffle, and counts from multiple deliveries can be merged.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreledger.functions.parsing import parse_number
from shoreledger.functions.text import fold_case_and_accents, collapse_whitespace
from shoreledger.operators.components import with_component
from shoreledger.operators.groups import aggregate_by, with_group_aggregates
from shoreledger.operators.joins import join_group_aggregates, skew_join
from shoreledger.operators.medians import get_max_group_size, aggregate_with_medians
from shoreledger.plans.readings import EXPORT_ORDER
from shoreledger.settings import Bounds, CleaningRules
from shoreledger.sources.workspace import staged

# Names are keyed by station code alone; positions are keyed by water body and station code.
STATION_KEY = ("water_body", "station")

# Values of `coord_source` and `issue_type`, respectively.
CONFIRMED = "station_canonical"
UNVERIFIED = "row_reported_unverified"
UNRESOLVED = "unresolved"
OUTLIER = "outlier_vs_water_body_median"
NO_COORDINATE = "no_valid_coordinate_anywhere"

COORDINATE_DECIMALS = 6
MAX_SPELLING_EDITS = 3

# One in this many readings is sampled and also counted by date.
_SAMPLE_ONE_IN = 1024

_HAS_STATION_KEY = "water_body IS NOT NULL AND station IS NOT NULL"
_NAME_RANK = "struct(-n_rows AS rarity, first_seen, place_name)"


def count_names_and_points(
    readings: DataFrame, order_by: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Count names and coordinates in one scan. Split the result with `merge_name_counts` and `parse_point_counts`."""
    is_sampled = F.xxhash64(*order_by) % _SAMPLE_ONE_IN == 0
    with_sampled_date = readings.withColumn(
        "checked_date", F.when(is_sampled, F.col("sample_date"))
    )
    return _count_occurrences(
        with_sampled_date,
        [*STATION_KEY, "place_name", "lat_text", "lon_text", "checked_date"],
        order_by,
    )


def estimate_max_visit_size(counts: DataFrame) -> int:
    """Estimate the maximum readings per station and day from `count_names_and_points`. Used only for planning."""
    visits = aggregate_by(
        counts.dropna(subset="checked_date"),
        [*STATION_KEY, "checked_date"],
        n_rows="sum(n_rows)",
    )
    return (
        visits.filter(_HAS_STATION_KEY).agg(F.max("n_rows")).first()[0] or 0
    ) * _SAMPLE_ONE_IN


def count_names(
    readings: DataFrame, order_by: Sequence[str] = EXPORT_ORDER
) -> DataFrame:
    """Count readings per station and name, including null names, and record each pair's first occurrence."""
    return _count_occurrences(
        readings.filter("station IS NOT NULL"), ["station", "place_name"], order_by
    )


def count_points(readings: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Count readings per station and rounded point; malformed or out-of-bounds coordinates count as a null point.

    Groups on the raw text, so each distinct spelling is parsed once. A point may therefore appear in multiple rows.
    """
    return parse_point_counts(
        aggregate_by(
            readings, [*STATION_KEY, "lat_text", "lon_text"], n_rows="count(*)"
        ),
        bounds,
    )


def parse_point_counts(raw_counts: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Convert counts of raw coordinate strings to the output format of `count_points`."""
    parsed = raw_counts.withColumns(
        {axis: parse_number(F.col(f"{axis}_text")) for axis in ("lat", "lon")}
    )
    is_valid = bounds.holds_point()
    rounded = (
        F.when(is_valid, F.bround(axis, COORDINATE_DECIMALS)).alias(axis)
        for axis in ("lat", "lon")
    )
    return parsed.select(*STATION_KEY, *rounded, "n_rows")


def merge_name_counts(partial_counts: DataFrame) -> DataFrame:
    """Merge partial name counts into one row per station and name."""
    with_station = partial_counts.filter("station IS NOT NULL")
    return aggregate_by(
        with_station,
        ["station", "place_name"],
        n_rows="sum(n_rows)",
        first_seen="min(first_seen)",
    )


def select_canonical_names(name_counts: DataFrame) -> DataFrame:
    """Select each station's most frequent name (the earliest on ties) and flag stations with multiple names."""
    return aggregate_by(
        name_counts,
        ["station"],
        place_name=f"(min({_NAME_RANK}) FILTER (WHERE place_name IS NOT NULL)).place_name",
        n_names="count(place_name)",
        name_flag="count(place_name) > 1",
        n_rows="sum(n_rows)",
    )


def find_name_variants(name_counts: DataFrame) -> DataFrame:
    """Return stations with multiple names, listed as 'name (count)' in descending order of frequency."""
    sorted_names = f"sort_array(collect_list({_NAME_RANK}))"
    formatted_names = f"transform({sorted_names}, name -> concat(name.place_name, ' (', -name.rarity, ')'))"
    return aggregate_by(
        name_counts.filter("place_name IS NOT NULL"),
        ["station"],
        n_variants="count(*)",
        names_and_counts=f"array_join({formatted_names}, '; ')",
    ).filter("n_variants > 1")


def classify_name_variants(name_counts: DataFrame) -> DataFrame:
    """Classify name variants by edit distance from the canonical name, after normalising case, accents and spacing."""
    with_canonical_name = with_group_aggregates(
        name_counts.filter("place_name IS NOT NULL"),
        ["station"],
        canonical_name=f"min({_NAME_RANK}).place_name",
    )
    n_edits = F.levenshtein(
        collapse_whitespace(fold_case_and_accents("place_name")),
        collapse_whitespace(fold_case_and_accents("canonical_name")),
    )
    variants = with_canonical_name.filter("place_name <> canonical_name").select(
        "station", "place_name", "canonical_name", "n_rows", n_edits.alias("n_edits")
    )
    return variants.selectExpr(
        "*",
        f"""CASE WHEN n_edits = 0 THEN 'formatting' WHEN n_edits <= {MAX_SPELLING_EDITS} THEN 'spelling'
                 ELSE 'different' END AS verdict""",
    )


def resolve_positions(point_counts: DataFrame) -> DataFrame:
    """Resolve point counts to one position per water body and station, including null keys.

    `lat` and `lon` are the valid pair with the most readings (`n_votes`); ties go to the smallest pair. Rows with a
    null key have no station history, so they get no point. `n_unresolved` counts readings left without a position.
    """
    votes = aggregate_by(
        point_counts, [*STATION_KEY, "lat", "lon"], n_rows="sum(n_rows)"
    )
    station_stats = aggregate_by(
        votes,
        STATION_KEY,
        best=f"min(struct(-n_rows AS rarity, lat, lon)) FILTER (WHERE lat IS NOT NULL AND {_HAS_STATION_KEY})",
        n_readings="sum(n_rows)",
        n_valid_readings="sum(IF(lat IS NULL, 0, n_rows))",
    )
    return station_stats.selectExpr(
        *STATION_KEY,
        "best.lat",
        "best.lon",
        "-best.rarity AS n_votes",
        "n_readings",
        "n_valid_readings",
        "IF(best IS NULL, n_readings - n_valid_readings, 0) AS n_unresolved",
    )


def select_canonical_points(station_positions: DataFrame) -> DataFrame:
    """Return the rows from `resolve_positions` that have coordinates."""
    return station_positions.filter("lat IS NOT NULL").select(
        *STATION_KEY, "lat", "lon", "n_valid_readings"
    )


def build_directory(
    names: DataFrame,
    station_positions: DataFrame,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Build a lookup of name, name flag, point and `coord_source` by station key, so one join adds them all."""
    points = with_coord_source(station_positions, rules)
    return skew_join(
        points, names.select("station", "place_name", "name_flag"), ["station"]
    )


def with_coord_source(
    station_positions: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Label each row from `resolve_positions` with a `coord_source` indicating how reliable its point is."""
    return station_positions.selectExpr(
        *STATION_KEY,
        "n_readings",
        "lat",
        "lon",
        f"""CASE WHEN lat IS NULL THEN '{UNRESOLVED}'
                 WHEN n_votes < {rules.min_point_readings} THEN '{UNVERIFIED}'
                 ELSE '{CONFIRMED}' END AS coord_source""",
    )


def with_station_location(
    readings: DataFrame, station_directory: DataFrame, bounds: Bounds = Bounds()
) -> DataFrame:
    """Replace each typed reading's name and coordinates with its station's canonical values.

    Falls back to the reading's own in-bounds point if the station has none. Invalid coordinates are never retained.
    """
    # A struct join key is null-safe, so a reading without a water body still gets its station's name.
    join_key = F.struct(*STATION_KEY).alias("_station")
    lookup = station_directory.select(join_key, F.struct("*").alias("_entry"))
    keyed_readings = readings.select(
        "*", join_key, bounds.holds_point().alias("_believable")
    )
    joined = join_group_aggregates(
        keyed_readings, lookup, ["_station"], "_entry.n_readings"
    )
    column_exprs = {
        "place_name": "_entry.place_name",
        "name_flag": "coalesce(_entry.name_flag, false)",
        "lat": "coalesce(_entry.lat, IF(_believable, lat, NULL))",
        "lon": "coalesce(_entry.lon, IF(_believable, lon, NULL))",
        "coord_source": f"""CASE WHEN _entry.lat IS NOT NULL THEN _entry.coord_source
                                 WHEN _believable THEN '{UNVERIFIED}' ELSE '{UNRESOLVED}' END""",
    }
    return joined.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop("_station", "_entry", "_believable")


def coordinate_issues(
    station_positions: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Find stations far from their water body's median position, and stations with unresolved readings.

    This is the only way to detect a station whose readings all share the same wrong point. Nothing is corrected.
    """
    outliers = _with_water_body_median(
        select_canonical_points(station_positions)
    ).filter(_is_outlier(rules))
    unresolved = station_positions.filter("n_unresolved > 0").select(*STATION_KEY)
    return (
        outliers.drop("median_lat", "median_lon")
        .withColumn("issue_type", F.lit(OUTLIER))
        .unionByName(
            unresolved.withColumn("issue_type", F.lit(NO_COORDINATE)),
            allowMissingColumns=True,
        )
    )


def coordinate_recovery(station_positions: DataFrame) -> DataFrame:
    """Count, per water body, the stations with invalid coordinates and those recovered from their own history."""
    stations = station_positions.filter(_HAS_STATION_KEY).selectExpr(
        "*", "n_readings - n_valid_readings AS n_broken"
    )
    return aggregate_by(
        stations,
        ["water_body"],
        n_stations="count(*)",
        n_affected="count_if(n_broken > 0)",
        n_recovered="count_if(n_broken > 0 AND lat IS NOT NULL)",
        rows_recovered="sum(n_broken - n_unresolved)",
        rows_unresolved="sum(n_unresolved)",
    )


def remove_outliers_iteratively(
    points: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Remove outliers and recompute medians until convergence, since outliers can shift the median and mask others.

    `removed_round` is the iteration that removed a station, or null. A water body with no new outliers has converged
    and is excluded from later iterations.
    """
    remaining = staged(points.select(*STATION_KEY, "lat", "lon"))
    max_group_size = get_max_group_size(remaining, ["water_body"])
    results = []
    for iteration in count(1):
        flagged = staged(
            _with_water_body_median(remaining, max_group_size).withColumn(
                "is_outlier", _is_outlier(rules)
            )
        )
        outliers = flagged.filter("is_outlier")
        inliers = flagged.filter("NOT is_outlier")
        if outliers.isEmpty():
            results.append(inliers.selectExpr("*", "int(NULL) AS removed_round"))
            break
        affected_bodies = outliers.select("water_body").distinct()
        results.append(outliers.withColumn("removed_round", F.lit(iteration)))
        converged = skew_join(inliers, affected_bodies, ["water_body"], "left_anti")
        results.append(converged.selectExpr("*", "int(NULL) AS removed_round"))
        remaining = skew_join(
            inliers, affected_bodies, ["water_body"], "left_semi"
        ).select(*STATION_KEY, "lat", "lon")
    return reduce(DataFrame.unionByName, results).select(
        *STATION_KEY, "removed_round", "median_lat", "median_lon"
    )


def resolve_station_identities(station_directory: DataFrame) -> DataFrame:
    """Group each water body's station codes into likely sites: connected components over shared points or names."""
    stations = staged(
        station_directory.filter(_HAS_STATION_KEY).selectExpr(
            "*", "to_json(struct(water_body, station)) AS node"
        )
    )
    # Model each point and name as a node, so n stations sharing one need n edges rather than n squared.
    edges = stations.selectExpr(
        "node AS one",
        """explode(array(IF(lat IS NULL, NULL, to_json(struct(water_body, lat, lon))),
                         IF(place_name IS NULL, NULL, to_json(struct(water_body, place_name))))) AS other""",
    )
    components = with_component(
        stations.select(*STATION_KEY, "node"), "node", edges.dropna()
    )
    sites = with_group_aggregates(
        components, ["component"], site_station="min(station)", n_codes="count(*)"
    )
    return sites.select(*STATION_KEY, "site_station", "n_codes")


def find_water_body_overlaps(
    station_positions: DataFrame, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Find possible duplicate water bodies: pairs that share a station code or a normalised name.

    `verdict` compares their median station positions: 'same_place', 'apart', or 'unlocated' if either has none.
    Only bodies with a shared code or name are paired, and nothing is merged.
    """
    stations = staged(station_positions.dropna(subset="water_body"))
    median_columns = {"lat": "lat", "lon": "lon"}
    bodies = staged(
        aggregate_with_medians(
            stations, ["water_body"], median_columns, {"n_stations": "count(station)"}
        )
    )
    name_keys = bodies.select(
        "water_body",
        F.lit(True).alias("is_name"),
        collapse_whitespace(fold_case_and_accents("water_body")).alias("trait"),
    )
    match_keys = name_keys.union(
        stations.selectExpr("water_body", "false", "station").dropna()
    )
    left, right = (
        match_keys.withColumnRenamed("water_body", f"body_{side}") for side in "ab"
    )
    matches = skew_join(left, right, ["is_name", "trait"], "inner").filter(
        "body_a < body_b"
    )
    pairs = aggregate_by(
        matches,
        ["body_a", "body_b"],
        same_name="bool_or(is_name)",
        shared="count_if(NOT is_name)",
    )
    for side in "ab":
        body_stats = bodies.selectExpr(
            f"water_body AS body_{side}", f"struct(*) AS {side}"
        )
        pairs = skew_join(pairs, body_stats, [f"body_{side}"])
    return pairs.selectExpr(
        "body_a",
        "body_b",
        "same_name",
        "a.n_stations AS stations_a",
        "b.n_stations AS stations_b",
        "shared AS shared_stations",
        f"""CASE WHEN a.lat IS NULL OR b.lat IS NULL THEN 'unlocated'
                 WHEN greatest(abs(a.lat - b.lat), abs(a.lon - b.lon)) > {rules.outlier_degrees}D THEN 'apart'
                 ELSE 'same_place' END AS verdict""",
    )


def _count_occurrences(
    readings: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return aggregate_by(
        readings, keys, n_rows="count(*)", first_seen=f"min(({', '.join(order_by)}))"
    )


def _with_water_body_median(
    points: DataFrame, max_group_size: int | None = None
) -> DataFrame:
    medians = aggregate_with_medians(
        points,
        ["water_body"],
        {"median_lat": "lat", "median_lon": "lon"},
        largest=max_group_size,
    )
    return skew_join(points, medians, ["water_body"], "inner")


def _is_outlier(rules: CleaningRules) -> Column:
    return (
        F.expr("greatest(abs(lat - median_lat), abs(lon - median_lon))")
        > rules.outlier_degrees
    )
