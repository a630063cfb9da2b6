import math
from collections import defaultdict
from collections.abc import Callable, Iterable


def group_by(rows: Iterable[dict], *columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def select_columns(row: dict, *columns: str) -> dict:
    return {column: row[column] for column in columns}


def connected_components(
    nodes: list, are_linked: Callable[[object, object], bool]
) -> list[list]:
    """Find connected components by brute-force pairwise comparison."""
    components, unvisited = [], list(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            comparisons = [(node, are_linked(member, node)) for node in unvisited]
            component += [node for node, is_linked in comparisons if is_linked]
            unvisited = [node for node, is_linked in comparisons if not is_linked]
        components.append(component)
    return components


def distance_km(point_a: dict, point_b: dict) -> float:
    def to_unit_vector(point: dict) -> tuple[float, float, float]:
        lat = math.radians(point["lat"])
        lon = math.radians(point["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2
        * 6371
        * math.asin(math.dist(to_unit_vector(point_a), to_unit_vector(point_b)) / 2)
    )
