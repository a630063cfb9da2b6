import re
import unicodedata

from shoreledger.queries.statements import build_statement, with_dependencies
from tests.by_hand.common import connected_components, group_by, select_columns
from tests.support.tables import run_sql


def station_name_triage(tables: str) -> list[dict]:
    canonical_names = {
        row["station"]: row["place_name"]
        for row in run_sql(build_statement("station_canonical_names"), tables)
    }
    rows = []
    for row in run_sql(build_statement("station_name_counts"), tables):
        name = row["place_name"]
        canonical_name = canonical_names[row["station"]]
        if name not in (None, canonical_name):
            n_edits = _edit_distance(_folded(name), _folded(canonical_name))
            verdict = (
                "different" if n_edits > 3 else "spelling" if n_edits else "formatting"
            )
            comparison = dict(
                canonical_name=canonical_name,
                n_rows=row["n"],
                n_edits=n_edits,
                verdict=verdict,
            )
            rows.append(select_columns(row, "station", "place_name") | comparison)
    return rows


def station_identity_groups(tables: str) -> list[dict]:
    stations_sql = """-- uses: readings_located
        SELECT DISTINCT water_body, station, place_name, lat, lon FROM readings_located
        WHERE water_body IS NOT NULL AND station IS NOT NULL"""

    def share_name_or_coordinates(one: dict, other: dict) -> bool:
        return any(
            one[columns[0]] is not None
            and select_columns(one, *columns) == select_columns(other, *columns)
            for columns in (["place_name"], ["lat", "lon"])
        )

    return [
        select_columns(member, "water_body", "station")
        | dict(site_station=min(row["station"] for row in site), n_codes=len(site))
        for stations in group_by(
            run_sql(with_dependencies(stations_sql), tables), "water_body"
        ).values()
        for site in connected_components(stations, share_name_or_coordinates)
        for member in site
    ]


def _folded(name: str) -> str:
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", name.lower())
        if not unicodedata.combining(char)
    )
    return re.sub(r"\s+", " ", unaccented, flags=re.ASCII).strip(" ")


def _edit_distance(one: str, other: str) -> int:
    costs = list(range(len(other) + 1))
    for i, char in enumerate(one, start=1):
        prev_costs, costs = costs, [i]
        for j, other_char in enumerate(other):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (char != other_char),
                )
            )
    return costs[-1]
