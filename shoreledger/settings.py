"""Scopes and rules used by the jobs. Every default here can be overridden by an argument."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase substrings of the region's water body names, with and without accents.
REGION_KEYWORDS = (
    "brumalde",
    "dolcon",
    "dolcón",
    "valmeria",
    "valmería",
    "playa urdel",
    "mirquen",
    "mirquén",
)

# Lowercase substrings of site names to flag when present in an export (watched) or missing from it (expected).
WATCHED_SITES = ("saltrava", "mirqu")
EXPECTED_SITES = ("saltrava",)

# Report types offered on the public report form.
REPORT_TYPES = ("smell", "fishkill", "color", "oil", "smoke", "health", "other")

# Base URL for resolving relative links on the register's pages.
REGISTER_URL = "https://registro.example"

# Source label recorded in every snapshot document.
REGISTER_LABEL = "registro"


@dataclass(frozen=True)
class Bounds:
    """Inclusive bounding box for valid coordinates, in degrees."""

    south: float = -56.0
    north: float = -17.0
    west: float = -76.0
    east: float = -66.0

    def holds_point(self) -> Column:
        """Return whether a row's `lat` and `lon` are within the bounding box; false if either is null."""
        in_bounds = F.col("lat").between(self.south, self.north) & F.col("lon").between(
            self.west, self.east
        )
        return F.coalesce(in_bounds, F.lit(False))


@dataclass(frozen=True)
class CleaningRules:
    """Rules for transforming raw lab results into clean readings.

    Attributes:
        keywords: keep only water bodies whose name contains one of these; None keeps the whole country.
        replicates: use either the mean of a sample's results or the last reported result as its value.
        drop_unparsed: exclude non-numeric results from their sample instead of counting them.
        blank_mixed_units: set a sample's value to null if its results have mixed units.
        min_point_readings: minimum number of readings that must agree on a station's coordinates to confirm them.
        outlier_degrees: maximum distance, in degrees, of a station from the median position of its water body.
        bounds: bounding box for valid coordinates.
    """

    keywords: tuple[str, ...] | None = None
    replicates: Literal["mean", "latest"] = "mean"
    drop_unparsed: bool = False
    blank_mixed_units: bool = False
    min_point_readings: int = 1
    outlier_degrees: float = 0.3
    bounds: Bounds = Bounds()

    def __post_init__(self) -> None:
        if self.replicates not in ("mean", "latest"):
            raise ValueError(
                f"replicates must be 'mean' or 'latest', not {self.replicates!r}"
            )


@dataclass(frozen=True)
class PublishScope:
    """Water bodies published to the public store: the bay and its comparison sites."""

    bay: tuple[str, ...] = ("BRUMALDE", "MIRQUEN", "MIRQUÉN")
    comparison: tuple[str, ...] = ("SALTRAVA", "VELDORA")

    def holds_body(self) -> Column:
        """Return whether a row's `water_body` is in scope. Matching ignores case, but not whitespace or accents."""
        return _is_water_body_in(self.bay + self.comparison)

    def is_bay(self) -> Column:
        """Return whether a row's `water_body` belongs to the bay itself."""
        return _is_water_body_in(self.bay)


@dataclass(frozen=True)
class FacilityScope:
    """Facilities tracked by the weekly sync: those of the target companies in selected communes of one region.

    `excludes` is snapshot metadata describing what the targets deliberately omit. It is not used as a filter.
    """

    region: str = "Región de Valmería"
    communes: tuple[str, ...] = ("Mirquén", "Brumalde")
    targets: tuple[str, ...] = ("cupralva", "olenar", "termo zunda")
    excludes: str = "water utilities"


def _is_water_body_in(names: tuple[str, ...]) -> Column:
    return F.upper("water_body").isin([name.upper() for name in names])
