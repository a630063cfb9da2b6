"""Check published readings against legal limits: exceedance periods, annual quality index and enforcement follow-ups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoreledger.functions.parsing import is_finite
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import lookup_join, skew_join
from shoreledger.operators.nearest import with_nearest_site
from shoreledger.plans.cases import enforcement_starts
from shoreledger.plans.series import is_usable, get_latest_positions
from shoreledger.plans.stations import STATION_KEY
from shoreledger.settings import Bounds
from shoreledger.sources.workspace import staged

# Identifies a time series. A change of unit or limit does not start a new series.
EXCEEDANCE_SERIES_KEY = ("water_body", "station", "matrix", "analyte")

_QUANTITY_KEY = ["matrix", "analyte", "unit"]


def check_readings_against_limits(published: DataFrame, limits: DataFrame) -> DataFrame:
    """Add each reading's applicable `limit_id` and `limit_value`, its `ratio` to that limit, and an `exceeds` flag.

    The lowest nationwide or local limit in effect on the sample date applies, with ties broken by lowest id. All four
    columns are null for a reading with no limit or no comparable value.
    """
    valid_limits = limits.filter(is_finite("limit_value") & (F.col("limit_value") > 0))
    local_key = ["water_body", *_QUANTITY_KEY]
    nationwide = _collect_limit_versions(
        valid_limits.filter("water_body IS NULL"), _QUANTITY_KEY, "nationwide"
    )
    local = _collect_limit_versions(
        valid_limits.filter("water_body IS NOT NULL"), local_key, "local"
    )
    with_limits = lookup_join(
        lookup_join(published, nationwide, _QUANTITY_KEY), local, local_key
    )

    in_effect = "sample_date BETWEEN nvl(edition.valid_from, sample_date) AND nvl(edition.valid_to, sample_date)"
    strictest = (
        F.expr(f"array_min(filter({name}, edition -> {in_effect}))")
        for name in ("nationwide", "local")
    )
    return with_limits.withColumn(
        "edition", F.when(is_usable(), F.least(*strictest))
    ).selectExpr(
        *published.columns,
        "edition.limit_id",
        "edition.limit_value",
        "measured / edition.limit_value AS ratio",
        "measured > edition.limit_value AS exceeds",
    )


def find_exceedance_periods(checked_readings: DataFrame) -> DataFrame:
    """Return each run of consecutive exceedances in a series, with its peak and the next compliant reading's date.

    The store key allows one reading per series per day, which bounds the size of each window partition.
    """
    series_window = Window.partitionBy(*EXCEEDANCE_SERIES_KEY).orderBy(
        "sample_date", "reading_id"
    )
    runs = checked_readings.dropna(subset="exceeds").withColumns(
        {
            "n_clear_before": F.count_if(~F.col("exceeds")).over(series_window),
            "next_date": F.lead("sample_date").over(series_window),
        }
    )
    periods = aggregate_by(
        runs.filter("exceeds"),
        [*EXCEEDANCE_SERIES_KEY, "n_clear_before"],
        first_date="min(sample_date)",
        n_readings="count(*)",
        peak="min(struct(-ratio AS depth, sample_date, reading_id, limit_id))",
        final="max(struct(sample_date, reading_id, next_date))",
    )
    return periods.selectExpr(
        *EXCEEDANCE_SERIES_KEY,
        "first_date",
        "final.sample_date AS last_date",
        "n_readings",
        "-peak.depth AS peak_ratio",
        "peak.sample_date AS peak_date",
        "peak.limit_id",
        "final.next_date AS cleared_date",
    )


def compute_quality_index(checked_readings: DataFrame) -> DataFrame:
    """Score each water body, matrix and year from 0 to 100 by how many analytes fail, how often, and by how much."""
    key = ["water_body", "matrix", "reading_year"]
    analyte_stats = aggregate_by(
        checked_readings.withColumn("reading_year", F.year("sample_date")),
        [*key, "analyte"],
        n_readings="count(exceeds)",
        n_exceeding="count_if(exceeds)",
        excess="sum(IF(exceeds, ratio - 1, 0))",
    )
    yearly_stats = aggregate_by(
        analyte_stats.filter("n_readings > 0"),
        key,
        n_readings="sum(n_readings)",
        n_exceeding="sum(n_exceeding)",
        n_analytes="count(*)",
        n_failing="count_if(n_exceeding > 0)",
        mean_excess="sum(excess) / sum(n_readings)",
    )
    factors = (
        "n_failing / n_analytes",
        "n_exceeding / n_readings",
        "nanvl(mean_excess / (mean_excess + 1), 1)",
    )
    mean_square = (
        f"({' + '.join(f'pow({factor}, 2)' for factor in factors)}) / {len(factors)}"
    )
    return yearly_stats.selectExpr(
        "*", f"100 * (1 - sqrt({mean_square})) AS quality_index"
    )


def find_enforcement_followups(
    periods: DataFrame,
    published: DataFrame,
    facilities: DataFrame,
    events: DataFrame,
    radius_km: float = 5.0,
    days_after: int = 365,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Join each period from `find_exceedance_periods` to the facility nearest its station and that facility's cases.

    Sanction procedures and interim measures count if they began in the period or up to `days_after` it. `outcome` is
    'unlocated', 'no_facility', 'no_case' or 'case_followed'. Proximity in space and time does not imply causation.
    """
    sites = facilities.filter(bounds.holds_point())
    stations = with_nearest_site(
        staged(get_latest_positions(published, bounds)),
        sites,
        ["facility_id"],
        radius_km,
    )
    with_facility = skew_join(
        periods,
        stations.select(*STATION_KEY, "lat", "facility_id", "distance_km"),
        STATION_KEY,
    )

    # Pre-aggregate to one entry per facility per day, so the collected array stays bounded regardless of case count.
    daily_cases = aggregate_by(
        enforcement_starts(events),
        ["facility_id", "start"],
        n="count(*)",
        case_ref="min(case_ref)",
    )
    cases_by_facility = aggregate_by(
        daily_cases,
        ["facility_id"],
        days="sort_array(collect_list(struct(start, case_ref, n)))",
    )
    followups_sql = f"filter(days, day -> day.start BETWEEN first_date AND date_add(last_date, {days_after}))"
    return (
        skew_join(with_facility, cases_by_facility, ["facility_id"])
        .selectExpr("*", f"{followups_sql} AS following")
        .selectExpr(
            *EXCEEDANCE_SERIES_KEY,
            "first_date",
            "last_date",
            "facility_id",
            "distance_km",
            "nvl(aggregate(following.n, 0L, (total, n) -> total + n), 0) AS n_cases",
            "get(following, 0).case_ref AS case_ref",
            "get(following, 0).start AS case_start",
            """CASE WHEN lat IS NULL THEN 'unlocated' WHEN facility_id IS NULL THEN 'no_facility'
                WHEN array_size(following) > 0 THEN 'case_followed' ELSE 'no_case' END AS outcome""",
        )
    )


def _collect_limit_versions(
    limits: DataFrame, key: Sequence[str], output_col: str
) -> DataFrame:
    """Collect each key's limits into one array to avoid join fan-out, keeping the strictest per validity period."""
    strictest = aggregate_by(
        limits.dropna(subset=key),
        [*key, "valid_from", "valid_to"],
        best="min((limit_value, limit_id))",
    )
    version_sql = "struct(best.limit_value, best.limit_id, valid_from, valid_to)"
    return staged(
        aggregate_by(strictest, key, **{output_col: f"collect_list({version_sql})"})
    )
