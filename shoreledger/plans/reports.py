"""Spatial and temporal analysis of citizen reports, including joins to nearby stations and facilities."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoreledger.functions.geo import grid_cell_columns
from shoreledger.functions.times import (
    to_micros,
    micros_between,
    period_index,
    utc_date,
    utc_hour,
)
from shoreledger.operators.asof import asof_join_before_after
from shoreledger.operators.groups import aggregate_by, with_group_aggregates
from shoreledger.operators.joins import skew_join
from shoreledger.operators.nearest import with_nearest_site
from shoreledger.operators.proximity import with_proximity_component
from shoreledger.plans.cases import with_sanction_cases
from shoreledger.plans.series import (
    SERIES_KEY,
    get_latest_positions,
    filter_usable_readings,
)
from shoreledger.plans.stations import STATION_KEY
from shoreledger.settings import REPORT_TYPES, Bounds
from shoreledger.sources.workspace import staged

MAP_CELL = ("cell_y", "cell_x")

# Session gap: a longer interval between consecutive reports in a map cell starts a new episode.
EPISODE_GAP = timedelta(hours=6)


def normalize_report_type() -> Column:
    """Return the trimmed, lowercased report type, or null if it is not one of the form's choices."""
    normalized = F.lower(F.trim("report_type"))
    return F.when(normalized.isin(*REPORT_TYPES), normalized)


def find_duplicate_submissions(
    reports: DataFrame, session_gap: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find reports that duplicate an earlier one under a new id: same event time, type, notes, reporter and location.

    A report with no event time may describe a new event with identical content. It counts as a duplicate only if it
    was submitted within `session_gap` of the original or of another duplicate, or if neither has a submission time.

    The store is insert-only, so duplicates remain in it. The original is the earliest submission, with ties broken by
    lowest id.
    """
    content_sql = "to_json(struct(unix_micros(happened_at), report_type, notes, reporter_name, lat, lon))"
    hashed = reports.selectExpr(
        "*",
        "IF(happened_at IS NULL, created_at, NULL) AS filed",
        f"sha2({content_sql}, 256) AS digest",
    )
    bucket_key = F.struct(
        "digest", period_index("filed", session_gap).alias("period")
    ).alias("slot")
    bucketed = staged(hashed.select("report_id", "created_at", "filed", bucket_key))

    # Reports in one bucket always share a session, so window size is bounded by the time range, not the report count.
    buckets = aggregate_by(
        bucketed, ["slot"], first_filed="min(filed)", last_filed="max(filed)"
    )
    window = Window.partitionBy("slot.digest").orderBy("slot.period")
    continues_session = micros_between(
        F.lag("last_filed").over(window), "first_filed"
    ) <= to_micros(session_gap)
    flagged = buckets.withColumn(
        "is_anew", ~F.coalesce(continues_session, F.lit(False))
    )
    sessions = flagged.select(
        "slot", "slot.digest", F.count_if("is_anew").over(window).alias("sitting")
    )
    with_original = with_group_aggregates(
        skew_join(bucketed, sessions, ["slot"]),
        ["digest", "sitting"],
        original="min(struct(created_at IS NULL, created_at, report_id))",
        n_copies="count(*)",
    )
    return with_original.filter("report_id <> original.report_id").selectExpr(
        "report_id",
        "created_at",
        "original.report_id AS original_id",
        "original.created_at AS original_created_at",
        "n_copies",
    )


def count_by_map_cell(reports: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Count reports by map cell, month and type, falling back to submission time when the event time is null."""
    in_bounds = reports.filter(bounds.holds_point()).withColumns(
        {
            **grid_cell_columns(),
            "day": utc_date(F.coalesce("happened_at", "created_at")),
            "report_kind": _report_type_or_unknown(),
        }
    )
    return aggregate_by(
        in_bounds.dropna(subset="day").withColumn(
            "month_start", F.trunc("day", "month")
        ),
        [*MAP_CELL, "month_start", "report_kind"],
        n_reports="count(*)",
        n_told="count_if(told_authority)",
        n_days="count(DISTINCT day)",
    )


def count_by_hour(
    reports: DataFrame, late_threshold: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count reports by event hour and type. Also supports streaming DataFrames."""
    events = reports.dropna(subset="happened_at").withColumns(
        {
            "hour_start": utc_hour("happened_at"),
            "report_kind": _report_type_or_unknown(),
            "is_late": micros_between("happened_at", "created_at")
            > to_micros(late_threshold),
        }
    )
    return aggregate_by(
        events,
        ["hour_start", "report_kind"],
        n_reports="count(*)",
        n_told="count_if(told_authority)",
        n_late="count_if(is_late)",
    )


def aggregate_bursts(
    reports: DataFrame, gap: timedelta = EPISODE_GAP, bounds: Bounds = Bounds()
) -> DataFrame:
    """Aggregate reports by map cell and time bucket of length `gap`. Reports in one bucket always share an episode."""
    events = reports.dropna(subset="happened_at").filter(bounds.holds_point())
    return aggregate_by(
        events.withColumns(
            {**grid_cell_columns(), "period": period_index("happened_at", gap)}
        ),
        [*MAP_CELL, "period"],
        began_at="min(happened_at)",
        ended_at="max(happened_at)",
        n_reports="count(*)",
        n_told="count_if(told_authority)",
    ).drop("period")


def merge_episodes(intervals: DataFrame, gap: timedelta = EPISODE_GAP) -> DataFrame:
    """Merge each map cell's bursts (from `aggregate_bursts`) and existing episodes that are at most `gap` apart.

    A cell has at most one of each per time bucket, so window size is bounded by the time range, not the report count.
    """
    window = Window.partitionBy(*MAP_CELL).orderBy("began_at", "ended_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "opens", micros_between(previous_end, "began_at") > to_micros(gap)
    )
    return aggregate_by(
        flagged.withColumn("episode", F.count_if("opens").over(window)),
        [*MAP_CELL, "episode"],
        began_at="min(began_at)",
        ended_at="max(ended_at)",
        n_reports="sum(n_reports)",
        n_told="sum(n_told)",
    ).drop("episode")


def cluster_incidents(
    reports: DataFrame,
    radius_km: float = 1.0,
    gap: timedelta = timedelta(hours=3),
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Cluster in-bounds reports with an event time into incidents: connected components by spatiotemporal proximity."""
    events = reports.dropna(subset="happened_at").filter(bounds.holds_point())
    points = events.select("report_id", "happened_at", "lat", "lon")
    clustered = with_proximity_component(points, "happened_at", radius_km, gap)
    agg_exprs = dict(
        incident_id="min(report_id)",
        n_reports="count(*)",
        began_at="min(happened_at)",
        ended_at="max(happened_at)",
    )
    return with_group_aggregates(clustered, ["component"], **agg_exprs).select(
        "report_id", *agg_exprs
    )


def with_nearest_station(
    reports: DataFrame,
    published: DataFrame,
    radius_km: float = 10.0,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Return in-bounds reports with the nearest station within `radius_km`, if any, using latest station positions."""
    in_bounds = reports.filter(bounds.holds_point())
    return with_nearest_site(
        in_bounds, get_latest_positions(published, bounds), STATION_KEY, radius_km
    )


def find_readings_before_after(
    reports: DataFrame, published: DataFrame, max_days: int = 365
) -> DataFrame:
    """As-of join each report to the previous and next reading in every series of its nearest station."""
    events = reports.dropna(subset="happened_at").withColumn(
        "report_date", utc_date("happened_at")
    )
    with_station = staged(
        with_nearest_station(events, published)
        .select("report_id", "report_date", *STATION_KEY)
        .dropna()
    )
    readings = filter_usable_readings(published).select(
        *SERIES_KEY, "sample_date", "measured"
    )
    matched = asof_join_before_after(
        with_station,
        readings,
        STATION_KEY,
        SERIES_KEY,
        "report_date",
        "sample_date",
        max_days,
    )
    return matched.selectExpr(
        "report_id",
        "matrix",
        "analyte",
        "unit",
        "station",
        "report_date",
        "before.sample_date AS before_date",
        "before.measured AS before_measured",
        "after.sample_date AS after_date",
        "after.measured AS after_measured",
    )


def build_complaint_profiles(
    facilities: DataFrame,
    events: DataFrame,
    reports: DataFrame,
    radius_km: float = 5.0,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Count reports and sanction cases per in-bounds facility, assigning each report to its nearest facility."""
    is_in_bounds = bounds.holds_point()
    valid_facilities = facilities.filter(is_in_bounds)
    assigned_reports = with_nearest_site(
        reports.filter(is_in_bounds), valid_facilities, ["facility_id"], radius_km
    )
    complaints = aggregate_by(
        assigned_reports.withColumn("kind", normalize_report_type()),
        ["facility_id"],
        n_reports="count(*)",
        n_health="count_if(kind = 'health')",
        last_report_at="max(happened_at)",
    )
    profiles = (
        valid_facilities.select("facility_id")
        .join(complaints, "facility_id", "left")
        .fillna(0, ["n_reports", "n_health"])
    )
    return with_sanction_cases(profiles, events)


def _report_type_or_unknown() -> Column:
    return F.coalesce(normalize_report_type(), F.lit("unknown"))
