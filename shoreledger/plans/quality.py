"""Data quality metrics and checks on typed lab results, for assessing the reliability of an export."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.functions.parsing import null_if_missing
from shoreledger.functions.text import contains_any
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import join_group_aggregates, skew_join
from shoreledger.operators.medians import aggregate_with_medians
from shoreledger.operators.ordering import with_global_row_number
from shoreledger.plans.readings import HAS_SAMPLE_KEY, SAMPLE_KEY
from shoreledger.plans.stations import OUTLIER, STATION_KEY
from shoreledger.settings import (
    EXPECTED_SITES,
    REGION_KEYWORDS,
    WATCHED_SITES,
    PublishScope,
)
from shoreledger.sources.deliveries import SKIPPED_CSV
from shoreledger.sources.workspace import checkpoint_eagerly

COUNTERS = (
    "rows_in",
    "bad_values",
    "bad_dates",
    "n_bodies",
    "n_stations",
    "variant_stations",
    "nameless_stations",
    "unresolved_rows",
    "unresolved_stations",
    "outlier_stations",
    "rows_out",
    "collapsed_groups",
    "conflict_rows",
    "unkeyed_rows",
)

NOTICE_COLUMNS = "notice string, file_id bigint, subject string, n_records bigint"

# Known causes of parse failures: thousands separators, or a result outside the limits of the laboratory's method.
FAILURE_PATTERNS = {
    "digit_groups": r"^-?\d{1,3}(?:\.\d{3})++(?:,\d+)?\z",
    "below_limit": "^<",
    "above_limit": "^>",
}

# A value that differs from its series median by more than this factor is treated as a likely 1,000x scale error.
SCALE_ERROR_RATIO = 316

# The rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY of a group's row count.
QUANTILE_ACCURACY = 1_000

# Distinct counts use HyperLogLog sketches with 2 ** 14 registers, giving a standard error below 1%.
SKETCH_BITS = 14


def counters(
    invalid_readings: DataFrame,
    names: DataFrame,
    positions: DataFrame,
    issues: DataFrame,
    samples: DataFrame,
) -> DataFrame:
    """Return one row of metrics for a cleaning run, computed from the run's own tables rather than its input.

    Args:
        invalid_readings: typed readings that include at least all the invalid ones.
        names, positions, issues: the canonical names, positions and coordinate issues of the stations.
        samples: the aggregated samples.
    """
    metric_dfs = [
        invalid_readings.selectExpr(
            "count_if(measured IS NULL) AS bad_values",
            "count_if(sample_date IS NULL) AS bad_dates",
            f"count_if(NOT ({HAS_SAMPLE_KEY})) AS unkeyed_rows",
        ),
        names.selectExpr(
            "count(*) AS n_stations",
            "count_if(name_flag) AS variant_stations",
            "count_if(n_names = 0) AS nameless_stations",
        ),
        positions.selectExpr(
            "sum(n_readings) AS rows_in",
            "count(DISTINCT water_body) AS n_bodies",
            "sum(n_unresolved) AS unresolved_rows",
            "count(DISTINCT IF(n_unresolved > 0, station, NULL)) AS unresolved_stations",
        ),
        issues.selectExpr(f"count_if(issue_type = '{OUTLIER}') AS outlier_stations"),
        samples.selectExpr(
            "count(*) AS rows_out",
            "count_if(n_source_rows > 1) AS collapsed_groups",
            "sum(IF(has_mixed_units, n_source_rows, 0)) AS conflict_rows",
        ),
    ]
    all_metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    return all_metrics.selectExpr(
        *(f"coalesce(max({name}), 0) AS {name}" for name in COUNTERS)
    )


def build_notices(
    names: DataFrame,
    water_bodies: DataFrame,
    quarantined: DataFrame | None = None,
    watched_sites: Sequence[str] = WATCHED_SITES,
    expected_sites: Sequence[str] = EXPECTED_SITES,
) -> DataFrame:
    """Build operator notices for conditions not visible in a run's clean table, using the `NOTICE_COLUMNS` schema.

    Args:
        names: the canonical station names. A station with no name produces a 'nameless_station' notice.
        water_bodies: `n_rows` per `water_body`, for 'watched_site' and, for expected sites, 'watched_site_absent'.
        quarantined: the rows quarantined while loading the deliveries, for 'skipped_csv'.
    """

    def to_notices(
        notice_type: str,
        df: DataFrame,
        subject: str,
        n_records: str,
        file_id: str = "NULL",
    ) -> DataFrame:
        return df.selectExpr(
            f"'{notice_type}' AS notice",
            f"bigint({file_id}) AS file_id",
            f"{subject} AS subject",
            f"bigint({n_records}) AS n_records",
        )

    absent_exprs = (
        F.when(F.count_if(contains_any("water_body", [site])) == 0, site)
        for site in expected_sites
    )
    absent = water_bodies.agg(F.array(*absent_exprs).alias("sites")).selectExpr(
        "explode(array_compact(sites)) AS site"
    )
    notices = [
        to_notices(
            "nameless_station", names.filter("n_names = 0"), "station", "n_rows"
        ),
        to_notices(
            "watched_site",
            water_bodies.filter(contains_any("water_body", watched_sites)),
            "water_body",
            "n_rows",
        ),
        to_notices("watched_site_absent", absent, "site", "0"),
    ]
    if quarantined is not None:
        skipped = quarantined.filter(F.col("reason") == SKIPPED_CSV)
        notices.append(
            to_notices(SKIPPED_CSV, skipped, "detail", "NULL", "file_id").distinct()
        )
    return reduce(DataFrame.union, notices)


def profile_water_bodies(
    readings: DataFrame,
    keywords: Sequence[str] = REGION_KEYWORDS,
    scope: PublishScope = PublishScope(),
    watched_sites: Sequence[str] = WATCHED_SITES,
) -> DataFrame:
    """Return the row count, station count, date range and scope flags for each distinct water body spelling."""
    station_stats = aggregate_by(
        readings.filter("water_body IS NOT NULL"),
        STATION_KEY,
        n_rows="count(*)",
        first_date="min(sample_date)",
        last_date="max(sample_date)",
    )
    water_body_stats = aggregate_by(
        station_stats,
        ["water_body"],
        n_rows="sum(n_rows)",
        n_stations="count(station)",
        first_date="min(first_date)",
        last_date="max(last_date)",
    )
    return with_global_row_number(water_body_stats, ["water_body"], "name_rank").select(
        "water_body",
        "name_rank",
        "n_rows",
        "n_stations",
        "first_date",
        "last_date",
        contains_any("water_body", keywords).alias("in_region"),
        scope.holds_body().alias("is_published"),
        contains_any("water_body", watched_sites).alias("is_watched"),
    )


def count_parse_failure_causes(readings: DataFrame) -> DataFrame:
    """Count parse failures by cause, including missing values, for each laboratory and analyte that has any.

    Thousands separators are formatting errors that the source could fix. Values outside method limits are real
    results, and excluding them biases the means.
    """
    cause = F.when(F.col("measured").isNotNull(), None).when(
        null_if_missing("value_text").isNull(), "missing"
    )
    for name, pattern in FAILURE_PATTERNS.items():
        cause = cause.when(F.col("value_text").rlike(pattern), name)
    cause_counts = aggregate_by(
        readings.withColumn("cause", cause.otherwise("other")),
        ["laboratory", "analyte", "cause"],
        n_rows="count(*)",
    )
    pivoted = aggregate_by(
        cause_counts,
        ["laboratory", "analyte"],
        n_results="sum(n_rows)",
        n_failed="sum(n_rows) FILTER (WHERE cause IS NOT NULL)",
        **{
            f"n_{name}": f"sum(IF(cause = '{name}', n_rows, 0))"
            for name in ("missing", *FAILURE_PATTERNS, "other")
        },
    )
    return pivoted.filter("n_failed > 0").selectExpr(
        "*", "n_failed / n_results AS failed_share"
    )


def find_thousandfold_outliers(readings: DataFrame, min_readings: int = 5) -> DataFrame:
    """Find parsed values that differ from their series median by a factor of roughly 1,000 or more.

    '1.080' is a valid number, so a parser cannot tell that the dot was meant as a thousands separator.
    `looks_grouped` flags values in this format.
    """
    series_key = ["water_body", "matrix", "station", "analyte", "unit"]
    positive_readings = readings.dropna(subset=series_key).filter("measured > 0")
    agg_exprs = dict(n_rows="count(*)", least="min(measured)", greatest="max(measured)")
    series_stats = aggregate_with_medians(
        positive_readings, series_key, {"series_median": "measured"}, agg_exprs
    )
    # Join back only the few series whose max/min ratio reaches the threshold.
    candidate_series = series_stats.filter(
        f"n_rows >= {min_readings} AND greatest / least >= {SCALE_ERROR_RATIO}"
    )
    ratios = join_group_aggregates(
        positive_readings, candidate_series, series_key, "n_rows", "inner"
    ).selectExpr(
        "row_no",
        "station",
        "analyte",
        "value_text",
        "measured",
        "series_median",
        "measured / series_median AS ratio",
    )
    return ratios.filter(
        f"ratio > {SCALE_ERROR_RATIO} OR ratio < 1D / {SCALE_ERROR_RATIO}"
    ).select(
        "*",
        F.expr("IF(ratio > 1, 'high', 'low') AS direction"),
        F.col("value_text").rlike(r"^\d{1,3}\.\d{3}\z").alias("looks_grouped"),
    )


def compute_replicate_agreement(readings: DataFrame) -> DataFrame:
    """Summarize the relative range (range / mean) of replicate sets per laboratory and analyte."""
    replicate_key = [*SAMPLE_KEY, "unit", "laboratory"]
    replicate_sets = aggregate_by(
        readings.dropna(subset=replicate_key).filter("measured > 0"),
        replicate_key,
        n_results="count(*)",
        spread="(max(measured) - min(measured)) / avg(measured)",
    )
    return aggregate_with_medians(
        checkpoint_eagerly(
            replicate_sets.filter("n_results > 1").select(
                "laboratory", "analyte", "n_results", "spread"
            )
        ),
        ["laboratory", "analyte"],
        {"median_spread": "spread"},
        dict(
            n_sets="count(*)",
            n_results="sum(n_results)",
            n_identical="count_if(spread = 0)",
            max_spread="max(spread)",
        ),
    ).select(
        "laboratory",
        "analyte",
        "n_sets",
        "n_results",
        "n_identical",
        "median_spread",
        "max_spread",
    )


def detect_unit_drift(readings: DataFrame) -> DataFrame:
    """For analytes reported in multiple units, return each unit's date range, lab count and median value."""
    keys = ["matrix", "analyte", "unit"]
    keyed_readings = readings.dropna(subset=keys)
    usage = checkpoint_eagerly(
        aggregate_by(
            keyed_readings,
            keys,
            n_rows="count(*)",
            n_labs="count(DISTINCT laboratory)",
            first_date="min(sample_date)",
            last_date="max(sample_date)",
        )
    )
    analytes = aggregate_by(
        usage,
        ["matrix", "analyte"],
        n_units="count(*)",
        usual="min(struct(-n_rows, unit)).unit",
    )
    multi_unit_usage = skew_join(
        usage, analytes.filter("n_units > 1"), ["matrix", "analyte"], "inner"
    )
    max_group_size = usage.agg(F.max("n_rows")).first()[0] or 0
    medians = aggregate_with_medians(
        keyed_readings, keys, {"median_measured": "measured"}, largest=max_group_size
    )
    return multi_unit_usage.join(medians, keys).selectExpr(
        *usage.columns, "median_measured", "unit = usual AS is_usual"
    )


def estimate_value_quantiles(readings: DataFrame) -> DataFrame:
    """Summarize each analyte's background levels with approximate quantiles and the exact minimum and maximum."""
    keys = ["matrix", "analyte", "unit"]
    percentiles = (5, 50, 95, 99)
    stats = aggregate_by(
        readings.dropna(subset=[*keys, "measured"]),
        keys,
        n_values="count(*)",
        least_value="min(measured)",
        greatest_value="max(measured)",
        quantiles=f"percentile_approx(measured, array{tuple(p / 100 for p in percentiles)}, {QUANTILE_ACCURACY})",
    )
    quantile_exprs = (
        f"quantiles[{i}] AS p{percentile:02d}"
        for i, percentile in enumerate(percentiles)
    )
    return stats.selectExpr("*", *quantile_exprs).drop("quantiles")


def estimate_station_coverage(readings: DataFrame) -> DataFrame:
    """Estimate distinct stations and visits per analyte and year, merging the yearly HLL sketches for 'all'."""
    yearly_sketches = aggregate_by(
        readings.dropna(subset=["analyte", "station", "sample_date"]).withColumn(
            "year", F.year("sample_date")
        ),
        ["analyte", "year"],
        n_rows="count(*)",
        stations=f"hll_sketch_agg(station, {SKETCH_BITS})",
        visits=f"hll_sketch_agg(xxhash64(station, sample_date), {SKETCH_BITS})",
    )
    return aggregate_by(
        yearly_sketches.selectExpr(
            "*", "explode(array(string(year), 'all')) AS time_span"
        ),
        ["analyte", "time_span"],
        n_rows="sum(n_rows)",
        est_stations="hll_sketch_estimate(hll_union_agg(stations))",
        est_visits="hll_sketch_estimate(hll_union_agg(visits))",
    )
