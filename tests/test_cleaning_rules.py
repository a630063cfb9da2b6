"""Tests for the cleaning rules on inputs small enough to verify by hand. The malformed values are synthetic."""

import pytest

from shoreledger.plans import readings, replicates, stations
from shoreledger.settings import CleaningRules
from shoreledger.sources.schemas import RAW_READINGS
from shoreledger.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.tables import make_df

DEFAULT_RAW_READING = dict(
    water_body="BRUMALDE",
    matrix="AGUA",
    station="A",
    place_name="Caleta",
    analyte="Cobre",
    date_text="5-3-2019",
    value_text="1,0",
    unit="mg/L",
    lat_text="-33,0",
    lon_text="-71,5",
    laboratory="Lab",
)


@pytest.fixture
def results(spark):
    """Return a factory that builds typed readings from overrides of the default row, numbered in argument order."""

    def make_readings(*row_overrides: dict):
        rows = [
            DEFAULT_RAW_READING | overrides | {"row_no": i}
            for i, overrides in enumerate(row_overrides)
        ]
        return readings.typed(make_df(spark, RAW_READINGS, rows[::-1]).coalesce(2))

    return make_readings


def values(df, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def build_station_positions(df):
    return stations.resolve_positions(stations.count_points(df))


def build_station_directory(df):
    return stations.build_directory(
        stations.select_canonical_names(stations.count_names(df)),
        build_station_positions(df),
    )


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (CleaningRules(), (2.5, 3, 3.0, None)),
        (CleaningRules(replicates="latest"), (None, 3, 3.0, None)),
        (CleaningRules(replicates="latest", drop_unparsed=True), (4.0, 2, 3.0, None)),
    ],
)
def test_aggregates_replicates_and_keeps_first_row_metadata(results, rules, expected):
    df = results(
        dict(laboratory="NA"),
        dict(value_text="4", date_text="05-03-2019"),
        dict(value_text="2.417.300"),
    )
    samples_df = replicates.finalize_samples(
        replicates.compute_partial_aggregates(df, rules=rules), rules
    )
    assert values(
        samples_df, "measured", "n_source_rows", "value_range", "laboratory"
    ) == [expected]


def test_null_unit_conflicts_only_with_non_null_unit(results):
    df = results(
        {}, dict(unit=""), dict(station="B", unit=None), dict(station="B", unit="NA")
    )
    agg_df = replicates.compute_partial_aggregates(df)
    assert values(
        replicates.finalize_samples(agg_df), "station", "unit", "measured"
    ) == [("A", "CONFLICT", 1), ("B", None, 1)]
    nullified_df = replicates.finalize_samples(
        agg_df, CleaningRules(blank_mixed_units=True)
    )
    assert values(nullified_df, "station", "measured") == [("A", None), ("B", 1)]


def test_canonical_name_breaks_ties_by_first_occurrence_and_allows_nulls(results):
    names = [
        dict(place_name=name)
        for name in ("Muelle Sur", "Muelle", "Muelle", "Muelle Sur", "muelle", None)
    ]
    counts_df = stations.count_names(
        results(*names, dict(station="B", place_name="NA"))
    )
    canonical_names = values(
        stations.select_canonical_names(counts_df), "station", "place_name", "name_flag"
    )
    assert canonical_names == [("A", "Muelle Sur", True), ("B", None, False)]
    assert values(stations.find_name_variants(counts_df), "names_and_counts") == [
        ("Muelle Sur (2); Muelle (2); muelle (1)",)
    ]


def test_counts_rounded_coordinates_and_breaks_ties_by_smallest_pair(results):
    pairs = [
        ("-33,1", "-71,2"),
        ("-33,1", "-71,2"),
        ("-33,2000001", "-71,1"),
        ("-33,2", "-71,1"),
        ("-33,1", "-71,3"),
    ]
    df = results(*(dict(lat_text=lat, lon_text=lon) for lat, lon in pairs))
    assert values(build_station_positions(df), "lat", "lon", "n_valid_readings") == [
        (-33.2, -71.1, 5)
    ]


def test_invalid_coordinates_are_imputed_only_from_station_history(results):
    df = results(
        {},
        dict(lat_text="-3.300.000"),
        dict(station="B", lat_text="-330.0"),
        dict(station=None),
    )
    assert values(
        stations.with_station_location(df, build_station_directory(df)),
        "row_no",
        "lat",
        "lon",
        "coord_source",
    ) == [
        (0, -33.0, -71.5, "station_canonical"),
        (1, -33.0, -71.5, "station_canonical"),
        (2, None, None, "unresolved"),
        (3, -33.0, -71.5, "row_reported_unverified"),
    ]


def test_station_with_consistent_coordinates_can_be_an_outlier(results):
    outlier = dict(station="far", lat_text="-33,5")
    df = results(
        {},
        dict(station="B"),
        outlier,
        outlier,
        outlier,
        outlier | dict(water_body="LAGO"),
        dict(station="C", lon_text=""),
    )
    assert values(
        stations.coordinate_issues(build_station_positions(df)),
        "water_body",
        "station",
        "issue_type",
    ) == [
        ("BRUMALDE", "C", "no_valid_coordinate_anywhere"),
        ("BRUMALDE", "far", "outlier_vs_water_body_median"),
    ]


@pytest.mark.usefixtures("many_tasks")
def test_every_row_is_aggregated_or_quarantined_regardless_of_partitioning(
    spark, awkward_tables
):
    raw_df = read_table(spark, awkward_tables, RAW_READINGS)
    coalesced_df = readings.typed(raw_df.coalesce(1))
    repartitioned_df = readings.typed(raw_df.repartition(7))
    samples_df = replicates.build_clean_samples(
        repartitioned_df, build_station_directory(repartitioned_df)
    )
    assert_same_rows(
        samples_df,
        replicates.build_clean_samples(
            coalesced_df, build_station_directory(coalesced_df)
        ),
    )
    assert (
        samples_df.selectExpr("sum(n_source_rows)").first()[0]
        + readings.find_unkeyed_rows(raw_df).count()
        == raw_df.count()
    )
