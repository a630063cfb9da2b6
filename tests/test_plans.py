"""Regression tests for the physical plan properties that the main transformations need to scale."""

import os
import re

import pytest

from shoreledger.jobs.cleaning import clean_readings
from shoreledger.operators.joins import HOT_KEY_ROW_THRESHOLD, prune_stored_rows
from shoreledger.plans import readings, replicates, stations, submissions
from shoreledger.queries.catalog import all_queries
from shoreledger.queries.inputs import read_typed_readings
from shoreledger.sources.deliveries import read_delivery_folder, find_unloaded_files
from shoreledger.sources.schemas import (
    COMMUNITY_REPORTS,
    RAW_COLUMNS,
    RAW_READINGS,
    REPORT_SUBMISSIONS,
)
from shoreledger.sources.tables import read_table
from shoreledger.sources.workspace import staged
from shoreledger.streaming import reports
from tests.support.compare import assert_same_rows
from tests.support.plans import (
    count_shuffles,
    largest_partition_share,
    physical_plan,
    count_scanned_rows,
)

QUERIES = all_queries()

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("readings_typed", 0),
        ("listing_rows", 0),
        ("facility_section_rows", 0),
        ("facility_event_rows", 0),
        ("facility_plain_language", 0),
        ("replicates_keep_latest", 1),
        ("station_latest_readings", 1),
        ("station_rolling_means", 1),
        ("reading_anomalies", 1),
        ("station_canonical_names", 2),
    ],
)
def test_query_runs_in_jvm_with_expected_shuffle_count(
    spark, awkward_tables, name, n_shuffles
):
    result_df = QUERIES[name](spark, awkward_tables)
    assert count_shuffles(result_df) == n_shuffles
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition",
        physical_plan(result_df),
    )


def test_lab_results_are_shuffled_once_for_aggregation_and_join(spark, awkward_tables):
    typed_df = read_typed_readings(spark, awkward_tables)
    samples = replicates.build_clean_samples(
        typed_df,
        stations.with_coord_source(
            stations.resolve_positions(stations.count_points(typed_df))
        ),
    )
    # The second shuffle builds the station lookup table.
    assert count_shuffles(samples) == 2


def test_sample_aggregation_and_result_lookup_each_parse_dates_once(
    spark, awkward_tables
):
    raw_df = read_table(spark, awkward_tables, RAW_READINGS)
    aggregates = replicates.compute_partial_aggregates(readings.typed(raw_df))
    for df in (
        aggregates,
        replicates.get_sample_results(
            raw_df, aggregates.select(*readings.SAMPLE_KEY)
        ).select("row_no"),
    ):
        assert physical_plan(df, "formatted").count("RLIKE(date_text") == 1


def test_cleaning_scans_input_four_times_even_with_skewed_station(spark, tmp_path):
    n_scans = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        n_scans.add(1)
        yield from batches

    raw_df = spark.range(HOT_KEY_ROW_THRESHOLD + 1, numPartitions=1).selectExpr(
        "id AS row_no",
        *(
            f"concat(id % 2 * {int(name == 'unit')} + 1, '-2-2020') AS {name}"
            for name in RAW_COLUMNS
        ),
    )
    result = clean_readings(
        raw_df.mapInArrow(count_scans, raw_df.schema), str(tmp_path / "run")
    )
    assert (n_scans.value, result.counters["conflict_rows"]) == (
        4,
        HOT_KEY_ROW_THRESHOLD + 1,
    )


def make_skewed_readings(spark, n_days: int):
    """Build typed readings heavily skewed toward one station and spread evenly over `n_days` days."""
    column_exprs = dict(
        station="IF(id % 1000 = 0, string(id), 'buoy')",
        date_text=f"date_format(date_add(DATE '2001-01-01', int(id % {n_days})), 'd-M-yyyy')",
        value_text="string(id % 7)",
    )
    columns = (
        f"{column_exprs.get(name, 'string(1)')} AS {name}" for name in RAW_COLUMNS
    )
    return readings.typed(
        staged(
            spark.range(8 * HOT_KEY_ROW_THRESHOLD).selectExpr("id AS row_no", *columns)
        )
    )


def test_skewed_station_is_shuffled_once_and_spread_across_partitions(spark):
    skewed_df = make_skewed_readings(spark, n_days=2000)
    positions = stations.with_coord_source(
        stations.resolve_positions(stations.count_points(skewed_df))
    )
    samples = replicates.build_clean_samples(
        skewed_df,
        positions,
        largest_visit=stations.estimate_max_visit_size(
            stations.count_names_and_points(skewed_df)
        ),
    )
    # The second shuffle and sort come from the station lookup table.
    assert (count_shuffles(samples), physical_plan(samples).count("- Sort ")) == (2, 2)
    assert largest_partition_share(samples) < 0.5
    assert_same_rows(samples, replicates.build_clean_samples(skewed_df, positions))


def test_detects_visit_above_hot_key_threshold(spark):
    assert (
        stations.estimate_max_visit_size(
            stations.count_names_and_points(make_skewed_readings(spark, n_days=2))
        )
        > HOT_KEY_ROW_THRESHOLD
    )


def test_unit_conflicts_use_one_join_and_no_sort_aggregate(spark, awkward_tables):
    samples = replicates.find_mixed_unit_samples(
        read_typed_readings(spark, awkward_tables)
    )
    assert "Sort" not in physical_plan(samples)
    assert (
        physical_plan(
            replicates.get_sample_results(
                read_table(spark, awkward_tables, RAW_READINGS), samples
            )
        ).count("Join")
        == 1
    )


def test_report_lookup_prunes_most_stored_rows(spark, store, configure):
    columns = (f"NULL AS {name}" for name in submissions.REPORT_FIELDS)
    store.table(COMMUNITY_REPORTS).create(
        spark.range(200_000).selectExpr("md5(string(id)) AS report_id", *columns)
    )
    lookup_keys = spark.range(12).selectExpr("md5(string(id)) AS report_id")
    configure({"spark.sql.adaptive.enabled": "false"})
    pruned_df = prune_stored_rows(
        store.table(COMMUNITY_REPORTS).read(), lookup_keys, "report_id"
    )
    assert pruned_df.count() == 12 and 0 < count_scanned_rows(pruned_df) <= 12_000


def test_episode_lookup_prunes_by_burst_time_range(spark, store, configure):
    micros_expr = "id * 86400000000"
    episodes = spark.range(50_000).selectExpr(
        "1 AS cell_y",
        "1 AS cell_x",
        "1 AS n_reports",
        "0 AS n_told",
        f"{micros_expr} AS began_micros",
        f"{micros_expr} AS ended_micros",
        f"timestamp_micros({micros_expr}) AS began_at",
        f"timestamp_micros({micros_expr}) AS ended_at",
    )
    table = store.table(reports.REPORT_EPISODES)
    table.patch(episodes)
    configure({"spark.sql.adaptive.enabled": "false"})
    pruned_df = table.read(
        reports._candidate_episode_filter(
            episodes.where("began_micros / 86400000000 IN (500, 49500)")
        )
    )
    assert pruned_df.count() == 2 and 0 < count_scanned_rows(pruned_df) <= 4_000


def test_scan_prunes_unused_columns(spark, awkward_tables):
    plan = physical_plan(
        QUERIES["station_canonical_names"](spark, awkward_tables), "formatted"
    )
    assert "ReadSchema: struct<row_no:bigint,station:string,place_name:string>" in plan


def test_filters_are_pushed_down_to_scan(spark, awkward_tables):
    plan = physical_plan(
        QUERIES["station_rolling_means"](spark, awkward_tables), "formatted"
    )
    assert re.search(r"PushedFilters: .*Not\(EqualTo\(unit,CONFLICT\)\)", plan)


def test_scan_skips_already_loaded_files(spark, tmp_path):
    for mtime, name in enumerate(["old.csv", "new.csv"], start=1):
        (tmp_path / name).write_text(name)
        os.utime(tmp_path / name, (mtime, mtime))
    files = read_delivery_folder(spark, str(tmp_path))
    pending_df = find_unloaded_files(
        files, files.where("endswith(file_name, 'old.csv')")
    )
    assert [row.file_bytes for row in pending_df.collect()] == [b"new.csv"]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(modificationTime",
        physical_plan(pending_df, "formatted"),
    )


@pytest.mark.parametrize(
    ("step", "spec"),
    [(readings.typed, RAW_READINGS), (submissions.validated, REPORT_SUBMISSIONS)],
)
def test_parsing_codegen_stays_under_jit_method_size_limit(
    spark, configure, awkward_tables, step, spec
):
    configure({"spark.sql.adaptive.enabled": "false"})
    plan = physical_plan(step(read_table(spark, awkward_tables, spec)), "codegen")
    # HotSpot does not JIT-compile methods larger than 8,000 bytes.
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8_000
