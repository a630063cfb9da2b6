"""Incremental refresh of the stored clean dataset from newly delivered files, without reprocessing history.

The store keeps partial aggregates for each clean reading, and name and coordinate counts for each station. A refresh
first appends records from new files to the landing table, then merges the pending records into the counts and the
clean table. Each of these tables checkpoints its own progress, so a refresh can be rerun or interrupted at any point.
"""

from pyspark.sql import DataFrame

from shoreledger.operators.joins import skew_join
from shoreledger.plans import readings, replicates, stations
from shoreledger.plans.readings import SAMPLE_KEY
from shoreledger.session import run_concurrently
from shoreledger.settings import CleaningRules
from shoreledger.sources import deliveries
from shoreledger.sources.deliveries import DELIVERY_ORDER
from shoreledger.sources.schemas import RAW_COLUMNS, TableSpec
from shoreledger.sources.store import Store
from shoreledger.sources.workspace import staged

_RECORD_POSITION_FIELDS = "file_id: bigint, record_no: bigint"

# Landing table for everything parsed from the deliveries, including quarantined files and records.
DELIVERED_RECORDS = TableSpec(
    "delivered_records",
    {
        **dict.fromkeys(DELIVERY_ORDER, "bigint"),
        **dict.fromkeys([*RAW_COLUMNS, "reason", "detail"], "string"),
    },
    key=DELIVERY_ORDER,
)
NAME_COUNTS = TableSpec(
    "name_tallies",
    dict(
        station="string",
        place_name="string",
        n_rows="bigint",
        first_seen=f"struct<{_RECORD_POSITION_FIELDS}>",
    ),
    key=(),
)
COORDINATE_COUNTS = TableSpec(
    "point_tallies",
    dict(
        water_body="string",
        station="string",
        lat="double",
        lon="double",
        n_rows="bigint",
    ),
    key=(),
)
CLEAN_READINGS = TableSpec(
    "clean_readings",
    dict(
        water_body="string",
        matrix="string",
        station="string",
        analyte="string",
        sample_date="date",
        measured="double",
        unit="string",
        n_source_rows="bigint",
        value_range="double",
        place_name="string",
        name_flag="boolean",
        lat="double",
        lon="double",
        coord_source="string",
        sample_year="int",
        semester="string",
        laboratory="string",
        criterion="string",
        n_values="bigint",
        value_sum="double",
        least_value="double",
        greatest_value="double",
        least_unit="string",
        greatest_unit="string",
        first_result=f"struct<{_RECORD_POSITION_FIELDS}, sample_year: int, semester: string, laboratory: string, criterion: string>",
        last_result=f"struct<{_RECORD_POSITION_FIELDS}, measured: double>",
    ),
    key=SAMPLE_KEY,
)

# Key under which each table checkpoints the last version of the delivered records it has processed.
_CHECKPOINT_KEY = DELIVERED_RECORDS.name

_STATION_DETAILS = "struct(place_name, name_flag, lat, lon, coord_source)"


def initialize_clean_dataset(
    raw: DataFrame, store: Store, rules: CleaningRules = CleaningRules()
) -> None:
    """Clean and store the initial full export, unless already loaded. Its rows sort before all deliveries."""
    clean_table = store.table(CLEAN_READINGS)
    if clean_table.version():
        return
    # Null file ids sort first.
    rows = _parse_and_filter_records(
        raw.selectExpr("bigint(NULL) AS file_id", "row_no AS record_no", *RAW_COLUMNS),
        rules,
    )
    names_table = store.table(NAME_COUNTS)
    coords_table = store.table(COORDINATE_COUNTS)
    run_concurrently(
        store.spark,
        lambda: names_table.create(stations.count_names(rows, DELIVERY_ORDER)),
        lambda: coords_table.create(stations.count_points(rows, rules.bounds)),
    )
    samples = replicates.build_clean_samples(
        rows,
        _build_station_lookup(names_table.read(), coords_table.read(), rules),
        DELIVERY_ORDER,
        rules,
    )
    clean_table.create(samples.select(*CLEAN_READINGS.columns))


def refresh_clean_dataset(
    files: DataFrame, store: Store, rules: CleaningRules = CleaningRules()
) -> DataFrame:
    """Merge files with a new `file_id` into the stored clean dataset, and return the changed rows.

    Each row's `outcome` is 'new', 'more_results', or 'station_changed' if the new data changed the name or coordinates
    of an existing reading's station. `rules` must match the rules used to build the stored dataset.
    """
    landing_table = store.table(DELIVERED_RECORDS)
    clean_table = store.table(CLEAN_READINGS)
    landing_table.append(
        deliveries.parse_deliveries(
            deliveries.find_unloaded_files(files, landing_table.read())
        )
    )
    checkpoint = {_CHECKPOINT_KEY: landing_table.version()}

    def read_pending_records(spec: TableSpec) -> DataFrame:
        pending = landing_table.appended_between(
            store.table(spec).mark(_CHECKPOINT_KEY), checkpoint[_CHECKPOINT_KEY]
        )
        return _parse_and_filter_records(
            deliveries.select_valid_records(pending), rules
        )

    names_table = store.table(NAME_COUNTS)
    coords_table = store.table(COORDINATE_COUNTS)
    new_rows = read_pending_records(CLEAN_READINGS)
    affected_stations, *_ = run_concurrently(
        store.spark,
        lambda: staged(new_rows.select("station").distinct()),
        lambda: names_table.append(
            stations.count_names(read_pending_records(NAME_COUNTS), DELIVERY_ORDER),
            checkpoint,
        ),
        lambda: coords_table.append(
            stations.count_points(
                read_pending_records(COORDINATE_COUNTS), rules.bounds
            ),
            checkpoint,
        ),
    )
    stored_readings, name_counts, coord_counts = (
        skew_join(table.read(), affected_stations, ["station"], "left_semi")
        for table in (clean_table, names_table, coords_table)
    )

    stored_aggregates = stored_readings.selectExpr(
        *SAMPLE_KEY,
        *replicates.PARTIAL_AGGREGATE_COLUMNS,
        f"{_STATION_DETAILS} AS old_details",
    )
    aggregates = replicates.merge_partial_aggregates(
        stored_aggregates.unionByName(
            replicates.compute_partial_aggregates(new_rows, DELIVERY_ORDER, rules),
            allowMissingColumns=True,
        ),
        old_details="max(old_details)",
        has_news="bool_or(old_details IS NULL)",
    )
    outcome = f"""CASE WHEN old_details IS NULL THEN 'new' WHEN has_news THEN 'more_results'
                       WHEN old_details <> {_STATION_DETAILS} THEN 'station_changed' END"""
    samples = replicates.with_station_metadata(
        replicates.finalize_samples(aggregates, rules),
        _build_station_lookup(name_counts, coord_counts, rules),
    )
    changes = samples.selectExpr(
        *CLEAN_READINGS.columns, f"{outcome} AS outcome"
    ).dropna(subset="outcome")
    return clean_table.patch(changes, checkpoint).select(
        *replicates.CLEAN_COLUMNS, "outcome"
    )


def read_clean_dataset(store: Store) -> DataFrame:
    """Return the stored clean dataset without its partial aggregate columns."""
    return store.table(CLEAN_READINGS).read().select(*replicates.CLEAN_COLUMNS)


def read_quarantine(store: Store) -> DataFrame:
    """Return the files and records quarantined by all refreshes so far, each with the reason."""
    return deliveries.select_quarantined_rows(store.table(DELIVERED_RECORDS).read())


def _parse_and_filter_records(records: DataFrame, rules: CleaningRules) -> DataFrame:
    return readings.filter_by_region(readings.typed(records), rules.keywords)


def _build_station_lookup(
    name_counts: DataFrame, coord_counts: DataFrame, rules: CleaningRules
) -> DataFrame:
    names = stations.select_canonical_names(stations.merge_name_counts(name_counts))
    return stations.build_directory(
        names, stations.resolve_positions(coord_counts), rules
    )
