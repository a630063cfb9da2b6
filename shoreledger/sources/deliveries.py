"""Ingest delivered export files: CSVs and ZIP archives whose dialect and column order vary per file."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreledger.functions import delimited
from shoreledger.functions.parsing import null_if_missing
from shoreledger.functions.sql import literal, literals
from shoreledger.operators.columns import with_column_once
from shoreledger.operators.groups import with_group_aggregates
from shoreledger.operators.joins import lookup_join
from shoreledger.operators.ordering import with_global_row_number
from shoreledger.session import get_shuffle_partitions
from shoreledger.sources.archives import read_csv_chunks, read_csv_metadata
from shoreledger.sources.schemas import (
    EXPORT_FILES,
    RAW_COLUMNS,
    SOURCE_HEADERS,
    TableSpec,
)
from shoreledger.sources.source_csv import COMMA_UTF8, SEMICOLON_LATIN1, Dialect
from shoreledger.sources.store import Store
from shoreledger.sources.workspace import staged

# Sort key for delivered records.
DELIVERY_ORDER = ("file_id", "record_no")

# Quarantine reason for every CSV after the first in an archive.
SKIPPED_CSV = "skipped_csv"

# Registry of every file a store has seen in a delivery folder, with its assigned ID.
DELIVERED_FILES = TableSpec(
    "delivered_files",
    dict(
        file_id="bigint", file_name="string", n_bytes="bigint", received_at="timestamp"
    ),
    key=("received_at", "file_name", "n_bytes"),
)

_REQUIRED_HEADERS = f"array({literals(SOURCE_HEADERS.values())})"
_LINE_END = literal(r"\r?\n\z")
_BYTE_ORDER_MARK = literal(r"^\x{FEFF}")


def read_delivery_folder(
    spark: SparkSession, path: str, store: Store | None = None
) -> DataFrame:
    """Read a folder recursively as a table of deliveries, assigning IDs by modification time and then path.

    If `store` is given, the IDs are persisted. A known file (same path, size and modification time) keeps its ID when
    other files are added or removed, and new files get IDs above all existing ones.
    """
    key_cols = list(DELIVERED_FILES.key)
    binary_files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    files = binary_files.selectExpr(
        "path AS file_name",
        "length AS n_bytes",
        "modificationTime AS received_at",
        "content AS file_bytes",
    )
    if store is None:
        file_ids = staged(
            with_global_row_number(files.select(key_cols), key_cols, "file_id")
        )
    else:
        registry = store.table(DELIVERED_FILES)
        known_files = registry.read()
        new_files = with_global_row_number(
            files.select(key_cols).join(known_files, key_cols, "left_anti"),
            key_cols,
            "place",
        )
        if not new_files.isEmpty():
            registry.append(
                new_files.withColumn("file_id", F.col("place") + known_files.count())
            )
        file_ids = registry.read()
    return lookup_join(files, file_ids, key_cols, "inner").select(*EXPORT_FILES.columns)


def find_unloaded_files(files: DataFrame, records: DataFrame) -> DataFrame:
    """Return the deliveries with no rows in `records`. Every delivery must have a `received_at`.

    Their earliest `received_at` is pushed down to the scan, so the content of older files is never read.
    """
    unloaded = files.join(records.select("file_id").distinct(), "file_id", "left_anti")
    earliest_micros = unloaded.agg(F.min(F.unix_micros("received_at"))).first()[0]
    return unloaded.filter(
        F.col("received_at")
        >= F.timestamp_micros(F.lit(earliest_micros).cast("bigint"))
    )


def check_dialects(files: DataFrame) -> DataFrame:
    """Classify each delivery by its header line as 'ok', 'missing_columns' or 'no_data' (no CSV content).

    The detected dialect is the one that matches more required headers. Ties go to the default, `SEMICOLON_LATIN1`.
    """
    return _with_header_validation(read_csv_metadata(files)).selectExpr(
        "file_id",
        "verdict",
        "dialect",
        "array_size(header) AS n_columns",
        "missing_headers",
    )


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return the deliveries whose CSV is byte-identical to an earlier one, regardless of file name or compression.

    Loading treats their records as replicates, which inflates the source row counts of the clean readings.
    """
    digests = (
        read_csv_metadata(files)
        .filter("n_bytes > 0")
        .select("file_id", "digest", "n_bytes")
    )
    digest_stats = with_group_aggregates(
        digests, ["digest"], first_file_id="min(file_id)", n_deliveries="count(*)"
    )
    return digest_stats.filter("file_id > first_file_id").select(
        "file_id", "first_file_id", "n_deliveries", "n_bytes"
    )


def parse_deliveries(files: DataFrame) -> DataFrame:
    """Parse all deliveries into valid records and quarantined rows. See `parse_chunks` for the output format."""
    return parse_chunks(read_csv_chunks(files))


def parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse the output of `read_csv_chunks`, repartitioning first so that large files are parsed in parallel.

    Rows with a null `reason` are valid records, with raw text columns mapped by header name and padded with nulls if
    the record is short. All other rows are quarantined, with diagnostics in `detail`: unusable files, extra CSVs in an
    archive, records with too many fields and chunks with no record terminator.
    """
    # Chunks compress well and are expensive to parse, so AQE would coalesce them into too few partitions.
    repartitioned = chunks.repartition(
        get_shuffle_partitions(chunks.sparkSession), "file_id", "chunk_no"
    )
    validated = _with_header_validation(repartitioned).selectExpr(
        "*",
        "array_size(header) AS n_columns",
        f"transform({_REQUIRED_HEADERS}, name -> int(array_position(header, name)) - 1) AS places",
    )
    records_sql = _branch_on_dialect(
        lambda dialect: delimited.split_records(
            dialect.decoded("chunk"), dialect.separator
        )
    )
    chunk_entries_sql = f"""CASE WHEN verdict <> 'ok' AND chunk_no > 0 THEN array()
        WHEN verdict <> 'ok' THEN array({_entry_struct_sql("IF(n_bytes IS NULL, archive_verdict, verdict)", "missing_text")})
        WHEN n_records_before IS NULL THEN array({_entry_struct_sql("'endless_record'", "concat('chunk ', chunk_no)")})
        ELSE transform({records_sql}, record -> {_entry_struct_sql("string(NULL)", "record")}) END"""
    skipped_sql = (
        "filter(nvl(csv_names, array()), (name, at) -> at > 0 AND chunk_no = 0)"
    )
    entries_sql = f"concat({chunk_entries_sql}, transform({skipped_sql}, name -> {_entry_struct_sql(literal(SKIPPED_CSV), 'name')}))"
    # With an inner explode, Spark would add a non-empty filter on the array and split each chunk three times.
    exploded = validated.selectExpr(
        "*", "array_join(missing_headers, ', ') AS missing_text"
    ).selectExpr("*", f"posexplode_outer({entries_sql}) AS (place, entry)")
    split_sql = _branch_on_dialect(
        lambda dialect: delimited.split_fields("entry.text", dialect.separator)
    )
    tokenized = with_column_once(
        exploded.filter("place IS NOT NULL"),
        "fields",
        f"IF(entry.fault IS NULL, {split_sql}, NULL)",
    )
    projected = tokenized.selectExpr(
        "file_id",
        "IF(entry.fault IS NULL, n_records_before + place + 1, NULL) AS record_no",
        "IF(array_size(fields) > n_columns, 'too_many_fields', entry.fault) AS reason",
        "IF(array_size(fields) <= n_columns, NULL, entry.text) AS detail",
        f"""IF(array_size(fields) <= n_columns,
               transform(places, _at -> {delimited.unquote_field("get(fields, _at)")}), NULL) AS texts""",
    )
    flattened = projected.selectExpr(
        *DELIVERY_ORDER,
        *(f"texts[{index}] AS {name}" for index, name in enumerate(RAW_COLUMNS)),
        "reason",
        "detail",
    )
    return flattened.withColumns({name: null_if_missing(name) for name in RAW_COLUMNS})


def select_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid records from the output of `parse_deliveries`."""
    return parsed.filter("reason IS NULL").select(*DELIVERY_ORDER, *RAW_COLUMNS)


def select_quarantined_rows(parsed: DataFrame) -> DataFrame:
    """Return the invalid or skipped files and records from the output of `parse_deliveries`."""
    return parsed.filter("reason IS NOT NULL").select(
        *DELIVERY_ORDER, "reason", "detail"
    )


def _entry_struct_sql(reason_sql: str, text_sql: str) -> str:
    return f"named_struct('fault', {reason_sql}, 'text', {text_sql})"


def _with_header_validation(metadata: DataFrame) -> DataFrame:
    """Add `dialect`, `header`, `missing_headers` and `verdict` columns to the output of `read_csv_metadata`."""
    first_line_sql = (
        f"regexp_replace({SEMICOLON_LATIN1.decoded('first_line')}, {_LINE_END}, '')"
    )
    lines = with_column_once(
        metadata, "line", f"IF(n_bytes > 0, {first_line_sql}, NULL)"
    )
    # Latin-1 maps bytes to characters one to one, so re-encoding the line recovers the original bytes.
    valid_utf8_sql = (
        f"try_validate_utf8(string(encode(line, '{SEMICOLON_LATIN1.encoding}')))"
    )
    utf8_line_sql = f"regexp_replace({valid_utf8_sql}, {_BYTE_ORDER_MARK}, '')"
    candidate_headers = lines.selectExpr(
        "*",
        f"{_parse_header_sql('line', SEMICOLON_LATIN1)} AS usual",
        f"{_parse_header_sql(utf8_line_sql, COMMA_UTF8)} AS other",
    )
    with_dialect = candidate_headers.selectExpr(
        *metadata.columns,
        f"""inline(array(CASE
            WHEN array_size(array_intersect({_REQUIRED_HEADERS}, other)) > array_size(array_intersect({_REQUIRED_HEADERS}, usual))
                THEN named_struct('dialect', '{COMMA_UTF8.name}', 'header', other)
            WHEN line IS NOT NULL
                THEN named_struct('dialect', '{SEMICOLON_LATIN1.name}', 'header', IF(line = '', array(), usual))
            END))""",
    )
    return with_dialect.selectExpr(
        "*", f"sort_array(array_except({_REQUIRED_HEADERS}, header)) AS missing_headers"
    ).selectExpr(
        "*",
        """CASE WHEN header IS NULL THEN 'no_data' WHEN size(missing_headers) = 0 THEN 'ok'
                ELSE 'missing_columns' END AS verdict""",
    )


def _parse_header_sql(line_sql: str, dialect: Dialect) -> str:
    return f"transform({delimited.split_fields(line_sql, dialect.separator)}, _field -> {delimited.unquote_field('_field')})"


def _branch_on_dialect(build_sql: Callable[[Dialect], str]) -> str:
    return f"IF(dialect = '{COMMA_UTF8.name}', {build_sql(COMMA_UTF8)}, {build_sql(SEMICOLON_LATIN1)})"
