"""Read folders of export CSVs that share one header. Large files are read in parallel, even with quoted line breaks."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoreledger.functions import delimited
from shoreledger.functions.parsing import null_if_missing
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import lookup_join
from shoreledger.sources.schemas import RAW_COLUMNS, SOURCE_HEADERS, require_columns
from shoreledger.sources.sinks import LOSSLESS_CSV_OPTIONS
from shoreledger.sources.workspace import staged

# Sort key for the records returned by `read_source_csv`.
CSV_ORDER = ("source_file", "split_start", "row_no")

_SPLIT_KEY = ["source_file", "split_start"]
_FILE_POSITION_EXPRS = (
    "_metadata.file_path AS source_file",
    "_metadata.file_block_start AS split_start",
    "monotonically_increasing_id() AS line_no",
)


@dataclass(frozen=True)
class Dialect:
    """The field separator and character encoding of an export CSV."""

    name: str
    separator: str
    encoding: str

    def decoded(self, bytes_sql: str) -> str:
        """Return SQL that decodes bytes to text. Invalid UTF-8 is replaced with U+FFFD instead of failing the job."""
        if self.encoding == "UTF-8":
            return f"make_valid_utf8(string({bytes_sql}))"
        return f"decode({bytes_sql}, '{self.encoding}')"


SEMICOLON_LATIN1 = Dialect("semicolon_latin1", ";", "ISO-8859-1")
COMMA_UTF8 = Dialect("comma_utf8", ",", "UTF-8")


def read_source_csv(
    spark: SparkSession, path: str, quoted_line_breaks: bool = True
) -> DataFrame:
    """Read export files as raw readings: `CSV_ORDER` plus the text columns, with missing-value markers set to null.

    The dialect is detected from the header, because the wrong dialect silently yields a single column. Every file must
    have the same header. All fields are read as strings to preserve leading zeros and malformed numbers. `row_no`
    comes from the export if it has that column, and otherwise increases monotonically within each file split.

    An initial scan checks for quoted line breaks. Pass `quoted_line_breaks=False` to skip it if the files have none.
    """
    required = set(SOURCE_HEADERS.values())
    for dialect in (SEMICOLON_LATIN1, COMMA_UTF8):
        schema = _create_csv_reader(spark, dialect).csv(path).schema
        if not required.isdisjoint(schema.names):
            break
    require_columns(schema.names, required, f"the header of {path}")

    lines = _read_lines_with_quote_state(spark, path, dialect)
    splits = staged(_group_splits(lines)) if quoted_line_breaks else None
    if splits is None or splits.filter("has_line_break").isEmpty():
        parsed = (
            _create_csv_reader(spark, dialect)
            .schema(schema)
            .option("enforceSchema", "false")
            .csv(path)
        )
        records = parsed.selectExpr(*_FILE_POSITION_EXPRS, "struct(*) AS fields")
    else:
        records = _parse_multiline_records(lines, splits, schema, dialect)
    renamed = records.selectExpr(
        *_SPLIT_KEY,
        (
            "CAST(fields.row_no AS bigint) AS row_no"
            if "row_no" in schema.names
            else "line_no AS row_no"
        ),
        *(f"fields.`{header}` AS {name}" for name, header in SOURCE_HEADERS.items()),
    )
    return renamed.withColumns({name: null_if_missing(name) for name in RAW_COLUMNS})


def _create_csv_reader(spark: SparkSession, dialect: Dialect) -> DataFrameReader:
    return spark.read.options(
        **LOSSLESS_CSV_OPTIONS, sep=dialect.separator, encoding=dialect.encoding
    )


def _read_lines_with_quote_state(
    spark: SparkSession, path: str, dialect: Dialect
) -> DataFrame:
    """Read each line with its quote state transition (1 = inside quotes, 0 = outside).

    `fixed` is the end state if that is independent of the start state. Otherwise the state toggles `n_flips` times.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        *_FILE_POSITION_EXPRS, f"{dialect.decoded('binary(value)')} AS line"
    )
    opens_sql, stays_open_sql = (
        delimited.ends_in_quotes("line", dialect.separator, in_quotes)
        for in_quotes in (False, True)
    )
    return lines.selectExpr(
        "*", f"{opens_sql} AS opens", f"{stays_open_sql} AS stays_open"
    ).selectExpr(
        "*",
        "IF(opens = stays_open, int(opens), NULL) AS fixed",
        "int(opens AND NOT stays_open) AS n_flips",
    )


def _group_splits(lines: DataFrame) -> DataFrame:
    """Assign each split a group key, `stretch`: the offset of the last split up to it that starts outside quotes."""
    transitions = aggregate_by(
        lines,
        _SPLIT_KEY,
        has_line_break=r"bool_or(opens OR instr(line, '\r') BETWEEN 1 AND length(line) - 1)",
        last_fixed="max(struct(line_no, fixed)) FILTER (WHERE fixed IS NOT NULL)",
        flips="collect_list(line_no) FILTER (WHERE n_flips = 1)",
    ).selectExpr(
        "*",
        "last_fixed.fixed",
        "size(filter(flips, at -> at > nvl(last_fixed.line_no, -1))) AS n_flips",
    )
    file_window = "OVER (PARTITION BY source_file ORDER BY split_start)"
    group_start_sql = (
        f"max(IF(begins_record, split_start, NULL)) {file_window} AS stretch"
    )
    return _with_record_starts(transitions, file_window).selectExpr(
        *_SPLIT_KEY, "has_line_break", group_start_sql
    )


def _with_record_starts(transitions: DataFrame, window: str) -> DataFrame:
    """Add `begins_record` to consecutive lines or splits in `window`, assuming the first starts outside quotes."""
    cumulative = transitions.selectExpr("*", f"sum(n_flips) {window} AS all_flips")
    state_sql = (
        f"(nvl(last(fixed + n_flips - all_flips, true) {window}, 0) + all_flips) % 2"
    )
    return cumulative.selectExpr("*", f"{state_sql} AS state").selectExpr(
        "*", f"lag(state, 1, 0) {window} = 0 AS begins_record"
    )


def _parse_multiline_records(
    lines: DataFrame, splits: DataFrame, schema: StructType, dialect: Dialect
) -> DataFrame:
    """Reassemble lines into records and parse them into `fields`, with a single shuffle by split group."""
    group_window = (
        "OVER (PARTITION BY source_file, stretch ORDER BY split_start, line_no)"
    )
    flagged_lines = _with_record_starts(
        lookup_join(lines, splits, _SPLIT_KEY), group_window
    )
    record_sql = r"array_join(sort_array(collect_list(struct(split_start, line_no, line))).line, '\n')"
    records = aggregate_by(
        flagged_lines.selectExpr(
            "*", f"count_if(begins_record) {group_window} AS record_no"
        ),
        ["source_file", "stretch", "record_no"],
        record=rf"regexp_replace({record_sql}, '\r\\z', '')",
    )
    fields = F.from_csv(
        "record",
        F.lit(schema.toDDL()),
        {**LOSSLESS_CSV_OPTIONS, "sep": dialect.separator},
    )
    header_values = F.array(*(fields[header] for header in SOURCE_HEADERS.values()))
    error_message = F.concat(
        F.lit("the header differs from that of the other files in "), "source_file"
    )
    is_data = (
        F.when(F.expr("stretch > 0 OR record_no > 1"), F.expr("trim(record) <> ''"))
        .when(header_values.eqNullSafe(F.lit(list(SOURCE_HEADERS.values()))), False)
        .otherwise(F.raise_error(error_message))
    )
    position_cols = (
        "source_file",
        F.col("stretch").alias("split_start"),
        F.col("record_no").alias("line_no"),
    )
    return records.filter(is_data).select(*position_cols, fields.alias("fields"))
