"""Queries that check published readings against their legal limits."""

from pyspark.sql import DataFrame, SparkSession

from shoreledger.plans import limits
from shoreledger.queries.inputs import resolve_output_folder
from shoreledger.sources.schemas import (
    FACILITIES,
    FACILITY_EVENTS,
    PUBLISHED_READINGS,
    QUALITY_LIMITS,
)
from shoreledger.sources.sinks import write_parquet
from shoreledger.sources.tables import read_table


def reading_limit_exceedances(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write every reading with its limit and check result, and return each station's exceedance periods."""
    checked_df = _load_checked_readings(spark, tables).selectExpr(
        "*", "exceeds IS NOT NULL AS is_judged"
    )
    return limits.find_exceedance_periods(
        write_parquet(
            checked_df,
            resolve_output_folder(spark, output, "limits") / "judged_readings",
        )
    )


def exceedance_enforcement_followup(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether the nearest facility faced a sanction or interim measure following each exceedance."""
    input_dfs = (
        read_table(spark, tables, spec)
        for spec in (PUBLISHED_READINGS, FACILITIES, FACILITY_EVENTS)
    )
    return limits.find_enforcement_followups(
        limits.find_exceedance_periods(_load_checked_readings(spark, tables)),
        *input_dfs
    )


def water_quality_index(spark: SparkSession, tables: str) -> DataFrame:
    """Grade each water body, matrix and year by the scope, frequency and magnitude of its limit exceedances."""
    return limits.compute_quality_index(_load_checked_readings(spark, tables))


def _load_checked_readings(spark: SparkSession, tables: str) -> DataFrame:
    return limits.check_readings_against_limits(
        *(
            read_table(spark, tables, spec)
            for spec in (PUBLISHED_READINGS, QUALITY_LIMITS)
        )
    )
