"""Tests that approximate aggregates and samples stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from shoreledger.operators.sampling import stratified_sample
from shoreledger.queries import readings
from shoreledger.queries.statements import with_dependencies
from shoreledger.sources.schemas import RAW_READINGS
from shoreledger.sources.tables import read_table
from tests.by_hand.common import group_by, select_columns
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import load, run_sql

SORTED_VALUES_SQL = with_dependencies(
    """-- uses: readings_typed
SELECT matrix, analyte, unit, list(measured ORDER BY measured) AS ascending FROM readings_typed
WHERE matrix IS NOT NULL AND analyte IS NOT NULL AND unit IS NOT NULL AND measured IS NOT NULL GROUP BY ALL"""
)

EXACT_COVERAGE_SQL = with_dependencies("""-- uses: readings_typed
SELECT analyte, coalesce(year(sample_date)::VARCHAR, 'all') AS time_span, count(*) AS n_rows,
       count(DISTINCT station) AS est_stations, count(DISTINCT (station, sample_date)) AS est_visits
FROM readings_typed WHERE analyte IS NOT NULL AND station IS NOT NULL AND sample_date IS NOT NULL
GROUP BY analyte, ROLLUP (year(sample_date))""")


def pair_by_key(
    actual: list[dict], expected: list[dict], *key_columns: str
) -> list[tuple[dict, dict]]:
    expected_by_key = group_by(expected, *key_columns)
    assert sorted(expected_by_key) == sorted(
        tuple(row[name] for name in key_columns) for row in actual
    )
    return [
        (row, expected_by_key[key][0])
        for key, (row,) in group_by(actual, *key_columns).items()
    ]


def test_approx_quantiles_are_within_rank_error(spark, tables):
    actual = collect_rows(readings.approx_value_quantiles(spark, tables))
    for row, exact in pair_by_key(
        actual, run_sql(SORTED_VALUES_SQL, tables), "matrix", "analyte", "unit"
    ):
        values = exact["ascending"]
        assert (row["n_values"], row["least_value"], row["greatest_value"]) == (
            len(values),
            values[0],
            values[-1],
        )
        assert row["p05"] <= row["p50"] <= row["p95"] <= row["p99"]
        for name, quantile in dict(p05=0.05, p50=0.5, p95=0.95, p99=0.99).items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1
                for rank in ranks
            )


def test_coverage_estimates_are_within_tolerance(spark, tables):
    actual = collect_rows(readings.approx_station_coverage(spark, tables))
    for row, exact in pair_by_key(
        actual, run_sql(EXACT_COVERAGE_SQL, tables), "analyte", "time_span"
    ):
        assert row["n_rows"] == exact["n_rows"]
        for name in ("est_stations", "est_visits"):
            assert row[name] == pytest.approx(exact[name], rel=0.05, abs=2)


def test_review_sample_draws_ten_percent_per_water_body(spark, tables, tmp_path):
    sampled = collect_rows(
        readings.readings_review_sample(spark, tables, str(tmp_path))
    )
    raw = {row["row_no"]: row for row in load(tables, RAW_READINGS)}
    population_sql = with_dependencies(
        "-- uses: readings_typed\nFROM readings_typed WHERE water_body IS NOT NULL"
    )
    strata = group_by(run_sql(population_sql, tables), "water_body")
    sampled_strata = group_by(sampled, "water_body")

    assert sampled_strata.keys() == strata.keys()
    for water_body, rows in sampled_strata.items():
        assert sorted(row["draw_no"] for row in rows) == list(
            range(1, (len(strata[water_body]) + 9) // 10 + 1)
        )
        assert {row["n_in_body"] for row in rows} == {len(strata[water_body])}
    columns = ("water_body", "station", "value_text")
    assert all(
        select_columns(row, *columns) == select_columns(raw[row["row_no"]], *columns)
        for row in sampled
    )
    sampled_row_nos = {row["row_no"] for row in sampled}
    assert_same_rows(
        read_table(spark, str(tmp_path), RAW_READINGS),
        [raw[row_no] for row_no in sampled_row_nos],
    )


@pytest.mark.usefixtures("many_tasks")
def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    population_df = spark.range(20_000).selectExpr("id", "'one' AS body")

    def draw_sample(df, seed: int) -> dict[int, int]:
        return dict(
            stratified_sample(df, ["body"], "id", 10, seed)
            .select("draw_no", "id")
            .collect()
        )

    sample = draw_sample(population_df, seed=1)
    assert (
        sample
        == draw_sample(population_df.repartition(3), seed=1)
        != draw_sample(population_df, seed=2)
    )
    assert sum(row_id < 10_000 for row_id in sample.values()) / len(
        sample
    ) == pytest.approx(0.5, abs=0.05)
