"""Tests for the models: classifier fallback, forecast data leakage and theme extraction."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoreledger.models import forecast, report_types, themes
from shoreledger.sources.schemas import (
    COMMUNITY_REPORTS,
    FACILITIES,
    FACILITY_EVENTS,
    PUBLISHED_READINGS,
)
from shoreledger.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import make_df

METAL_LEVEL_COLUMNS = ["copper_level", "lead_level", "zinc_level", "arsenic_level"]

REPORTS_TO_CLASSIFY_SQL = r"""
SELECT report_id, known_type
FROM (
    SELECT *, lower(trim(report_type, ' ')) AS tidied,
           if(tidied IN ('smell', 'fishkill', 'color', 'oil', 'smoke', 'health', 'other'), tidied, NULL) AS known_type
    FROM community_reports
)
WHERE regexp_matches(notes, '[^\s\v]') AND (known_type IS NULL OR (created_at < '2026-01-01 00:00:00+00') IS NOT TRUE)
"""

READINGS_TO_FORECAST_SQL = """
SELECT reading_id, measured, arg_max(measured, sample_date) FILTER (is_past) OVER series AS last_known
FROM (SELECT *, sample_date < '2024-01-01' AS is_past FROM published_readings)
WHERE isfinite(measured) AND measured > 0 AND unit <> 'CONFLICT'
WINDOW series AS (PARTITION BY water_body, station, matrix, analyte, unit)
QUALIFY NOT is_past AND count(*) FILTER (is_past) OVER series >= 3
"""

METAL_PROFILES_SQL = """
SELECT water_body, station, geomean(if(analyte = 'Cobre', measured, NULL)) AS copper_level,
       geomean(if(analyte = 'Plomo', measured, NULL)) AS lead_level,
       geomean(if(analyte = 'Zinc', measured, NULL)) AS zinc_level,
       geomean(if(analyte = 'Arsénico', measured, NULL)) AS arsenic_level
FROM published_readings WHERE matrix = 'SEDIMENTO' AND unit = 'mg/kg' AND isfinite(measured) AND measured > 0
GROUP BY water_body, station HAVING copper_level + lead_level + zinc_level + arsenic_level IS NOT NULL
"""

INSPECTION_RECORDS_SQL = """
SELECT facility_id, count(*) FILTER (section_label = 'Procedimientos Sancionatorios') > 0 AS is_sanctioned,
       count(DISTINCT nullif(case_ref, '')) FILTER (section_label = 'Fiscalizaciones') AS n_inspections,
       count(DISTINCT nullif(case_ref, '')) FILTER (section_label = 'Medidas Provisionales') AS n_measures
FROM facilities LEFT JOIN facility_events USING (facility_id) GROUP BY facility_id
"""


@pytest.fixture
def large_tables(data_dir) -> str:
    """Return the path to a dataset large enough for meaningful accuracy metrics."""
    return str(data_dir / "sf0.1")


def test_predicts_fallback_type_without_labeled_examples(spark):
    reports = report_types.filter_reports_with_notes(
        make_df(spark, COMMUNITY_REPORTS, [dict(report_id="a", notes="Olor a gas")])
    )
    assert (
        report_types.predict_report_types(report_types.train(reports), reports)
        .first()
        .predicted_type
        == "other"
    )


def test_future_values_do_not_leak_into_forecast(spark, awkward_tables):
    cutoff = date(2024, 1, 1)
    published_df = read_table(spark, awkward_tables, PUBLISHED_READINGS)
    inflated_df = published_df.withColumn(
        "measured", F.expr(f"measured * IF(sample_date < '{cutoff}', 1, 50)")
    )
    assert_same_rows(
        forecast.fit(inflated_df, cutoff), forecast.fit(published_df, cutoff)
    )


def test_themes_are_full_phrases_with_coverage_from_report_types(spark):
    # The notes are synthetic.
    notes = dict(
        smell="Olor a huevo",
        oil="Mancha aceitosa",
        smoke="Humo negro",
        other="Redes abandonadas",
    )
    rows = [
        dict(
            report_id=f"{report_type}{i}", report_type=report_type, notes=note + suffix
        )
        for report_type, note in notes.items()
        for i, suffix in enumerate(
            [
                "",
                f". Visto{report_type}",
                ", CAMIÓN sin patente",
                " y camion sin patente",
            ]
        )
    ]
    actual = collect_rows(
        themes.extract_note_themes(
            make_df(spark, COMMUNITY_REPORTS, [*rows, dict(report_id="blank")])
        )
    )
    assert {row["theme"]: (row["n_reports"], row["coverage"]) for row in actual} == {
        "olor a huevo": (4, "covered"),
        "mancha aceitosa": (4, "covered"),
        "humo negro": (4, "covered"),
        "redes abandonadas": (4, "filed_as_other"),
        "camion sin patente": (8, "across_types"),
    }


def test_long_phrase_is_single_theme_even_within_longer_phrase(spark):
    phrase = "tubo roto vierte agua negra junto al muelle viejo"
    notes = [f"aviso{n} de {phrase} en sector{n}" for n in range(5)] + [
        f"{phrase} cada noche sin falta"
    ] * 3
    rows = [dict(report_id=str(i), notes=note) for i, note in enumerate(notes)]
    themes_df = themes.extract_note_themes(
        make_df(spark, COMMUNITY_REPORTS, rows)
    ).select("theme", "n_reports")
    assert dict(themes_df.collect()) == {phrase: 8, f"{phrase} cada noche sin falta": 3}


@pytest.mark.parametrize(
    "longer", ["{0} espuma muy espesa {1}", "{0} aceite {1}s luego {1}"]
)
def test_phrases_sharing_only_prefix_and_suffix_are_separate_themes(spark, longer):
    # The notes are synthetic.
    prefix_and_suffix = (
        "vecinos del sector norte denunciamos hoy",
        "junto al muelle viejo cada noche",
    )
    notes = [
        "{0} aceite {1}".format(*prefix_and_suffix),
        longer.format(*prefix_and_suffix),
    ]
    rows = [dict(report_id=str(i), notes=note) for i, note in enumerate(notes * 3)]
    actual = dict(
        themes.extract_note_themes(make_df(spark, COMMUNITY_REPORTS, rows))
        .select("theme", "n_reports")
        .collect()
    )
    assert {theme for theme, n_reports in actual.items() if n_reports == 3} == set(
        notes
    )


def test_rare_theme_is_detected_in_large_corpus(spark):
    reports = spark.range(100_050).selectExpr(
        "string(id) AS report_id",
        "IF(id < 50, 'tubo roto', concat('agua n', id)) AS notes",
        "'other' AS report_type",
        "timestamp(NULL) AS happened_at",
        "timestamp(NULL) AS created_at",
    )
    assert themes.extract_note_themes(reports).select(
        "theme", "n_reports"
    ).collect() == [("tubo roto", 50)]


def test_long_note_is_not_truncated(spark):
    rows = [
        dict(
            report_id=letter,
            notes=" ".join(f"{letter}{i}" for i in range(40_000)) + " tubo roto",
        )
        for letter in "xyz"
    ]
    themes_df = themes.extract_note_themes(make_df(spark, COMMUNITY_REPORTS, rows))
    assert themes_df.select("theme", "n_reports").collect() == [("tubo roto", 3)]
