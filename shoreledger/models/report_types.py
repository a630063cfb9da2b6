"""Predict a citizen report's type from its notes, using naive Bayes over unigrams and bigrams."""

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.functions.sql import literals
from shoreledger.functions.text import fold_case_and_accents
from shoreledger.plans.reports import normalize_report_type
from shoreledger.settings import REPORT_TYPES

# Terms are hashed into this many features, so the model's size does not grow with the vocabulary.
N_FEATURES = 1 << 15

FALLBACK_TYPE = "other"

_REPORT_TYPES_SQL = f"array({literals(REPORT_TYPES)})"


def filter_reports_with_notes(reports: DataFrame) -> DataFrame:
    """Return the reports with non-blank notes, setting `known_type` for those with a valid report type."""
    return reports.filter(F.col("notes").rlike(r"\S")).withColumn(
        "known_type", normalize_report_type()
    )


def train(reports: DataFrame) -> NaiveBayesModel | None:
    """Train on the rows from `filter_reports_with_notes` that have a `known_type`. Return None if there are none."""
    examples = reports.dropna(subset="known_type").selectExpr(
        "notes", f"array_position({_REPORT_TYPES_SQL}, known_type) - 1 AS label"
    )
    if examples.isEmpty():
        return None
    # One empty note per type smooths the priors and ensures the model includes types absent from the training data.
    smoothing_rows = reports.sparkSession.range(
        len(REPORT_TYPES), numPartitions=1
    ).selectExpr("'' AS notes", "id AS label")
    return NaiveBayes(smoothing=0.1).fit(
        _with_features(examples.unionByName(smoothing_rows))
    )


def predict_report_types(
    model: NaiveBayesModel | None, reports: DataFrame
) -> DataFrame:
    """Add `predicted_type` and `confidence` based only on the notes. Predict `FALLBACK_TYPE` if `model` is None."""
    if model is None:
        return reports.withColumns(
            {"predicted_type": F.lit(FALLBACK_TYPE), "confidence": F.lit(0.0)}
        )
    return model.transform(_with_features(reports)).select(
        *reports.columns,
        F.expr(f"{_REPORT_TYPES_SQL}[int(prediction)] AS predicted_type"),
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def _with_features(reports: DataFrame) -> DataFrame:
    # Uppercasing first also normalizes variants such as 'ß' and 'SS' to the same form.
    tokenized = reports.withColumn(
        "words",
        F.regexp_extract_all(
            fold_case_and_accents(F.upper("notes")), F.lit(r"[\p{L}\p{N}]+"), 0
        ),
    )
    bigrams_sql = "array_compact(transform(words, (word, at) -> concat(word, ' ', get(words, at + 1))))"
    with_terms = tokenized.selectExpr(
        "*", f"array_distinct(concat(words, {bigrams_sql})) AS terms"
    )
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES
    ).transform(with_terms)
