"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams, of all lengths up to `MAX_GRAM_CHARS`, that two texts
share, normalized by the geometric mean of their distinct n-gram counts. The Nyström method restricts the regression to
the span of a few landmark texts, so training only needs partial sums that tasks can compute independently. Languages
are fitted one-vs-rest.

The kernel is an inner product of binary presence vectors, so the landmark coefficients reduce to one weight per n-gram
and language. Scoring a batch of full texts is then a single matrix multiplication and needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoreledger.llm.documents import text_or_empty
from shoreledger.llm.edit_distance import code_points
from shoreledger.llm.tasks import cache_per_worker, split_batches, to_strings
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import lookup_join
from shoreledger.sources.workspace import staged

UNDETERMINED = "und"

MAX_GRAM_CHARS = 4

# Maximum number of distinct training texts per language.
TEXTS_PER_LANGUAGE = 1000
LANDMARKS_PER_LANGUAGE = 192

# Each training text is augmented with centered excerpts of these lengths so that the model handles short texts.
EXCERPT_CHARS = (12, 60)

# Cap on the total number of landmarks. With many languages, each gets fewer.
MAX_LANDMARKS = 2048
RIDGE = 0.1

# A text that scores below this threshold for every language is considered unidentified.
MIN_SCORE = 0.2

# Weights are quantized to this step so that sums are exact and scores do not depend on batching.
_WEIGHT_STEP = 2.0**-24

_HASH_BITS = 22
_CHARS_AT_ONCE = 1 << 18
_TEXTS_AT_ONCE = 64
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Trained classifier. `weights` has one row per hashed landmark n-gram in `grams` and one column per language."""

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def train(
    labelled_docs: DataFrame,
    texts_per_language: int = TEXTS_PER_LANGUAGE,
    landmarks_per_language: int = LANDMARKS_PER_LANGUAGE,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, sampling at most `texts_per_language` full texts per language.

    Sampling is based on text hashes, so row order and duplicates have no effect. Rows with no label or no letters are
    ignored; if none remain, an empty model is returned.
    """
    sample, languages = _sample_by_language(labelled_docs, texts_per_language)
    if not languages:
        return LanguageModel([], np.empty(0, np.int32), np.empty((0, 0)))
    landmark_table = sample.filter(
        F.col("place") < min(landmarks_per_language, MAX_LANDMARKS // len(languages))
    ).toArrow()
    landmarks = _to_ngram_arrays(
        landmark_table.sort_by([("lang", "ascending"), ("place", "ascending")])["grams"]
    )
    vocabulary = np.unique(np.concatenate(landmarks))
    landmark_features = [
        np.searchsorted(vocabulary, landmark).astype(np.int32) for landmark in landmarks
    ]

    kernel_matrix = _LandmarkKernel((vocabulary, landmark_features)).of(landmarks)
    kernel_products, label_sums = _normal_equations(
        sample, languages, vocabulary, landmark_features
    )
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix)
    whitening = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )
    covariance = whitening.T @ kernel_products @ whitening + ridge * np.eye(
        whitening.shape[1]
    )
    coefficients = whitening @ np.linalg.solve(covariance, whitening.T @ label_sums)

    weights = np.zeros((len(vocabulary), len(languages)))
    for feature_indices, coefficient in zip(landmark_features, coefficients):
        weights[feature_indices] += coefficient / np.sqrt(len(feature_indices))
    return LanguageModel(
        languages, vocabulary, np.round(weights / _WEIGHT_STEP) * _WEIGHT_STEP
    )


def prediction(spark: SparkSession, model: LanguageModel) -> Column:
    """Return a struct of the top-scoring `lang` for the `text` column and its `score`, clipped to [0, 1].

    The result is `und` with a score of zero if the text is null or has no letters, or if the model is empty.
    """
    get_index_and_weights = cache_per_worker(
        spark,
        lambda params: (_NgramIndex(params[0]), params[1]),
        (model.grams, model.weights),
    )
    labels = pa.array([*model.languages, UNDETERMINED], pa.string())

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        index, weights = get_index_and_weights()
        label_ids = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if weights.size else 0, _TEXTS_AT_ONCE):
            batch = enumerate(to_strings(texts.slice(start, _TEXTS_AT_ONCE)), start)
            if ngrams_by_row := {
                row: hash_ngrams(text)
                for row, text in batch
                if any(map(str.isalpha, text))
            }:
                presence, active_features = index.presence(list(ngrams_by_row.values()))
                outputs = (
                    presence
                    @ weights[active_features]
                    / _lengths(ngrams_by_row.values())[:, None]
                )
                label_ids[list(ngrams_by_row)], scores[list(ngrams_by_row)] = (
                    outputs.argmax(axis=1),
                    outputs.max(axis=1).clip(0, 1),
                )
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), pa.array(scores)], ["lang", "score"]
        )

    return predict(text_or_empty())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every input row, including duplicates. See `prediction`."""
    predictions = docs.select(
        "doc_id", prediction(docs.sparkSession, model).alias("prediction")
    )
    return predictions.selectExpr(
        "doc_id", "prediction.lang AS lang_pred", "prediction.score"
    )


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Drop documents that have no letters or score below `min_score`. With an empty model, only check for letters."""
    if not model.languages:
        return docs.filter(_has_letter())
    prediction_col = prediction(docs.sparkSession, model)
    return docs.filter(
        (prediction_col["lang"] != UNDETERMINED)
        & (prediction_col["score"] >= min_score)
    )


def hash_ngrams(text: str) -> np.ndarray:
    """Return the sorted distinct n-gram hashes of the lowercased text, with a space marking each line boundary."""
    padded = f" {text.lower()} ".replace("\n", " ")
    ngrams = np.empty(0, np.uint32)
    for start in range(0, len(padded), _CHARS_AT_ONCE):
        codes = code_points(padded[start : start + _CHARS_AT_ONCE + MAX_GRAM_CHARS - 1])
        hashes = np.zeros(len(codes) + 1, np.uint32)
        hash_arrays = [ngrams]
        for offset in range(min(MAX_GRAM_CHARS, len(codes))):
            hashes = (hashes[:-1] ^ codes[offset:]) * np.uint32(0x9E3779B1)
            hash_arrays.append(hashes >> np.uint32(32 - _HASH_BITS))
        ngrams = np.sort(np.concatenate(hash_arrays))
        ngrams = np.compress(np.append(True, ngrams[1:] != ngrams[:-1]), ngrams)
    return ngrams.view(np.int32)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_by_language(
    labelled_docs: DataFrame, texts_per_language: int
) -> tuple[DataFrame, list[str]]:
    """Return a stratified sample (`lang`, zero-based `place` within the language, `grams`) and the sorted languages."""
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter())
    valid_docs = valid_docs.select(
        F.col("lang").cast("string"),
        "text",
        (F.xxhash64("text") / 2.0**64 + 0.5).alias("lot"),
    )
    # Filter out most texts map-side so that only slightly more than needed are shuffled for ranking.
    oversample_size = 1.25 * texts_per_language + 30
    fractions = staged(
        aggregate_by(
            valid_docs,
            ["lang"],
            chance=f"{oversample_size} / approx_count_distinct(lot)",
        )
    )
    languages = sorted(row.lang for row in fractions.take(MAX_LANDMARKS + 1))
    if len(languages) > MAX_LANDMARKS:
        raise ValueError(f"lang has more than {MAX_LANDMARKS} different values")
    candidates = (
        lookup_join(valid_docs, fractions, ["lang"], "inner")
        .filter("lot < chance")
        .distinct()
    )
    ranked = candidates.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("lot", "text"))
    )
    sample = ranked.filter(F.col("rank") <= texts_per_language).repartition(
        _TRAINING_TASKS, "lot"
    )
    text_exprs = [
        "text",
        *(
            f"substr(text, greatest(length(text) - {n}, 0) DIV 2 + 1, {n})"
            for n in EXCERPT_CHARS
        ),
    ]
    examples = sample.selectExpr(
        "lang", "rank", f"posexplode(array({', '.join(text_exprs)})) AS (view, text)"
    )

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            ngrams = pa.array(
                [hash_ngrams(text) for text in to_strings(batch["text"])],
                pa.list_(pa.int32()),
            )
            yield batch.drop_columns("text").append_column("grams", ngrams)

    indexed = examples.selectExpr(
        "lang", f"(rank - 1) * {len(text_exprs)} + view AS place", "text"
    )
    return (
        staged(
            indexed.mapInArrow(
                extract_ngrams, "lang string, place int, grams array<int>"
            )
        ),
        languages,
    )


def _normal_equations(
    sample: DataFrame,
    languages: list[str],
    vocabulary: np.ndarray,
    landmark_features: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Compute K^T K and K^T Y, where K is the sample-by-landmark kernel matrix and Y holds one-hot language labels."""
    get_kernel = cache_per_worker(
        sample.sparkSession, _LandmarkKernel, (vocabulary, landmark_features)
    )
    shape = len(landmark_features), len(landmark_features) + len(languages)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            kernel = get_kernel().of(_to_ngram_arrays(batch["grams"]))
            labels = np.array(
                [
                    [label == language for language in languages]
                    for label in to_strings(batch["lang"])
                ]
            )
            sums += kernel.T @ np.hstack([kernel, labels])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partitioned = sample.repartitionById(_TRAINING_TASKS, "place").sortWithinPartitions(
        "lang", "place"
    )
    sums = sum(
        np.frombuffer(row.sums).reshape(shape)
        for row in partitioned.mapInArrow(sum_partition, "sums binary").collect()
    )
    return sums[:, : shape[0]], sums[:, shape[0] :]


def _to_ngram_arrays(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [ngrams.values.to_numpy() for ngrams in column]


def _lengths(ngram_sets: Iterable[np.ndarray]) -> np.ndarray:
    """Return the L2 norm of each presence vector."""
    return np.sqrt([len(ngrams) for ngrams in ngram_sets])


class _NgramIndex:
    """Lookup table from n-gram hash to feature index in the landmark vocabulary."""

    def __init__(self, vocabulary: np.ndarray):
        self._n_grams = len(vocabulary)
        self._place = np.full(1 << _HASH_BITS, len(vocabulary), np.int32)
        self._place[vocabulary] = np.arange(len(vocabulary))

    def presence(self, ngram_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the presence matrix for the vocabulary n-grams that occur in this batch, and their feature indices."""
        sizes = np.array([len(ngrams) for ngrams in ngram_sets])
        feature_indices = self._place.take(np.concatenate(ngram_sets)).astype(np.intp)
        is_active = np.zeros(self._n_grams + 1, bool)
        is_active[feature_indices] = is_active[-1] = True
        columns = np.cumsum(is_active) - 1
        # Out-of-vocabulary n-grams map to the last column.
        matrix = np.zeros((len(sizes), columns[-1] + 1), np.float32)
        for row, row_columns in zip(
            matrix, np.split(columns.take(feature_indices), np.cumsum(sizes)[:-1])
        ):
            row[row_columns] = 1
        return matrix[:, :-1], np.flatnonzero(is_active[:-1])


class _LandmarkKernel:
    """Kernel between input texts and the landmarks, built from the vocabulary and each landmark's feature indices."""

    def __init__(self, landmarks: tuple[np.ndarray, list[np.ndarray]]):
        vocabulary, landmark_features = landmarks
        self._index = _NgramIndex(vocabulary)
        self._lengths = _lengths(landmark_features)
        self._bits = np.zeros(
            (len(vocabulary), (len(landmark_features) + 7) // 8), np.uint8
        )
        for landmark_index, feature_indices in enumerate(landmark_features):
            self._bits[feature_indices, landmark_index // 8] |= (
                0x80 >> landmark_index % 8
            )

    def of(self, ngram_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the kernel matrix, with one row per text and one column per landmark."""
        blocks, remaining = [], iter(ngram_sets)
        while batch := list(islice(remaining, _TEXTS_AT_ONCE)):
            presence, active_features = self._index.presence(batch)
            # Unpack 128 landmarks at a time to bound memory usage regardless of the landmark count.
            chunks = np.split(
                self._bits[active_features], range(16, self._bits.shape[1], 16), axis=1
            )
            blocks.append(
                np.hstack(
                    [
                        presence @ np.unpackbits(bits, axis=1).astype(np.float32)
                        for bits in chunks
                    ]
                )
            )
        return np.vstack(blocks)[:, : len(self._lengths)] / np.outer(
            _lengths(ngram_sets), self._lengths
        )
