"""Test the language classifier against kernel ridge regression on n-gram sets and check held-out accuracy."""

import numpy as np
import pytest

from shoreledger.llm import language_id
from shoreledger.llm.language_id import (
    drop_unidentified,
    hash_ngrams,
    identify_languages,
    train,
)
from tests.llm.support import SYLLABLES, sorted_rows, make_documents_df, prose, table

LABELLED_ROWS = [
    (prose(n, 10 + n, lang), lang) for lang in SYLLABLES for n in range(40)
]


def make_labelled_df(spark, rows):
    return table(spark, rows, text="string", lang="string")


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, "xx"),
        ("123", "yy"),
        ("unlabelled", None),
        *[LABELLED_ROWS[0]] * 200,
    ]
    return train(
        make_labelled_df(spark, LABELLED_ROWS + edge_cases),
        texts_per_language=30,
        landmarks_per_language=24,
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(
    spark, monkeypatch
):
    monkeypatch.setattr(language_id, "EXCERPT_CHARS", ())

    def extract_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[pos : pos + n]
            for n in range(1, 5)
            for pos in range(len(text) + 3 - n)
        }

    def kernel(left: list[str], right: list[str]) -> np.ndarray:
        return np.array(
            [
                [
                    len(a & b) / (len(a) * len(b)) ** 0.5
                    for b in map(extract_ngrams, right)
                ]
                for a in map(extract_ngrams, left)
            ]
        )

    texts, langs = zip(*LABELLED_ROWS[::10])
    mixed_texts = [
        f"{prose(n, n, 'aa')} {prose(n, 9 - n, 'bb')} {prose(n, 3, 'cc')}"
        for n in range(1, 9)
    ]
    targets = np.array(
        [[lang == label for label in SYLLABLES] for lang in langs], float
    )
    expected_scores = (
        kernel(mixed_texts, texts)
        @ np.linalg.solve(kernel(texts, texts) + 0.1 * np.eye(len(texts)), targets)
    ).clip(0)

    predictions = sorted_rows(
        identify_languages(
            make_documents_df(spark, enumerate(mixed_texts)),
            train(make_labelled_df(spark, LABELLED_ROWS[::10]), ridge=0.1),
        )
    )
    assert [lang for _, lang, _ in predictions] == [
        list(SYLLABLES)[index] for index in expected_scores.argmax(axis=1)
    ]
    assert [score for *_, score in predictions] == pytest.approx(
        expected_scores.max(axis=1), abs=0.005
    )


def test_classifies_unseen_texts_of_varying_length(spark, model):
    cases = [
        (prose(f"new {n}", n, lang).title(), lang)
        for lang in SYLLABLES
        for n in [*range(3, 40), 100_000]
    ]
    predictions = (
        identify_languages(
            make_documents_df(spark, enumerate(text for text, _ in cases)), model
        )
        .sort("doc_id")
        .collect()
    )
    assert model.languages == list(SYLLABLES)
    assert [row.lang_pred for row in predictions] == [lang for _, lang in cases]
    assert all(language_id.MIN_SCORE < row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined_and_dropped(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ²Ⅷ_ 😷"),
        (None, "the thing"),
        (4, "einkeit"),
        (4, "einkeit"),
    ]
    docs_df = make_documents_df(spark, rows)
    assert sorted_rows(
        identify_languages(docs_df, model).filter("score = 0 OR lang_pred = 'und'")
    ) == [(n, "und", 0) for n in (1, 2, 3)]
    identified_df = drop_unidentified(docs_df, model)
    assert (identified_df.columns, sorted_rows(identified_df, "doc_id", "text")) == (
        docs_df.columns,
        sorted_rows(rows[3:]),
    )


def test_score_is_independent_of_other_rows_in_batch(spark, model):
    mixed_text = f"{prose(1, 30)} {prose(1, 20, 'bb')}"
    docs_df = make_documents_df(
        spark,
        [(n, mixed_text if n % 7 == 0 else prose(n, n, "cc")) for n in range(300)],
    )
    assert (
        len(
            {
                row.score
                for row in identify_languages(docs_df, model).collect()
                if row.doc_id % 7 == 0
            }
        )
        == 1
    )


def test_drops_texts_in_unknown_scripts(spark, model):
    docs_df = make_documents_df(
        spark,
        [
            (1, "Съешь же ещё этих мягких французских булок, да выпей чаю"),
            (2, "これは日本語の文章です"),
        ],
    )
    assert {
        lang for _, lang, _ in sorted_rows(identify_languages(docs_df, model))
    } <= set(SYLLABLES)
    assert drop_unidentified(docs_df, model).isEmpty()


def test_training_ignores_row_order_and_duplicates(spark, model):
    retrained = train(
        make_labelled_df(spark, LABELLED_ROWS[::-1] * 2).repartition(5),
        texts_per_language=30,
        landmarks_per_language=24,
    )
    assert np.array_equal(retrained.grams, model.grams) and np.allclose(
        retrained.weights, model.weights, atol=1e-5
    )


def test_model_without_labels_keeps_any_text_containing_a_letter(spark):
    empty_model = train(make_labelled_df(spark, [("text", None)]))
    docs_df = make_documents_df(spark, [(1, "text"), (2, "1"), (3, None)])
    assert sorted_rows(identify_languages(docs_df, empty_model)) == [
        (n, "und", 0) for n in (1, 2, 3)
    ]
    assert sorted_rows(drop_unidentified(docs_df, empty_model), "doc_id") == [(1,)]


def test_preserves_ngrams_across_chunk_boundaries(monkeypatch):
    text = "".join(map(chr, range(0x4E00, 0x4F00)))
    unchunked_hashes = hash_ngrams(text)
    monkeypatch.setattr(language_id, "_CHARS_AT_ONCE", 16)
    assert np.array_equal(hash_ngrams(text), unchunked_hashes)
