"""Test multi-pattern search and benchmark overlap detection against brute-force matching."""

import re
from random import Random

import pytest

from shoreledger.llm.decontamination import PART_BYTES, drop_contaminated, find_overlaps
from shoreledger.llm.wu_manber import PatternSet
from tests.llm.support import sorted_rows, make_documents_df, prose, table


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(text: str | None, items: list[tuple]) -> tuple:
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        width = min(10, len(item))
        ngrams = {
            tuple(item[pos : pos + width]) for pos in range(len(item) - width + 1)
        } - {()}
        for pos in range(len(words)):
            if tuple(words[pos : pos + width]) in ngrams:
                matched_positions.update(range(pos, pos + width))
                matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def make_benchmark_df(spark, items):
    return table(spark, items, item_id="int64", text="string")


@pytest.mark.parametrize("lengths", [(1, 4), (2, 40), (8, 9), (24, 30), (70, 90)])
@pytest.mark.parametrize("n_bytes", [0, 5, 3000])
def test_finds_all_pattern_occurrences(lengths, n_bytes):
    rng = Random(n_bytes)
    source = bytes(rng.choices(b"ab\0", [20, 2, 1], k=500))
    spans = [
        (start, start + rng.randint(*lengths)) for start in rng.sample(range(400), 25)
    ]
    text = b"".join(source[pos : pos + 120] for pos in rng.choices(range(400), k=30))[
        :n_bytes
    ]
    actual = [
        pair
        for batch in PatternSet(source, *zip(*spans)).occurrences(text)
        for pair in zip(*batch)
    ]
    expected = [
        (pos, n)
        for pos in range(n_bytes)
        for n, (start, end) in enumerate(spans)
        if text.startswith(source[start:end], pos)
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    "part_bytes", [PART_BYTES, 300], ids=["one part", "several parts"]
)
def test_overlaps_match_brute_force(spark, part_bytes):
    words_a = prose(1, 30, "bb").split()
    words_b = prose(2, 25, "cc").split()
    items = [
        (2, " ".join(words_a)),
        (10, " ".join(words_a[5:20])),
        (3, ", ".join(words_b)),
        (3, ", ".join(words_b)),
        (4, "Zoë x_y"),
    ]
    items += [(5, None), (6, "?!"), (None, "no name"), (7, "la " * 15), (8, "q")]
    texts = [
        " ".join(words_a[:9]),
        " ".join(words_a[:10]),
        "x" + " ".join(words_a[:10]),
        " ".join(words_a[:10]) + "x",
        " ".join(words_a[:5]),
        " ".join(words_a[5:10]),
        "\n--".join(words_a[4:18] + ["gap"] + words_b[-10:]).replace("a", "A"),
        "ZOë X-Y",
        "ZOË x y",
        "no name",
        "la " * 9,
        "la " * 500,
        "Q",
        None,
        "",
        " .",
        prose(3, 60_000) + " " + " ".join(words_b),
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[6])]
    overlaps_df = find_overlaps(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        part_bytes=part_bytes,
    )
    assert sorted_rows(overlaps_df.drop("document")) == sorted_rows(
        (doc_id, *brute_force_matches(text, items)) for doc_id, text in rows
    )


def test_keeps_clean_documents_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a leaked answer"),
            (1, "clean"),
            (2, None),
            (2, None),
            (None, "Leaked answer!"),
        ],
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, "leaked answer")])
    )
    assert (clean_df.columns, sorted_rows(clean_df, "doc_id", "text")) == (
        docs_df.columns,
        [(1, "clean"), (2, None), (2, None)],
    )
    assert drop_contaminated(docs_df, make_benchmark_df(spark, [])).count() == 5
