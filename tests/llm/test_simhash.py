"""Test SimHash fingerprints against a reference implementation and groups against pairwise comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
import xxhash

from shoreledger.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    compute_simhash,
    find_hamming_edges,
    near_duplicate_groups,
)
from shoreledger.operators.components import with_component
from tests.by_hand.common import connected_components
from tests.llm.support import sorted_rows, make_documents_df, prose, table


def reference_simhash(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").translate(
        dict.fromkeys(range(9, 14), " ")
    )
    words = [word for word in words.split(" ") if word]
    shingles = [words[pos : pos + 4] for pos in range(max(len(words) - 3, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t\v",
        "Uno",
        "UNO  dos\nTrÉs",
        "a b c d",
        "a b c d e",
        "a\N{NO-BREAK SPACE}b\x1cc d e f",
        "x " * 70_000,
    ],
    ids=lambda text: repr(text[:20]),
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert compute_simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_cover_all_bit_differences_within_radius(radius):
    differences = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], radius)), np.uint64
    ).view(np.int64)
    masks = covering_masks(radius)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert min(hamming_distance(mask, 0) for mask in masks) >= 32


@pytest.mark.parametrize("slice_rows", [4, 2048], ids=["sliced", "whole"])
def test_hamming_edge_components_match_brute_force(
    spark, without_broadcasts, slice_rows
):
    rng = Random(2)
    fingerprints = {rng.getrandbits(64) for _ in range(30)} | {0, 2**64 - 1}
    fingerprints |= {0xABCD << 40 | rng.getrandbits(9) for _ in range(150)}
    for _ in range(250):
        fingerprints.add(
            rng.choice(sorted(fingerprints))
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([4, 4, 5])))
        )
    signed_fingerprints = [value - 2**64 * (value >> 63) for value in fingerprints]
    fingerprints_df = table(spark, zip(signed_fingerprints), fingerprint="int64")
    components_df = with_component(
        fingerprints_df,
        "fingerprint",
        find_hamming_edges(fingerprints_df, 4, slice_rows),
    )
    groups = (
        components_df.groupBy("component")
        .agg({"fingerprint": "collect_list"})
        .collect()
    )
    assert sorted(sorted(row[1]) for row in groups) == sorted(
        map(
            sorted,
            connected_components(
                signed_fingerprints, lambda a, b: hamming_distance(a, b) <= 4
            ),
        )
    )


def test_component_id_is_min_doc_id_in_group(spark):
    long_text = prose(0, 3000)
    rows = [(n, prose(n, 60)) for n in range(10, 30)] + [
        (n, "the same hot text") for n in range(100, 160)
    ]
    rows += [
        (7, long_text),
        (-3, long_text + " more"),
        (9, long_text.upper()),
        (1, None),
        (2, ""),
        (3, " \n"),
        (3, " \n"),
        (None, long_text),
    ]
    fingerprints = {text: reference_simhash(text) for _, text in rows}
    groups = connected_components(
        rows, lambda a, b: hamming_distance(fingerprints[a[1]], fingerprints[b[1]]) <= 4
    )
    expected = [
        (n, min(m for m, _ in group if m is not None))
        for group in groups
        for n, _ in group
    ]
    assert {(7, -3), (None, -3), (3, 1)} <= set(expected)
    assert sorted_rows(
        near_duplicate_groups(make_documents_df(spark, rows)), "doc_id", "component_id"
    ) == sorted_rows(expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a, text_b, text_c = (prose(n, 2000) for n in range(3))
    docs_df = make_documents_df(
        spark,
        [
            (5, text_a),
            (4, text_a + " x"),
            (6, text_b),
            (6, text_b),
            (5, text_c),
            (None, "b"),
            (None, "B"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted_rows(deduped_df.selectExpr("doc_id", "lower(text)")) == sorted_rows(
        [(4, text_a + " x"), (6, text_b), (5, text_c), (None, "b")]
    )
