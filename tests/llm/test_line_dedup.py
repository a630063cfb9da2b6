"""Test the edit-distance join against brute-force pairwise Levenshtein distance."""

import time
from random import Random

import pytest

from shoreledger.llm import line_dedup
from shoreledger.llm.edit_distance import code_points, is_within_edit_distance
from shoreledger.llm.line_dedup import SLICE_BYTES, dedup_lines, cluster_lines
from tests.by_hand.common import connected_components
from tests.llm.support import (
    sorted_rows,
    make_documents_df,
    apply_random_edits,
    levenshtein,
    prose,
)


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3, 5])
def test_banded_edit_distance_matches_full_levenshtein(max_edits):
    rng = Random(max_edits)
    for _ in range(3000):
        original = "".join(
            rng.choices("abé😷"[: rng.randint(1, 4)], k=rng.randrange(18))
        )
        edited = apply_random_edits(original, rng.randint(0, 2 * max_edits + 2), rng)
        expected = levenshtein(original, edited) <= max_edits
        assert (
            is_within_edit_distance(
                code_points(original), code_points(edited), max_edits
            )
            == expected
        ), (original, edited)


@pytest.mark.parametrize(
    ("max_edits", "slice_bytes"), [(1, SLICE_BYTES), (2, 6000), (3, SLICE_BYTES)]
)
def test_clusters_match_brute_force(spark, without_broadcasts, max_edits, slice_bytes):
    rng = Random(max_edits)
    # Most lines form isolated pairs, so a transitive match through a third line cannot hide a missed match.
    base_lines = [
        "".join(rng.choices("abcdé😷", k=rng.randint(9, 17))) for _ in range(130)
    ]
    lines = (
        base_lines
        + [apply_random_edits(line, max_edits + 1, rng) for line in base_lines]
        + [f"same start {n * 7919:06}" for n in range(30)]
    )

    def is_match(i: int, j: int) -> bool:
        shorter, longer = sorted([lines[i], lines[j]], key=len)
        allowed_edits = min(max_edits, len(longer) * max_edits // 10)
        return (
            len(longer) - len(shorter) <= allowed_edits
            and levenshtein(shorter, longer) <= allowed_edits
        )

    clustered_df = cluster_lines(
        make_documents_df(spark, enumerate(lines)), max_edits, 10, slice_bytes
    ).select("document.doc_id", "component")
    clusters = (
        clustered_df.groupBy("component").agg({"doc_id": "collect_list"}).collect()
    )
    assert sorted(sorted(row[1]) for row in clusters) == sorted(
        map(sorted, connected_components(range(len(lines)), is_match))
    )


@pytest.mark.parametrize("slice_bytes", [SLICE_BYTES, 20_000])
def test_short_line_edit_threshold_is_one_tenth_of_longer_length(spark, slice_bytes):
    rng = Random(7)
    base_lines = [
        "".join(rng.choices("abcdé😷", k=n_chars))
        for n_chars in range(7, 23)
        for _ in range(8)
    ]
    lines = (
        base_lines
        + [apply_random_edits(line, 2, rng) for line in base_lines]
        + [f"same start {n * 7919:06}" for n in range(60)]
    )
    lines += [
        "same start 00000x",
        "same start 0079xx",
        "Are is anwh reenen.",
        "Are, is anwh reenen.",
    ]
    for letter, lengths in zip(
        "stuvwx", [(8, 9), (9, 10), (17, 19), (18, 20), (19, 21), (18, 21)]
    ):
        lines += [letter * n_chars for n_chars in lengths]

    def is_match(i: int, j: int) -> bool:
        shorter, longer = sorted([lines[i], lines[j]], key=len)
        return len(longer) - len(shorter) <= 2 and levenshtein(shorter, longer) <= min(
            2, len(longer) // 10
        )

    clustered_df = cluster_lines(
        make_documents_df(spark, enumerate(lines)), slice_bytes=slice_bytes
    )
    members_df = (
        clustered_df.select("document.doc_id", "component")
        .groupBy("component")
        .agg({"doc_id": "collect_list"})
    )
    assert sorted(sorted(row[1]) for row in members_df.collect()) == sorted(
        map(sorted, connected_components(range(len(lines)), is_match))
    )


def test_rebuckets_templated_lines_without_losing_matches(spark, monkeypatch):
    rng, bucket_dfs = Random(5), []
    names = [
        "".join(rng.choices("abcdefghijé😷", k=rng.randint(9, 12))) for _ in range(110)
    ]
    names = sorted(
        {
            *names,
            *(apply_random_edits(name, 3, rng) for name in names),
            "",
            "a",
            "bb",
            "bbcd",
        }
    )
    original_fn = line_dedup.links_within_buckets
    monkeypatch.setattr(
        line_dedup,
        "links_within_buckets",
        lambda df, *args: bucket_dfs.append(df) or original_fn(df, *args),
    )

    lines = [
        f"This message was posted on the board by {name} and is shown to members of the board only."
        for name in names
    ]
    clustered_df = cluster_lines(
        make_documents_df(spark, enumerate(lines)), slice_bytes=50_000
    ).select("document.doc_id", "component")
    clusters = (
        clustered_df.groupBy("component").agg({"doc_id": "collect_list"}).collect()
    )
    expected = connected_components(
        range(len(names)), lambda i, j: levenshtein(names[i], names[j]) <= 2
    )
    assert sorted(sorted(row[1]) for row in clusters) == sorted(map(sorted, expected))
    assert bucket_dfs[0].groupBy("bucket").count().filter("count > 20").isEmpty()


def test_keeps_only_first_line_per_cluster(spark):
    notice = "All rights reserved by the authors."
    long_line = prose(0, 20_000)
    direct_match = notice.replace("rights", "right").replace("the", "tho")
    transitive_match = "All right reserved by tho authors"
    texts = {
        3: f"{direct_match}\nYes.\n\n{long_line}\n \n",
        2: f"Own\n{notice}\n\n{notice}",
        4: f"Yes!\nYes.\n{transitive_match}\nX{long_line[:-1]}\n\nXYZW{long_line[:-1]}",
        5: notice,
        6: "",
        7: None,
        None: "Own\nNew",
    }
    hot_key_rows = [(n, "Own") for n in range(10, 60)]
    actual = dedup_lines(
        make_documents_df(spark, [*texts.items(), (5, notice), *hot_key_rows])
    ).collect()
    assert sorted_rows(
        (*row[:3], list(map(tuple, row.removed))) for row in actual
    ) == sorted_rows(
        [
            (2, f"Own\n{notice}\n", 4, [(3, 2, 1)]),
            (3, f"Yes.\n\n{long_line}\n \n", 6, [(0, 2, 1)]),
            (4, f"Yes!\n\nXYZW{long_line[:-1]}", 6, [(1, 3, 1), (2, 2, 1), (3, 3, 3)]),
            *[(5, "", 1, [(0, 2, 1)])] * 2,
            (6, "", 1, []),
            (7, None, 0, []),
            (None, "New", 2, [(0, 2, 0)]),
            *((n, "", 1, [(0, 2, 0)]) for n, _ in hot_key_rows),
        ]
    )


def test_per_line_cost_is_independent_of_document_length(spark):
    def measure_seconds(n_spaces: int) -> float:
        docs_df = make_documents_df(spark, [(1, "Again\n" * 10_000 + " " * n_spaces)])
        start = time.perf_counter()
        assert cluster_lines(docs_df.repartition(1)).count() == 10_000
        return time.perf_counter() - start

    baseline_seconds = measure_seconds(0)
    assert measure_seconds(20_000_000) < baseline_seconds + 10
