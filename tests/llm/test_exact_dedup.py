"""Test hash-index deduplication against a dictionary-based reference implementation."""

import hashlib
import re
from collections import defaultdict

import pytest

from shoreledger.llm import exact_dedup
from shoreledger.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.support import sorted_rows, make_documents_df, prose
from tests.support.plans import physical_plan

LONG_TEXT = prose(0, 200_000, "bb")
TEXTS = [
    *(prose(n % 150, 12) for n in range(200)),
    *["Hot Text", "hot text"] * 100,
    None,
    "",
    " ",
    "Émile",
    "émile",
    "ÉMILE",
    "\N{KELVIN SIGN}",
    "k",
    LONG_TEXT,
    LONG_TEXT.replace("a", "A"),
    LONG_TEXT + ".",
]


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("key_bits", [3, 63], ids=["colliding keys", "full keys"])
def test_duplicate_groups_match_reference(spark, without_broadcasts, key_bits):
    rows = [*enumerate(TEXTS, start=-5), (0, TEXTS[5])]
    groups_df = exact_duplicate_groups(
        make_documents_df(spark, rows), key_bits=key_bits
    )
    assert sorted_rows(groups_df.drop("document")) == sorted_rows(
        reference_exact_dedup(rows)
    )


def test_only_overfull_buckets_split_and_hot_key_uses_overflow_pages(spark, tmp_path):
    rows = enumerate([*map(str, range(1950)), *["hot"] * 100])
    exact_duplicate_groups(make_documents_df(spark, rows), str(tmp_path))
    directory, entries = (
        spark.read.parquet(str(tmp_path / name)).collect()
        for name in ("directory", "entries")
    )

    (depth,) = {slot.global_depth for slot in directory}
    bucket_by_slot = {slot.slot: slot.bucket for slot in directory}
    assert sorted(bucket_by_slot) == list(range(2**depth))
    assert min(slot.local_depth for slot in directory) < depth
    assert all(
        list(bucket_by_slot.values()).count(slot.bucket)
        == 2 ** (depth - slot.local_depth)
        for slot in directory
    )
    assert all(
        entry.bucket == bucket_by_slot[entry.key >> 63 - depth] for entry in entries
    )
    assert len({entry.page for entry in entries}) > 2
    assert max(entry.group_size for entry in entries) < 50


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "a"),
            (2, "A"),
            (2, "A"),
            (1, "b"),
            (None, "b"),
            (None, "c"),
            (3, None),
            (4, ""),
        ],
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted_rows(deduped_df, "doc_id", "text") == sorted_rows(
        [(2, "A"), (1, "b"), (None, "c"), (4, "")]
    )


def test_physical_plans_contain_no_python_operators(spark, monkeypatch):
    plans = []

    def capture_plans(write):
        return lambda df, *path: plans.append(physical_plan(df)) or write(df, *path)

    for name in ("staged", "written"):
        monkeypatch.setattr(
            exact_dedup, name, capture_plans(getattr(exact_dedup, name))
        )
    plans.append(
        physical_plan(
            exact_duplicate_groups(
                spark.range(9).selectExpr("id AS doc_id", "string(id % 3) AS text")
            )
        )
    )
    assert len(plans) > 4 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD", "".join(plans)
    )
