"""Test bin packing against sequential best-fit decreasing and check shard assignment invariants."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from shoreledger.llm.bins import BestFitBins
from shoreledger.llm.sharding import (
    assign_shards,
    pack_evenly,
    pack_to_capacity,
    write_shards,
)
from tests.llm.support import sorted_rows, make_documents_df, prose, table


def get_shard_sizes(spark, pack_fn, sizes: list[int], *args) -> list[int]:
    """Return sorted shard sizes, asserting that each group is assigned once and shard IDs are contiguous."""
    groups_df = table(
        spark,
        ((b"%d" % group_id, size) for group_id, size in enumerate(sizes)),
        group="binary",
        size="int64",
    )
    assignments = pack_fn(groups_df, *args).collect()
    assert sorted(int(row.group) for row in assignments) == list(range(len(sizes)))
    shard_sizes = Counter()
    for group, shard in assignments:
        shard_sizes[shard] += sizes[int(group)]
    assert sorted(shard_sizes) == list(range(len(shard_sizes)))
    return sorted(shard_sizes.values())


def sequential_shard_sizes(sizes: list[int], capacity: int) -> list[int]:
    shard_sizes = []
    for size in sorted(sizes, reverse=True):
        best_fit = max(
            (shard_size for shard_size in shard_sizes if shard_size + size <= capacity),
            default=None,
        )
        if best_fit is None:
            shard_sizes.append(size)
        else:
            shard_sizes[shard_sizes.index(best_fit)] += size
    return sorted(shard_sizes)


def test_bin_tree_lookup_matches_linear_scan():
    rng = Random(3)
    bins = BestFitBins(dict.fromkeys(range(300), 1000))
    for size in (rng.randint(1, 400) for _ in range(1700)):
        sorted_bins = sorted(
            (free_space, bin_id) for bin_id, free_space in bins.rooms.items()
        )
        assert bins.tightest(size) == next(
            (bin_id for free_space, bin_id in sorted_bins if free_space >= size), None
        )
        assert bins.rooms[bins.roomiest()] == sorted_bins[-1][0]
        bins.put(bins.tightest(size) or bins.roomiest(), size)
        assert bins._root.height <= 11


def test_large_group_packing_matches_best_fit_decreasing(spark):
    sizes = [Random(n).randint(70, 700) for n in range(120)] + [1000, 2500]
    assert get_shard_sizes(
        spark, pack_to_capacity, sizes, 1000
    ) == sequential_shard_sizes(sizes, 1000)


@pytest.mark.parametrize("largest", [60, 900], ids=["light", "mixed"])
def test_parallel_packing_respects_capacity_with_at_most_one_extra_shard(
    spark, without_broadcasts, largest
):
    sizes = [20 + int(Random(n).random() ** 4 * (largest - 20)) for n in range(1500)]
    shard_sizes = get_shard_sizes(spark, pack_to_capacity, sizes, 1000, 100)
    assert shard_sizes[-1] <= 1000
    assert len(shard_sizes) <= len(sequential_shard_sizes(sizes, 1000)) + 1


def test_isolates_oversized_group_and_balances_remaining_shards(
    spark, without_broadcasts
):
    sizes = [1 + int(Random(n).random() ** 6 * 3000) for n in range(3000)]
    *shared_sizes, dedicated_size = get_shard_sizes(
        spark, pack_evenly, [*sizes, sum(sizes) // 2], 24, 300
    )
    assert (len(shared_sizes), dedicated_size) == (23, sum(sizes) // 2)
    assert shared_sizes[-1] - shared_sizes[0] <= 0.002 * shared_sizes[0]


@pytest.mark.parametrize(
    ("n_groups", "expected"),
    [(3, [10] * 3), (25, [10] * 23 + [20]), (1000, [410] * 8 + [420] * 16)],
)
def test_distributes_equal_sized_groups_evenly(spark, n_groups, expected):
    assert get_shard_sizes(spark, pack_evenly, [10] * n_groups, 24) == expected


def test_identical_texts_share_a_shard_and_slots_are_contiguous(spark, many_tasks):
    rows = [(n, prose(n % 80, 30, "bb")) for n in range(100)] + [
        (n, "hot") for n in range(100, 150)
    ]
    rows += [(150, None), (151, ""), (None, "x" * 500_000), (0, rows[0][1])]
    assignments = assign_shards(make_documents_df(spark, rows), n_shards=5).collect()

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded]
    assert sorted_rows(
        (row.doc_id, row.size, row.text_crc32) for row in assignments
    ) == sorted_rows(expected)
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {row.text_crc32 for row in assignments}
    )
    slots_by_shard = defaultdict(list)
    for row in assignments:
        slots_by_shard[row.shard].append(row.slot)
    assert {shard: sorted(slots) for shard, slots in slots_by_shard.items()} == {
        n: list(range(len(slots_by_shard[n]))) for n in range(5)
    }


def test_writes_shards_in_slot_order_with_custom_grouping(spark, tmp_path):
    rows = [(n, prose(n, 5)) for n in range(40)] + [(0, prose(0, 5)), (None, None)]
    docs_df = make_documents_df(spark, rows)
    write_shards(
        docs_df,
        assign_shards(docs_df, capacity=500, group=F.col("doc_id") % 8),
        str(tmp_path / "shards"),
    )
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards"))
        .withColumn("file", F.input_file_name())
        .collect()
    )
    assert sorted_rows((row.doc_id, row.text) for row in written_rows) == sorted_rows(
        rows
    )
    assert (
        len({(row.doc_id and row.doc_id % 8, row.shard) for row in written_rows}) == 9
    )
    slots_in_file_order = [
        (row.shard, row.slot) for row in sorted(written_rows, key=lambda row: row.file)
    ]
    assert slots_in_file_order == sorted(slots_in_file_order)


def test_capacity_and_n_shards_are_mutually_exclusive(spark):
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_documents_df(spark, []), capacity=1, n_shards=1)
