"""Assign indivisible groups of documents to shards using best-fit decreasing bin packing.

Groups are processed in descending size order, each going to the shard with the least free capacity that still fits it.
The algorithm is sequential, so it runs at two levels. Heavy groups, of which there can be only a few per shard or task,
are packed first. The remaining capacity is then split into contiguous ranges, one per lane. A lane is a hash partition
of the light groups, which one task packs into that lane's range. Texts are not shuffled.
"""

import math
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import accumulate, count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreledger.llm.bins import BestFitBins
from shoreledger.llm.documents import text_digest, document_key, text_or_empty
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import lookup_join, skew_join
from shoreledger.operators.ordering import with_global_row_number
from shoreledger.session import get_shuffle_partitions
from shoreledger.sources.workspace import staged

# Bytes added to each document's text size to account for its id.
ID_BYTES = 8

# A lane needs many small groups to fill the gaps between its large ones.
MIN_LANE_GROUPS = 4096

# A group is heavy if its size exceeds the shard capacity or average lane load, whichever is less, divided by this value.
_MAX_HEAVY_GROUPS_PER_SHARD = 16


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    n_shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Return one row per input row with `doc_id`, its `document` key, `size`, `text_crc32`, `shard` and `slot`.

    Pass either the shard `capacity` in bytes (see `pack_to_capacity`) or `n_shards` (see `pack_evenly`). Rows with the
    same `group` key, which defaults to the text, share a shard; null is a regular key value. Slots are zero-based and
    contiguous within each shard. Null text is treated as empty, duplicate rows each get a slot, and empty input
    produces no rows.
    """
    if (capacity is None) == (n_shards is None):
        raise ValueError("give either capacity or n_shards")
    text = text_or_empty()
    members = staged(
        docs.select(
            document_key(),
            text_digest(text if group is None else F.to_json(F.array(group))).alias(
                "group"
            ),
            (F.octet_length(text).cast("long") + ID_BYTES).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        )
    )
    groups = aggregate_by(members, ["group"], size="sum(size)")
    group_shards = (
        pack_evenly(groups, n_shards)
        if capacity is None
        else pack_to_capacity(groups, capacity)
    )
    assignments = staged(skew_join(members, group_shards, ["group"]))
    shard_counts = (
        aggregate_by(assignments, ["shard"], n_rows="count(*)").sort("shard").collect()
    )
    offsets = zip(
        (row.shard for row in shard_counts),
        accumulate((row.n_rows for row in shard_counts), initial=1),
    )
    numbered = with_global_row_number(
        assignments, ["shard", "group", "document"], "position"
    )
    return lookup_join(
        numbered,
        _create_dataframe(docs, offsets, shard="int32", start="int64"),
        ["shard"],
    ).selectExpr(
        "document.doc_id",
        "document",
        "size",
        "text_crc32",
        "shard",
        "position - start AS slot",
    )


def write_shards(docs: DataFrame, assignments: DataFrame, path: str) -> None:
    """Write `slot`, `doc_id` and `text` using the `assign_shards` result, in `shard=N` partitions sorted by slot."""
    texts = docs.select(document_key(), "text").dropDuplicates(["document"])
    rows = assignments.join(texts, "document").select("shard", "slot", "doc_id", "text")
    sorted_rows = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.parquet(path, partitionBy="shard")


def pack_to_capacity(
    groups: DataFrame, capacity: int, min_lane_groups: int = MIN_LANE_GROUPS
) -> DataFrame:
    """Assign each `group` of positive `size` to a fixed-capacity `shard`, heuristically minimizing the shard count.

    A shard exceeds the capacity only if it holds a single oversized group. Groups that do not fit in their lane are
    retried in another pass, using the capacity left by all lanes plus new shards.
    """
    shards = BestFitBins({})
    pending = staged(groups)
    results = []
    for attempt in count():
        heavy, light = _split_heavy_and_light(pending, capacity, min_lane_groups)
        heavy_rows = []
        for group, size in heavy:
            shard = shards.tightest(size)
            shard = shards.open(len(shards.rooms), capacity) if shard is None else shard
            shards.put(shard, size)
            heavy_rows.append((group, shard))
        results.append(
            _create_dataframe(groups, heavy_rows, group="binary", shard="int32")
        )

        loads, max_size = _compute_lane_loads(light)
        if not loads:
            break
        # On retries, exclude gaps that the pending groups have already failed to fit into.
        free_by_shard = {
            shard: free
            for shard, free in shards.rooms.items()
            if free >= (max_size if attempt else 1)
        }
        for _ in range(
            math.ceil((sum(loads.values()) - sum(free_by_shard.values())) / capacity)
        ):
            free_by_shard[shards.open(len(shards.rooms), capacity)] = capacity
        packed = staged(
            _pack_lanes(
                light, _allocate_lane_capacity(free_by_shard, loads), may_overfill=False
            )
        )
        results.append(packed.dropna().select("group", "shard"))
        for shard, size in packed.dropna().groupBy("shard").sum("size").collect():
            shards.put(shard, size)
        pending = packed.filter("shard IS NULL").select("group", "size")

    used_shards = [shard for shard, free in shards.rooms.items() if free < capacity]
    dense_ids = _create_dataframe(
        groups, zip(used_shards, count()), shard="int32", number="int32"
    )
    return lookup_join(
        reduce(DataFrame.union, results), dense_ids, ["shard"]
    ).selectExpr("group", "number AS shard")


def pack_evenly(
    groups: DataFrame, n_shards: int, min_lane_groups: int = MIN_LANE_GROUPS
) -> DataFrame:
    """Assign each `group` of positive `size` to a `shard`, balancing the total size across `n_shards` shards.

    The target capacity is the minimum that could hold all groups. An oversized group gets a dedicated shard, and a group
    that no longer fits anywhere goes to the shard with the most free capacity.
    """
    groups = staged(groups)
    remaining_size = groups.select(F.sum("size")).first()[0] or 0
    remaining_shards = n_shards
    for (size,) in groups.select("size").sort(F.desc("size")).take(n_shards - 1):
        if size * remaining_shards > remaining_size:
            remaining_size = remaining_size - size
            remaining_shards = remaining_shards - 1
    capacity = max(1, math.ceil(remaining_size / remaining_shards))

    heavy, light = _split_heavy_and_light(groups, capacity, min_lane_groups)
    shards = BestFitBins(dict.fromkeys(range(n_shards), capacity))
    heavy_rows = [
        (group, _place(shards, size, may_overfill=True)) for group, size in heavy
    ]
    loads, _ = _compute_lane_loads(light)
    free_by_shard = _balance_free_capacity(shards.rooms, sum(loads.values()))
    packed = _pack_lanes(
        light, _allocate_lane_capacity(free_by_shard, loads), may_overfill=True
    )
    return _create_dataframe(groups, heavy_rows, group="binary", shard="int32").union(
        packed.select("group", "shard")
    )


def _place(shards: BestFitBins, size: int, may_overfill: bool) -> int | None:
    """Add a group to the best-fit shard and return that shard, or None if the group cannot be assigned."""
    shard = shards.tightest(size)
    if shard is None and may_overfill:
        shard = shards.roomiest()
    if shard is not None:
        shards.put(shard, size)
    return shard


def _split_heavy_and_light(
    groups: DataFrame, capacity: int, min_lane_groups: int
) -> tuple[list[tuple[bytes, int]], DataFrame]:
    """Return the heavy groups in descending size order, and the light groups with a `lane` column.

    There are at most `_MAX_HEAVY_GROUPS_PER_SHARD` heavy groups per shard or lane.
    """
    n_groups, total_size = groups.selectExpr(
        "count(*)", f"nvl(sum(least(size, {capacity})), 0)"
    ).first()
    n_lanes = max(
        1, min(get_shuffle_partitions(groups.sparkSession), n_groups // min_lane_groups)
    )
    is_heavy = (
        F.col("size")
        > min(capacity, total_size // n_lanes) // _MAX_HEAVY_GROUPS_PER_SHARD
    )
    heavy = sorted(
        groups.filter(is_heavy).select("group", "size").collect(),
        key=lambda row: (-row.size, row.group),
    )
    return heavy, groups.filter(~is_heavy).withColumn(
        "lane", F.pmod(F.xxhash64("group"), F.lit(n_lanes)).cast("int")
    )


def _compute_lane_loads(groups: DataFrame) -> tuple[dict[int, int], int]:
    """Return the total group size per lane and the maximum group size across all lanes."""
    lane_stats = sorted(
        aggregate_by(groups, ["lane"], load="sum(size)", largest="max(size)").collect()
    )
    return {row.lane: row.load for row in lane_stats}, max(
        (row.largest for row in lane_stats), default=0
    )


def _balance_free_capacity(
    free_by_shard: Mapping[int, int], load: int
) -> dict[int, int]:
    """Spread slack evenly by reducing each shard's free capacity by the same amount, keeping at least `load` in total."""
    free_descending = sorted(free_by_shard.values(), reverse=True)
    slack = max(
        (total - load) // n_shards
        for n_shards, total in enumerate(accumulate(free_descending), 1)
    )
    return {
        shard: free - slack for shard, free in free_by_shard.items() if free > slack
    }


def _allocate_lane_capacity(
    free_by_shard: Mapping[int, int], loads: Mapping[int, int]
) -> dict[int, dict[int, int]]:
    """Return each lane's capacity per shard. Free capacity is allocated in shard order, in proportion to lane load."""
    total_free = sum(free_by_shard.values())
    total_load = sum(loads.values())
    unallocated = sorted(free_by_shard.items(), reverse=True)
    allocations = {}
    for lane, load in loads.items():
        quota, allocations[lane] = load * total_free // total_load, {}
        while quota:
            shard, free = unallocated.pop()
            allocated = allocations[lane][shard] = min(free, quota)
            quota -= allocated
            if allocated < free:
                unallocated.append((shard, free - allocated))
    return allocations


def _pack_lanes(
    groups: DataFrame, allocations: Mapping[int, Mapping[int, int]], may_overfill: bool
) -> DataFrame:
    """Pack each lane in one streaming task. Return `group`, `size` and `shard`, which is null for unassigned groups."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = None
        for batch in batches:
            shards = shards or BestFitBins(allocations[batch["lane"][0].as_py()])
            shard_ids = [
                _place(shards, size, may_overfill) for size in batch["size"].to_pylist()
            ]
            yield batch.select(["group", "size"]).append_column(
                "shard", pa.array(shard_ids, pa.int32())
            )

    lanes = groups.repartitionById(
        max(allocations, default=0) + 1, "lane"
    ).sortWithinPartitions(F.desc("size"), "group")
    return lanes.mapInArrow(pack_partition, "group binary, size long, shard int")


def _create_dataframe(
    reference_df: DataFrame, rows: Iterator[tuple] | list[tuple], **column_types: str
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return reference_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types.items()))
    )
