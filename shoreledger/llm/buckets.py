"""Task-local pairwise comparison within hash buckets of any size.

Candidate pairs are never materialized as rows. Each task compares its members and emits only enough edges to connect
those that match.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoreledger.operators.joins import lookup_join
from shoreledger.sources.workspace import staged


def links_within_buckets(
    members: DataFrame,
    node: str,
    crowded: DataFrame,
    leaders: Callable[[pa.RecordBatch], np.ndarray],
) -> DataFrame:
    """Return edges (`one`, `other`) between `node` values that connect all matching members within each `bucket`.

    `leaders` takes a batch of complete buckets, sorted by bucket, and returns for each row the index of its connected
    component's representative. `crowded` lists the skewed buckets that are too large for one task, with `n_slices`.
    Each pair of slices becomes its own bucket, so any two members are still compared.
    """
    node_type = dict(members.dtypes)[node]

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_buckets(batches):
            roots = leaders(batch)
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {
                    "one": batch[node].take(roots[non_roots]),
                    "other": batch[node].take(non_roots),
                }
            )

    salted = _split_skewed_buckets(members, node, staged(crowded))
    partitioned = salted.repartition("bucket").sortWithinPartitions("bucket", node)
    return partitioned.mapInArrow(
        emit_edges, f"one {node_type}, other {node_type}"
    ).distinct()


def _split_skewed_buckets(
    members: DataFrame, node: str, crowded: DataFrame
) -> DataFrame:
    if crowded.isEmpty():
        return members
    salted = lookup_join(
        members, crowded.select("bucket", "n_slices"), ["bucket"]
    ).selectExpr(
        "*",
        f"pmod(xxhash64({node}), nvl(n_slices, 1)) AS own_slice",
        "explode(sequence(0L, nvl(n_slices, 1) - 1)) AS other_slice",
    )
    salted_bucket_expr = "xxhash64(bucket, least(own_slice, other_slice), greatest(own_slice, other_slice)) AS bucket"
    return salted.selectExpr(
        salted_bucket_expr, *(name for name in members.columns if name != "bucket")
    )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no bucket spans batches. Only the last bucket of each batch is buffered."""
    buffered = None
    for batch in batches:
        batch = batch if buffered is None else pa.concat_batches([buffered, batch])
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        if last_bucket_start:
            yield batch.slice(0, last_bucket_start)
        buffered = batch.slice(last_bucket_start)
    if buffered is not None:
        yield buffered
