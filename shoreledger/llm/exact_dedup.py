"""Exact deduplication using an extendible hash index on shared storage, built with Spark SQL functions only.

The index consists of two Parquet tables:

* `directory` maps the leading bits of a text's hash key to a bucket. While any bucket is over capacity, the directory
  doubles and that bucket splits in two; the other buckets are simply referenced by twice as many slots.
* `entries` has one row per document, written by the task responsible for its bucket's key range. Texts with the same
  key form a collision chain and are compared byte for byte, so a hash collision never merges distinct texts.

Splitting a bucket cannot separate copies of the same text. Hot keys are therefore salted across overflow pages, which
are processed independently and then merged by comparing their chain heads. Texts with a unique key are not shuffled.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoreledger.llm.documents import (
    ascii_lower,
    document_key,
    filter_and_deduplicate,
    text_or_empty,
)
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import lookup_join, skew_join, bloom_filter_join
from shoreledger.session import get_shuffle_partitions
from shoreledger.sources.files import Folder
from shoreledger.sources.workspace import create_scratch_folder, staged, written

KEY_BITS = 63

# Buckets are sized within these bounds so that each task processes several.
MAX_BUCKET_BYTES = 32 << 20
_MIN_BUCKET_BYTES = 4 << 10
_BUCKETS_PER_TASK = 2

# A key overflows once it exceeds one page of a bucket, but a page always fits a minimum number of rows.
_PAGES_PER_BUCKET = 8
_MIN_PAGE_ROWS = 32

# Per-entry overhead, excluding the text.
_ENTRY_BYTES = 128


def exact_duplicate_groups(
    docs: DataFrame, index_path: str | None = None, key_bits: int = KEY_BITS
) -> DataFrame:
    """Return each row's duplicate group: `doc_id`, `document` key, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are compared after lowercasing A-Z, and `text_sha256` is the digest of the normalized text. Null text is
    treated as empty. The largest id in each group is kept; a null id is kept only if the group has no other. Duplicate
    input rows each count toward `group_size` and get the same result. Empty input produces no rows.

    The index is written to `index_path`, which must be a new folder. It defaults to a scratch folder that lasts until
    the application exits.
    """
    spark = docs.sparkSession
    folder = (
        Folder(spark, index_path)
        if index_path
        else create_scratch_folder(spark, "hash-index")
    )
    entries = _merge_overflow_pages(build_index(docs, folder, key_bits))
    return entries.selectExpr(
        "document.doc_id",
        "document",
        "keeper.doc_id AS keep_id",
        "group_size",
        "document = keeper AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, index_path: str | None = None) -> DataFrame:
    """Deduplicate documents, keeping one row with the largest id from each group in `exact_duplicate_groups`."""
    return filter_and_deduplicate(docs, exact_duplicate_groups(docs, index_path))


def build_index(docs: DataFrame, folder: Folder, key_bits: int = KEY_BITS) -> DataFrame:
    """Write the `directory` and `entries` tables to `folder` and return `entries`."""
    texts = docs.select(
        document_key(), ascii_lower(text_or_empty()).cast("binary").alias("bytes")
    )
    keyed_texts = texts.withColumn(
        "key", F.shiftrightunsigned(F.xxhash64("bytes"), 64 - key_bits)
    )
    weight_expr = f"count(*) * {_ENTRY_BYTES} + if(count(*) > 1, sum(length(bytes)), 0)"
    key_stats = staged(
        aggregate_by(keyed_texts, ["key"], n_rows="count(*)", weight=weight_expr)
    )

    target_bytes = _total_weight(key_stats) // (
        _BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    )
    bucket_bytes = min(MAX_BUCKET_BYTES, max(_MIN_BUCKET_BYTES, target_bytes))
    page_bytes = bucket_bytes // _PAGES_PER_BUCKET
    primary_pages = key_stats.selectExpr(
        "key", f"least(weight, {page_bytes}) AS weight"
    )
    directory, depth = _build_hash_directory(primary_pages, bucket_bytes, key_bits)
    directory = written(directory, folder / "directory")

    n_pages_expr = (
        f"ceil(least(weight / {page_bytes}, n_rows / {_MIN_PAGE_ROWS})) AS n_pages"
    )
    entries = bloom_filter_join(
        keyed_texts,
        key_stats.filter("n_rows > 1").selectExpr("key", n_pages_expr),
        ["key"],
    ).select(
        _directory_slot(depth, key_bits),
        "key",
        "document",
        F.sha2("bytes", 256).alias("text_sha256"),
        F.expr("if(n_pages IS NULL, NULL, bytes) AS bytes"),
        F.expr("pmod(xxhash64(document), nvl(n_pages, 1)) AS page"),
        F.expr("nvl(n_pages, 1) > 1 AS overflows"),
    )
    bucketed_entries = lookup_join(
        entries, directory.select("slot", "bucket"), ["slot"]
    )
    return written(_build_collision_chains(bucketed_entries), folder / "entries")


def _total_weight(keys: DataFrame) -> int:
    return keys.select(F.sum("weight")).first()[0] or 0


def _directory_slot(depth: int, key_bits: int) -> Column:
    return F.shiftrightunsigned("key", key_bits - depth).alias("slot")


def _build_hash_directory(
    keys: DataFrame, bucket_bytes: int, key_bits: int
) -> tuple[DataFrame, int]:
    """Return a directory with no oversized buckets, and its global depth. Each `bucket` id is its first slot."""
    # Skip the smaller depths, at which the average bucket would already be over capacity.
    initial_depth = min(
        key_bits, math.ceil(math.log2(max(1, _total_weight(keys) / bucket_bytes)))
    )
    directory = keys.sparkSession.range(1 << initial_depth).selectExpr(
        "id AS slot", f"{initial_depth} AS local_depth"
    )
    for depth in count(initial_depth):
        slot_loads = keys.groupBy(_directory_slot(depth, key_bits)).agg(
            F.sum("weight").alias("load")
        )
        oversized_slots = staged(slot_loads.filter(F.col("load") > bucket_bytes))
        if oversized_slots.isEmpty():
            bucket_expr = f"shiftleft(shiftright(slot, {depth} - local_depth), {depth} - local_depth) AS bucket"
            return (
                directory.selectExpr(
                    "slot", f"{depth} AS global_depth", "local_depth", bucket_expr
                ),
                depth,
            )
        directory = lookup_join(directory, oversized_slots, ["slot"]).selectExpr(
            "explode(array(2 * slot, 2 * slot + 1)) AS slot",
            "local_depth + int(load IS NOT NULL) AS local_depth",
        )


def _build_collision_chains(bucketed_entries: DataFrame) -> DataFrame:
    """Within each page, number each key's distinct texts as `link` and compute their `group_size` and `keeper`."""
    key_window = Window.partitionBy("bucket", "page", "key").orderBy("bytes")
    is_head = F.row_number().over(key_window) == F.rank().over(key_window)
    chained_entries = bucketed_entries.repartition("bucket", "page").select(
        "bucket",
        "page",
        "key",
        F.dense_rank().over(key_window).alias("link"),
        "document",
        "text_sha256",
        F.when(F.col("overflows") & is_head, F.col("bytes")).alias("head_bytes"),
    )
    text_window = Window.partitionBy("bucket", "page", "key", "link")
    return chained_entries.withColumns(
        {
            "keeper": F.max("document").over(text_window),
            "group_size": F.count("*").over(text_window),
        }
    )


def _merge_overflow_pages(entries: DataFrame) -> DataFrame:
    """Update overflow entries with the `keeper` and `group_size` of their text, aggregated across all pages."""
    join_keys = ["key", "page", "link"]
    heads = entries.filter("head_bytes IS NOT NULL")
    text_stats = aggregate_by(
        heads,
        ["key", "head_bytes"],
        overall_keeper="max(keeper)",
        overall_size="sum(group_size)",
    )
    link_stats = staged(
        skew_join(
            heads.select(*join_keys, "head_bytes"), text_stats, ["key", "head_bytes"]
        ).drop("head_bytes")
    )
    return lookup_join(entries, link_stats, join_keys).withColumns(
        {
            "keeper": F.coalesce("overall_keeper", "keeper"),
            "group_size": F.coalesce("overall_size", "group_size"),
        }
    )
