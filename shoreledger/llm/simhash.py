"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH).

Each of the 64 bit positions is assigned a non-zero vector of `radius + 1` bits. There is one hash table per such vector
`v`, and its mask selects the positions whose vector has an odd dot product with `v`. For two fingerprints within the
Hamming radius, the vectors of the differing positions span at most `radius` dimensions, so some `v` has an even dot
product with all of them and the fingerprints collide in that table. No pair is missed (Pagh, "Locality-sensitive
hashing without false negatives", 2016).

Texts are never shuffled, and fingerprints are deduplicated before bucketing.
"""

from functools import partial
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.llm.buckets import links_within_buckets
from shoreledger.llm.documents import (
    document_key,
    filter_and_deduplicate,
    text_or_empty,
)
from shoreledger.llm.tasks import to_byte_strings, configure_arrow_batch_size
from shoreledger.operators.components import union_components, with_component
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import skew_join
from shoreledger.sources.workspace import staged

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
SEED = 42

# Buckets with more fingerprints than this are split into slices of this size.
SLICE_ROWS = 2048

# Hot buckets are detected from a sample of about this many rows per slice. Sampling only affects how the work is
# partitioned: all fingerprints are still compared.
_SAMPLES_PER_SLICE = 64

_SHINGLE_BATCH_SIZE = 1 << 15


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of a text: the bits set in over half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words forms
    a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def covering_masks(radius: int) -> list[int]:
    """Return signed 64-bit masks such that any set of `radius` bit positions is fully cleared by at least one mask."""
    n_vectors = (1 << (radius + 1)) - 1
    masks = [
        sum(
            ((position % n_vectors + 1) & vector).bit_count() % 2 << position
            for position in range(64)
        )
        for vector in range(1, n_vectors + 1)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return one row per input row with `doc_id`, its `document` key, `fingerprint`, `component_id` and `kept`.

    Documents are connected if their fingerprints are within Hamming distance `radius`. `component_id` is the smallest
    id in the connected component, and that document is marked `kept`. Null and blank texts have fingerprint zero and
    are matched like any other. Null ids sort last. Duplicate rows get the same result, and empty input produces no rows.
    """

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text, shingle_words) for text in to_byte_strings(texts)],
            pa.int64(),
        )

    configure_arrow_batch_size(docs.sparkSession)
    hashed_docs = staged(
        docs.select(document_key(), fingerprints(text_or_empty()).alias("fingerprint"))
    )
    grouped = with_component(
        hashed_docs, "fingerprint", find_hamming_edges(hashed_docs, radius)
    )
    canonical_docs = aggregate_by(
        grouped,
        ["component"],
        first="min_by(document, (document.doc_id IS NULL, document))",
    )
    return skew_join(grouped, canonical_docs, ["component"]).selectExpr(
        "document.doc_id",
        "document",
        "fingerprint",
        "first.doc_id AS component_id",
        "document = first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group from `near_duplicate_groups`."""
    return filter_and_deduplicate(
        docs, near_duplicate_groups(docs, shingle_words, radius)
    )


def find_hamming_edges(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return edges (`one`, `other`) that directly or transitively connect all `fingerprint` pairs within the radius."""
    distinct = staged(fingerprints.select("fingerprint").distinct())
    bucket_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in covering_masks(radius)
    ]
    bucket = F.explode(F.array(*bucket_keys)).alias("bucket")

    fraction = min(1.0, _SAMPLES_PER_SLICE / slice_rows)
    sample = distinct.sample(fraction, SEED).select(bucket)
    hot_buckets = aggregate_by(
        sample, ["bucket"], n_slices=f"ceil(count(*) / {fraction * slice_rows}D)"
    ).filter("n_slices > 2")
    members = distinct.select(bucket, "fingerprint")
    return links_within_buckets(
        members,
        "fingerprint",
        hot_buckets,
        partial(_find_component_roots, radius=radius),
    )


def _find_component_roots(batch: pa.RecordBatch, radius: int) -> np.ndarray:
    """Return each row's component root, comparing all pairs within a bucket at increasing row offsets."""
    buckets = batch["bucket"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    bucket_end = np.searchsorted(buckets, buckets, side="right")
    rows = np.arange(len(fingerprints))
    roots = np.arange(len(fingerprints))
    for offset in count(1):
        rows = rows[rows + offset < bucket_end[rows]]
        if not len(rows):
            return roots
        matches = rows[
            np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset]) <= radius
        ]
        roots = union_components(roots, matches, matches + offset)
