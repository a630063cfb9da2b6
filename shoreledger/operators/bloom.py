"""A size-bounded Bloom filter that is built, broadcast and probed using only Spark SQL functions.

All bits for a key are in the same 64-bit word, so a probe is a single lookup (Putze, Sanders and Singler, "Cache-,
hash- and space-efficient Bloom filters", 2007). The filter is stored as a table with one row per block of words.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoreledger.sources.workspace import staged

# The target bits per key give a false positive rate of about 0.5%. Below the minimum, the rate exceeds one third.
BITS_PER_KEY = 16
MIN_BITS_PER_KEY = 2

_BLOCK_WORDS = 64
_BLOCK_BITS = 64 * _BLOCK_WORDS

# Size of a block in a broadcast hash table, including its index and the row and array headers.
_BLOCK_BYTES = 8 * _BLOCK_WORDS + 88

# Maximum bits set per key. Each bit position uses six low bits of the hash; the remaining bits select the word.
_MAX_PROBES = 4


def required_blocks(n_keys: int, max_bytes: int) -> int:
    """Return the filter size in blocks for `n_keys` keys, or 0 if a filter within `max_bytes` is not selective enough."""
    n_blocks = min(
        max_bytes // _BLOCK_BYTES, math.ceil(n_keys * BITS_PER_KEY / _BLOCK_BITS)
    )
    return n_blocks if n_blocks * _BLOCK_BITS >= n_keys * MIN_BITS_PER_KEY else 0


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], n_keys: int, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into possible matches and definite non-matches for the `n_keys` keys of `lookup_df`."""
    n_words = n_blocks * _BLOCK_WORDS
    n_probes = max(
        1, min(_MAX_PROBES, round(math.log(2) * n_blocks * _BLOCK_BITS / n_keys))
    )
    word_index = f"(shiftrightunsigned(_hash, {6 * _MAX_PROBES}) % {n_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {6 * probe}) & 63))"
        for probe in range(n_probes)
    )

    key_masks = lookup_df.select(F.xxhash64(*keys).alias("_hash")).selectExpr(
        f"{word_index} AS word", f"{mask} AS bits"
    )
    zero_words = lookup_df.sparkSession.range(n_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    words = (
        key_masks.union(zero_words).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"].alias(
        "_words"
    )
    blocks = staged(
        words.groupBy(F.expr(f"word DIV {_BLOCK_WORDS} AS _block")).agg(sorted_words)
    )

    # A semi join would be pushed below the projection that computes the key, re-evaluating it for every bit.
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    probed = hashed.join(
        F.broadcast(blocks), F.expr(f"{word_index} DIV {_BLOCK_WORDS} = _block")
    )
    might_contain = F.expr(
        f"(({mask}) & ~_words[int({word_index} % {_BLOCK_WORDS})]) = 0"
    )
    temp_cols = ("_hash", *blocks.columns)
    return probed.filter(might_contain).drop(*temp_cols), probed.filter(
        ~might_contain
    ).drop(*temp_cols)
