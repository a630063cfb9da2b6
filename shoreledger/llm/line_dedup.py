"""Corpus-wide removal of exact and near-duplicate lines using a partition-based edit distance join.

Each line is split into `max_edits + 1` segments, so any matching line must contain at least one of them unchanged at
nearly the same position. Lines are indexed by their segments, along with segment width and number, and probe the index
with their own substrings at those positions to find lines of equal or slightly shorter length (Li, Deng, Wang and Feng,
"Pass-Join", 2011). Candidates that share a blocking key are verified by `edit_distance`. Short lines are allowed fewer
edits, so they are split into fewer, wider segments.

Candidate generation shuffles only hashes; each candidate's text is fetched once afterwards. Templated lines all share
the keys of their fixed parts, so the resulting skewed buckets are repartitioned with those parts stripped.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreledger.llm.buckets import links_within_buckets
from shoreledger.llm.documents import text_digest, document_key
from shoreledger.llm.edit_distance import code_points, is_within_edit_distance
from shoreledger.llm.tasks import to_strings
from shoreledger.operators.components import with_component
from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import skew_join, bloom_filter_join
from shoreledger.session import get_shuffle_partitions
from shoreledger.sources.workspace import staged

MAX_EDITS = 2

# Below this length, MAX_EDITS would change more than 10% of a line, so the edit threshold scales down proportionally.
FULL_EDIT_CHARS = 20

# Maximum size of the slices a bucket is split into. Each line counts as its byte length plus a fixed overhead.
SLICE_BYTES = 4 << 20
_LINE_OVERHEAD_BYTES = 2 << 10
_MIN_SLICE_LINES = 64
_WEIGHT = f"sum(octet_length(line) + {_LINE_OVERHEAD_BYTES})"

# A single edit removes at most two character bigrams and adds at most two.
_PAIRS_PER_EDIT = 4


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, full_edit_chars: int = FULL_EDIT_CHARS
) -> DataFrame:
    """Remove duplicate lines, returning `doc_id`, the deduplicated `text`, `n_lines` and `removed` for each input row.

    Text is split on line feeds. Transitively matching lines form a cluster, and only the first by `doc_id` (nulls last)
    and line number is kept. `removed` lists the zero-based `line_no` of each dropped line, with the `kept_doc_id` and
    `kept_line_no` of its cluster's representative.

    Two lines match within `max_edits` if the longer has at least `full_edit_chars` characters. Otherwise the threshold
    is scaled by its length and rounded down: by default, one edit from 10 characters and two from 20.

    Blank lines are always kept. Null text stays null and has no lines. Rows with the same id and text are treated as
    one document and get the same result. Empty input produces no rows.
    """
    lines = cluster_lines(docs, max_edits, full_edit_chars)
    sort_key = "struct(document.doc_id IS NULL AS is_unnamed, document, line_no)"
    representatives = aggregate_by(
        lines, ["component"], first=f"min({sort_key})", n_lines="count(*)"
    ).filter("n_lines > 1")
    duplicates = skew_join(lines, representatives, ["component"], "inner").filter(
        f"{sort_key} <> first"
    )
    removal_expr = "struct(line_no, first.document.doc_id AS kept_doc_id, first.line_no AS kept_line_no)"
    removals = aggregate_by(
        duplicates, ["document"], removed=f"sort_array(collect_set({removal_expr}))"
    )

    # Most documents have a line removed, so `removals` grows with the corpus and is not worth a broadcast size check.
    annotated_docs = (
        docs.select(document_key(), "text")
        .join(removals, "document", "left")
        .selectExpr(
            "document.doc_id",
            r"split(text, '\n') AS lines",
            "nvl(removed, array()) AS removed",
        )
    )
    retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), removed.line_no), line_no -> lines[line_no])"
    return annotated_docs.selectExpr(
        "doc_id",
        rf"if(lines IS NULL, NULL, array_join({retained_lines_expr}, '\n')) AS text",
        "bigint(nvl(array_size(lines), 0)) AS n_lines",
        "removed",
    )


def cluster_lines(
    docs: DataFrame,
    max_edits: int = MAX_EDITS,
    full_edit_chars: int = FULL_EDIT_CHARS,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Cluster matching lines, returning `document`, `line_no` and the cluster id `component` for each non-blank line."""
    if full_edit_chars <= max_edits:
        raise ValueError(
            "full_edit_chars must exceed max_edits, or any two short lines would match"
        )

    def get_edit_threshold(n_chars: Column) -> Column:
        return F.least(
            F.floor(n_chars.cast("long") * max_edits / full_edit_chars),
            F.lit(max_edits),
        )

    # The key hashes the full text. Wrap it in explode, as a plain projection would be recomputed for every line.
    keyed_docs = docs.select(
        F.explode(F.array(document_key())).alias("document"), "text"
    )
    texts = keyed_docs.select(
        "document", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    texts = texts.filter(F.col("line").rlike(r"\S")).withColumn(
        "line_id", text_digest(F.col("line"))
    )
    # Generate keys for the line's own edit threshold and for the threshold of any longer line it could match.
    n_chars = F.col("n_chars")
    key_names = {n: f"keys_{n}" for n in range(min(max_edits, 1), max_edits + 1)}
    key_cols = [
        F.when(
            F.lit(n).between(
                get_edit_threshold(n_chars), get_edit_threshold(n_chars + n)
            ),
            _keys(n),
        ).alias(name)
        for n, name in key_names.items()
    ]
    lines = staged(
        texts.withColumn("n_chars", F.length("line")).select(
            "document", "line_no", "line_id", *key_cols
        )
    )

    postings = reduce(
        DataFrame.union,
        [
            _build_postings(lines.selectExpr("line_id", f"{name} AS keys"), n)
            for n, name in key_names.items()
        ],
    )
    has_distinct_lines = "min(xxhash64(line_id)) <> max(xxhash64(line_id))"
    shared_buckets = aggregate_by(
        postings, ["bucket"], is_shared=f"bool_or(is_segment) AND {has_distinct_lines}"
    ).filter("is_shared")
    candidates = bloom_filter_join(
        postings, staged(shared_buckets.select("bucket")), ["bucket"], "left_semi"
    )
    candidates = staged(
        aggregate_by(
            candidates, ["bucket", "line_id"], is_segment="bool_or(is_segment)"
        )
    )

    candidate_ids = staged(candidates.select("line_id").distinct())
    candidate_texts = bloom_filter_join(
        texts.select("line_id", "line"), candidate_ids, ["line_id"], "left_semi"
    ).distinct()
    members = staged(
        candidates.join(candidate_texts, "line_id").withColumn(
            "n_edits", get_edit_threshold(F.length("line"))
        )
    )
    members = _repartition_skewed_buckets(members, max_edits, slice_bytes)
    skewed_buckets = _find_skewed_buckets(members, slice_bytes)
    edges = links_within_buckets(
        members, "line_id", skewed_buckets, _find_component_roots
    )
    return with_component(lines.drop(*key_names.values()), "line_id", edges).select(
        "document", "line_no", "component"
    )


def _build_postings(lines: DataFrame, max_edits: int) -> DataFrame:
    """Explode `keys` into one `bucket` row per non-null key, with `is_segment` marking index keys rather than probes."""
    exploded = lines.select("*", F.posexplode("keys").alias("key_no", "bucket")).dropna(
        subset="bucket"
    )
    return exploded.withColumn("is_segment", F.col("key_no") <= max_edits).drop(
        "keys", "key_no"
    )


def _repartition_skewed_buckets(
    members: DataFrame, max_edits: int, slice_bytes: int
) -> DataFrame:
    """Repartition oversized buckets for as long as each pass at least halves their pairwise comparison cost."""

    def measure_skew(df: DataFrame) -> tuple[DataFrame, float]:
        oversized = aggregate_by(df, ["bucket"], weight=_WEIGHT).filter(
            F.col("weight") > 2 * slice_bytes
        )
        return (
            oversized.select("bucket"),
            oversized.selectExpr("sum(pow(weight, 2))").first()[0] or 0,
        )

    skewed_buckets, cost = measure_skew(members)
    while cost:
        stripped_lines = _strip_common_affixes(
            skew_join(members, skewed_buckets, ["bucket"], "left_semi")
        )
        keys = F.transform(
            _keys(max_edits),
            lambda key: F.when(key.isNotNull(), F.xxhash64("bucket", key)),
        )
        rekeyed = _build_postings(
            stripped_lines.select("line_id", "line", "n_edits", keys.alias("keys")),
            max_edits,
        )
        repartitioned = staged(
            skew_join(members, skewed_buckets, ["bucket"], "left_anti").unionByName(
                rekeyed
            )
        )
        skewed_buckets, new_cost = measure_skew(repartitioned)
        if 2 * new_cost > cost:
            break
        members, cost = repartitioned, new_cost
    return members


def _strip_common_affixes(members: DataFrame) -> DataFrame:
    """Strip the bucket's common prefix and suffix from each `line`. Edit distances within the bucket are unchanged."""

    def prefix_length_expr(text_expr: str) -> str:
        char_matches = f"zip_with(split(min({text_expr}), ''), split(max({text_expr}), ''), (one, other) -> one <=> other)"
        return f"int(greatest(array_position({char_matches}, false) - 1, 0))"

    affix_lengths = aggregate_by(
        members,
        ["bucket"],
        head=prefix_length_expr("line"),
        tail=prefix_length_expr("reverse(line)"),
        shortest="min(length(line))",
    )
    members_with_lengths = skew_join(members, affix_lengths, ["bucket"]).withColumn(
        "n_chars", F.expr("length(line) - least(head + tail, shortest)")
    )
    return members_with_lengths.withColumn(
        "line", F.expr("substring(line, head + 1, n_chars)")
    )


def _find_skewed_buckets(members: DataFrame, slice_bytes: int) -> DataFrame:
    """Return the buckets larger than two slices, with `n_slices`. Average partition size also limits the slice size."""
    avg_partition_bytes = (
        members.selectExpr(_WEIGHT).first()[0] or 0
    ) // get_shuffle_partitions(members.sparkSession)
    target_bytes = min(
        slice_bytes, max(avg_partition_bytes, _MIN_SLICE_LINES * _LINE_OVERHEAD_BYTES)
    )
    return aggregate_by(
        members, ["bucket"], n_slices=f"ceil({_WEIGHT} / {target_bytes})"
    ).filter("n_slices > 2")


def _keys(max_edits: int) -> Column:
    """Build the blocking keys for a `line` of length `n_chars`: segment keys first, then nullable probe keys.

    Segments have equal width, except for the middle one, whose extra characters are excluded from its key. If any
    segment is unedited, then some unedited segment has no more edits than segments before it, and likewise after it.
    This bounds its shift relative to the nearer end of the line.
    """
    n_segments = max_edits + 1
    segment_width = f"(n_chars DIV {n_segments})"
    shorter_width = f"((n_chars - {max_edits}) DIV {n_segments})"

    def key_expr(width: str, segment: int, shift: int) -> str:
        start = (
            f"{segment} * {width}"
            if 2 * segment <= max_edits
            else f"n_chars - {n_segments - segment} * {width}"
        )
        return f"xxhash64({width}, {segment}, substring(line, int({start} + {shift + 1}), int({width})))"

    max_shifts = [min(segment, max_edits - segment) for segment in range(n_segments)]
    unshifted = [(segment, 0) for segment in range(n_segments)]
    shifted = [
        (segment, shift)
        for segment, limit in enumerate(max_shifts)
        for shift in range(-limit, limit + 1)
        if shift
    ]
    same_width_keys = [key_expr(segment_width, *probe) for probe in unshifted + shifted]
    shorter_keys = [
        f"if({shorter_width} < {segment_width}, {key_expr(shorter_width, *probe)}, NULL)"
        for probe in unshifted + shifted
    ]
    return F.expr(f"array({', '.join(same_width_keys + shorter_keys)})")


def _find_component_roots(batch: pa.RecordBatch) -> np.ndarray:
    """Return each row's component root, verifying indexed lines against not yet connected lines in the same bucket.

    A pair's edit threshold is the larger of its two `n_edits`, which reflect the line lengths before affix stripping.
    """
    n_edits = batch["n_edits"].to_numpy()
    buckets = batch["bucket"].to_numpy()
    is_segment = batch["is_segment"].to_numpy(zero_copy_only=False)
    starts = np.searchsorted(buckets, buckets)
    ends = np.searchsorted(buckets, buckets, side="right")
    lines = [code_points(line) for line in to_strings(batch["line"])]
    signatures = np.array([_bigram_parity_signature(line) for line in lines], np.uint64)
    max_hamming_distance = _PAIRS_PER_EDIT * int(n_edits.max())
    roots = np.arange(len(lines))
    is_unvisited = np.ones(len(lines), bool)
    for row in np.flatnonzero(is_segment).tolist():
        is_unvisited[row] = False
        bucket = slice(starts[row], ends[row])
        is_similar = (
            np.bitwise_count(signatures[bucket] ^ signatures[row])
            <= max_hamming_distance
        )
        for candidate in starts[row] + np.flatnonzero(
            is_similar & is_unvisited[bucket] & (roots[bucket] != roots[row])
        ):
            threshold = int(max(n_edits[row], n_edits[candidate]))
            if roots[candidate] != roots[row] and is_within_edit_distance(
                lines[row], lines[candidate], threshold
            ):
                np.putmask(roots[bucket], roots[bucket] == roots[candidate], roots[row])
    return roots


def _bigram_parity_signature(line: np.ndarray) -> np.uint64:
    """Hash the line's character bigrams into 64 bins and return a bitmask of the bins with an odd count."""
    bins = (line[:-1] * np.uint32(0x01000193) + line[1:]) * np.uint32(
        0x9E3779B1
    ) >> np.uint32(26)
    return np.bitwise_xor.reduce(np.uint64(1) << bins)
