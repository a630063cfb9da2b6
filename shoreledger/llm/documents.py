"""Shared document helpers for text normalization, key generation and filtering."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoreledger.operators.groups import aggregate_by
from shoreledger.operators.joins import bloom_filter_join
from shoreledger.sources.workspace import staged


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit("")).alias(col_name)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only, using the much faster `lower` when the text is pure ASCII."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def text_digest(text: Column) -> Column:
    """Return the first 16 bytes of the SHA-256 digest, to be shuffled in place of the full text."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def document_key() -> Column:
    """Build the composite `document` key, which identifies documents even if `doc_id` is null or reused across texts."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row's `document` key, with the original columns nested in a `row` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded_docs` on the `document` key."""
    excluded_keys = staged(excluded_docs.select("document").distinct())
    return bloom_filter_join(
        to_keyed_rows(docs), excluded_keys, ["document"], "left_anti"
    ).select("row.*")


def filter_and_deduplicate(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the documents marked `kept` in `keep_flags`, which must contain the `document` key of every input row.

    Rows with the same id and text are deduplicated, keeping the one that sorts first by its remaining columns.
    """
    flags_by_doc = aggregate_by(
        keep_flags, ["document"], kept="bool_or(kept)", n_rows="count(*)"
    )
    dropped_or_duplicated = staged(flags_by_doc.filter("NOT kept OR n_rows > 1"))
    keyed_rows = to_keyed_rows(docs)
    retained_rows = bloom_filter_join(
        keyed_rows, dropped_or_duplicated.select("document"), ["document"], "left_anti"
    )
    duplicate_keys = dropped_or_duplicated.filter("kept").select("document")
    if not duplicate_keys.isEmpty():
        duplicate_rows = bloom_filter_join(
            keyed_rows, duplicate_keys, ["document"], "left_semi"
        )
        retained_rows = retained_rows.unionByName(
            aggregate_by(duplicate_rows, ["document"], row="min_by(row, to_json(row))")
        )
    return retained_rows.select("row.*")
