"""Queries that run each operator with its production settings on a directory of `<table>.parquet` tables.

Results include digests of large outputs so that two runs can be compared row by row. Queries that can be expressed in
SQL are followed by their DuckDB equivalent.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoreledger.llm import (
    bpe,
    decontamination,
    exact_dedup,
    language_id,
    line_dedup,
    sharding,
    simhash,
    site_templates,
    token_archive,
    url_filter,
)
from shoreledger.llm.pieces import read_tokenizer
from shoreledger.sources.workspace import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
N_SHARDS = 24

URL_RULES = {
    "org/": url_filter.ALLOW,
    "example.org/es/": url_filter.BLOCK,
    "example.org/en/1": url_filter.BLOCK,
    "com/fr/": url_filter.ALLOW,
    "com/de/": url_filter.BLOCK,
}
_URL_RULES_SQL = f"SELECT * FROM (VALUES {', '.join(map(str, URL_RULES.items()))}) AS rules(rule, verdict)"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` table."""
    return spark.read.parquet(posixpath.join(tables, f"{name}.parquet"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages that match no rule are allowed."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    classified = url_filter.classify_urls(pages, spark.sql(_URL_RULES_SQL))
    return classified.select("page.page_id", "host", "path", "rule", "verdict")


URL_VERDICTS_SQL = f"""
WITH located AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', 2) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, arg_max(rule, length(rule)) AS rule,
    coalesce(arg_max(verdict, length(rule)), 'allow') AS verdict
FROM located LEFT JOIN ({_URL_RULES_SQL})
    ON ends_with('.' || host, '.' || split_part(rule, '/', 1)) AND starts_with(path, rule[strpos(rule, '/'):])
GROUP BY ALL
"""


def simhash_components(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component of near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def balanced_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document a shard and slot, co-locating identical texts and balancing shards by byte size."""
    return sharding.assign_shards(
        read_table(spark, tables, "documents"), n_shards=N_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def archived_tokens(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a token archive, then read back each document's offset, length and checksum."""
    path = output or create_scratch_folder(spark, "token-archive").path
    documents = read_table(spark, tables, "documents")
    token_archive.write_archive(
        documents, path, read_tokenizer(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )
    return token_archive.read_archive(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract the main text of each page, removing its site template."""
    return site_templates.extract_main_text(
        read_table(spark, tables, "pages")
    ).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_chars",
        "n_markup_chars",
    )


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document with the size of its exact-duplicate group and the id of the document to keep."""
    return exact_dedup.exact_duplicate_groups(
        read_table(spark, tables, "documents")
    ).drop("document")


EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size, doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""


def benchmark_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and summarize the matching benchmark items."""
    documents, benchmark = (
        read_table(spark, tables, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


BENCHMARK_OVERLAPS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(starts) AS start, unnest([words[i:i + width - 1] FOR i IN starts]) AS words
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts FROM texts, widths)
    WHERE NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT found.id, item.id::VARCHAR AS item_id, unnest(range(found.start, found.start + found.width)) AS place
    FROM windows AS found JOIN windows AS item USING (words)
    WHERE item.is_item AND NOT found.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
"""


def bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    documents = read_table(spark, tables, "documents")
    encoded = bpe.encode_documents(
        documents, read_tokenizer(TOKENIZER_FILE), with_decoded=True
    )
    return with_token_digests(encoded).drop("ids")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Select `doc_id`, the token count, the SHA-256 digests of `ids` and `decoded`, and `ids`, in that order."""
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "ids",
    )


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document, reporting where each original is kept."""
    deduplicated = line_dedup.dedup_lines(read_table(spark, tables, "documents"))
    return deduplicated.selectExpr(
        "doc_id", "text", "n_lines", "bigint(size(removed)) AS n_removed", "removed"
    )


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` from model training."""
    documents = read_table(spark, tables, "documents")
    held_out = F.expr("crc32(binary(string(doc_id))) % 3 <=> 1").alias("held_out")
    model = language_id.train(documents.filter(~held_out))
    return language_id.identify_languages(documents, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )
