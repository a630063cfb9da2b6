"""Test the built-in queries on sample and empty tables, and the pipeline on rows injected for each stage to drop."""

import hashlib
import html
import re
import runpy
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shoreledger.llm import queries
from tests.llm.support import SYLLABLES, sorted_rows, prose
from tests.llm.test_bpe import WORDS, reference_round_trip
from tests.support.compare import assert_same_rows
from tests.support.tables import run_sql

PIPELINE = runpy.run_path(str(Path(__file__).parents[2] / "corpus_pipeline.py"))

COLUMNS = {
    "documents": dict(
        doc_id="int64", text="string", lang="string", source="string", row="string"
    ),
    "pages": dict(page_id="int64", url="string", html="string"),
    "benchmark": dict(item_id="int64", text="string"),
}


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.001")


def read_table_rows(tables_dir: str, name: str) -> list[dict]:
    return (
        pq.read_table(f"{tables_dir}/{name}.parquet")
        .sort_by(next(iter(COLUMNS[name])))
        .to_pylist()
    )


def write_tables(tables_dir: Path, **rows_by_table: list[tuple]) -> str:
    for name, column_types in COLUMNS.items():
        records = [dict(zip(column_types, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types.items())),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.benchmark_overlaps, queries.BENCHMARK_OVERLAPS_SQL),
    ],
    ids=["url verdicts", "exact duplicates", "benchmark overlaps"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_same_rows(
        query(spark, str(data_dir / "sf0.01")), run_sql(sql, str(data_dir / "sf0.01"))
    )


def test_token_digests_match_reference(spark, sample):
    doc_ids, encoded, decoded = zip(
        *(
            (row["doc_id"], *reference_round_trip(WORDS, row["text"]))
            for row in read_table_rows(sample, "documents")
        )
    )
    digests = [sha256(" ".join(map(str, token_ids))) for token_ids in encoded]
    assert sorted_rows(queries.bpe_round_trip(spark, sample)) == sorted_rows(
        zip(doc_ids, map(len, encoded), digests, map(sha256, decoded))
    )

    ids_with_eos = [np.array([*token_ids, 2], "<u4") for token_ids in encoded]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    assert sorted_rows(queries.archived_tokens(spark, sample)) == sorted_rows(
        zip(doc_ids, offsets, map(len, ids_with_eos), map(zlib.crc32, ids_with_eos))
    )


def test_main_text_matches_article_content(spark, sample):
    def extract_article(page: dict) -> tuple:
        article_html = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        return page["page_id"], page["url"], text, len(text)

    extracted_df = queries.page_main_texts(spark, sample)
    assert sorted_rows(
        extracted_df, "page_id", "url", "text", "n_chars"
    ) == sorted_rows(map(extract_article, read_table_rows(sample, "pages")))


def test_shard_sizes_are_balanced(spark, data_dir):
    shard_sizes = dict(
        queries.balanced_shards(spark, str(data_dir / "sf0.01"))
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    assert sorted(shard_sizes) == list(range(24))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())


def test_predicts_language_of_held_out_documents(spark, sample):
    lang_by_doc_id = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }
    predictions = queries.predicted_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        n: zlib.crc32(b"%d" % n) % 3 == 1 for n in lang_by_doc_id
    }
    match_counts = Counter(
        row.lang_pred == lang_by_doc_id[row.doc_id]
        for row in predictions
        if row.held_out
    )
    assert match_counts[True] >= 0.98 * match_counts.total()


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.simhash_components,
        queries.balanced_shards,
        queries.archived_tokens,
        queries.page_main_texts,
        queries.exact_duplicates,
        queries.benchmark_overlaps,
        queries.bpe_round_trip,
        queries.deduplicated_lines,
        queries.predicted_languages,
        PIPELINE["run"],
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []


def test_each_pipeline_stage_drops_expected_rows(spark, tmp_path):
    clean_rows = [
        (n, prose(n, 1500, lang), lang, "web", "kept")
        for n, lang in enumerate([*SYLLABLES] * 6, start=10)
    ]
    question = prose("question", 20)
    dropped_by_stage = {
        "language_id": [(1, None), (2, ""), (3, "404 ... 404")],
        "exact_dedup": [(4, clean_rows[0][1].upper(), "aa"), clean_rows[1]],
        "simhash_near_dedup": [(50, clean_rows[2][1] + " einber")],
        "benchmark_decontamination": [(51, f"{prose(51, 300)} {question}", "aa")],
    }
    rows = clean_rows + [
        row for stage_rows in dropped_by_stage.values() for row in stage_rows
    ]
    tables_dir = write_tables(tmp_path, documents=rows, benchmark=[(1, question)])
    encoded_df = PIPELINE["run"](spark, tables_dir, str(tmp_path / "stages"))

    for stage, dropped_rows in dropped_by_stage.items():
        for row in dropped_rows:
            rows.remove(row)
        stage_df = spark.read.parquet(str(tmp_path / "stages" / stage))
        assert stage_df.columns == list(COLUMNS["documents"])
        assert sorted_rows(stage_df) == sorted_rows(
            (*row, *[None] * 5)[:5] for row in rows
        ), stage
    assert [name for name, _ in PIPELINE["STAGES"]] == [
        *dropped_by_stage,
        "bpe_encoding",
    ]
    assert sorted_rows(encoded_df, "doc_id", "ids") == sorted_rows(
        (row[0], reference_round_trip(WORDS, row[1])[0]) for row in clean_rows
    )
