"""Five-stage pipeline from raw documents to token IDs. Each stage writes Parquet that the next stage reads.

Every stage takes the session, the previous stage's output, and the input table directory. All stages except the last
preserve the input schema. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from shoreledger.llm import bpe, decontamination, exact_dedup, language_id, simhash
from shoreledger.llm.pieces import read_tokenizer
from shoreledger.llm.queries import TOKENIZER_FILE, read_table, with_token_digests
from shoreledger.session import build_session
from shoreledger.sources.files import Folder
from shoreledger.sources.workspace import create_scratch_folder, written


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents, then drop null texts and unidentified languages."""
    return language_id.drop_unidentified(docs, language_id.train(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest ID. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID in each connected component of similar SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count, and digests of the IDs and the decoded text."""
    return with_token_digests(
        bpe.encode_documents(docs, read_tokenizer(TOKENIZER_FILE), with_decoded=True)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final result.

    Results are written by stage name to the new folder `output`, or to a scratch folder removed on application exit.
    """
    output_dir = (
        Folder(spark, output) if output else create_scratch_folder(spark, "corpus")
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), output_dir / name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for each stage's result")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables, options.output)
