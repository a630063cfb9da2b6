"""JSON snapshots of a facility sync: one nested document per facility, from which the store can be reloaded."""

import json
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoreledger.settings import FacilityScope
from shoreledger.sources.files import Folder

DOCUMENT_SCHEMA = """
    detail_url string,
    facility_name string,
    retrieved_at timestamp,
    sections map<string, struct<rows: array<map<string, string>>, note: string>>,
    summary_lines array<string>,
    source_label string
"""

# Keep null fields and microsecond timestamp precision, so documents round-trip unchanged.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

_DOCUMENTS = "facilities"
_HEADER = "snapshot.json"


def write_snapshot(
    documents: DataFrame, path: str, scope: FacilityScope, generated_at: datetime
) -> None:
    """Write the documents as UTF-8 JSON Lines, then a header (timestamp and scope) that marks the snapshot complete."""
    folder = Folder(documents.sparkSession, path)
    documents.write.options(**_JSON_OPTIONS).json(folder / _DOCUMENTS)
    header = {"generated_at": generated_at.isoformat(), "scope": asdict(scope)}
    folder.create_text(_HEADER, json.dumps(header, ensure_ascii=False, indent=2))


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot's documents. An incomplete or corrupt snapshot raises an error instead of dropping rows."""
    folder = Folder(spark, path)
    if not folder.holds(_HEADER):
        raise FileNotFoundError(f"{path} holds no finished snapshot")
    return (
        spark.read.schema(DOCUMENT_SCHEMA)
        .options(**_JSON_OPTIONS, mode="FAILFAST")
        .json(folder / _DOCUMENTS)
    )


def read_snapshot_header(spark: SparkSession, path: str) -> dict:
    """Return a snapshot's generation timestamp and scope."""
    return json.loads(Folder(spark, path).read_text(_HEADER))
