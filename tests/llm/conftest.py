import pytest

from shoreledger.operators.joins import LOOKUP_BYTES_SETTING


@pytest.fixture
def without_broadcasts(many_tasks, configure):
    """Force the large-data code paths: shuffle joins for all lookups and multiple Arrow batches per task."""
    configure(
        {
            LOOKUP_BYTES_SETTING: "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
