"""Append-only ingestion of citizen reports from the public form."""

from pyspark.sql import DataFrame

from shoreledger.operators.joins import prune_stored_rows, filter_new_rows
from shoreledger.plans.submissions import validate_submissions
from shoreledger.sources.schemas import COMMUNITY_REPORTS, REPORT_SUBMISSIONS, TableSpec
from shoreledger.sources.store import Store

# Every submission with its validation verdict and, if accepted, the resulting report.
SUBMISSION_LEDGER = TableSpec(
    "submission_ledger",
    {
        **REPORT_SUBMISSIONS.columns,
        "verdict": "string",
        "given_id": "string",
        **COMMUNITY_REPORTS.columns,
    },
    key=REPORT_SUBMISSIONS.key,
)

_IS_ACCEPTED = "verdict = 'accepted'"


def ingest_reports(submissions: DataFrame, store: Store) -> None:
    """Validate new submissions, record each verdict in the ledger, and append the accepted reports.

    Verdicts and generated ids are committed to the ledger first, and reports are copied from there. This makes the job
    idempotent: no submission is validated or stored twice after a failure at any point or a duplicate delivery.
    """
    ledger = store.table(SUBMISSION_LEDGER)
    _copy_accepted(store)
    new_submissions = filter_new_rows(
        submissions,
        prune_stored_rows(ledger.read(), submissions, "submission_id"),
        SUBMISSION_LEDGER.key,
    )
    validated = validate_submissions(
        new_submissions, store.table(COMMUNITY_REPORTS).read()
    )
    ledger.append(
        validated.selectExpr(
            "*", f"IF({_IS_ACCEPTED}, coalesce(given_id, uuid()), NULL) AS report_id"
        )
    )
    _copy_accepted(store)


def read_form_reports(store: Store) -> DataFrame:
    """Return the stored reports submitted through the form, each with its `submission_id` and requested id."""
    ledger = store.table(SUBMISSION_LEDGER).read()
    accepted = ledger.filter(_IS_ACCEPTED).select(
        "submission_id", "given_id", "report_id"
    )
    return accepted.join(store.table(COMMUNITY_REPORTS).read(), "report_id").select(
        "submission_id", "given_id", *COMMUNITY_REPORTS.columns
    )


def read_rejected_submissions(store: Store) -> DataFrame:
    """Return the rejected submissions as received, each with its verdict."""
    ledger = store.table(SUBMISSION_LEDGER).read()
    return ledger.filter(f"NOT {_IS_ACCEPTED}").select(
        *REPORT_SUBMISSIONS.columns, "verdict"
    )


def _copy_accepted(store: Store) -> None:
    ledger = store.table(SUBMISSION_LEDGER)
    reports = store.table(COMMUNITY_REPORTS)
    copied_version = reports.mark(SUBMISSION_LEDGER.name)
    latest_version = ledger.version()
    if copied_version < latest_version:
        accepted = ledger.appended_between(copied_version, latest_version).filter(
            _IS_ACCEPTED
        )
        reports.append(
            accepted.select(*COMMUNITY_REPORTS.columns),
            {SUBMISSION_LEDGER.name: latest_version},
        )
