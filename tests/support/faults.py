"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal

import pytest

from shoreledger.sources.store import Table

STOP_MESSAGE = "stopped by the test"


@contextmanager
def failing_commits(
    table_name: str, moment: Literal["before", "after"] = "before"
) -> Iterator[None]:
    """Fail every write to the table once its data files are written, just before or just after the commit."""
    original_commit = Table._commit

    def commit_with_failure(table: Table, *args, **kwargs) -> None:
        if table.spec.name != table_name or moment == "after":
            original_commit(table, *args, **kwargs)
        if table.spec.name == table_name:
            raise OSError(STOP_MESSAGE)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(Table, "_commit", commit_with_failure)
        yield


@contextmanager
def stopped_at(
    table_name: str, moment: Literal["before", "after"] = "before"
) -> Iterator[None]:
    """Inject a failure with `failing_commits` and assert that the enclosed job raises it."""
    with failing_commits(table_name, moment), pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        yield
