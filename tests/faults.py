"""Fault injection helpers that fail a job just before or after a commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from loglantern.sources.filesystem import CommitLog

_FAULT_MESSAGE = "stopped by the test"


@contextmanager
def stop_before_commit():
    """Inject and expect a failure after the job writes its data but before it commits."""
    error = InterruptedError(_FAULT_MESSAGE)
    with patch.object(CommitLog, "add", side_effect=error), pytest.raises(
        Exception, match=_FAULT_MESSAGE
    ):
        yield


@contextmanager
def stop_after_commit():
    """Inject and expect a failure right after the job's first commit, before Spark marks the batch complete."""
    original_add = CommitLog.add

    def commit_and_fail(commit_log, entry):
        original_add(commit_log, entry)
        raise InterruptedError(_FAULT_MESSAGE)

    with patch.object(CommitLog, "add", commit_and_fail), pytest.raises(
        Exception, match=_FAULT_MESSAGE
    ):
        yield
