"""Inject job failures between writing data and committing it."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from duebook.sources.folders import Folder

_INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_before_commit(table, commits_allowed=0):
    """Fail commits to ``table`` after ``commits_allowed`` succeed; assert the error propagates."""
    original_create_text = Folder.create_text
    remaining_commits = [commits_allowed]

    def create_text_or_fail(folder, name, text):
        if folder.path.endswith(f"/{table}/_commits"):
            if not remaining_commits[0]:
                raise RuntimeError(_INJECTED_FAILURE_MESSAGE)
            remaining_commits[0] -= 1
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match=_INJECTED_FAILURE_MESSAGE):
            yield
