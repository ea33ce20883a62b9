"""Tests that the watcher tolerates bad files, failed writes and concurrent jobs (synthetic data)."""

from __future__ import annotations

import json
import time
from unittest.mock import Mock, patch

import pytest
from ledgermill.plans.compaction import compact
from ledgermill.streaming.statements import (
    ingest_backlog,
    retry_quarantined_files,
    watch_inbox,
)
from ledgermill.streaming.watcher import InboxWatcher
from tests.builders import values

pytestmark = pytest.mark.usefixtures("few_rows")


@pytest.mark.parametrize(
    "error, starts", [("Python worker failed to connect back.", 3), ("x", 1)]
)
def test_start_retries_only_on_source_startup_timeout(error, starts):
    failed_query = Mock(isActive=False, exception=lambda: RuntimeError(error))
    with patch(
        "ledgermill.streaming.watcher.start", return_value=failed_query
    ) as mock_start:
        assert (
            InboxWatcher(Mock(), Mock(), pauses=(0, 0)).start("progress")
            is failed_query
        )
    assert mock_start.call_count == starts
