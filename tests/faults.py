"""Fault injection helpers that simulate a crash or a concurrent writer at a chosen commit."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from ledgermill.schemas import Table
from ledgermill.sources.store import Store


class SimulatedCrash(Exception):
    """The job was stopped on purpose."""


@contextmanager
def stop_at_commit(
    store: Store, number: int, *, just_after: bool = False
) -> Iterator[None]:
    """Raise ``SimulatedCrash`` instead of the ``number``-th commit from now, or just after it.

    All later commits within the context also fail.
    """
    original_commit = store._commits.create_json
    call_counter = count(1)

    def commit_or_crash(name: str, content) -> None:
        call_number = next(call_counter)
        if call_number < number + just_after:
            original_commit(name, content)
        if call_number >= number:
            raise SimulatedCrash("stopped on purpose")

    with patch.object(store._commits, "create_json", commit_or_crash):
        yield


@contextmanager
def before_commits_to(
    store: Store, table: Table, *actions: Callable[[], object]
) -> Iterator[None]:
    """Run the next action before each commit that writes to ``table``, until all have run."""
    original_commit = store._commits.create_json
    pending_actions = list(actions)

    def run_action_and_commit(name: str, content) -> None:
        versions = (part["version"] for part in content["parts"].get(table.name, ()))
        if pending_actions and int(name.removesuffix(".json")) in versions:
            pending_actions.pop(0)()
        original_commit(name, content)

    with patch.object(store._commits, "create_json", run_action_and_commit):
        yield
    assert not pending_actions


def simulate_outage() -> None:
    raise OSError("a made-up outage")
