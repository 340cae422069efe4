"""Fault injection helpers that simulate a process crash at a chosen store operation."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from tillhouse.sources.store import Store, Table


class InjectedFailure(RuntimeError):
    """Raised to simulate a crash."""


@contextmanager
def stopped_before_commit(table: Table) -> Iterator[None]:
    """Inject a failure after ``table``'s data is written but before it is committed."""
    original_commit = Store.commit

    def failing_commit(store, added, withdrawn=()):
        added = list(added)
        if any(partition.table_name == table.name for partition in added):
            raise InjectedFailure("injected stop")
        original_commit(store, added, withdrawn)

    with _inject_failure("commit", failing_commit):
        yield


@contextmanager
def stopped_after_commit() -> Iterator[None]:
    """Inject a failure immediately after the first commit."""
    original_commit = Store.commit

    def failing_commit(store, added, withdrawn=()):
        original_commit(store, added, withdrawn)
        raise InjectedFailure("injected stop")

    with _inject_failure("commit", failing_commit):
        yield


@contextmanager
def stopped_before_write(table: Table) -> Iterator[None]:
    """Inject a failure just before ``table`` is written."""
    original_write = Store.write

    def failing_write(store, target_table, *args):
        if target_table == table:
            raise InjectedFailure("injected stop")
        return original_write(store, target_table, *args)

    with _inject_failure("write", failing_write):
        yield


@contextmanager
def _inject_failure(method: str, replacement) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="injected stop"
    ):
        patch.setattr(Store, method, replacement)
        yield


def reopen_store(store: Store) -> Store:
    """Return a new ``Store`` on the same root to simulate a process restart."""
    return Store(store.spark, store.root)
