"""Fault injection: interrupt a refresh to verify that it can resume on a given file system."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass

from sidewise.sources.store import StagedWrite, Store, Table
from sidewise.sync.refresh import RefreshSettings, refresh
from sidewise.sync.upstream import Upstream


def interrupt_refresh_before_publish(
    store: Store, upstream: Upstream, settings: RefreshSettings, table_name: str
) -> None:
    """Run or resume a refresh, and abort it after the table's new buckets are written but before they are published."""
    with suppress(_SimulatedFailure):
        refresh(_FailingStore(**vars(store), stop_at=table_name), upstream, settings)


class _SimulatedFailure(Exception):
    pass


class _FailingTable(Table):
    def publish(self, staged: StagedWrite) -> None:
        raise _SimulatedFailure


@dataclass(frozen=True)
class _FailingStore(Store):
    stop_at: str

    def table(self, name: str) -> Table:
        table = super().table(name)
        return _FailingTable(**vars(table)) if name == self.stop_at else table
