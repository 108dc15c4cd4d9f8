"""Fault injection helpers for simulating job failures and process restarts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from tripmart.warehouse import Warehouse

_FAULT_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(owner: object, name: str, after: bool = False) -> Iterator[None]:
    """Inject an error before (or ``after``) ``owner.name`` runs and assert the block raises it."""
    original = getattr(owner, name)

    def inject_fault(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise OSError(_FAULT_MESSAGE)

    with mock.patch.object(owner, name, inject_fault), pytest.raises(
        Exception, match=_FAULT_MESSAGE
    ):
        yield


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse under a new database name to simulate a session with a fresh catalog."""
    return Warehouse(
        warehouse.spark, str(warehouse.folder), f"{warehouse.database}_again"
    )
