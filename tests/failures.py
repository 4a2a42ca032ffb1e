"""Fault injection for simulating a job crash at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from rookwatch.sources.upserts import UpsertTable


@contextmanager
def stopped_after_writing(table_name: str) -> Iterator[None]:
    """Make the job in the block fail right after its first upsert into `table_name`."""
    original_upsert = UpsertTable.upsert

    def upsert_and_fail(table, rows, version):
        original_upsert(table, rows, version)
        if table.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_and_fail)
        yield
