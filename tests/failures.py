"""Fault injection for simulating a job failure during a write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame

from gridtide.storage.tables import Table


@contextmanager
def inject_write_failure(
    method: str, table: Table, written: str = "false"
) -> Iterator[None]:
    """Fail the table's next ``method`` call after a partial write, and expect the block to raise.

    ``written`` is a SQL predicate that selects the rows written before the failure.
    """
    original_write = getattr(Table, method)

    def partial_write(self: Table, df: DataFrame) -> None:
        if self.path != table.path:
            return original_write(self, df)
        original_write(self, df.filter(written))
        raise InterruptedError("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(Table, method, partial_write)
        yield
