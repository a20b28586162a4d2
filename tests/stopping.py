"""Failure injection that simulates a cluster crash between two commits of a job."""

from contextlib import contextmanager

import pytest

from tunekin.sources.stored import StoredTable


class FailureInjector:
    """Patches `StoredTable.add` to fail at a given commit to a given table."""

    def __init__(self, monkeypatch):
        self._planned = {}
        original_add = StoredTable.add

        def add_or_fail(table, *args, **kwargs):
            moment = next(self._planned.get(table.path, iter(())), None)
            if moment != "before":
                original_add(table, *args, **kwargs)
            if moment:
                raise RuntimeError("stopped by the test")
            return table

        monkeypatch.setattr(StoredTable, "add", add_or_fail)

    @contextmanager
    def __call__(self, moment, path, change=1):
        """Inject a failure "before" or "after" the n-th commit to the table at `path` and expect the block to raise."""
        self._planned[path] = iter([None] * (change - 1) + [moment])
        with pytest.raises(Exception, match="stopped by the test"):
            yield
