"""Fault injection helpers for testing crash recovery."""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.errors import StreamingQueryException

from vouchlens.sources.stored_table import StoredTable


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def run_with_crash_after_each_write(job: Callable[[], object]) -> int:
    """Restart the job until it finishes, crashing one write later on each attempt. Return the number of crashes."""
    original_write = StoredTable._write
    for crash_count in range(20):
        write_calls = []

        def write_then_crash(
            *args, allowed_writes=crash_count, write_calls=write_calls
        ):
            original_write(*args)
            write_calls.append(args)
            if len(write_calls) > allowed_writes:
                raise SimulatedCrash("stopped on purpose")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(StoredTable, "_write", write_then_crash)
            try:
                job()
                return crash_count
            except (SimulatedCrash, StreamingQueryException) as error:
                assert "stopped on purpose" in str(error)
    raise AssertionError("The job never finished.")
