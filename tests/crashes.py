"""Fault injection for simulating a process crash at a chosen point in a job."""

import itertools
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter

from millwatch.sources.files import StoragePath

_WRITE_METHODS = [
    (DataFrameWriter, "save"),
    (StoragePath, "write_json"),
    (StoragePath, "move_content_to"),
]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def inject_crash_after(num_writes: int, job: Callable[[], object]) -> bool:
    """Crash the job after ``num_writes`` writes or moves; return False if it finishes with fewer."""
    counter = itertools.count(1)

    def wrap_write(write: Callable) -> Callable:
        def write_then_crash(*args, **kwargs):
            write(*args, **kwargs)
            if next(counter) == num_writes:
                raise SimulatedCrash

        return write_then_crash

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_name in _WRITE_METHODS:
            patch.setattr(cls, method_name, wrap_write(getattr(cls, method_name)))
        try:
            job()
        except SimulatedCrash:
            return True
    return False
