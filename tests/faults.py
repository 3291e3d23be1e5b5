"""Fault injection helpers for crashing a job mid-run and inspecting the files it wrote."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest


class SimulatedCrash(Exception):
    pass


@contextmanager
def stop_at(
    owner: type, method: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Patch the method to crash when its positional arguments satisfy `when`, and expect the block to fail there."""
    original_method = getattr(owner, method)

    def failing_method(self, *args, **kwargs):
        if when(*args):
            raise SimulatedCrash("stopped by the test")
        return original_method(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, failing_method)
        yield


def list_data_files(directory: str) -> set[Path]:
    """Recursively list the Parquet files in a directory. Every write produces new file names."""
    files = set(Path(directory).rglob("*.parquet"))
    assert files
    return files
