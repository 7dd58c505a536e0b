"""Fault injection for failing a job at a specific write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from feeledger.sources import folders


@contextmanager
def stopped_before_commit(folder: str) -> Iterator[None]:
    """Inject and expect a failure just before a path ending in `folder` is committed."""
    original_rename = folders.rename

    def rename_or_fail(spark, source: str, target: str) -> None:
        if target.endswith(folder):
            raise RuntimeError("stopped by the test")
        original_rename(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(folders, "rename", rename_or_fail)
        yield
