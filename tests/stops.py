"""Fault injection: fail a job after it writes its data but before it writes the commit marker."""

from contextlib import contextmanager

import pytest

from tallyward.runtime import files


@contextmanager
def stopping_before(marker: str):
    """Inject a failure before creating a marker file whose path contains `marker`, and assert the block raises it."""
    original_touch = files.touch

    def touch_or_fail(spark, path: str) -> None:
        if marker in path:
            raise OSError("planned stop")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned stop"
    ):
        patch.setattr(files, "touch", touch_or_fail)
        yield
