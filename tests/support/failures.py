"""Fault injection for failing a job at a chosen method call."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stopping(owner: object, method: str, after_call: bool = False) -> Iterator[None]:
    """Patch ``method`` to raise an error and assert that the block fails with it.

    If ``after_call`` is true, the original method runs before the error is raised.
    """
    original = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after_call:
            original(*args, **kwargs)
        raise RuntimeError("simulated stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
