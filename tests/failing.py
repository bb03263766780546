"""Fault injection helpers that fail a job at a chosen step to simulate node loss."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch


class Stop(Exception):
    """A failure injected by a test."""


@contextmanager
def stop_at(owner, method, call=1):
    """Patch ``method`` within the block so that call number ``call`` raises ``Stop`` instead of running."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise Stop(f"stopped before call {call} of {method}")
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_on_nth_call):
        yield
