"""Fault injection for crashing a job at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_before(kind: type, method: str, path_ending: str) -> Iterator[None]:
    """Patch a method to raise ``SimulatedCrash`` when ``self.path`` ends with ``path_ending``."""
    original = getattr(kind, method)

    def crash_on_matching_path(instance, *args):
        if instance.path.endswith(path_ending):
            raise SimulatedCrash("stopped by the test")
        return original(instance, *args)

    with patch.object(kind, method, crash_on_matching_path):
        yield
