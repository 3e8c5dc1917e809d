"""Fault injection helpers for failing a job at a chosen step."""

from __future__ import annotations

from contextlib import contextmanager
from unittest.mock import patch


class Stopped(Exception):
    """Raised to simulate a node failure."""


@contextmanager
def stopping(target_class: type, method_name: str, path_suffix: str = ""):
    """Patch a method to raise `Stopped`, optionally only for tables whose path ends with `path_suffix`."""
    original = getattr(target_class, method_name)

    def inject_failure(self, *args, **kwargs):
        if not path_suffix or self.path.endswith(path_suffix):
            raise Stopped(f"stopped in {method_name}")
        return original(self, *args, **kwargs)

    with patch.object(target_class, method_name, inject_failure):
        yield
