"""Errors that are reported to the scheduler."""

from collections.abc import Sequence


class StaleDataError(RuntimeError):
    """Raised when the latest event in one or more layers is older than the freshness limit."""

    def __init__(self, layers: Sequence[str]):
        self.layers = list(layers)
        super().__init__(f"stale layers: {', '.join(self.layers)}")


class LineCountMismatch(RuntimeError):
    """Raised when the line count of rewritten files does not match the source."""


class ErasureIncomplete(RuntimeError):
    """Raised when a table still contains a user who should have been erased."""


def require_setting(name: str, value: str | None) -> str:
    """Return `value`, or raise if blank: a blank path would resolve to the working directory."""
    if value is None or not value.strip():
        raise ValueError(f"the {name} setting must not be empty")
    return value
