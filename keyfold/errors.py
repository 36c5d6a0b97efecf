"""Exceptions and warnings that callers are expected to handle."""

from collections.abc import Sequence


class KeyfoldError(Exception):
    """Base class for all errors that the library raises intentionally."""


class ConfigError(KeyfoldError):
    """A setting is missing, unknown or conflicts with another."""


class MissingSourceError(KeyfoldError):
    """A source has no data, so the run must be aborted."""


class PreflightError(KeyfoldError):
    """A division's queries do not match its declarations. Nothing has been written."""


class QualityError(KeyfoldError):
    """A table failed the named quality ``gate``, possibly on specific ``columns``. The last good table is unchanged."""

    def __init__(
        self,
        message: str,
        row_count: int | None = None,
        gate: str = "",
        columns: Sequence[str] = (),
    ):
        super().__init__(message)
        self.row_count = row_count
        self.gate = gate
        self.columns = columns


class UnknownColumnError(KeyfoldError):
    """A column in the input data or a request is not in the table schema."""


class StateError(KeyfoldError):
    """The operation is invalid for the stored state, such as serving before building."""


class ReconciliationWarning(UserWarning):
    """Built and served row counts differ by more than the tolerance. Nothing is rolled back."""


class DuplicateKeyWarning(UserWarning):
    """A table contains duplicate keys, which would violate a unique index."""
