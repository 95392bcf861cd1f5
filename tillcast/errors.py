"""Exceptions that cause a job to fail."""


class TillcastError(Exception):
    """Base class for all tillcast exceptions."""


class InputError(TillcastError):
    """An input table is missing, partially written or lacks a required column."""


class OutputError(TillcastError):
    """A job's output path contains data that was not written by this library."""


class PanelError(TillcastError):
    """A monthly panel has a null month, or duplicate rows for a series and month."""


class ReconciliationError(TillcastError):
    """Forecasts cannot be reconciled to the required accuracy."""
