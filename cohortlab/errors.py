"""Exceptions raised by the library."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class SettingsError(ValueError):
    """A setting or argument has an invalid value."""


class InputError(ValueError):
    """The input is missing data that the job requires."""


class SizeLimitError(RuntimeError):
    """A table that must be small, such as the gene or class list, exceeds its size limit."""


class IntegrityError(RuntimeError):
    """A result failed its integrity check and was not published."""


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise an ``InputError`` listing any required columns missing from the DataFrame."""
    if missing := ", ".join(column for column in columns if column not in df.columns):
        raise InputError(
            f"The {description} lacks the column {missing}; it has {df.columns}."
        )
