"""Data validation errors raised by jobs. Invalid settings raise ``ValueError`` instead."""

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 5


class DataError(Exception):
    """The data violates a constraint that the job relies on."""


class MissingInputError(DataError):
    """A required input table or upstream output does not exist."""


def raise_if_any_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise ``DataError`` with a few example rows if ``invalid_df`` is not empty."""
    examples = invalid_df.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataError(f"{message}, for example: {[row.asDict() for row in examples]}")
