"""Strict-mode validation, which fails a job before it writes any output."""

from pyspark.sql import DataFrame

_MAX_EXAMPLES = 5


class DataValidationError(ValueError):
    """Raised when the data violates a validation rule that the caller enabled."""


def raise_on_violations(violations: DataFrame, message: str) -> None:
    examples = violations.take(_MAX_EXAMPLES)
    if examples:
        raise DataValidationError(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )
