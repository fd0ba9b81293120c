"""The error that jobs raise when their input must not be loaded."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ERROR_EXAMPLES = 5
BAD_INPUT_PREFIX = "Rejected input. "


class BadInputError(ValueError):
    """The input breaks a rule of the job. Nothing has been replaced."""


def raise_on_invalid_rows(
    offenders: DataFrame, description: Column, problem: str
) -> None:
    """Raise :class:`BadInputError` with a few described examples if ``offenders`` has any row."""
    # Sorting makes this one parallel pass; a bare limit would probe the partitions a few at a time.
    examples = (
        offenders.select(description.cast("string").alias("example"))
        .orderBy("example")
        .take(MAX_ERROR_EXAMPLES)
    )
    if examples:
        raise BadInputError(f"{problem}: {'; '.join(row.example for row in examples)}")


def raise_error_expr(description: Column, problem: str) -> Column:
    """An expression that fails the job at the first row that evaluates it, which saves a pass just for checking."""
    return F.raise_error(F.concat(F.lit(f"{BAD_INPUT_PREFIX}{problem}: "), description))


@contextmanager
def reporting_rejections() -> Iterator[None]:
    """Turn the failure that a :func:`rejection` causes into a :class:`BadInputError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if found := re.search(
            f"{re.escape(BAD_INPUT_PREFIX)}(.*?)(?: SQLSTATE|$)",
            str(error),
            re.MULTILINE,
        ):
            raise BadInputError(found[1]) from error
        raise
