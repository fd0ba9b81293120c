"""Date and period expressions, independent of the session's time zone and date parser."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two supported date formats, limited to the years 1900 to 2099.
YEAR_FIRST_PATTERN = r"^(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/(19|20)[0-9]{2}\z"


def parse_day(text: Column) -> Column:
    """Parse ``text`` as a ``yyyy-MM-dd`` or ``dd/MM/yyyy`` date, returning null if it is invalid."""
    iso_text = F.concat_ws(
        "-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)
    )
    return (
        F.when(text.rlike(YEAR_FIRST_PATTERN), text)
        .when(text.rlike(DAY_FIRST_PATTERN), iso_text)
        .try_cast("date")
    )


def in_years(day: Column | str, years: Iterable[int]) -> Column:
    """Return whether ``day`` falls in one of ``years``."""
    return F.year(day).isin(*years)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return F.date_sub(day, F.weekday(day))


def years_in_name(name: Column, years: Iterable[int]) -> Column:
    """Return an array with one element per year in ``years``: the year if ``name`` contains it, otherwise null."""
    return F.array(*(F.when(name.contains(str(year)), year) for year in years)).cast(
        "array<bigint>"
    )
