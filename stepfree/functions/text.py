"""String expressions for id extraction, name normalization, conditional labels and safe file names."""

import re
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# No character beyond the Unicode Letterlike Symbols block decomposes into an ASCII letter or digit.
MAX_FOLDABLE_CODE_POINT = 0x214F


def last_token(text: Column | str, separator: str = ":") -> Column:
    """Return the untrimmed substring after the last separator, or the whole string if there is no separator."""
    return F.substring_index(text, separator, -1)


def fold(text: Column | str) -> Column:
    """Fold text to uppercase ASCII letters and digits using canonical decomposition (NFD)."""
    table = _build_folding_table()
    return F.regexp_replace(
        F.translate(text, "".join(table), "".join(table.values())), "[^A-Z0-9]+", ""
    )


@cache
def _build_folding_table() -> dict[str, str]:
    """Build the translation table for ASCII folding, since Spark has no built-in Unicode normalization."""
    characters = map(chr, range(MAX_FOLDABLE_CODE_POINT + 1))
    bases = {
        char: re.sub("[^A-Za-z0-9]", "", unicodedata.normalize("NFD", char)).upper()
        for char in characters
    }
    return {char: base for char, base in bases.items() if base and base != char}


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Join the labels whose condition is true with commas, in order. Return an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in conditions.items())
    )


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``default`` if none match."""
    return F.coalesce(
        *(F.when(condition, label) for label, condition in conditions.items()),
        F.lit(default)
    )


def safe_file_name(path: Column) -> Column:
    """Build a portable file name from a hash of the full ``path`` and the end of its sanitized basename."""
    suffix = F.right(
        F.regexp_replace(last_token(path, "/"), "[^A-Za-z0-9._-]", "_"), F.lit(64)
    )
    return F.concat(F.substring(F.sha2(path, 256), 1, 32), F.lit("-"), suffix)
