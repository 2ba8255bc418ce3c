"""Normalisation of scheduler messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

QUOTED_NAME_PATTERN = "'[^']*'"
NUMBER_PATTERN = "[0-9]+"


def mask_values(text: Column | str) -> Column:
    """Replace each quoted name with ``?`` and each number with ``#``."""
    return regexp_replace(
        regexp_replace(text, QUOTED_NAME_PATTERN, "?"), NUMBER_PATTERN, "#"
    )


def signature(message: Column | str) -> Column:
    """Return the error signature: the message's first line with quoted names and numbers masked."""
    return mask_values(regexp_extract(message, r"^[^\r\n]*", 0))


def words(text: Column | str) -> Column:
    """Extract the distinct lowercased words from text in any Unicode script."""
    return array_distinct(regexp_extract_all(lower(text), lit(r"\p{L}+"), 0))
