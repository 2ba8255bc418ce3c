"""General-purpose column helpers that Spark does not provide."""

from __future__ import annotations

import functools
import operator
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import call_function, coalesce, col, concat, lit


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def int_divide(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def zero_if_null(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def is_true(condition: Column | str) -> Column:
    """Evaluate a condition, treating null as false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return functools.reduce(operator.and_, conditions)


def all_not_null(*columns: Column | str) -> Column:
    """Return true where all columns are non-null."""
    return all_of(as_column(column).isNotNull() for column in columns)


def fill_template(template: str, **values: Column) -> Column:
    """Fill a template's ``{name}`` placeholders. Any null value makes the result null."""
    parts = []
    for literal_text, field_name, _, _ in string.Formatter().parse(template):
        if literal_text:
            parts.append(lit(literal_text))
        if field_name:
            parts.append(values[field_name].cast("string"))
    return concat(*parts)
