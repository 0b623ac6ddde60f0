"""Null handling and numeric parsing for raw cell values.

Unparseable values become null instead of raising an error.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl, when

ColumnOrName = Column | str

# Strings that providers use for missing values.
NULL_STRINGS = ("", "NA")

# Spark's cast is too permissive: it accepts '68F', '7d' and 'NaN' as numbers.
_NUMBER_PATTERN = r"^ *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)? *+\z"
_UNSIGNED_INT_PATTERN = r"^\d++\z"

# Approximate floating-point error in sums of doubles whose true result is zero.
ZERO_TOLERANCE = 1e-9


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def present(text: ColumnOrName) -> Column:
    """Return true if the text is not missing. Supports Parquet predicate pushdown."""
    text = as_column(text)
    return text.isNotNull() & ~text.isin(*NULL_STRINGS)


def null_safe_isin(value: ColumnOrName, candidates: Iterable) -> Column:
    """Like `isin`, but return false for null so that negating it keeps unflagged rows."""
    value = as_column(value)
    return value.isNotNull() & value.isin(*candidates)


def to_text(value: ColumnOrName) -> Column:
    """Cast to string, mapping missing values to null. Case and whitespace are preserved."""
    text = as_column(value).cast("string")
    return when(~text.isin(*NULL_STRINGS), text)


def finite(number: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    # x % inf is x if finite, otherwise NaN. A conditional would evaluate the input twice.
    return nanvl(as_column(number) % math.inf, lit(None))


def to_number(text: ColumnOrName) -> Column:
    """Parse a decimal number such as ' 7.5 ', '.5' or '1e2'; '<0.1' and '7,5' become null."""
    text = as_column(text)
    return finite(when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")))


def to_count(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a non-negative integer."""
    text = as_column(text)
    return when(text.rlike(_UNSIGNED_INT_PATTERN), text.try_cast("bigint"))


def snap_to_zero(number: ColumnOrName) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with exactly zero."""
    number = as_column(number)
    return when(F.abs(number) < ZERO_TOLERANCE, 0.0).otherwise(number)


def clamp(number: ColumnOrName, low: float, high: float) -> Column:
    """Clamp the number to [low, high], preserving nulls."""
    number = as_column(number)
    return when(number < low, low).when(number > high, high).otherwise(number)
