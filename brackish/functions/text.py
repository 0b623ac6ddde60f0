"""String expressions for parsing provider labels and formatting display text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    format_string,
    lit,
    map_from_arrays,
    regexp_extract,
    replace,
    rtrim,
    substring_index,
    when,
)

from brackish.functions.cells import ColumnOrName, as_column

# Enough decimal places to include the last significant digit of the smallest double.
_MAX_DECIMAL_PLACES = 340


def first_word(text: ColumnOrName) -> Column:
    """Cut the text after its first run of letters: 'Dissolved oxygen (DO)' gives 'Dissolved'."""
    return regexp_extract(text, "^[^A-Za-z]*+[A-Za-z]*+", 0)


def before_comma(text: ColumnOrName) -> Column:
    """The text before the first comma: 'Temperature, water' gives 'Temperature'."""
    return substring_index(text, ",", 1)


def label_prefix(text: ColumnOrName) -> Column:
    """Return the part of 'label - code' before the first ' -', or the full text if absent."""
    return substring_index(text, " -", 1)


def code_suffix(text: ColumnOrName) -> Column:
    """Return the part of 'label - code' after the last ' - ', or the full text if absent."""
    return substring_index(text, " - ", -1)


def strip_token(text: ColumnOrName, token: str) -> Column:
    """Remove all occurrences of `token` from the text."""
    return replace(text, lit(token))


def translate(code: ColumnOrName, lookup: Mapping[str, str]) -> Column:
    """Map a code to its name using a small static lookup. Unknown codes become null."""
    return map_from_arrays(lit([*lookup]), lit([*lookup.values()]))[as_column(code)]


def plain_decimal(number: ColumnOrName) -> Column:
    """Format a double as its shortest decimal string with no exponent: '20', '7.5', '0.0001'."""
    # Adding zero turns -0.0 into 0.0.
    number = as_column(number) + 0.0
    text = number.cast("string")
    fixed_point = format_string(f"%.{_MAX_DECIMAL_PLACES}f", number)
    padded = when(text.contains("E"), fixed_point).otherwise(text)
    return rtrim(rtrim(padded, lit("0")), lit("."))


def concat_with_spaces(*parts: Column | str) -> Column:
    """Join parts with single spaces, rendering null as NA. Python strings are literals."""
    placeholder = lit("NA")
    strings = [
        (
            lit(part)
            if isinstance(part, str)
            else coalesce(part.cast("string"), placeholder)
        )
        for part in parts
    ]
    return concat_ws(" ", *strings)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, comma-separated in order, or '' if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
