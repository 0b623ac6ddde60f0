"""Helpers for validating, cleaning and renaming columns, and for unioning DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, rint, when

from brackish.functions.cells import NULL_STRINGS, to_count, to_number, to_text
from brackish.functions.dates import YMD, parse_date
from brackish.functions.records import normalize_name
from brackish.schemas import Schema

# SQL predicate templates that match non-missing values, keyed by data type.
_IS_PRESENT_SQL = {
    "string": "{} NOT IN " + str(NULL_STRINGS),
    "double": "abs({}) < double('Infinity')",
}


class UnusableInputError(ValueError):
    """Raised when reading an input would drop or corrupt rows."""


class MissingColumnsError(UnusableInputError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, columns: Iterable[str]):
        self.columns = list(columns)
        super().__init__(
            f"{source} lacks the needed columns: {', '.join(self.columns)}"
        )


def require_columns(frame: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise `MissingColumnsError` if any required columns are missing, listing all of them."""
    existing = {name.lower() for name in frame.columns}
    missing = [name for name in required if name.lower() not in existing]
    if missing:
        raise MissingColumnsError(source, missing)


def blank_to_null(frame: DataFrame, always_filled: Collection[str] = ()) -> DataFrame:
    """Replace missing values (empty strings, 'NA', NaN and infinities) with null.

    Columns in `always_filled` are left unchanged. Filter on raw columns first where possible,
    because predicates on cleaned columns cannot be pushed down to the scan.
    """
    exprs = []
    for name, dtype in frame.dtypes:
        expr = _quoted(name)
        if dtype in _IS_PRESENT_SQL and name not in always_filled:
            expr = f"CASE WHEN {_IS_PRESENT_SQL[dtype].format(expr)} THEN {expr} END AS {expr}"
        exprs.append(expr)
    return frame.selectExpr(*exprs)


def select_rename(frame: DataFrame, renames: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using an old-to-new name mapping, in mapping order."""
    return frame.selectExpr(
        *(f"{_quoted(old)} AS {_quoted(new)}" for old, new in renames.items())
    )


def conform_schema(frame: DataFrame, schema: Schema, **derived: Column) -> DataFrame:
    """Add `derived` columns, then project and cast to `schema`. Missing columns become typed nulls."""
    if derived:
        frame = frame.withColumns(derived)
    existing = {name.lower() for name in frame.columns}
    sources = {
        name: _quoted(name) if name.lower() in existing else "NULL" for name in schema
    }
    return frame.selectExpr(
        *(
            f"CAST({sources[name]} AS {dtype}) AS {_quoted(name)}"
            for name, dtype in schema.items()
        )
    )


def normalize_headers(frame: DataFrame) -> DataFrame:
    """Normalize column names to contain only ASCII letters, digits and underscores."""
    return frame.toDF(*map(normalize_name, frame.columns))


def parse_as(text: Column, dtype: str) -> Column:
    """Parse a string column as a Spark SQL type. Missing or malformed values become null."""
    if dtype == "bigint":
        return to_count(text)
    if dtype == "date":
        return parse_date(text, YMD)
    if dtype == "double":
        return to_number(text)
    if dtype == "int":
        number = to_number(text)
        return when(number == rint(number), number.try_cast(dtype))
    return to_text(text).try_cast(dtype)


def fields_by_position(array_col: str, schema: Schema) -> list[Column]:
    """Map a string array to `schema` by position, padding with nulls and dropping extra fields."""
    return [
        parse_as(get(array_col, index), dtype).alias(name)
        for index, (name, dtype) in enumerate(schema.items())
    ]


def stack(frames: Iterable[DataFrame | None], fill_absent: bool = False) -> DataFrame:
    """Union DataFrames by column name, skipping None entries.

    With `fill_absent`, missing columns are filled with null instead of raising an error.
    """
    dfs = [frame for frame in frames if frame is not None]
    if not dfs:
        raise ValueError("there are no frames to stack")
    return reduce(lambda acc, df: acc.unionByName(df, fill_absent), dfs)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
