"""Deterministic aggregate expressions, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    expr,
    floor,
    isnull,
    rint,
    sort_array,
    struct,
    xxhash64,
)

from brackish.functions.cells import ColumnOrName, as_column
from brackish.functions.dates import combine_date_time

_DECIMALS = 6
_UNIT = 10**_DECIMALS
_SUMS = ("count", "units", "millionths")


def nulls_last_sort_fields(*columns: ColumnOrName) -> list[Column]:
    """Return struct fields that sort by the given columns, ascending with nulls last."""
    fields = (
        part for column in map(as_column, columns) for part in (column.isNull(), column)
    )
    return [field.alias(f"_order_{index}") for index, field in enumerate(fields)]


def mean_timestamp(day: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the mean timestamp of rows grouped by `day`, rounded down to the second.

    Averages seconds since midnight because summing full timestamps can overflow.
    """
    return combine_date_time(
        day, call_function("div", F.sum(seconds), F.count(seconds))
    )


def ordered_concat(text: str, order: str, separator: str = ", ") -> Column:
    """Concatenate a group's strings, sorted by `order`. Use only on small, bounded groups."""
    return array_join(sort_array(collect_list(struct(order, text)))[text], separator)


def content_hash(columns: Sequence[str]) -> Column:
    """Return an order-independent checksum of a group's rows, including duplicates.

    Checksums are additive: the checksum of a union of groups is the sum of their checksums.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.sum(xxhash64(*columns, *map(isnull, columns)).cast("decimal(19, 0)"))


@dataclass(frozen=True)
class ExactMean:
    """A fixed-point mean that rounds consistently regardless of partitioning or batching.

    Readings often average to an exact tie such as 20.125, where the last bit of a floating-point
    sum would decide the rounding. Each value is therefore rounded to six decimals and summed as
    two integers: units and millionths. These sums are exact, can be merged in any order, and are
    much cheaper than a decimal sum.
    """

    column: str

    def terms(self) -> dict[str, Column]:
        """Return the per-row expressions to sum, keyed by aggregate column name."""
        value = col(self.column)
        units = rint(value)
        terms = (
            value.isNotNull().cast("bigint"),
            units,
            floor((value - units) * _UNIT + 0.5),
        )
        return {f"{self.column}_{name}": term for name, term in zip(_SUMS, terms)}

    def rounded(self, digits: int = 2) -> Column:
        """Return the mean from the summed `terms`, rounded half to even, or null if no values."""
        count, units, millionths = (f"`{self.column}_{name}`" for name in _SUMS)
        # Split off an even number of whole units so the remainder, in millionths, fits in a long.
        residual_units = f"({units} % (2 * {count}))"
        total = f"(try_cast({residual_units} AS bigint) * {_UNIT} + {millionths})"
        # Half-even rounding repeats every two steps of the last digit. Reducing modulo two steps
        # leaves a remainder that can be compared exactly with both tie points.
        step = f"({count} * {10 ** (_DECIMALS - digits)})"
        rem = f"pmod({total}, 2 * {step})"
        scaled_mean = (
            f"({units} - {residual_units}) / {count} * {10**digits} + ({total} - {rem}) div {step}"
            f" + int(2 * {rem} > {step}) + int(2 * {rem} >= 3 * {step})"
        )
        return expr(f"({scaled_mean}) / {10**digits}")
