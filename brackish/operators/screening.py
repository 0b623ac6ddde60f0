"""Row-level data quality rules, defined once and used for both curation and quarantine."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from brackish.functions.cells import null_safe_isin, present
from brackish.functions.dates import wall_clock

# Maps each rejection reason to the condition that a row must satisfy to pass.
# A condition that evaluates to null counts as a failure.
Rules = Mapping[str, Column]


def has_no_excluded_flags(flag_columns: Iterable[str], excluded: Iterable) -> Column:
    """Check that no flag column contains an excluded code. Missing flags pass."""
    return reduce(
        operator.and_, (~null_safe_isin(flag, excluded) for flag in flag_columns)
    )


def is_valid_unit(unit_col: str, rejected_units: Iterable[str]) -> Column:
    """Check that the unit is not in `rejected_units`. Unlike a missing flag, a missing unit fails."""
    return present(unit_col) & ~col(unit_col).isin(*rejected_units)


def filter_accepted(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.where(reduce(operator.and_, rules.values()))


def rejection_reason(rules: Rules) -> Column:
    """Return the reason for the first rule that a row fails, or null if it passes them all."""
    return coalesce(
        *(
            when(~condition.eqNullSafe(True), reason)
            for reason, condition in rules.items()
        )
    )


def filter_rejected(df: DataFrame, rules: Rules) -> DataFrame:
    """Return exactly the rows that `filter_accepted` drops, unchanged except for an added `reason`."""
    return df.withColumn("reason", rejection_reason(rules)).where("reason IS NOT NULL")


def in_period(timestamp_col: str, period: tuple[datetime, datetime]) -> Column:
    """Check that a wall-clock timestamp falls within the period, inclusive of both bounds."""
    return col(timestamp_col).between(*map(wall_clock, period))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like `where`, but prevent predicate pushdown.

    Spark pushes a filter on a parsed column down to the scan, where it re-parses the value for
    each comparison, including for rows that an intermediate join would have dropped.
    """
    pushdown_barrier = explode(when(condition, array(lit(True))))
    return df.withColumn("_kept", pushdown_barrier).drop("_kept")
