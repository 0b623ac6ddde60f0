"""Join helpers for enriching measurements with lookup data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that `df` is never collected to the driver for a broadcast.

    Spark estimates a join side's size from its source files, ignoring rows added by an explode, and
    plans each join in a loop independently. Adaptive query execution (AQE) still splits hot keys.
    """
    return df.hint("merge")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "left",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join `left` and `right`, treating null join keys as equal.

    `on` names the join keys, or maps left key names to right key names. Only the left keys are
    kept, and other columns present on both sides get the `suffixes`. `how` is "left", "inner",
    "semi" or "anti". Duplicate keys in `right` fan out the matching rows.

    Station lists grow with the data, so there is no broadcast hint: Spark broadcasts `right` only
    if it is small enough. Otherwise it reshuffles both sides, since a null-safe key never matches
    the output partitioning of an earlier aggregation. AQE needs this plan shape to split a hot key
    across tasks. It applies even when `right` is an aggregate of `left`, where a plain equi-join
    would leave the hot key in a single task.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if not isinstance(on, Mapping):
        on = {key: key for key in ([on] if isinstance(on, str) else on)}

    key_aliases = {key: f"_key_{index}" for index, key in enumerate(on.values())}
    shared_cols = set()
    if how in ("left", "inner"):
        shared_cols = set(left.columns) & (set(right.columns) - set(key_aliases))
    left_renames = {name: name + suffixes[0] for name in shared_cols - set(on)}
    right_renames = {name: name + suffixes[1] for name in shared_cols}

    condition = expr(
        " AND ".join(
            f"`{left_key}` <=> {key_aliases[right_key]}"
            for left_key, right_key in on.items()
        )
    )
    left = left.withColumnsRenamed(left_renames) if left_renames else left
    right = right.withColumnsRenamed({**key_aliases, **right_renames})
    return left.join(right, condition, how).drop(*key_aliases.values())
