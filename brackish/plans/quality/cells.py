"""Audit cells that fail to parse and silently become null."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from brackish import schemas
from brackish.functions.cells import present, to_number
from brackish.functions.dates import (
    HM,
    HMS,
    MDY,
    YMD,
    parse_date,
    parse_date_lenient,
    parse_time_of_day,
)
from brackish.operators.columns import stack
from brackish.sources.tables import read_table

ColumnParsers = Mapping[str, Callable[[str], Column]]

_ymd = partial(parse_date, layout=YMD)
_mdy = partial(parse_date, layout=MDY)
_hm = partial(parse_time_of_day, layout=HM)
_hms = partial(parse_time_of_day, layout=HMS)

# The string columns that curation parses in each export, mapped to their parsers.
_TYPED_COLUMNS: tuple[tuple[schemas.Table, ColumnParsers], ...] = (
    (
        schemas.WQP_RESULTS,
        {
            "activity_start_date": _ymd,
            "activity_start_time": _hms,
            "result_measure_value": to_number,
        },
    ),
    (schemas.BUZZARDS_SAMPLES, {"samp_date": _mdy, "samp_time": _hm}),
    (schemas.CHESAPEAKE_RESULTS, {"sample_date": _mdy, "sample_time": _hms}),
    (
        schemas.RIDOH_RESULTS,
        {"date_of_sample": _mdy, "sample_time": _hms, "concentration": to_number},
    ),
)


def find_unparseable_cells(df: DataFrame, parsers: ColumnParsers) -> DataFrame:
    """Return `row_id`, `column_name` and `cell_text` for each populated cell that fails to parse."""
    parse_failures = [
        when(
            present(column) & parse(column).isNull(),
            struct(lit(column).alias("column_name"), col(column).alias("cell_text")),
        )
        for column, parse in parsers.items()
    ]
    return df.select("row_id", inline(array(*parse_failures))).where(
        "cell_text IS NOT NULL"
    )


def unreadable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export values that cannot be parsed as the expected number, date or time."""
    cells = stack(
        find_unparseable_cells(read_table(spark, data_dir, table), parsers).withColumn(
            "table_name", lit(table.name)
        )
        for table, parsers in _TYPED_COLUMNS
    )
    return cells.groupBy("table_name", "column_name", "cell_text").agg(
        count("*").alias("n"), F.min("row_id").alias("first_row_id")
    )


def lenient_sample_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the Rhode Island sample dates leniently, flagging those that curation cannot parse."""
    results = read_table(spark, data_dir, schemas.RIDOH_RESULTS).withColumn(
        "date", parse_date_lenient("date_of_sample")
    )
    return results.select(
        "row_id",
        "date",
        (isnotnull("date") & _mdy("date_of_sample").isNull()).alias("recovered"),
        _hms("sample_time").alias("seconds"),
    )
