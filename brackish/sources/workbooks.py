"""Read sheets from multiple .xlsx workbooks as one table.

Spark has no built-in Excel source, so each task extracts the raw cells from its own workbooks.
Type conversion and all later steps run natively in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, transform, when
from pyspark.sql.pandas.types import from_arrow_schema

from brackish.functions.cells import to_number, to_text
from brackish.operators.joins import null_safe_join
from brackish.sources import xlsx
from brackish.sources.files import materialize


class Sheet(NamedTuple):
    """A sheet to read: its 1-based tab position, the headers to select and the title rows to skip."""

    position: int
    headers: tuple[str, ...]
    skip: int = 0

    def text(self, header: str) -> Column:
        return to_text(col("texts")[self.headers.index(header)])

    def number(self, header: str) -> Column:
        """Return the cell's numeric value, whether it is stored as a number or as text."""
        return col("numbers")[self.headers.index(header)]

    def serial(self, header: str) -> Column:
        """Return the Excel serial number of a date or time cell, or null if it contains text."""
        return when(col("numeric")[self.headers.index(header)], self.number(header))


class Workbooks:
    """Selected sheets, parsed once from a DataFrame of `file_name` and `content`."""

    def __init__(self, contents: DataFrame, sheets: Sequence[Sheet]):
        parse_workbooks = partial(
            xlsx.unpack, sheets=[tuple(sheet) for sheet in sheets]
        )
        # Parsing costs far more than shuffling the compressed bytes, so repartition first.
        repartitioned = contents.repartition("file_name")
        cells = repartitioned.mapInArrow(
            parse_workbooks, from_arrow_schema(xlsx.ROW_SCHEMA)
        )
        self._cells = materialize(
            cells.withColumn("numbers", transform("texts", to_number))
        )

    def unusable(self) -> DataFrame:
        """Return `file_name` and `problem` for workbooks that are corrupt or lack a requested sheet."""
        return self._cells.where("problem IS NOT NULL").select("file_name", "problem")

    def rows(self, sheet: Sheet) -> DataFrame:
        """Return the sheet's data rows that have at least one cell, across all valid workbooks."""
        rows = self._cells.where(col("sheet") == sheet.position).drop(
            "sheet", "problem"
        )
        return null_safe_join(rows, self.unusable(), "file_name", "anti")
