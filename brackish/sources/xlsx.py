"""Executor-side parser for `workbooks` that extracts cell text from .xlsx archives."""

from __future__ import annotations

import io
import posixpath
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A sheet's tab position, the headers to select, and the number of rows to skip before the header.
SheetSpec = tuple[int, Sequence[str], int]

ROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "sheet": pa.int32(),
        "sheet_row": pa.int32(),
        "texts": pa.list_(pa.string()),
        "numeric": pa.list_(pa.bool_()),
        "problem": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000
# Exceptions raised when reading a truncated, encrypted or malformed workbook.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def unpack(
    batches: Iterator[pa.RecordBatch], sheets: Sequence[SheetSpec]
) -> Iterator[pa.RecordBatch]:
    """Parse batches of `file_name` and `content` into batches of sheet rows."""
    rows = (
        row
        for batch in batches
        for file_name, content in zip(batch["file_name"], batch["content"])
        for row in _iter_workbook_rows(file_name.as_py(), content.as_py(), sheets)
    )
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([*zip(*batch_rows)], ROW_SCHEMA)


def _iter_workbook_rows(
    file_name: str, content: bytes | None, sheets: Sequence[SheetSpec]
) -> Iterator[tuple]:
    """Yield `ROW_SCHEMA` rows. A parse failure yields a final error row, possibly after data rows."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        sheet_paths, shared_strings = _read_workbook_metadata(archive)
        for position, headers, skip_rows in sheets:
            if position > len(sheet_paths):
                raise ValueError(f"there is no sheet {position}")
            columns = None
            for row_number, cells in _iter_sheet_rows(
                archive, sheet_paths[position - 1], shared_strings
            ):
                if row_number <= skip_rows:
                    continue
                if columns is None:
                    column_by_header = {
                        text: column for column, (text, _) in reversed(cells.items())
                    }
                    columns = [column_by_header.get(header) for header in headers]
                else:
                    texts, numeric_flags = zip(
                        *(cells.get(column, (None, False)) for column in columns)
                    )
                    yield file_name, position, row_number, texts, numeric_flags, None
    except _CORRUPT_FILE_ERRORS as error:
        yield file_name, None, None, None, None, str(error) or type(error).__name__


def _read_workbook_metadata(archive: zipfile.ZipFile) -> tuple[list[str], list[str]]:
    """Return the sheets' archive paths in tab order, and the shared strings table."""
    path_by_id, shared_strings = {}, []
    for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship"):
        member = posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"])).lstrip(
            "/"
        )
        path_by_id[rel.attrib["Id"]] = member
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _parse_string_item(item)
                for item in _iter_elements(archive, member, "si")
            ]
    sheets = _iter_elements(archive, "xl/workbook.xml", "sheet")
    rel_ids = [
        value
        for sheet in sheets
        for key, value in sheet.attrib.items()
        if key.endswith("}id")
    ]
    return [path_by_id[rel_id] for rel_id in rel_ids], shared_strings


def _iter_sheet_rows(
    archive: zipfile.ZipFile, member: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, tuple[str | None, bool]]]]:
    """Yield `(row_number, {column: (text, is_numeric)})` for each row with at least one cell."""
    row_number = 0
    for row in _iter_elements(archive, member, "row"):
        row_number = int(row.get("r", row_number + 1))
        cells, column = {}, 0
        for cell in row:
            column = _column_number(cell.get("r", "")) or column + 1
            cell_type = cell.get("t", "n")
            namespace = cell.tag[:-1]
            text = cell.findtext(f"{namespace}v")
            if cell_type == "s" and text:
                text = shared_strings[int(text)]
            elif (inline_string := cell.find(f"{namespace}is")) is not None:
                text = _parse_string_item(inline_string)
            cells[column] = (None if cell_type == "e" else text, cell_type == "n")
        if cells:
            yield row_number, cells


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream an archive member's `tag` elements, clearing each after use to limit memory usage."""
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _parse_string_item(item: ElementTree.Element) -> str:
    """Return the text of a string item, which is either plain text or a series of rich text runs."""
    return "".join(
        part.text or "" for part in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _column_number(address: str) -> int:
    """Return the column number of a cell address: 1 for 'A7', 28 for 'AB7', 0 if empty."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
