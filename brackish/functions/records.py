"""Parsing for delimited text stored in a column, where Spark's file readers cannot be used."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    get,
    inline_outer,
    length,
    lit,
    nullif,
    nullifzero,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    struct,
    substring,
    transform,
    when,
)

from brackish.functions.cells import ColumnOrName

_NOT_ALPHANUMERIC = "[^A-Za-z0-9]"
_BYTE_ORDER_MARK = r"^\uFEFF"
# Possessive quantifiers keep the regex engine from recursing, so fields may have any length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_CSV_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+{_UNQUOTED_TEXT}'
_CSV_RECORD = rf"({_CSV_FIELD}(?:,{_CSV_FIELD})*+)(?:\r?\n|\z)"


def normalize_name(header: str) -> str:
    """Replace all but ASCII letters and digits with '_': 'Parameter #' becomes 'Parameter__'."""
    return re.sub(_NOT_ALPHANUMERIC, "_", header)


def strip_byte_order_mark(text: ColumnOrName) -> Column:
    return regexp_replace(text, _BYTE_ORDER_MARK, "")


@dataclass(frozen=True)
class RecordFormat:
    """Rules for splitting text into records.

    `pieces` returns all records, including empty ones. `whole_records` is a regex matching the
    complete records at the start of a possibly truncated string.
    """

    pieces: Callable[[ColumnOrName], Column]
    whole_records: str

    def split(self, text: ColumnOrName) -> Column:
        """Split the text into non-empty records."""
        return array_remove(self.pieces(text), "")

    def slices(self, content: str, slice_bytes: int) -> Column:
        """Split UTF-8 bytes into slices aligned to record boundaries.

        Each slice is a struct of `text` and `earlier`, the number of preceding records. A slice
        ends at the last record boundary before a multiple of `slice_bytes`. Only the bytes since
        the previous split point are scanned, and short inputs are not scanned at all.
        """
        # Bind the content to a lambda variable to avoid copying its bytes on every reference.
        return transform(array(content), lambda data: self._slices(data, slice_bytes))[
            0
        ]

    def _slices(self, content: Column, slice_bytes: int) -> Column:
        def read_range(start: Column, stop: Column) -> Column:
            return substring(content, start + 1, stop - start)

        def append_split_point(points: Column, stop: Column) -> Column:
            start, offset = (
                element_at(points, -1)[name] for name in ("start", "earlier")
            )

            def build_split_point(chunk: Column) -> Column:
                return _split_point(
                    start + length(chunk), offset + F.size(self.split(chunk))
                )

            # Latin-1 maps each byte to one character, so string lengths equal byte offsets.
            window = decode(read_range(start, stop), "ISO-8859-1")
            matches = array_remove(
                array(regexp_extract(window, self.whole_records, 0)), ""
            )
            return concat(points, transform(matches, build_split_point))

        def build_slices(points: Column) -> Column:
            def build_slice(point: Column, i: Column) -> Column:
                text = read_range(
                    point["start"], coalesce(get(points, i + 1)["start"], size)
                )
                return struct(
                    text.cast("string").alias("text"), point["earlier"].alias("earlier")
                )

            return transform(points, build_slice)

        size = octet_length(content)
        stops = array_remove(sequence(lit(0), size, lit(slice_bytes)), 0)
        initial = array(_split_point(lit(0), lit(0))).cast(
            "array<struct<start: int, earlier: long>>"
        )
        return aggregate(stops, initial, append_split_point, build_slices)


# Lines and CSV records end in LF or CRLF, except inside a quoted CSV field.
LINES = RecordFormat(lambda text: F.split(text, r"\r?\n"), r"^(?:[^\n]*+\n)*+")
CSV_RECORDS = RecordFormat(
    lambda text: regexp_extract_all(text, lit(_CSV_RECORD), 1),
    rf"^(?:{_CSV_FIELD}(?:,{_CSV_FIELD})*+\r?\n)*+",
)


def first_csv_record(text: ColumnOrName) -> Column:
    """Return the first CSV record without splitting the rest, or null if there is none."""
    record = regexp_extract(text, rf"{_BYTE_ORDER_MARK}?+(?:\r?\n)*+{_CSV_RECORD}", 1)
    return nullif(record, lit(""))


def split_quoted_fields(record: ColumnOrName, separator: str = ",") -> Column:
    """Split a record into fields, keeping quotes so callers can unquote only what they need."""
    escaped_sep = re.escape(separator)
    field_pattern = rf'{escaped_sep}((?:"{_QUOTED_TEXT}"?+)?+[^{escaped_sep}]*+)'
    return regexp_extract_all(concat(lit(separator), record), lit(field_pattern), 1)


def ends_inside_quotes(line: Column, separator: str = ",") -> Column:
    """Return true if a record's first line ends inside a quoted field, making it multiline."""
    escaped_sep = re.escape(separator)
    complete_fields = (
        rf'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^{escaped_sep}]*+{escaped_sep})*+'
    )
    return line.contains('"') & line.rlike(rf'^{complete_fields}"{_QUOTED_TEXT}\z')


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = regexp_replace(field, f'^"({_QUOTED_TEXT})"?', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_fields(record: str, separator: str = ",") -> Column:
    """Parse a record into unquoted fields, using a plain split if it contains no quotes.

    Fields are unquoted with `transform`. With one expression per field, Spark would generate a
    method too large for the JVM to compile.
    """
    unquoted = transform(split_quoted_fields(record, separator), unquote)
    plain_fields = F.split(record, re.escape(separator))
    return when(col(record).contains('"'), unquoted).otherwise(plain_fields)


def with_pushdown_barrier(fields: Mapping[str, Column]) -> Column:
    """Project the fields as columns through a generator that blocks predicate pushdown.

    Otherwise every predicate on a field would split the whole record again.
    """
    return inline_outer(
        array(struct(*(text.alias(name) for name, text in fields.items())))
    )


def parse_header(record: ColumnOrName, separator: str = ",") -> Column:
    """Parse a header record into column names, normalized as in `normalize_name`."""
    return transform(
        split_quoted_fields(record, separator),
        lambda field: regexp_replace(unquote(field), _NOT_ALPHANUMERIC, "_"),
    )


def find_column_index(header: str, aliases: Iterable[str]) -> Column:
    """Return the zero-based index of the first matching alias in a `parse_header` array.

    If no alias matches, the index is -1, for which `get` returns null.
    """
    positions = [
        nullifzero(array_position(header, normalize_name(name))) for name in aliases
    ]
    return (coalesce(*positions, lit(0)) - 1).cast("int")


def _split_point(start: Column, record_offset: Column) -> Column:
    return struct(start.alias("start"), record_offset.alias("earlier"))
