"""Read text files as numbered lines or CSV records, splitting large files across tasks.

A newline inside quotes does not end a record, and a task that starts mid-file cannot know whether
it is inside quotes. Each task assumes it is not, speculatively joins its lines into records, and
records its chunk's final quote state for both possible initial states. A summary table with one row
per chunk then identifies the wrong assumptions and each chunk's record offset. Only records that
span a chunk boundary, and misparsed lines up to the point where both parses converge, are shuffled.

Files are read once and materialized, because Spark may split them differently on another scan.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from brackish.functions.records import ends_inside_quotes
from brackish.operators.columns import UnusableInputError
from brackish.operators.joins import null_safe_join
from brackish.sources.files import materialize, materialize_with_metric
from brackish.sources.listing import FileSet
from brackish.sources.stretches import (
    FRAGMENT_SCHEMA,
    CHUNK_KEY,
    cut_lines,
    split_chunk,
)

# Approximate size of the chunks in which a task processes its file split.
STRETCH_BYTES = 32 * 2**20
# A longer record is assumed to have an unclosed quote that would consume the rest of the file.
MAX_RECORD_BYTES = 128 * 2**20

_RECORD_COLUMNS = ["file_name", "n_records", "record_no", "leading", "text"]


class Records(NamedTuple):
    """Records read from a set of files.

    `rows` has `file_name`, a 1-based `record_no` and `record`. `firsts` has each file's first
    `record` and its `n_records`, and omits files with no records.
    """

    rows: DataFrame
    firsts: DataFrame


def read_records(
    files: FileSet, separator: str | None = None, crlf: bool = True
) -> Records:
    """Read non-empty records terminated by LF or, if `crlf` is set, by CRLF.

    If a field `separator` is given, records may contain quoted newlines; otherwise each line is one
    record. A file with a record larger than `MAX_RECORD_BYTES` is rejected.
    """
    text = col("text")
    if separator:
        records = _read_quoted_records(files, separator, crlf)
    else:
        records = read_numbered_lines(files, ~text.isin(["", "\r"] if crlf else [""]))
    if crlf:
        text = when(text.endswith("\r"), regexp_replace(text, r"\r\z", "")).otherwise(
            text
        )
    records = records.withColumn("record", text)
    # Filtering on the stored `leading` flag is redundant, but lets the scan skip most pages.
    first_records = records.where("leading AND record_no = 1").select(
        "file_name", "record", "n_records"
    )
    return Records(records.select("file_name", "record_no", "record"), first_records)


def read_numbered_lines(files: FileSet, predicate: Column) -> DataFrame:
    """Return `file_name`, `record_no` and `text` for matching lines, without shuffling or sorting them."""
    # The ID only increments when evaluated, so non-matching lines leave no gaps.
    position = when(predicate, monotonically_increasing_id())
    lines = (
        _lines(files).withColumnRenamed("value", "text").withColumn("place", position)
    )
    lines = materialize(lines).where("place IS NOT NULL").withColumn("stretch", lit(0))
    splits = lines.groupBy(*CHUNK_KEY).agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    offsets = _with_record_offsets(splits, files).withColumn(
        "shift", expr("shift - last")
    )
    return _with_record_numbers(
        lines.withColumn("leading", lit(True)), materialize(offsets)
    ).select(*_RECORD_COLUMNS)


def _read_quoted_records(files: FileSet, separator: str, crlf: bool) -> DataFrame:
    schema = from_arrow_schema(FRAGMENT_SCHEMA)
    parse_speculatively = partial(cut_lines, crlf=crlf, stretch_bytes=STRETCH_BYTES)
    fragments = materialize(
        _with_quote_states(_lines(files), separator).mapInArrow(
            parse_speculatively, schema
        )
    )
    chunks = (
        _propagate_quote_state(
            fragments.where("piece = 0").select(*CHUNK_KEY, "summary.*")
        )
        .withColumn("starts_inside", lag("ends_inside", 1, False).over(_file_window()))
        .withColumn("size", expr("IF(starts_inside, size_inside, size_outside)"))
        .select(*CHUNK_KEY, "starts_inside", "ends_inside", "size")
    )
    chunks = _with_record_offsets(chunks, files)
    chunks, has_spanning_records = materialize_with_metric(
        chunks, bool_or("ends_inside")
    )
    numbered = _with_record_numbers(fragments, chunks)
    if not has_spanning_records:
        return numbered.where("place IS NOT NULL").select(*_RECORD_COLUMNS)

    def reparse_chunk(lines: pa.Table) -> pa.Table:
        sorted_lines = lines.sort_by([("piece", "ascending"), ("line", "ascending")])
        return split_chunk(
            sorted_lines, crlf, starts_inside=True, size=lines["size"][0].as_py()
        )

    needs_reparse = expr("doubtful AND starts_inside")
    lines = posexplode(split("text", "\n")).alias("line", "value")
    lines = numbered.where(needs_reparse).select(*CHUNK_KEY, "size", "piece", lines)
    lines = _with_quote_states(lines, separator)
    reparsed = _with_record_numbers(
        lines.groupBy(*CHUNK_KEY).applyInArrow(reparse_chunk, schema), chunks
    )
    complete_records = numbered.where(
        ~needs_reparse & expr("place IS NOT NULL AND NOT partial")
    )
    to_merge = numbered.where(~needs_reparse & col("partial")).unionByName(
        reparsed.where("place IS NOT NULL")
    )
    return complete_records.select(*_RECORD_COLUMNS).unionByName(
        _merge_fragments(to_merge)
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Reassemble each record from its fragments in consecutive chunks."""
    size = F.sum(octet_length("text"))
    fragments, total_bytes = materialize_with_metric(fragments, size)
    records = fragments.groupBy("file_name", "n_records", "record_no")
    oversized_records = records.agg(size.alias("size")).where(
        col("size") > MAX_RECORD_BYTES
    )
    if total_bytes > MAX_RECORD_BYTES and (oversized := oversized_records.first()):
        raise UnusableInputError(
            f"record {oversized.record_no} of {oversized.file_name} has over {MAX_RECORD_BYTES} bytes;"
            " a quote in it may never close"
        )
    sorted_texts = sort_array(collect_list(struct("split", "stretch", "text")))["text"]
    return records.agg(
        lit(True).alias("leading"), array_join(sorted_texts, "\n").alias("text")
    )


def _lines(files: FileSet) -> DataFrame:
    metadata_columns = ["_metadata.file_path", "_metadata.file_block_start AS split"]
    return files.scan("text", lineSep="\n").selectExpr(*metadata_columns, "value")


def _with_quote_states(lines: DataFrame, separator: str) -> DataFrame:
    """Flag whether each line ends inside quotes, per initial state: `from_outside`, `from_inside`."""
    line = col("value")
    opens_quote = ends_inside_quotes(line, separator)
    stays_open = ~line.contains('"') | ends_inside_quotes(
        concat(lit('"'), line), separator
    )
    return lines.withColumns({"from_outside": opens_quote, "from_inside": stays_open})


def _propagate_quote_state(chunks: DataFrame) -> DataFrame:
    """Add `ends_inside`, each chunk's actual final quote state, given that files start unquoted.

    A chunk either preserves the incoming state, toggles it, or resets it to a fixed value.
    """
    toggle_count = count_if(expr("from_outside AND NOT from_inside")).over(
        _file_window()
    )
    reset_state = expr("IF(from_outside = from_inside, from_outside != swapped, NULL)")
    return (
        chunks.withColumn("swapped", toggle_count % 2 == 1)
        .withColumn("settled", last(reset_state, True).over(_file_window()))
        .withColumn("ends_inside", expr("coalesce(settled, false) != swapped"))
    )


def _with_record_offsets(chunks: DataFrame, files: FileSet) -> DataFrame:
    """Add `file_name`, and the running (`shift`) and total (`n_records`) record counts per file."""
    totals = {
        "shift": F.sum("size").over(_file_window()),
        "n_records": F.sum("size").over(Window.partitionBy("file_path")),
    }
    return chunks.withColumns({"file_name": files.name_of("file_path"), **totals})


def _with_record_numbers(fragments: DataFrame, chunks: DataFrame) -> DataFrame:
    joined = null_safe_join(fragments, chunks, CHUNK_KEY)
    return joined.withColumn("record_no", expr("place + shift"))


def _file_window() -> WindowSpec:
    return Window.partitionBy("file_path").orderBy("split", "stretch")
