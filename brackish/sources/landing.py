"""Readers for the landing zone, which holds raw provider files awaiting ingestion.

The landing zone is either a directory or a table with one file per row. Both produce the same
DataFrames. `file_name` is the full relative path, so files with the same basename in different
subdirectories do not collide. Files are selected by a case-sensitive pattern on the basename, with
`*` as a wildcard. Hidden files are included.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    inline_outer,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    substring_index,
    when,
    xxhash64,
)

from brackish.functions import records
from brackish.functions.aggregates import content_hash
from brackish.functions.cells import to_text
from brackish.operators.columns import stack
from brackish.operators.joins import null_safe_join
from brackish.schemas import LANDED_FILES
from brackish.sources import files
from brackish.sources.delimited import DelimitedFiles
from brackish.sources.listing import TableSubset, FileSet, Input
from brackish.sources.tables import find_table, read_table
from brackish.sources.text_files import read_numbered_lines, read_records

# Below this table size per core, a few large files can skew the parsing workload.
_BROADCAST_BYTES_PER_CORE = 128 * 2**20


class LandingFolder:
    """A landing zone backed by a directory, listed recursively once at construction.

    Text files are streamed, so there is no limit on their size.
    """

    def __init__(
        self, spark: SparkSession, path: str | FileSet, large_bytes: int = 64 * 2**20
    ):
        self._files = path if isinstance(path, FileSet) else FileSet.at(spark, path)
        self.spark, self._large_bytes = spark, large_bytes
        self._lines: dict[str, DataFrame] = {}
        self._tables: dict[str, DelimitedFiles] = {}

    def names(self, pattern: str) -> DataFrame:
        """Return the `file_name` of each matching file, including empty files."""
        return self._files.manifest.where(
            matches_file_pattern("file_name", pattern)
        ).select("file_name")

    def source(self, pattern: str) -> Input:
        """Return the matching files as a fingerprint input, unaffected by changes to other files."""
        return self._files.matching(pattern)

    def only(self, file_names_df: DataFrame) -> LandingFolder:
        """Return a landing zone restricted to the `file_name` values in `file_names_df`."""
        names = self._listed_names(file_names_df)
        selected_files = self._files.where(lambda entry: entry.name in names)
        return LandingFolder(self.spark, selected_files, self._large_bytes)

    def inventory(self, previous_df: DataFrame | None = None) -> DataFrame:
        """Return `file_name`, `n_bytes`, `stamp` and `digest` for every file.

        The stamp changes whenever the file does, and duplicates share a size and digest. A file is
        hashed only if another file has the same size and the `previous_df` inventory has no digest
        for its stamp. Files larger than `large_bytes` are hashed line by line across tasks.
        """
        stamp = concat_ws("@", "n_bytes", "modified_ms").alias("stamp")
        current_df = self._files.manifest.select("file_name", "n_bytes", stamp)
        size_counts, digest_dfs = (
            Counter(entry.n_bytes for entry in self._files.entries),
            [],
        )
        files_to_hash = self._files.where(lambda entry: size_counts[entry.n_bytes] > 1)
        if previous_df is not None:
            reusable_df = previous_df.join(
                current_df, ["file_name", "stamp"], "semi"
            ).dropna(subset="digest")
            hashed_names = self._listed_names(reusable_df)
            files_to_hash = files_to_hash.where(
                lambda entry: entry.name not in hashed_names
            )
            digest_dfs.append(reusable_df.select("file_name", "digest"))
        small_files = files_to_hash.where(
            lambda entry: entry.n_bytes <= self._large_bytes
        )
        large_files = files_to_hash.where(
            lambda entry: entry.n_bytes > self._large_bytes
        )
        digest_dfs += [
            small_files.scan("binaryFile").select(
                small_files.name_of("path"), sha2("content", 256)
            )
        ]
        if large_files.entries:
            lines_by_file = read_numbered_lines(large_files, lit(True)).groupBy(
                "file_name"
            )
            digest_dfs.append(
                lines_by_file.agg(content_hash(["record_no", "text"]).cast("string"))
            )
        all_digests_df = stack(df.toDF("file_name", "digest") for df in digest_dfs)
        return null_safe_join(current_df, all_digests_df, "file_name")

    def lines(self, pattern: str) -> DataFrame:
        """Return `file_name`, `line_no` (1-based per file) and `line` for each non-empty line."""
        if pattern not in self._lines:
            self._lines[pattern] = read_records(self._texts(pattern)).rows
        return self._lines[pattern].toDF("file_name", "line_no", "line")

    def csv_headers(self, pattern: str) -> DataFrame:
        """Return each CSV file's `file_name` and normalised `header` (null if it has no records)."""
        headers_df = self._csv_files(pattern).headers.select("file_name", "header")
        return null_safe_join(self.names(pattern), headers_df, "file_name")

    def csv_records(self, pattern: str, headers: Mapping[str, str]) -> DataFrame:
        """Return `file_name`, `record_no` and a string column per `headers` key (null if missing)."""
        return self._csv_files(pattern).fields(_column_positions(headers))

    def csv_rows(self, pattern: str) -> DataFrame:
        """Return `file_name`, `record_no`, the unparsed `record` and the header's `n_columns`."""
        return self._csv_files(pattern).rows()

    def contents(self, pattern: str) -> DataFrame:
        """Return `file_name` and binary `content` for each matching file (null if it is empty)."""
        matched_files = self._files.matching(pattern)
        non_empty_df = matched_files.scan("binaryFile").withColumn(
            "file_name", matched_files.name_of("path")
        )
        empty_files_df = self._files.manifest.where(
            matches_file_pattern("file_name", pattern) & expr("n_bytes = 0")
        )
        return stack([non_empty_df, empty_files_df], fill_absent=True).select(
            "file_name", "content"
        )

    def _listed_names(self, file_names_df: DataFrame) -> set[str]:
        """Collect the file names that are also in the listing, which bounds the result size."""
        listed_df = self.names("*").join(file_names_df, "file_name", "semi")
        return set(listed_df.toArrow()["file_name"].to_pylist())

    def _texts(self, pattern: str) -> FileSet:
        return self._files.matching(pattern).where(
            lambda entry: not entry.name.endswith(".xlsx")
        )

    def _csv_files(self, pattern: str) -> DelimitedFiles:
        if pattern not in self._tables:
            self._tables[pattern] = DelimitedFiles(self._texts(pattern))
        return self._tables[pattern]


@dataclass(frozen=True)
class LandedTable:
    """A landing zone stored as `file_name`, `body_text` and `body_bytes` rows. See `LandingFolder`.

    Text is first split by offset into record-aligned slices of about `slice_bytes`, so no single
    array holds all records of a large file. If `tasks` is set, the slices are repartitioned into
    that many partitions for parsing. The table is scanned once in either case.
    """

    landed: DataFrame
    slice_bytes: int = 2**20
    tasks: int | None = None

    @property
    def spark(self) -> SparkSession:
        return self.landed.sparkSession

    def names(self, pattern: str) -> DataFrame:
        return self._named(pattern).select("file_name")

    def source(self, pattern: str) -> Input:
        return self.landed if pattern == "*" else TableSubset(self._named(pattern))

    def only(self, file_names_df: DataFrame) -> LandedTable:
        return replace(
            self, landed=self.landed.join(file_names_df, "file_name", "semi")
        )

    def inventory(self, previous_df: DataFrame | None = None) -> DataFrame:
        """Hash every file and derive its stamp from the hash, as rows have no modification time."""
        content = coalesce("body_bytes", col("body_text").cast("binary"), lit(b""))
        n_bytes = octet_length(content).cast("bigint").alias("n_bytes")
        digest = sha2(content, 256).alias("digest")
        # Loaders read only one of the two body columns, so the stamp must reflect each of them.
        text_hash = when(isnotnull("body_bytes"), xxhash64("body_text"))
        stamp = concat_ws("+", digest, text_hash).alias("stamp")
        return self.landed.select("file_name", n_bytes, stamp, digest)

    def lines(self, pattern: str) -> DataFrame:
        lines_df = self._records(self._texts(pattern), records.LINES)
        return lines_df.selectExpr(
            "file_name", "place + 1 AS line_no", "record AS line"
        )

    def csv_headers(self, pattern: str) -> DataFrame:
        header = records.parse_header(records.first_csv_record("body"))
        return self._texts(pattern).select("file_name", header.alias("header"))

    def csv_records(self, pattern: str, headers: Mapping[str, str]) -> DataFrame:
        header = records.parse_header(records.first_csv_record("body"))
        with_positions_df = (
            self._texts(pattern)
            .withColumn("header", header)
            .withColumns(_column_positions(headers))
        )
        fields = {column: get("fields", column) for column in headers}
        return (
            self._records(with_positions_df.drop("header"), records.CSV_RECORDS)
            .where("place > 0")
            .withColumn("fields", records.parse_fields("record"))
            .select(
                "file_name",
                col("place").alias("record_no"),
                records.with_pushdown_barrier(fields),
            )
        )

    def csv_rows(self, pattern: str) -> DataFrame:
        header = records.split_quoted_fields(records.first_csv_record("body"))
        text_df = self._texts(pattern).withColumn("n_columns", size(header))
        records_df = self._records(text_df, records.CSV_RECORDS).where("place > 0")
        return records_df.selectExpr(
            "file_name", "place AS record_no", "record", "n_columns"
        )

    def contents(self, pattern: str) -> DataFrame:
        return self._named(pattern).selectExpr("file_name", "body_bytes AS content")

    def _named(self, pattern: str) -> DataFrame:
        return self.landed.where(matches_file_pattern("file_name", pattern))

    def _texts(self, pattern: str) -> DataFrame:
        return self._named(pattern).select(
            "file_name", to_text("body_text").alias("body")
        )

    def _records(self, text_df: DataFrame, layout: records.RecordFormat) -> DataFrame:
        """Explode `body` into `place` (0-based index) and `record`, keeping the other columns."""
        other_columns = text_df.drop("body").columns
        content = records.strip_byte_order_mark("body").cast("binary").alias("content")
        exploded_slices = inline_outer(layout.slices("content", self.slice_bytes))
        slices_df = text_df.select(*other_columns, content).select(
            *other_columns, exploded_slices
        )
        if self.tasks:
            slices_df = slices_df.repartition(self.tasks, "file_name", "earlier")
        exploded_records = posexplode(layout.split("text")).alias("place", "record")
        numbered_df = slices_df.select(*other_columns, "earlier", exploded_records)
        return numbered_df.selectExpr(
            *other_columns, "earlier + place AS place", "record"
        )


Landing = LandingFolder | LandedTable


def open_landing(spark: SparkSession, data_dir: str) -> Landing:
    """Open the `landed_files` directory in `data_dir`, falling back to the table of that name."""
    landing_dir = f"{data_dir}/{LANDED_FILES.name}"
    if files.exists(spark, landing_dir):
        return LandingFolder(spark, landing_dir)
    landed_df = read_table(spark, data_dir, LANDED_FILES)
    path, _ = find_table(spark, data_dir, LANDED_FILES)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = files.total_bytes(spark, path) < num_cores * _BROADCAST_BYTES_PER_CORE
    return LandedTable(landed_df, tasks=num_cores if is_small else None)


def matches_file_pattern(path_column: str, pattern: str) -> Column:
    """Return whether the basename of the path in `path_column` matches `pattern`."""
    like_pattern = pattern.translate(
        str.maketrans({"*": "%", "%": r"\%", "_": r"\_", "\\": r"\\"})
    )
    # The prefix filter is redundant, but unlike the full pattern it can be pushed down to the scan.
    path = col(path_column)
    prefix = pattern.partition("*")[0]
    has_prefix = path.startswith(prefix) | path.contains(f"/{prefix}")
    return has_prefix & substring_index(path, "/", -1).like(like_pattern)


def _column_positions(headers: Mapping[str, str]) -> dict[str, Column]:
    return {
        column: records.find_column_index("header", [name])
        for column, name in headers.items()
    }
