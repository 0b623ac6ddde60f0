"""A clustered table that minimizes the data scanned by key and date range lookups.

Rows are sorted by key and day, so a key's date range is contiguous within one file, or a few files
for a large key. Lookups prune at three levels. An index of each key's date range per file prunes
files. Within a file, column statistics and either a dictionary or, when key cardinality is too high
for one, a Bloom filter prune row groups. Within a row group, the page index prunes pages.

The table is a list of independently sorted and indexed segments. A new input file becomes a new
segment, which avoids re-sorting the whole table. Small segments are compacted until each is at
least twice the size of the next, which keeps the segment count logarithmic.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    greatest,
    least,
    trunc,
    xxhash64,
)

from brackish.operators.columns import conform_schema, require_columns
from brackish.operators.joins import null_safe_join, without_broadcast
from brackish.operators.skew import num_sort_partitions
from brackish.sources import files
from brackish.sources.datasets import Dataset
from brackish.sources.formats import Parquet
from brackish.sources.listing import FileEntry, FileSet
from brackish.sources.tables import create_lookup_table

PERIOD_COLUMNS = ("first_day", "last_day")

# Maximum keys to push down in an IN filter. Above this, the scan is pruned only by file and date.
_NAMED_KEYS = 500
# Maximum number of requested month rows that can safely be broadcast.
_MAX_BROADCAST_MONTHS = 100_000
_SEGMENT_FILE_SCHEMA = {
    **dict.fromkeys(["rows", "spans", "path"], "string"),
    **dict.fromkeys(["n_bytes", "modified_ms"], "bigint"),
}


class Segment(NamedTuple):
    """A segment's sorted data version (`rows`), index version (`spans`) and input files."""

    rows: str
    spans: str
    inputs: frozenset[FileEntry]


class ClusteredTable:
    """A table clustered by the string column `key` and the date column `day`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        day: str,
        rows_per_file: int = 5_000_000,
        row_group_bytes: int = 16 * 2**20,
    ):
        options = {
            "maxRecordsPerFile": rows_per_file,
            "parquet.block.size": row_group_bytes,
            "parquet.page.row.count.limit": 2000,
            f"parquet.bloom.filter.enabled#{key}": True,
            f"parquet.bloom.filter.expected.ndv#{key}": row_group_bytes // 128,
        }
        self._spark = spark
        self._key = key
        self._day = day
        self._rows = Dataset(spark, f"{path}/rows", Parquet(options=options))
        self._index = Dataset(spark, f"{path}/index")
        self._segments = Dataset(spark, f"{path}/segments")

    def write(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, including rows with a null key or day."""
        self._publish([self._new_segment(df, [])])

    def sync(
        self,
        inputs: FileSet,
        read: Callable[[Collection[str]], DataFrame],
        incremental: bool = True,
    ) -> None:
        """Sync the table with `inputs`, using `read` to load input files by name.

        A modified or deleted file invalidates its segment, whose other files are then re-read.
        `incremental` requires that no file affects another's rows; when false, any change triggers
        a full rebuild. The manifest is written last, so an interrupted run leaves the table as is.
        """
        names = {
            e._replace(name=f"{inputs.root}/{e.name}"): e.name for e in inputs.entries
        }
        active = self.segments() if self._segments.current() else []
        valid = [
            segment
            for segment in active
            if segment.inputs and segment.inputs <= names.keys()
        ]
        pending = set(names).difference(*(segment.inputs for segment in valid))
        if valid and valid == active and not pending:
            return
        while valid and not (
            incremental and _size(valid[-1].inputs) >= 2 * _size(pending)
        ):
            pending |= valid.pop().inputs
        if pending or not valid:
            valid.append(
                self._new_segment(read([names[entry] for entry in pending]), pending)
            )
        self._publish(valid)

    def segments(self) -> list[Segment]:
        """Return the active segments, oldest first. Only their data and index versions are read."""
        inputs: dict[tuple[str, str], set[FileEntry]] = {}
        # The manifest has one row per file in the most recently synced listing.
        for data_version, index_version, *file in self._segments.read().collect():
            inputs.setdefault((data_version, index_version), set()).update(
                [FileEntry(*file)] if file[0] else []
            )
        return [
            Segment(*versions, frozenset(inputs[versions]))
            for versions in sorted(inputs)
        ]

    def read(self) -> DataFrame:
        return self._scan(self._rows, (segment.rows for segment in self.segments()))

    def extract(self, requests: DataFrame) -> DataFrame:
        """Return the rows matching each distinct request, prefixed with `first_day` and `last_day`.

        Accepts any number of requests, each with a key and an inclusive `first_day` and `last_day`.
        Requests containing a null match nothing. Joining on key, month and file avoids a per-key
        Cartesian product and task skew when a key has many requests or many rows.
        """
        key, day = self._key, col(self._day)
        require_columns(requests, [key, *PERIOD_COLUMNS], "the requests")
        typed_requests = conform_schema(
            requests, {key: "string", **dict.fromkeys(PERIOD_COLUMNS, "date")}
        )
        data_versions, index_versions, _ = zip(*self.segments())
        index_matches = files.materialize(
            null_safe_join(
                typed_requests.dropna().distinct(),
                self._scan(self._index, index_versions),
                key,
                "inner",
            )
            .withColumn("earliest", greatest("earliest", "first_day"))
            .withColumn("latest", least("latest", "last_day"))
            .where("earliest <= latest")
        )
        month_expr = expr(
            "explode(sequence(trunc(earliest, 'month'), latest, INTERVAL 1 MONTH))"
        )
        months = index_matches.withColumns(
            {"_month": month_expr, "_file": xxhash64("file_name")}
        )
        candidates = self._candidates(
            self._scan(self._rows, data_versions), index_matches
        )
        derived_keys = {
            "_month": trunc(day, "month"),
            "_file": xxhash64("_metadata.file_name"),
        }
        join_keys = [key, *derived_keys]
        rows, months = candidates.withColumns(derived_keys), months.select(
            *join_keys, *PERIOD_COLUMNS
        )
        # Spark's size estimate ignores the explode, so it could broadcast millions of month rows.
        if (n_months := months.count()) > _MAX_BROADCAST_MONTHS:
            n_partitions = num_sort_partitions(
                self._spark, candidates.count() + n_months
            )
            rows, months = (
                without_broadcast(df.repartition(n_partitions, *join_keys))
                for df in (rows, months)
            )
        joined = rows.join(months, join_keys).where(
            day.between(*map(col, PERIOD_COLUMNS))
        )
        return joined.select(*PERIOD_COLUMNS, *candidates.columns)

    def _candidates(self, rows: DataFrame, index_matches: DataFrame) -> DataFrame:
        """Prune `rows` with pushdown filters that cover every index match."""
        # The collected file names are a subset of the listing Spark already holds to plan the scan.
        scan_bounds = index_matches.agg(
            collect_set("file_name"), F.min("earliest"), F.max("latest")
        )
        file_names, *date_range = scan_bounds.first()
        rows = rows.where(col("_metadata.file_name").isin(file_names))
        keys = [
            key
            for (key,) in index_matches.select(self._key)
            .distinct()
            .take(_NAMED_KEYS + 1)
        ]
        if len(keys) <= _NAMED_KEYS:
            rows = rows.where(col(self._key).isin(keys))
        return rows.where(col(self._day).between(*date_range))

    def _new_segment(self, df: DataFrame, inputs: Iterable[FileEntry]) -> Segment:
        key, day = self._key, self._day
        # The row hash acts as a salt, so rows sharing a key and day can span multiple partitions.
        sort_keys = key, day, xxhash64(*df.columns)
        partitioned = df.repartitionByRange(
            num_sort_partitions(self._spark, df.count()), *sort_keys
        )
        stored = self._rows.write(partitioned.sortWithinPartitions(*sort_keys))
        indexable_rows = stored.select(key, day, "_metadata.file_name").dropna()
        date_ranges = indexable_rows.groupBy(key, "file_name").agg(
            F.min(day), F.max(day)
        )
        self._index.store(date_ranges.toDF(key, "file_name", "earliest", "latest"))
        return Segment(
            self._rows.published().name, self._index.published().name, frozenset(inputs)
        )

    def _publish(self, segments: Sequence[Segment]) -> None:
        placeholder = [(None, None, None)]
        manifest = [
            (s.rows, s.spans, *file)
            for s in segments
            for file in sorted(s.inputs) or placeholder
        ]
        self._segments.store(
            create_lookup_table(self._spark, manifest, _SEGMENT_FILE_SCHEMA)
        )

    def _scan(self, dataset: Dataset, versions: Iterable[str]) -> DataFrame:
        return self._spark.read.parquet(
            *(files.escaped(f"{dataset.path}/{v}") for v in versions)
        )


def _size(entries: Iterable[FileEntry]) -> int:
    return sum(entry.n_bytes for entry in entries)
