"""Recursive file listing, with files identified by relative path.

Spark's readers skip empty files and any file or directory whose name starts with '_' or '.'. This
module lists directories through the Hadoop file system and passes explicit paths to the readers.
That keeps the listing consistent with the loaded data, even while new files are arriving.
"""

from __future__ import annotations

import posixpath
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from functools import cached_property
from hashlib import sha256
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, url_decode, when

from brackish.sources import files

# Names that Spark treats as hidden, or that Hadoop cannot open because ':' ends a URI scheme.
_UNREADABLE_NAME_PATTERN = re.compile(r"^[_.]|\._COPYING_\Z|:")
_HIDDEN_PATH_PATTERN = re.compile(
    r"(?:^|/)(?:\.[^/]*|_[^/=]*|[^/]*\._COPYING_)(?:/|\Z)"
)
_TEXT_SUFFIX_PATTERN = re.compile(
    r"\.(?:csv|tsv|txt)(?:\.(?:gz|bz2))?\Z", re.IGNORECASE
)
# Uncommitted Spark and Hadoop output, and the AppleDouble files that macOS creates when copying.
_INTERNAL_PATH_PATTERN = re.compile(r"(?:^|/)(?:_temporary/|\.spark-staging|\._)")
_COPY_PREFIX = "copy-"
# Maximum number of concurrent directory listings or file copies. Both are I/O-bound.
_MAX_CONCURRENT_REQUESTS = 8
_FILE_ENTRY_SCHEMA = pa.schema(
    {"file_name": pa.string(), "n_bytes": pa.int64(), "modified_ms": pa.int64()}
)


class FileEntry(NamedTuple):
    """A file's path relative to the listing root, its size and its modification time."""

    name: str
    n_bytes: int
    modified_ms: int


@dataclass(frozen=True)
class FileSet:
    """A set of files under the `root` directory, sorted by path."""

    spark: SparkSession
    root: str
    entries: Sequence[FileEntry]

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> FileSet:
        """List all files under `path` recursively, or the single file it points to."""
        return cls(spark, get_listing_root(spark, path), sorted(_walk(spark, path)))

    @classmethod
    def named(cls, spark: SparkSession, path: str, names: Iterable[str]) -> FileSet:
        """Look up files by the relative paths `at` would give them, without listing directories."""
        root, (file_system, _) = get_listing_root(spark, path), _resolve_raw_path(
            spark, path
        )
        hadoop_paths = {
            name: files.resolve_hadoop_path(spark, f"{root}/{name}")[1]
            for name in names
        }
        entries = (
            _to_file_entry(name, file_system.getFileStatus(hadoop_path))
            for name, hadoop_path in hadoop_paths.items()
        )
        return cls(spark, root, sorted(entries))

    def where(self, predicate: Callable[[FileEntry], bool]) -> FileSet:
        return replace(self, entries=[*filter(predicate, self.entries)])

    def matching(self, pattern: str) -> FileSet:
        """Return the files whose basename matches a glob pattern such as '*WQP*'."""
        return self.where(
            lambda entry: fnmatchcase(posixpath.basename(entry.name), pattern)
        )

    def table_parts(self) -> FileSet:
        """Return the data files of a text table, excluding marker and checksum files."""

        def is_data_file(name: str) -> bool:
            is_text_file = _TEXT_SUFFIX_PATTERN.search(
                name
            ) and not _INTERNAL_PATH_PATTERN.search(name)
            return not is_hidden(name) or bool(is_text_file)

        return self.where(lambda entry: is_data_file(entry.name))

    @cached_property
    def manifest(self) -> DataFrame:
        """`file_name`, `n_bytes` and `modified_ms`, materialised to keep the list out of plans."""
        columns = [
            [entry[index] for entry in self.entries]
            for index in range(len(_FILE_ENTRY_SCHEMA))
        ]
        return files.materialize(
            self.spark.createDataFrame(pa.table(columns, _FILE_ENTRY_SCHEMA))
        )

    def scan(self, source: str, **options: str) -> DataFrame:
        """Read the non-empty files. Use `name_of` to map the reported paths back to file names."""
        paths = [
            files.escaped(self._readable(e.name)) for e in self.entries if e.n_bytes
        ]
        return files.scan(self.spark, paths, source, **options)

    def name_of(self, uri_column: str) -> Column:
        """Map a column of URIs reported by `scan` to the relative file names in this set."""
        relative_path = to_relative_path(self.spark, self.root, uri_column)
        if self._copies is None:
            return relative_path
        encoded_path = to_relative_path(self.spark, self._copies, uri_column)
        original_path = url_decode(
            regexp_replace(encoded_path, f"(^|/){_COPY_PREFIX}([^/]*)$", "$1$2")
        )
        is_copy = col(uri_column).contains(posixpath.basename(self._copies))
        return when(is_copy, original_path).otherwise(relative_path)

    def _readable(self, name: str) -> str:
        return (
            _copy_path(self._copies, name)
            if _needs_copy(name)
            else f"{self.root}/{name}"
        )

    @cached_property
    def _copies(self) -> str | None:
        """A scratch directory with copies of any files Spark cannot read by their original names."""
        names = [
            entry.name
            for entry in self.entries
            if entry.n_bytes and _needs_copy(entry.name)
        ]
        if not names:
            return None
        scratch_dir = files.create_scratch_folder(self.spark)
        hadoop_conf = self.spark._jsc.hadoopConfiguration()
        copy = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy

        def copy_file(name: str) -> None:
            paths = (f"{self.root}/{name}", _copy_path(scratch_dir, name))
            source, target = (_resolve_raw_path(self.spark, path) for path in paths)
            copy(*source, *target, False, hadoop_conf)

        with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
            list(pool.map(copy_file, names))
        return scratch_dir


@dataclass(frozen=True)
class TableSubset:
    """A subset of a Parquet table's rows, which depends only on the files containing those rows."""

    rows: DataFrame

    def uris(self) -> list[str]:
        """Return the URIs of the files containing these rows, reading only the filter columns."""
        return [
            uri
            for (uri,) in self.rows.select("_metadata.file_path").distinct().collect()
        ]


# An upstream dependency of a result.
Input = str | FileSet | DataFrame | TableSubset


def is_hidden(relative_path: str) -> bool:
    """Return whether Spark's file listing skips the file at this relative path."""
    return bool(_HIDDEN_PATH_PATTERN.search(relative_path))


def get_listing_root(spark: SparkSession, path: str) -> str:
    """Return the base directory for file names: `path` itself, or its parent if it is a file."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"there is no {path}")
    hadoop_path = file_system.makeQualified(hadoop_path)
    return (
        hadoop_path.getParent() if file_system.isFile(hadoop_path) else hadoop_path
    ).toString()


def to_relative_path(spark: SparkSession, base_dir: str, uri_column: str) -> Column:
    """Convert a column of percent-encoded URIs to decoded paths relative to `base_dir`."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, base_dir)
    depth = file_system.makeQualified(hadoop_path).depth()
    encoded_path = regexp_replace(
        uri_column, f"^[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/", ""
    )
    return url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))


def table_fingerprint(spark: SparkSession, inputs: Iterable[Input]) -> str:
    """Like `files.fingerprint`, but include hidden and empty files for non-Parquet inputs.

    Paths are listed at call time. A FileSet or DataFrame uses its existing file list, so files that
    arrived later are not mistaken for files that were read.
    """
    scanned_paths, listings = [], []
    for source in inputs:
        if isinstance(source, DataFrame):
            scanned_paths += map(files.literal_path, files.input_uris(source))
        elif isinstance(source, TableSubset):
            scanned_paths += map(files.literal_path, source.uris())
        elif isinstance(source, FileSet):
            listings.append((source.root, source.entries))
        elif source.endswith(".parquet"):
            scanned_paths.append(source)
        else:
            listings.append((source, FileSet.at(spark, source).entries))
    digest = sha256(files.fingerprint(spark, sorted(set(scanned_paths))).encode())
    for path, entries in sorted(listings):
        for entry in entries:
            digest.update(repr((path, *entry)).encode())
    return digest.hexdigest()[:16]


def _walk(spark: SparkSession, path: str) -> Iterator[FileEntry]:
    """Yield the files under `path` breadth-first, listing each level's directories concurrently."""
    file_system, root = _resolve_raw_path(spark, path)

    def list_directory(prefix: str, directory) -> tuple[list[FileEntry], dict]:
        entries, subdirs = [], {}
        for status in file_system.listStatus(directory):
            hadoop_path = status.getPath()
            name = prefix + hadoop_path.getName()
            if status.isDirectory():
                subdirs[f"{name}/"] = hadoop_path
            else:
                entries.append(_to_file_entry(name, status))
        return entries, subdirs

    pending_dirs = {"": root}
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        while pending_dirs:
            map_fn = pool.map if len(pending_dirs) > 1 else map
            listings, pending_dirs = (
                map_fn(list_directory, pending_dirs, pending_dirs.values()),
                {},
            )
            for entries, subdirs in listings:
                pending_dirs |= subdirs
                yield from entries


def _to_file_entry(name: str, status) -> FileEntry:
    return FileEntry(name, status.getLen(), status.getModificationTime())


def _resolve_raw_path(spark: SparkSession, path: str):
    """Like `files.resolve_hadoop_path`, but bypass any checksum file system wrapper.

    The wrapper hides and rejects some file names.
    """
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    is_checksum_fs = "getRawFileSystem" in dir(file_system)
    return (
        file_system.getRawFileSystem() if is_checksum_fs else file_system
    ), hadoop_path


def _needs_copy(name: str) -> bool:
    return bool(_UNREADABLE_NAME_PATTERN.search(posixpath.basename(name)))


def _copy_path(scratch_dir: str, name: str) -> str:
    subdir, basename = posixpath.split(quote(name))
    return posixpath.join(scratch_dir, subdir, _COPY_PREFIX + basename)
