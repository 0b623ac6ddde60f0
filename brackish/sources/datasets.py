"""Versioned datasets with atomic publishing.

A dataset is a folder of numbered versions, each written by one Spark job. A version is committed
once Spark writes its `_SUCCESS` marker. Readers therefore never see a partial write, an interrupted
job leaves the previous version current, and a job can read the version it is replacing. Versions
are never overwritten, and output from earlier runs is never deleted. Concurrent writers are not
supported. External readers can find a published dataset's current version in its `_CURRENT` file.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from brackish.operators.columns import stack
from brackish.operators.joins import null_safe_join
from brackish.sources import files
from brackish.sources.formats import COUNTED_PARQUET, PARQUET, Format, read_metadata
from brackish.sources.listing import Input, table_fingerprint

log = logging.getLogger(__name__)

POINTER_FILE = "_CURRENT"

_VERSION_NAME = re.compile(r"v(\d+)(?:-(.+))?")


@dataclass(frozen=True, order=True)
class Version:
    """A single write to a dataset. The label identifies what it was built from."""

    number: int
    label: str
    path: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


@dataclass(frozen=True)
class Dataset:
    """A versioned table in which each write replaces the full contents."""

    spark: SparkSession
    path: str
    format: Format = PARQUET
    _written: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def versions(self) -> Iterator[Version]:
        """Return the committed versions, newest first."""
        return (
            v for v in self._started() if files.exists(self.spark, f"{v.path}/_SUCCESS")
        )

    def current(self) -> Version | None:
        return next(self.versions(), None)

    def read(self, schema: StructType | None = None) -> DataFrame:
        return self.format.read(self.spark, self.published().path, schema)

    def published(self) -> Version:
        """Return the current version, or raise `FileNotFoundError` if there is none."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return version

    def count(self) -> int:
        """Return the row count, from write-time metadata if the format records it."""
        row_count = read_metadata(self.spark, self.published().path).get("n_rows")
        return self.read().count() if row_count is None else row_count

    def point_to_current(self) -> None:
        pointer_path = f"{self.path}/{POINTER_FILE}"
        content = f"{self.published().name}\n"
        if files.read_text(self.spark, pointer_path) != content:
            files.write_text(self.spark, pointer_path, content)

    def read_all(self, schema: StructType) -> DataFrame:
        """Read all committed versions of an append-only Parquet dataset."""
        return self.spark.read.schema(schema).parquet(
            *(v.path for v in self.versions())
        )

    def write(self, df: DataFrame, label: str = "") -> DataFrame:
        """Publish `df` as the next version and return a DataFrame over the written files."""
        return self.format.read(self.spark, self.store(df, label), df.schema)

    def store(self, df: DataFrame, label: str = "") -> str:
        """Publish `df` as the next version and return that version's path."""
        number = max((version.number for version in self._started()), default=0) + 1
        path = f"{self.path}/v{number:06d}" + (f"-{label}" if label else "")
        self.format.write(df, path)
        log.info("published %s", path)
        self._written.append(path)
        return path

    def retire(self, keep: Iterable[Version]) -> None:
        """Delete the versions written by this instance, except those in `keep`."""
        for path in set(self._written) - {version.path for version in keep}:
            files.remove(self.spark, path)
            self._written.remove(path)

    def is_at(self, label: str) -> bool:
        """Return whether the current version was written with this label."""
        version = self.current()
        return version is not None and version.label == label

    def _started(self) -> list[Version]:
        matches = map(
            _VERSION_NAME.fullmatch, files.list_child_names(self.spark, self.path)
        )
        versions = [
            Version(int(m[1]), m[2] or "", f"{self.path}/{m[0]}") for m in matches if m
        ]
        return sorted(versions, reverse=True)


class KeyedTable:
    """A merge-on-read table where upserts replace all rows with the same key (null-safe).

    An upsert writes only a delta, so its cost scales with the change rather than the table. Reads
    filter out rows superseded by a later delta. After `max_changes` upserts the table is compacted
    into a full snapshot to keep reads cheap. Upserts are idempotent.
    """

    _WHOLE = "whole"
    _CHANGE = "change"

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_changes: int = 32
    ):
        self._dataset = self._wholes = Dataset(spark, path)
        self._keys = list(keys)
        self._max_changes = max_changes

    def live_versions(self) -> list[Version]:
        """Return the latest snapshot and later deltas, newest first. Older versions are ignored."""
        versions = []
        for version in self._dataset.versions():
            versions.append(version)
            if version.label == self._WHOLE:
                break
        return versions

    def upsert(self, updates_df: DataFrame) -> None:
        num_versions = len(self.live_versions())
        if num_versions:
            self._dataset.write(updates_df, self._CHANGE)
        else:
            self._wholes.write(updates_df, self._WHOLE)
        if num_versions >= self._max_changes:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a full snapshot in plain Parquet that any tool can read.

        To stop a long-running stream from accumulating snapshots, the versions this instance wrote
        before the previous compaction are deleted. Versions that readers may still use are kept.
        """
        superseded = self.live_versions()
        self._wholes.write(self.read(), self._WHOLE)
        self._dataset.retire(keep=[*superseded, *self.live_versions()])

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the table. Before the first upsert it is empty and `schema` is required."""
        return self._merged(self.live_versions(), schema or self._wholes.read().schema)

    def _merged(self, versions: Sequence[Version], schema: StructType) -> DataFrame:
        spark = self._dataset.spark
        if not versions:
            return spark.createDataFrame([], schema)
        latest_df, *older_dfs = [
            PARQUET.read(spark, version.path, schema).withColumn(
                "_version", lit(version.number)
            )
            for version in versions
        ]
        if not older_dfs:
            return latest_df.drop("_version")
        deltas_df = stack([latest_df, *older_dfs[:-1]])
        max_versions_df = deltas_df.groupBy(*self._keys).agg(
            F.max("_version").alias("_last")
        )
        retained_df = null_safe_join(
            stack(older_dfs), max_versions_df, self._keys
        ).where("_last IS NULL OR _last = _version")
        return latest_df.unionByName(retained_df.drop("_last")).drop("_version")


class Output:
    """The output folder for a job's datasets.

    Defaults to a scratch folder that is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or files.create_scratch_folder(spark)
        self._lasting = bool(path)

    def dataset(self, name: str, format: Format = PARQUET) -> Dataset:
        return Dataset(self.spark, f"{self.path}/{name}", format)

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{name}", keys)

    def publish(self, name: str, df: DataFrame, format: Format = PARQUET) -> DataFrame:
        """Write `df` to the named dataset and return a DataFrame over the written files."""
        dataset = self.dataset(name, format)
        written_df = dataset.write(df)
        if self._lasting:
            dataset.point_to_current()
        return written_df

    def refresh(self, name: str, df: DataFrame, format: Format = PARQUET) -> DataFrame:
        """Like `publish`, but skip the write if the input files of `df` are unchanged."""
        label = self._label_of(df)
        return self._refresh(self.dataset(name, format), label, lambda: df, df.schema)

    def export(self, name: str, df: DataFrame, format: Format) -> None:
        """Like `refresh`, but for external consumers, so the files are not read back."""
        dataset = self.dataset(name, format)
        label = self._label_of(df)
        if not (label and dataset.is_at(label)):
            dataset.store(df, label)
        if self._lasting:
            dataset.point_to_current()

    def refresh_from(
        self,
        name: str,
        inputs: Iterable[Input],
        build: Callable[[], DataFrame],
        format: Format = PARQUET,
    ) -> DataFrame:
        """Like `refresh`, but also skip a costly `build` if the `inputs` tables are unchanged."""
        return self._refresh(self.dataset(name, format), self.label(inputs), build)

    def label(self, inputs: Iterable[Input]) -> str:
        """Fingerprint the inputs so later runs can detect changes. Empty for a scratch folder."""
        return table_fingerprint(self.spark, inputs) if self._lasting else ""

    def report(self, name: str, issues_df: DataFrame) -> None:
        """Publish a report of non-fatal issues and log a warning if there are any."""
        self.publish(name, issues_df, COUNTED_PARQUET)
        if self.dataset(name).count():
            log.warning(
                "found %s, listed in %s/%s", name.replace("_", " "), self.path, name
            )

    def _label_of(self, df: DataFrame) -> str:
        if not self._lasting:
            return ""
        return files.fingerprint(
            self.spark, map(files.literal_path, files.input_uris(df))
        )

    def _refresh(
        self,
        dataset: Dataset,
        label: str,
        build: Callable[[], DataFrame],
        schema: StructType | None = None,
    ) -> DataFrame:
        if label and dataset.is_at(label):
            log.info("%s is up to date", dataset.path)
            df = dataset.read(schema)
        else:
            df = dataset.write(build(), label)
        if self._lasting:
            dataset.point_to_current()
        return df
