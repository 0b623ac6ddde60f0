"""A partitioned table, published incrementally as Parquet and TSV.

Each run writes only the changed partitions, always to new directories. It then commits a snapshot:
a small JSON file that maps every partition to its current directories. Readers see the previous
snapshot until that file exists, so an interrupted run leaves the table unchanged.
`CURRENT.json` mirrors the latest snapshot for external readers.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from brackish.operators.columns import conform_schema
from brackish.operators.joins import null_safe_join
from brackish.operators.skew import num_sort_partitions
from brackish.schemas import Schema, to_ddl
from brackish.session import session_settings
from brackish.sources import files
from brackish.sources.datasets import Dataset
from brackish.sources.formats import Delimited, Parquet
from brackish.sources.tables import create_lookup_table

CURRENT_SNAPSHOT_FILE = "CURRENT.json"

_SNAPSHOT_NAME = re.compile(r"\d+\.json")
# With a single writer, a task must first sort its rows by partition, and as text they take many
# times their stored size. Each task reads only a few single-partition files, so it can keep one
# writer open per partition and skip the sort.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "256"}


@dataclass(frozen=True)
class Snapshot:
    """The state of the table after a `run`. Runs are numbered from 1.

    `parts` maps each partition to the `run` that wrote it and its `table` and `export` directories,
    relative to the table root. `notes` is writer metadata, committed atomically with the data.
    """

    run: int = 0
    parts: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned table with the given `schema`. The `exported` columns are also saved as TSV."""

    spark: SparkSession
    path: str
    schema: Schema
    exported: Collection[str]

    def edition(self, run: int | None = None) -> Snapshot:
        """Load the snapshot for `run`, defaulting to the latest. Run 0 is the empty snapshot."""
        if run is None:
            names = files.list_child_names(self.spark, f"{self.path}/editions")
            runs = (
                int(name.partition(".")[0])
                for name in filter(_SNAPSHOT_NAME.fullmatch, names)
            )
            run = max(runs, default=0)
        if run == 0:
            return Snapshot()
        snapshot_json = files.read_text(self.spark, self._edition_path(run))
        if snapshot_json is None:
            raise FileNotFoundError(f"{self.path} has had no run {run}")
        return Snapshot(**json.loads(snapshot_json))

    def read(
        self,
        partitions: Collection[str] | None = None,
        snapshot: Snapshot | None = None,
    ) -> DataFrame:
        """Read the given partitions (all by default), including the `written_in_run` column."""
        manifest = (snapshot or self.edition()).parts
        selected_partitions = (
            manifest.keys() if partitions is None else manifest.keys() & partitions
        )
        paths = [
            f"{self.path}/{manifest[name]['table']}"
            for name in sorted(selected_partitions)
        ]
        reader = self.spark.read.schema(
            to_ddl({**self.schema, "written_in_run": "int"})
        )
        return reader.parquet(*map(files.escaped, paths), recursiveFileLookup=True)

    def publish(
        self, df: DataFrame, partitions: Collection[str], metadata: Mapping[str, Any]
    ) -> Snapshot:
        """Overwrite `partitions` with `df`, whose `part` column assigns each row to one of them.

        Partition names consist of letters, digits and '-'. A listed partition with no rows is
        dropped. Large partitions are written by multiple tasks, while small ones share a task.
        """
        previous_snapshot = self.edition()
        manifest = {
            name: entry
            for name, entry in previous_snapshot.parts.items()
            if name not in partitions
        }
        if partitions:
            manifest |= self._write(df, previous_snapshot.run + 1)
        snapshot = Snapshot(
            previous_snapshot.run + 1, dict(sorted(manifest.items())), metadata
        )

        snapshot_json = json.dumps(asdict(snapshot), indent=1)
        path = self._edition_path(snapshot.run)
        temp_path = f"{path}.{uuid.uuid4().hex}"
        files.write_text(self.spark, temp_path, snapshot_json)
        files.rename(self.spark, temp_path, path)
        files.write_text(
            self.spark, f"{self.path}/{CURRENT_SNAPSHOT_FILE}", snapshot_json
        )
        return snapshot

    def _write(self, df: DataFrame, run: int) -> dict[str, dict[str, Any]]:
        table = Dataset(self.spark, f"{self.path}/table", Parquet(("part",)))
        export = Dataset(
            self.spark, f"{self.path}/export", Delimited("\t", partition_by=("part",))
        )
        storage_schema = {**self.schema, "written_in_run": "int", "part": "string"}
        df = conform_schema(df, storage_schema, written_in_run=lit(run))
        written_df = table.write(self._dealt(df))
        with session_settings(self.spark, _UNSORTED_WRITE_SETTINGS):
            export.store(written_df.select(*self.exported, "part"))

        versions = {"table": table.published(), "export": export.published()}
        child_names = files.list_child_names(self.spark, versions["table"].path)
        return {
            dir_name.removeprefix("part="): {
                "run": run,
                **{
                    kind: f"{kind}/{version.name}/{dir_name}"
                    for kind, version in versions.items()
                },
            }
            for dir_name in child_names
            if dir_name.startswith("part=")
        }

    def _dealt(self, df: DataFrame) -> DataFrame:
        """Repartition into tasks with balanced, bounded row counts, keeping each `part` contiguous."""
        row_counts = dict(sorted(df.groupBy("part").count().collect()))
        *start_offsets, total_rows = accumulate(row_counts.values(), initial=0)
        range_schema = {"part": "string", "_start": "bigint", "_size": "bigint"}
        ranges_df = create_lookup_table(
            self.spark,
            zip(row_counts, start_offsets, row_counts.values()),
            range_schema,
        )
        row_offset = col("_start") + pmod(xxhash64(*self.schema), "_size")
        num_tasks = num_sort_partitions(self.spark, total_rows)
        task_id = (row_offset * num_tasks / max(total_rows, 1)).cast("int")
        joined_df = null_safe_join(df, broadcast(ranges_df), "part")
        return joined_df.repartitionById(num_tasks, task_id).drop("_start", "_size")

    def _edition_path(self, run: int) -> str:
        return f"{self.path}/editions/{run:06d}.json"
