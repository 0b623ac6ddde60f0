"""Exactly-once sinks that let a stream stop and resume without losing or duplicating rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from brackish.session import session_settings
from brackish.sources.datasets import Output

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the key count for progress metrics would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class LiveTable:
    """A persisted table and the streaming queries that update it."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the table. If one fails, stop them all."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class Sinks:
    """Starts streaming queries that write their tables and checkpoints to one output directory.

    Queries process all available data and then stop, unless `interval` sets a processing-time
    trigger such as "5 minutes".
    """

    output: Output
    interval: str | None = None

    def append(self, name: str, df: DataFrame) -> LiveTable:
        """Append a stateless stream to Parquet. The file sink log commits each batch exactly once."""
        spark = self.output.spark
        path = f"{self.output.path}/{name}"
        query = self._start(name, df.writeStream.format("parquet").option("path", path))
        return LiveTable([query], lambda: spark.read.schema(df.schema).parquet(path))

    def append_versions(self, name: str, df: DataFrame) -> LiveTable:
        """Append a stateful stream, writing each micro-batch idempotently as a dataset version."""
        dataset = self.output.dataset(name)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            label = f"batch{batch_id}"
            if dataset.is_at(label):
                # This batch is already written, but must still run for Spark to commit its state.
                batch_df.write.format("noop").mode("append").save()
            else:
                dataset.write(batch_df, label)

        query = self._start(name, df.writeStream.foreachBatch(write_batch))
        return LiveTable([query], lambda: dataset.read_all(df.schema))

    def upsert(
        self,
        name: str,
        updates: DataFrame,
        keys: Sequence[str],
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
        schema: StructType | None = None,
    ) -> LiveTable:
        """Apply `finish` to each micro-batch of updated aggregate rows and upsert the result.

        If `finish` does not support streaming DataFrames, pass its output `schema` explicitly.
        """
        table = self.output.keyed_table(name, keys)
        schema = schema or finish(updates).schema

        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            # Spark disables AQE for stateful queries. Re-enable it downstream of the stateful
            # operators, because joins in `finish` rely on it to handle skewed keys.
            with session_settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                table.upsert(finish(batch_df))

        query = self._start(
            name, updates.writeStream.outputMode("update").foreachBatch(upsert_batch)
        )
        return LiveTable([query], lambda: table.read(schema))

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.output.path}/{name}_progress"
        with session_settings(self.output.spark, _ROCKSDB_STATE_SETTINGS):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_path)
                .start()
            )
