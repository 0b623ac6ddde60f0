"""Change feed for the combined table, for consumers that replicate or cite its data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from brackish.operators.columns import stack
from brackish.plans.curation.refresh import open_table, read_provider_sources, refresh
from brackish.sources.datasets import Output
from brackish.sources.parts import PartitionedTable


def get_changes_since(table: PartitionedTable, run: int) -> DataFrame:
    """Return observations whose row count changed since `run`, with the delta in `n_gained`.

    Deletes have a negative delta, and an update appears as one delete and one insert. Observations
    that only moved between downloads are not reported. Run 0 represents the empty table. Only
    partitions written or removed since `run` are read.
    """
    previous = table.edition(run)
    current = table.edition()
    partitions = {*previous.parts, *current.parts}
    changed_partitions = [
        name
        for name in partitions
        if previous.parts.get(name) != current.parts.get(name)
    ]
    signed_df = stack(
        table.read(changed_partitions, version).withColumn("sign", lit(sign))
        for version, sign in ((previous, -1), (current, 1))
    )
    deltas = signed_df.groupBy(*table.exported).agg(F.sum("sign").alias("n_gained"))
    return deltas.where("n_gained != 0")


def observation_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since_run: int = -1,
) -> DataFrame:
    """Refresh the combined table and publish the inserted and deleted observations.

    Use the same output directory as `refresh_observations`. Applying the changes to a snapshot as
    of `since_run` brings it up to date. A negative `since_run` is relative to the current run.
    """
    output = Output(spark, output_dir)
    table = open_table(output)
    refresh(table, read_provider_sources(spark, data_dir))
    base_run = since_run if since_run >= 0 else max(table.edition().run + since_run, 0)
    return output.publish("observation_changes", get_changes_since(table, base_run))
