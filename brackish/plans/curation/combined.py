"""The main job: combine all providers' observations into one table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from brackish.operators.columns import stack
from brackish.plans.curation.providers import PROVIDERS, Provider
from brackish.schemas import OBSERVATION_ARCHIVE
from brackish.session import run_concurrently
from brackish.sources.datasets import Output
from brackish.sources.formats import PARQUET, TSV, Parquet

TABLE_NAME = "observations"
PARQUET_BY_PROVIDER = Parquet(partition_by=("coalition",))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lazily union all four providers' curated rows, without deduplication or conversion."""
    return stack(_build_provider_plans(spark, data_dir))


def combined_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Curate all four providers' exports and publish them as one observation table.

    Each provider's rows are first staged as Parquet. The staged data feeds the `observations`
    table (partitioned by provider), its text copy `observations_tsv`, and the per-provider
    exports. A rerun with the same output directory rebuilds only the outputs that are incomplete
    or whose input files have changed.
    """
    # Build all four plans first to validate every input's columns before anything is written.
    plans = _build_provider_plans(spark, data_dir)
    output = Output(spark, output_dir)

    def stage(provider: Provider, df: DataFrame) -> DataFrame:
        # A Parquet export also serves as the staging table.
        prefix = "" if provider.curated_format == PARQUET else "curated_"
        return output.refresh(prefix + provider.coalition, df)

    staged_dfs = run_concurrently(
        spark, *(partial(stage, *pair) for pair in zip(PROVIDERS, plans))
    )
    combined_df = stack(staged_dfs)
    table, *_ = run_concurrently(
        spark,
        partial(output.refresh, TABLE_NAME, combined_df, PARQUET_BY_PROVIDER),
        partial(output.export, OBSERVATION_ARCHIVE.published_as, combined_df, TSV),
        *(
            partial(
                output.export, provider.coalition, provider_df, provider.curated_format
            )
            for provider, provider_df in zip(PROVIDERS, staged_dfs)
            if provider.curated_format != PARQUET
        ),
    )
    return table


def _build_provider_plans(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Build the providers' curation plans concurrently, since planning reads text inputs."""
    return run_concurrently(
        spark, *(partial(p.read_observations, spark, data_dir) for p in PROVIDERS)
    )
