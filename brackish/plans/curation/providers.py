"""Registry of the combined table's four providers, for jobs that process them uniformly."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from brackish import schemas, study
from brackish.functions.cells import to_text
from brackish.operators.columns import stack
from brackish.operators.screening import Rules
from brackish.plans.curation import buzzards, chesapeake, ridoh, wqp
from brackish.sources.formats import Format
from brackish.sources.tables import read_table


@dataclass(frozen=True)
class Provider:
    """A provider's tag, its raw export, and how that export is validated, curated and written."""

    coalition: str
    export: schemas.Table
    station_column: str
    rules: Callable[[], Rules]
    read_observations: Callable[[SparkSession, str], DataFrame]
    curated_format: Format


PROVIDERS = tuple(
    Provider(
        tag,
        export,
        plan.STATION,
        plan.rules,
        plan.read_observations,
        plan.EXPORT_FORMAT,
    )
    for tag, export, plan in (
        (study.WQP, schemas.WQP_RESULTS, wqp),
        (study.CHESAPEAKE, schemas.CHESAPEAKE_RESULTS, chesapeake),
        (study.BUZZARDS, schemas.BUZZARDS_SAMPLES, buzzards),
        (study.RIDOH, schemas.RIDOH_RESULTS, ridoh),
    )
)


def read_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `coalition` and `stn_id` for every raw export row, without applying quality rules."""
    return stack(
        read_table(spark, data_dir, provider.export, numbered=False).select(
            lit(provider.coalition).alias("coalition"),
            to_text(provider.station_column).alias("stn_id"),
        )
        for provider in PROVIDERS
    )
