"""The observation archive: the combined table of earlier deliveries, used as the report's input."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from brackish.functions.cells import present
from brackish.operators.columns import blank_to_null, select_rename, stack
from brackish.plans.curation import combined
from brackish.schemas import OBSERVATION, OBSERVATION_ARCHIVE
from brackish.session import run_concurrently
from brackish.sources.bucketed import BucketedTable
from brackish.sources.datasets import KeyedTable, Output
from brackish.sources.formats import CSV, PARQUET, QUOTED_TSV, TSV
from brackish.sources.receipts import AuditedFormat
from brackish.sources.tables import read_table

# A few station IDs collide across providers, so analyses use a composite key.
STATION = ("coalition", "stn_id")
STATION_DAY_KEY = (*STATION, "date")
# Archive column name for each measure, also used as its label in long-format results.
MEASURE_LABELS = {"TEMP": "temp_c", "DO": "do_mgl", "PH": "ph", "SAL": "sal"}

_TEXT_FORMATS = {"plain": TSV, "quoted": QUOTED_TSV}
_FORMATS = {**_TEXT_FORMATS, "csv": CSV, "parquet": PARQUET}


def canonical(archive: DataFrame) -> DataFrame:
    """Apply canonical column names and convert blanks to null, keeping `row_id` if present."""
    column_mapping = {
        column: OBSERVATION_ARCHIVE.headers.get(column, column)
        for column in OBSERVATION_ARCHIVE.schema
        if column in archive.columns
    }
    return blank_to_null(
        select_rename(archive, column_mapping), always_filled=["coalition"]
    )


def read_archive(
    spark: SparkSession, data_dir: str, numbered: bool = True
) -> DataFrame:
    """Read the archive from `data_dir` in `canonical` form."""
    return canonical(read_table(spark, data_dir, OBSERVATION_ARCHIVE, numbered))


def read_station_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive rows that have a station ID."""
    archive = read_table(spark, data_dir, OBSERVATION_ARCHIVE, numbered=False)
    return canonical(archive.where(present("stn_id")))


def unpivot_readings(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the four measures into rows of `keys`, `measure` and a non-null `value`."""
    measures = [col(measure).alias(label) for measure, label in MEASURE_LABELS.items()]
    return observations.unpivot([*keys], measures, "measure", "value").where(
        "value IS NOT NULL"
    )


def export_observations_tsv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the archive as plain and quoted TSV, and read both back.

    Returns the exported rows, labelled by `style`. Rerunning overwrites the previous export.
    """
    archive = read_archive(spark, data_dir, numbered=False).select(*OBSERVATION)
    output = Output(spark, output_dir)

    def export(style: str) -> DataFrame:
        exported = output.publish(f"archive_{style}", archive, _TEXT_FORMATS[style])
        return exported.select(lit(style).alias("style"), "*")

    return stack(
        run_concurrently(spark, *(partial(export, style) for style in _TEXT_FORMATS))
    )


def export_with_receipt(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    style: str = "plain",
) -> DataFrame:
    """Export the archive with a receipt of control totals, and validate the files against it.

    `style` is `plain` or `quoted` (both TSV), `csv` or `parquet`. The receipt is stored alongside
    the data files, so a copy of the directory can be validated without the archive.
    """
    if style not in _FORMATS:
        raise ValueError(f"the style must be one of {', '.join(_FORMATS)}")
    archive = read_archive(spark, data_dir, numbered=False).select(*OBSERVATION)
    audited_format = AuditedFormat(_FORMATS[style])
    dataset = Output(spark, output_dir).dataset(f"receipted_{style}", audited_format)
    path = dataset.store(archive)
    dataset.point_to_current()
    return audited_format.check(spark, path)


def merge_delivery(
    target: KeyedTable, archive: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Upsert a delivery into the target, initialising the target from the archive on first use."""
    delivery = delivery.withColumn("origin", lit("delivery"))
    if not target.live_versions():
        target.upsert(archive.select(*OBSERVATION, lit("archive").alias("origin")))
    target.upsert(delivery)
    return target.read(delivery.schema)


def merge_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the newly curated exports into a stored copy of the archive.

    Observations have no unique key, so a delivery replaces all rows for just the station days it
    covers. Only the delivery is written, and the merge is idempotent, even after an interruption.
    The copy is bucketed by station day, so a delivery is never reshuffled, regardless of size.
    """
    archive = read_archive(spark, data_dir, numbered=False)
    delivery = combined.read_observations(spark, data_dir)
    path = f"{Output(spark, output_dir).path}/merged_observations"
    return merge_delivery(
        BucketedTable.by(spark, path, STATION_DAY_KEY), archive, delivery
    )
