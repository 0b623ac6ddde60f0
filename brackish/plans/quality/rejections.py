"""Audit the rows and QC codes rejected by the quality policy."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    zeroifnull,
)

from brackish import study
from brackish.functions.cells import finite, null_safe_isin, present, to_text
from brackish.operators.columns import require_columns, stack
from brackish.operators.screening import filter_rejected
from brackish.plans.curation import buzzards
from brackish.plans.curation.providers import PROVIDERS, Provider
from brackish.schemas import BUZZARDS_SAMPLES, RIDOH_RESULTS
from brackish.session import run_concurrently
from brackish.sources.datasets import Output
from brackish.sources.tables import create_lookup_table, read_table


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every export row that curation drops, and list each with its rejection reason.

    Full rows are written to `rejected_<provider>`, and the number of rows read, kept and rejected
    per provider is written to `rejection_counts`.
    """
    output = Output(spark, output_dir)

    def quarantine(provider: Provider) -> tuple[DataFrame, DataFrame]:
        export = read_table(spark, data_dir, provider.export)
        rejected = output.publish(
            f"rejected_{provider.coalition}", filter_rejected(export, provider.rules())
        )
        coalition = lit(provider.coalition).alias("coalition")
        return export.select(coalition), rejected.select(coalition, "row_id", "reason")

    steps = (partial(quarantine, provider) for provider in PROVIDERS)
    input_rows, quarantined_rows = map(stack, zip(*run_concurrently(spark, *steps)))
    n_read = count_if(isnull("reason"))
    n_rejected = count("reason")
    counts = (
        stack([input_rows, quarantined_rows], fill_absent=True)
        .groupBy("coalition")
        .agg(
            n_read.alias("n_read"),
            (n_read - n_rejected).alias("n_kept"),
            n_rejected.alias("n_rejected"),
        )
    )
    output.publish("rejection_counts", counts)
    return quarantined_rows


def build_quality_policy(spark: SparkSession) -> DataFrame:
    """Build a lookup table of the meaning and curation action for each flag column and code."""
    code_tables = {flag: study.QC_CODES for flag in buzzards.ALL_FLAGS}
    code_tables["qualifier_code"] = study.QUALIFIERS
    rows = [
        (column, str(code), action, meaning)
        for column, code_table in code_tables.items()
        for code, action, meaning in code_table
    ]
    column_names = ("flag_column", "code", "action", "meaning")
    return create_lookup_table(spark, rows, dict.fromkeys(column_names, "string"))


def count_qc_codes(samples: DataFrame, results: DataFrame) -> DataFrame:
    """Count occurrences of each code per flag column, including policy codes that never occur."""
    flags = [col(flag).cast("string") for flag in buzzards.ALL_FLAGS]
    codes = samples.unpivot([], flags, "flag_column", "code").unionByName(
        results.unpivot([], "qualifier_code", "flag_column", "code")
    )
    counts = codes.groupBy("flag_column", to_text("code").alias("code")).count()
    default_action = when(isnull("code"), "unflagged").otherwise("unlisted")
    policy = build_quality_policy(samples.sparkSession)
    return counts.join(policy, ["flag_column", "code"], "full").select(
        "flag_column",
        "code",
        coalesce("action", default_action).alias("action"),
        zeroifnull("count").alias("n"),
    )


def qc_code_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the QC code and qualifier tables with the data, reporting counts and actions."""
    samples = read_table(spark, data_dir, BUZZARDS_SAMPLES, numbered=False)
    return count_qc_codes(
        samples, read_table(spark, data_dir, RIDOH_RESULTS, numbered=False)
    )


def mask_by_sensor(samples: DataFrame) -> DataFrame:
    """Return every sample that has a station, with only flagged readings and times set to null."""
    require_columns(samples, BUZZARDS_SAMPLES.schema, "the volunteer samples")
    is_flagged = {
        measure: _is_excluded(flag) for measure, flag in buzzards.FLAGS.items()
    }
    date, timestamp = buzzards.parse_date_and_timestamp()
    return samples.where(present(buzzards.STATION)).select(
        "row_id",
        buzzards.STATION,
        date,
        when(~_is_excluded("time_qc"), timestamp).alias("timestamp"),
        *(
            when(~is_flagged[m], finite(column)).alias(m)
            for m, column in buzzards.READINGS.items()
        ),
        sum(flag.cast("int") for flag in is_flagged.values()).alias("n_flagged"),
    )


def mask_flagged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply QC codes per sensor, so that one faulty reading does not reject the whole sample."""
    return mask_by_sensor(read_table(spark, data_dir, BUZZARDS_SAMPLES))


def _is_excluded(flag: str) -> Column:
    return null_safe_isin(flag, study.EXCLUDED_QC_CODES)
