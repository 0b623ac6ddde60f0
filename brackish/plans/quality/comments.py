"""Recover valid readings from visits that were rejected as a whole.

When one sensor fails, the provider marks every result of the visit with qualifier N and describes
the fault in a comment. Curation drops them all, even though the other sensors were working.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_join,
    bool_or,
    col,
    count,
    expr,
    isnull,
    when,
)

from brackish import study
from brackish.functions.cells import present, to_number
from brackish.functions.dates import HMS, combine_date_time, parse_time_of_day
from brackish.functions.text import code_suffix, concat_matching_names, translate
from brackish.operators.columns import require_columns
from brackish.operators.joins import null_safe_join
from brackish.plans.curation import ridoh
from brackish.plans.quality.wording import UNCLEAR, parse_comments
from brackish.schemas import MEASURES, RIDOH_RESULTS
from brackish.sources.datasets import Output
from brackish.sources.tables import read_table

NO_RESULT = "N"
RECOVERED = "recovered"


def classify_readings(results: DataFrame) -> DataFrame:
    """Return each N-qualified target reading with its visit's `failed_sensors` and a `verdict`.

    Visits are keyed by station and date; a result missing either is treated as its own visit. A
    reading is recovered only if at least one N comment of its visit reports a fault and none marks
    its sensor as suspect. A single unclear comment therefore keeps the whole visit rejected.
    """
    require_columns(results, RIDOH_RESULTS.schema, "the field and lab results")
    rejected = results.where(col("qualifier_code") == NO_RESULT).select(
        "*", *ridoh.parse_station_and_date()
    )
    rejected = rejected.withColumn(
        "alone", expr("IF(stn_id IS NULL OR date IS NULL, row_id, NULL)")
    )
    visit_keys = ["stn_id", "date", "alone"]

    parsed_comments = parse_comments(
        rejected.where(present("sample_comment")), "sample_comment"
    )
    failed_sensors = concat_matching_names(
        {name: bool_or(array_contains("in_doubt", name)) for name in MEASURES}
    )
    failures = parsed_comments.groupBy(*visit_keys).agg(
        when(bool_or("reports_fault"), failed_sensors).alias("failed_sensors")
    )

    readings = rejected.select(
        "row_id",
        *visit_keys,
        combine_date_time("date", parse_time_of_day("sample_time", HMS)).alias(
            "timestamp"
        ),
        translate(code_suffix("parameter_label"), study.RIDOH_MEASURES).alias(
            "measure"
        ),
        to_number("concentration").alias("value"),
    ).where("measure IS NOT NULL")
    verdict = (
        when(isnull("failed_sensors"), "no_sensor_named")
        .when(expr("find_in_set(measure, failed_sensors) > 0"), "sensor_failed")
        .when(isnull("value"), "no_value")
        .otherwise(RECOVERED)
    )
    readings_with_failures = null_safe_join(
        readings, failures.where("failed_sensors != ''"), visit_keys
    )
    return readings_with_failures.withColumn("verdict", verdict).drop("alone")


def recover_readings_from_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover readings from rejected visits whose comments attribute the fault to another sensor.

    All verdicts, including rejections, are published in `comment_verdicts` for review.
    """
    verdicts = classify_readings(read_table(spark, data_dir, RIDOH_RESULTS))
    verdicts = Output(spark, output_dir).publish("comment_verdicts", verdicts)
    return verdicts.where(col("verdict") == RECOVERED).drop("verdict")


def comment_wordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each distinct N comment is parsed and which unknown words made it unclear.

    Comments with the highest `n_results` show where extending the vocabulary would recover the most.
    """
    results = read_table(spark, data_dir, RIDOH_RESULTS, numbered=False)
    require_columns(results, ["sample_comment"], "the field and lab results")
    rejected = results.where(
        (col("qualifier_code") == NO_RESULT) & present("sample_comment")
    )
    comment_counts = rejected.groupBy("sample_comment").agg(
        count("*").alias("n_results")
    )
    return parse_comments(comment_counts, "sample_comment").select(
        *comment_counts.columns,
        "reports_fault",
        array_contains("verdicts", UNCLEAR).alias("unclear"),
        *(
            array_join(column, ",").alias(column)
            for column in ("in_doubt", "unknown_words")
        ),
    )
