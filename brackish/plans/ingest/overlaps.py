"""Detect duplicate results across portal downloads.

Curation averages each download separately, so a result present in two files is counted twice. The
manifest only detects byte-identical files. Downloads for overlapping periods or counties share only
some results, often under different headers, so this module compares record content instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, expr, isnotnull, nullif, struct

from brackish.operators.joins import null_safe_join
from brackish.plans.ingest.portal_files import read_portal_records
from brackish.sources.files import materialize
from brackish.sources.landing import open_landing


def count_file_overlaps(records: DataFrame) -> DataFrame:
    """Count the results of each `file_name` that also appear in an earlier file, in path order.

    Results are compared null-safely on all other columns. Each file has `n_records` records and
    `n_results` distinct results, of which `n_known` first appear in another file. `main_source` is
    the file that contributes the most of these (`n_from_main`), with ties broken by smallest path.
    A file is `redundant` if it adds no new results; all redundant files can be removed together
    without losing a result.

    Each result is attributed only to its first file, which avoids a pairwise explosion for results
    that appear in every file.
    """
    result_columns = records.drop("file_name").columns
    file_results = materialize(
        records.groupBy("file_name", *result_columns).agg(count("*").alias("_copies"))
    )
    shared_results = (
        file_results.groupBy(*result_columns)
        .agg(F.min("file_name").alias("_first"), count("*").alias("_files"))
        .where("_files > 1")
    )
    counts_by_source = (
        null_safe_join(file_results, shared_results, result_columns)
        .groupBy("file_name", nullif("_first", "file_name").alias("source"))
        .agg(F.sum("_copies").alias("n_records"), count("*").alias("n"))
        .withColumn("known", expr("IF(source IS NULL, 0, n)"))
    )
    return counts_by_source.groupBy("file_name").agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n").alias("n_results"),
        F.sum("known").alias("n_known"),
        F.min(struct(-col("known"), "source"))["source"].alias("main_source"),
        F.max("known").alias("n_from_main"),
        bool_and(isnotnull("source")).alias("redundant"),
    )


def overlapping_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many results in each landed portal file already appear in another file.

    Results are compared after parsing, so column order, quoting and number formatting ('7' vs '7.0')
    are ignored. Files with no records are omitted.
    """
    return count_file_overlaps(
        read_portal_records(open_landing(spark, data_dir)).drop("record_no")
    )
