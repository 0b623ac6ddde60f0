"""Build a manifest of every file in the landing area, keyed by path.

The manifest is derived from a ledger of each file's fingerprint (`stamp`) and read results. Files
are parsed independently, so a run parses only those with a new fingerprint. Duplicate detection
depends on all files, so it is recomputed from the ledger's narrow rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
    zeroifnull,
)

from brackish.operators.columns import conform_schema, stack
from brackish.operators.joins import null_safe_join
from brackish.plans.ingest.observations import FILE_KINDS, Delivery
from brackish.session import run_concurrently
from brackish.sources.datasets import Output
from brackish.sources.files import materialize, materialize_with_metric
from brackish.sources.landing import Landing, matches_file_pattern, open_landing

OTHER = "other"
NEW = "new"
CHANGED = "changed"
WITHDRAWN = "withdrawn"
UNCHANGED = "unchanged"

_LEDGER_NAME = "landing_ledger"
_LEDGER_SCHEMA = {
    **dict.fromkeys(
        ["file_name", "kind", "change", "stamp", "digest", "problem"], "string"
    ),
    **dict.fromkeys(["n_bytes", "n_rows", "bytes_before", "rows_before"], "bigint"),
}


def build_file_ledger(
    landing: Landing, previous_ledger: DataFrame | None = None
) -> DataFrame:
    """Build a ledger of each file's `kind`, `stamp`, `digest`, `n_bytes`, `n_rows` and `problem`.

    `change`, `bytes_before` and `rows_before` are relative to `previous_ledger`. A withdrawn file
    has only these values and its `kind`, and is dropped from the next ledger.
    """
    if previous_ledger is None:
        delivery, inventory = Delivery(landing), landing.inventory()
        inventory, row_counts = run_concurrently(
            inventory.sparkSession, lambda: materialize(inventory), delivery.row_counts
        )
        entries = _with_read_results(
            inventory.withColumn("kind", _classify_file_kind()),
            row_counts,
            delivery.findings(),
        )
        return conform_schema(entries, _LEDGER_SCHEMA, change=lit(NEW))

    previous_ledger = previous_ledger.where(col("change") != WITHDRAWN)
    status_df = materialize(
        _detect_file_changes(previous_ledger, landing.inventory(previous_ledger))
    )
    needs_parsing = col("change").isin(NEW, CHANGED)
    pending_files = status_df.where(needs_parsing).drop("n_rows", "problem")
    pending_files, kinds = materialize_with_metric(pending_files, collect_set("kind"))
    delivery = Delivery(landing.only(pending_files))
    updates_df = _with_read_results(
        pending_files, delivery.row_counts(kinds), delivery.findings(kinds)
    )
    return stack([status_df.where(~needs_parsing), updates_df])


def describe_files(ledger: DataFrame) -> DataFrame:
    """Return each file's `kind`, `status`, `n_rows`, `n_bytes`, `copy_of` and `problem`.

    `kind` comes from the first matching file pattern. `status` is 'ignored' if no pattern matches,
    'used' if the file yields rows, and otherwise 'no_rows', always with the reason in `problem`.
    Among files with identical content, the one whose path sorts first is the original. Duplicates
    reference it in `copy_of` and are still counted in full.
    """
    current_files = ledger.where(col("change") != WITHDRAWN)
    content_key = ["n_bytes", "digest"]
    originals = current_files.groupBy(*content_key).agg(
        F.min("file_name").alias("original")
    )
    status = when(col("kind") == OTHER, "ignored").when(col("n_rows") > 0, "used")
    return null_safe_join(current_files, originals, content_key).select(
        "file_name",
        "kind",
        status.otherwise("no_rows").alias("status"),
        "n_rows",
        "n_bytes",
        nullif("original", "file_name").alias("copy_of"),
        "problem",
    )


def update_ledger(landing: Landing, output: Output) -> DataFrame:
    """Refresh the ledger in the output directory. This is a no-op if no file has changed."""
    dataset = output.dataset(_LEDGER_NAME)

    def build_next_ledger() -> DataFrame:
        return build_file_ledger(landing, dataset.read() if dataset.current() else None)

    return output.refresh_from(_LEDGER_NAME, [landing.source("*")], build_next_ledger)


def list_changes(ledger: DataFrame) -> DataFrame:
    """List new, changed and withdrawn files with their byte and row count deltas."""
    return ledger.where(col("change") != UNCHANGED).select(
        "file_name",
        "kind",
        "change",
        (zeroifnull("n_bytes") - zeroifnull("bytes_before")).alias("bytes_gained"),
        (zeroifnull("n_rows") - zeroifnull("rows_before")).alias("rows_gained"),
    )


def landing_manifest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List every landed file with its kind, row count and the file it duplicates, if any.

    The stored `landing_manifest` table also includes each file's `problem`. Reruns with the same
    output directory parse only new or changed files.
    """
    output = Output(spark, output_dir)
    ledger = update_ledger(open_landing(spark, data_dir), output)
    return output.refresh("landing_manifest", describe_files(ledger)).drop("problem")


def landing_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List new, changed and withdrawn files in the landing area with their row count deltas.

    The baseline is the last different state recorded by this job or `landing_manifest` in the same
    output directory, so reruns are idempotent. On the first run, every file is new.
    """
    output = Output(spark, output_dir)
    ledger = update_ledger(open_landing(spark, data_dir), output)
    return output.refresh("landing_changes", list_changes(ledger))


def _classify_file_kind() -> Column:
    kinds = (
        when(matches_file_pattern("file_name", pattern), kind)
        for kind, pattern in FILE_KINDS.items()
    )
    return coalesce(*kinds, lit(OTHER))


def _with_read_results(
    files: DataFrame, row_counts: DataFrame, findings: DataFrame
) -> DataFrame:
    """Add the `n_rows` and any `problem` from reading each file with the loader for its `kind`."""
    enriched_df = null_safe_join(files, row_counts, ["file_name", "kind"])
    enriched_df = null_safe_join(
        enriched_df, findings.drop("usable"), ["file_name", "kind"]
    )
    problem = (
        when(col("kind") == OTHER, "no loader takes this name")
        .when(col("n_bytes") == 0, "empty file")
        .when(isnotnull("n_rows") | isnotnull("problem"), col("problem"))
        .when(col("kind") == "samples", "no sample passes screening")
        .otherwise("no records")
    )
    return enriched_df.withColumns({"problem": problem, "n_rows": zeroifnull("n_rows")})


def _detect_file_changes(previous_ledger: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return ledger rows for all current and newly withdrawn files.

    `n_rows` is populated only for unchanged files.
    """
    known_files = previous_ledger.selectExpr(
        "file_name",
        "stamp AS known",
        "n_bytes AS bytes_before",
        "n_rows AS rows_before",
        "problem",
    )
    is_unchanged = expr("stamp = known")
    change_type = when(isnull("known"), NEW).when(isnull("stamp"), WITHDRAWN)
    return conform_schema(
        inventory.join(known_files, "file_name", "full"),
        _LEDGER_SCHEMA,
        kind=_classify_file_kind(),
        change=change_type.when(is_unchanged, UNCHANGED).otherwise(CHANGED),
        n_rows=when(is_unchanged, col("rows_before")),
        problem=when(is_unchanged, col("problem")),
    )
