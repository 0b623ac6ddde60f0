"""Maintain the permit register and track changes between snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    equal_null,
    inline,
    isnotnull,
    lag,
    lead,
    max_by,
    struct,
    when,
)

from brackish.functions.cells import present
from brackish.functions.text import concat_matching_names
from brackish.operators.columns import blank_to_null
from brackish.operators.ranking import first_per_key
from brackish.schemas import FACILITY_SNAPSHOTS
from brackish.sources.datasets import Output
from brackish.sources.files import materialize
from brackish.sources.tables import create_lookup_table, read_table

PERMIT_KEY = "pgm_sys_id"
ATTRIBUTES = (
    "primary_name",
    "location_address",
    "state_code",
    "latitude",
    "longitude",
    "facility_url",
)


def list_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the distinct snapshot dates, oldest first.

    The result is safe to collect because there is at most one value per calendar day.
    """
    return sorted(
        row[0] for row in snapshots.select("snapshot_date").distinct().collect()
    )


def apply_download(register: DataFrame | None, snapshot: DataFrame) -> DataFrame:
    """Upsert a full snapshot into the register and return the result.

    The snapshot must not be older than any already applied. A permit's last row in the snapshot
    overwrites all its attributes. Permits missing from the snapshot keep their attributes, with
    `active` set to false.
    """
    df = _clean_snapshots(snapshot).selectExpr(
        "row_id",
        PERMIT_KEY,
        *ATTRIBUTES,
        "snapshot_date AS first_seen",
        "snapshot_date AS last_seen",
    )
    if register is not None:
        df = df.unionByName(register.drop("active"), allowMissingColumns=True)
    permits = df.groupBy(PERMIT_KEY).agg(
        max_by(struct(*ATTRIBUTES), struct("last_seen", "row_id")).alias("latest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        (count("row_id") > 0).alias("active"),
    )
    return permits.select(PERMIT_KEY, "latest.*", "first_seen", "last_seen", "active")


def update_register(snapshots: DataFrame, output: Output) -> DataFrame:
    """Apply all snapshots newer than the stored register, in date order."""
    dataset = output.dataset("facility_register")
    current_version = dataset.current()
    register = dataset.read() if current_version else None
    if current_version:
        snapshots = snapshots.where(
            col("snapshot_date") > date.fromisoformat(current_version.label)
        )

    pending_dates = list_snapshot_dates(snapshots)
    if len(pending_dates) > 1:
        # Materialize by date to avoid scanning the entire backlog for each snapshot.
        snapshots = materialize(snapshots, ["snapshot_date"]).select(*snapshots.columns)
    if pending_dates:
        quarantine = output.keyed_table("permits_without_id", ["snapshot_date"])
        quarantine.upsert(snapshots.where(~present(PERMIT_KEY)))
    for snapshot_date in pending_dates:
        snapshot = snapshots.where(col("snapshot_date") == snapshot_date)
        register = dataset.write(
            apply_download(register, snapshot), label=snapshot_date.isoformat()
        )
    return apply_download(None, snapshots) if register is None else register


def facility_weekly_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the weekly snapshots into a register of all discharge permits seen to date.

    Each snapshot produces a version of `facility_register` labelled with its date, so a later or
    restarted run resumes at the next snapshot. Rows without a permit ID are quarantined in
    `permits_without_id`.
    """
    snapshots = read_table(spark, data_dir, FACILITY_SNAPSHOTS)
    return update_register(snapshots, Output(spark, output_dir))


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot and permit added, removed or changed since the prior snapshot."""
    dates = list_snapshot_dates(snapshots)
    date_lookup = create_lookup_table(
        snapshots.sparkSession,
        zip(dates, [None, *dates], [*dates[1:], None]),
        {"snapshot_date": "date", "previous_date": "date", "next_date": "date"},
    )
    # Deduplicating also limits each permit's window partition to one row per snapshot date.
    permits = first_per_key(
        _clean_snapshots(snapshots), [PERMIT_KEY, "snapshot_date"], [desc("row_id")]
    )
    window = Window.partitionBy(PERMIT_KEY).orderBy("snapshot_date")
    change_flags = {
        name: ~lag(name).over(window).eqNullSafe(col(name)) for name in ATTRIBUTES
    }
    diff_df = permits.join(broadcast(date_lookup), "snapshot_date").withColumns(
        {
            "seen_before": lag("snapshot_date").over(window),
            "seen_after": lead("snapshot_date").over(window),
            "differences": concat_matching_names(change_flags),
        }
    )

    is_new = ~equal_null("seen_before", "previous_date")
    is_changed = isnotnull("seen_before") & (col("differences") != "")
    upsert_event = when(is_new, "added").when(is_changed, "changed")
    delete_event = when(~equal_null("seen_after", "next_date"), "removed")
    events = array(
        struct("snapshot_date", upsert_event.alias("change")),
        struct(col("next_date").alias("snapshot_date"), delete_event.alias("change")),
    )
    changed_columns = when(col("change") == "changed", col("differences"))
    return (
        diff_df.select(PERMIT_KEY, "differences", inline(events))
        .where("change IS NOT NULL")
        .select(
            "snapshot_date",
            PERMIT_KEY,
            "change",
            changed_columns.alias("changed_columns"),
        )
    )


def facility_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the permits added, removed or changed between consecutive weekly snapshots."""
    return diff_snapshots(read_table(spark, data_dir, FACILITY_SNAPSHOTS))


def _clean_snapshots(snapshots: DataFrame) -> DataFrame:
    return blank_to_null(snapshots.where(present(PERMIT_KEY)))
