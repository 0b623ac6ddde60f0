from datetime import date

from brackish.plans.facilities.register import (
    apply_download,
    diff_snapshots,
    update_register,
)
from brackish.schemas import FACILITY_SNAPSHOTS
from brackish.sources.datasets import Output
from tests.helpers import assert_rows, collect_rows, make_table_df

FIRST, SECOND, THIRD = (date(2022, 8, day) for day in (1, 8, 22))


def make_snapshots_df(spark, rows):
    return make_table_df(
        spark, FACILITY_SNAPSHOTS, "snapshot_date pgm_sys_id primary_name", rows
    )


def test_diff_detects_removed_readded_and_changed_permits(spark):
    snapshots_df = make_snapshots_df(
        spark,
        [
            (FIRST, "returns", "Old"),
            (FIRST, "stays", ""),
            (SECOND, "stays", "Overruled"),
            (SECOND, "stays", "NA"),
            (THIRD, "stays", "Named"),
            (THIRD, "returns", "New"),
        ],
    )
    assert_rows(
        diff_snapshots(snapshots_df),
        [
            (SECOND, "returns", "removed", None),
            (THIRD, "returns", "added", None),
            (THIRD, "stays", "changed", "primary_name"),
        ],
    )


def test_single_snapshot_has_no_changes(spark):
    assert diff_snapshots(make_snapshots_df(spark, [(FIRST, "P", "Works")])).isEmpty()


def test_apply_download_is_idempotent(spark):
    register_df = apply_download(
        None, make_snapshots_df(spark, [(FIRST, "gone", "A"), (FIRST, "kept", "B")])
    )
    latest_df = make_snapshots_df(spark, [(SECOND, "kept", None)])
    merged_df = apply_download(register_df, latest_df)
    assert_rows(
        merged_df.select(
            "pgm_sys_id", "primary_name", "first_seen", "last_seen", "active"
        ),
        [("gone", "A", FIRST, FIRST, False), ("kept", None, FIRST, SECOND, True)],
    )
    assert_rows(apply_download(merged_df, latest_df), collect_rows(merged_df))


def test_each_backlog_snapshot_uses_partition_pruning(spark, monkeypatch):
    filters = []

    def apply_download_spy(register_df, snapshot_df):
        scan = snapshot_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
        filters.append(scan.partitionFilters().toString())
        return apply_download(register_df, snapshot_df)

    monkeypatch.setattr(
        "brackish.plans.facilities.register.apply_download", apply_download_spy
    )
    backlog_df = make_snapshots_df(
        spark, [(SECOND, "P", "New"), (FIRST, "P", "Old"), (FIRST, "Q", "Gone")]
    )
    register_df = update_register(backlog_df, Output(spark, None))
    assert_rows(
        register_df.select("primary_name", "active"), [("New", True), ("Gone", False)]
    )
    assert all(
        str(day) in predicate
        for day, predicate in zip([FIRST, SECOND], filters, strict=True)
    )
