"""Tests that the manifest lists every landed file, using synthetic valid and malformed files."""

import pytest

from brackish import schemas
from brackish.plans.ingest import manifest
from brackish.plans.ingest.manifest import landing_changes, landing_manifest
from brackish.plans.ingest.portal_files import ingest_wqp_files
from brackish.sources.datasets import Output
from brackish.sources.landing import LandingFolder
from brackish.sources.listing import FileSet, table_fingerprint
from tests.brute_force import group_by_key
from tests.helpers import (
    assert_rows,
    measured,
    collect_rows,
    spec_rows,
    write_files,
    write_table,
)
from tests.plans.test_workbooks import SAMPLES, SITES, STATIONS
from tests.workbook_builder import build_workbook

HEADER = ",".join(map(schemas.WQP_RESULTS.headers.get, schemas.WQP_RESULTS.required))
NO_LOADER_REASON = "no loader takes this name"


def make_portal_csv(*values):
    return HEADER + "".join(f'\n"W\n1",pH,2019-7-4,,{value},None' for value in values)


# File name -> (content, kind, status, row count, file it duplicates, problem).
FILES = {
    "2020/WQP.csv": (make_portal_csv(7), "portal", "used", 1, None, None),
    "2021/WQP.csv": (make_portal_csv(9), "portal", "used", 1, None, None),
    "_WQP_1.csv": (make_portal_csv(7), "portal", "used", 1, "2020/WQP.csv", None),
    ".sync/chesapeake_WQP.txt": (
        make_portal_csv(5, 6),
        "portal",
        "used",
        2,
        None,
        None,
    ),
    "WQP_bare.csv": (make_portal_csv(), "portal", "no_rows", 0, None, "no records"),
    "WQP_blank.csv": ("\r\n", "portal", "no_rows", 0, None, "no content"),
    "WQP/notes é.txt": ("NA", "other", "ignored", 0, None, NO_LOADER_REASON),
    ".keep": ("", "other", "ignored", 0, None, NO_LOADER_REASON),
    "a/b/chesapeake_1.txt": (
        "h\t" * 9 + "\n\nx\ny\n",
        "profiles",
        "used",
        2,
        None,
        None,
    ),
    "hand_sites_1.txt": ("H1\tCove\nH2", "hand_sites", "used", 2, None, None),
    "ridoh_1.xlsx": (build_workbook({5: SITES}, 5), "sites", "used", 2, None, None),
    "ridoh_2.xlsx": (b"", "sites", "no_rows", 0, ".keep", "empty file"),
    "ridoh_3.xlsx": (
        build_workbook({}, 2),
        "sites",
        "no_rows",
        0,
        None,
        "there is no sheet 5",
    ),
    "x/buzzards_1.xlsx": (
        build_workbook({2: SAMPLES, 6: STATIONS}, 6),
        "samples",
        "used",
        4,
        None,
        None,
    ),
    "y/buzzards_1.xlsx": (
        build_workbook({2: SAMPLES[:1] + SAMPLES[-2:]}, 6),
        *("samples", "no_rows", 0, None, "no sample passes screening"),
    ),
}


def write_landed_files(data_path, bodies, as_folder):
    if as_folder:
        write_files(data_path / "landed_files", bodies)
    else:
        column_by_type = {str: "body_text", bytes: "body_bytes"}
        rows = [
            {"file_name": name, column_by_type[type(body)]: body}
            for name, body in bodies.items()
        ]
        write_table(data_path, schemas.LANDED_FILES, rows)


@pytest.mark.parametrize("as_folder", [True, False], ids=["folder", "table"])
def test_manifest_lists_every_file_by_path_with_reason_for_no_rows(
    spark, tmp_path, as_folder
):
    write_landed_files(
        tmp_path, {name: body for name, (body, *_) in FILES.items()}, as_folder
    )
    expected = [
        (name, *metadata[:3], len(body), *metadata[3:])
        for name, (body, *metadata) in FILES.items()
    ]
    manifest_df = landing_manifest(spark, str(tmp_path), str(tmp_path / "out"))
    assert_rows(manifest_df, [row[:-1] for row in expected])
    landing_manifest(spark, str(tmp_path), str(tmp_path / "out"))
    dataset = Output(spark, str(tmp_path / "out")).dataset("landing_manifest")
    assert_rows(dataset.read(), expected)
    assert dataset.current().number == 1


@pytest.mark.parametrize("as_folder", [True, False], ids=["folder", "table"])
def test_incremental_run_parses_only_changed_files(
    spark, tmp_path, as_folder, monkeypatch
):
    data_dir = str(tmp_path)
    out_dir = str(tmp_path / "out")
    bodies = {name: body for name, (body, *_) in FILES.items()}
    write_landed_files(tmp_path, bodies, as_folder)
    initial_df = landing_changes(spark, data_dir, out_dir).select(
        "file_name", "change", "rows_gained"
    )
    assert_rows(
        initial_df, [(name, "new", metadata[3]) for name, metadata in FILES.items()]
    )

    # Delete the original of a duplicate, append to a file, and copy a file whose size was unique.
    updates = {
        "2021/WQP.csv": make_portal_csv(9, 8, 7),
        "a/hand_sites_0.txt": bodies["hand_sites_1.txt"],
    }
    deleted_body = bodies.pop("2020/WQP.csv")
    (tmp_path / "landed_files/2020/WQP.csv").unlink(missing_ok=True)
    write_landed_files(tmp_path, updates if as_folder else bodies | updates, as_folder)
    parsed_files = []
    scanned_files = set()
    original_delivery = manifest.Delivery
    original_scan = FileSet.scan

    def delivery_spy(landing):
        parsed_files.extend(collect_rows(landing.names("*")))
        return original_delivery(landing)

    def scan_spy(files, *args, **kwargs):
        scanned_files.update(entry.name for entry in files.entries if entry.n_bytes)
        return original_scan(files, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(manifest, "Delivery", delivery_spy)
        patch.setattr(FileSet, "scan", scan_spy)
        landing_manifest(spark, data_dir, out_dir)
        changes_df = landing_changes(spark, data_dir, out_dir)
    assert_rows(parsed_files, zip(updates))
    assert scanned_files == ({*updates, "hand_sites_1.txt"} if as_folder else set())
    expected = [
        ("2020/WQP.csv", "portal", "withdrawn", -len(deleted_body), -1),
        (
            "2021/WQP.csv",
            "portal",
            "changed",
            len(make_portal_csv(9, 8, 7)) - len(make_portal_csv(9)),
            2,
        ),
        ("a/hand_sites_0.txt", "hand_sites", "new", len(bodies["hand_sites_1.txt"]), 2),
    ]
    assert_rows(changes_df, expected)

    landing_manifest(spark, data_dir, str(tmp_path / "whole"))
    incremental_output, full_output = (
        Output(spark, str(tmp_path / name)) for name in ("out", "whole")
    )
    stored_df = incremental_output.dataset("landing_manifest").read()
    assert_rows(stored_df, collect_rows(full_output.dataset("landing_manifest").read()))
    expected_duplicates = [
        ("hand_sites_1.txt", "a/hand_sites_0.txt"),
        ("ridoh_2.xlsx", ".keep"),
    ]
    assert_rows(stored_df.select("file_name", "copy_of").dropna(), expected_duplicates)


def test_deleted_file_is_reported_as_withdrawn_then_new_when_restored(spark, tmp_path):
    def collect_changes():
        changes_df = landing_changes(spark, str(tmp_path), str(tmp_path / "out"))
        return collect_rows(changes_df.select("change", "rows_gained"))

    write_landed_files(tmp_path, {"WQP.csv": make_portal_csv(7)}, as_folder=True)
    assert collect_changes() == [("new", 1)]
    (tmp_path / "landed_files/WQP.csv").unlink()
    assert collect_changes() == collect_changes() == [("withdrawn", -1)]
    write_landed_files(tmp_path, {"WQP.csv": make_portal_csv(7, 8)}, as_folder=True)
    assert collect_changes() == [("new", 2)]


def test_file_arriving_mid_run_is_processed_by_next_run(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path)
    out_dir = str(tmp_path / "out")
    original_open_landing = manifest.open_landing

    def open_then_add_file(*args):
        landing = original_open_landing(*args)
        write_landed_files(
            tmp_path, {"WQP_late.csv": make_portal_csv(8)}, as_folder=True
        )
        return landing

    write_landed_files(tmp_path, {"WQP.csv": make_portal_csv(7)}, as_folder=True)
    with monkeypatch.context() as patch:
        patch.setattr(manifest, "open_landing", open_then_add_file)
        assert landing_manifest(spark, data_dir, out_dir).count() == 1
    assert landing_manifest(spark, data_dir, out_dir).count() == 2


def test_ingest_loads_hidden_files_and_distinguishes_duplicate_basenames(
    spark, tmp_path
):
    ph_by_file = {
        "2020/WQP.csv": 7.0,
        "2021/WQP.csv": 9.0,
        "_WQP_1.csv": 6.0,
        "copy-WQP.csv": 5.0,
    }
    write_files(
        tmp_path / "landed_files",
        {name: make_portal_csv(ph) for name, ph in ph_by_file.items()},
    )
    assert_rows(
        ingest_wqp_files(spark, str(tmp_path)).select("file_name", "value"),
        ph_by_file.items(),
    )


def test_new_hidden_or_empty_file_changes_fingerprint(spark, tmp_path):
    fingerprints = set()
    for name, body in {"a.csv": "x", "_b.csv": "x", "c.csv": ""}.items():
        write_files(tmp_path, {name: body})
        fingerprints |= {table_fingerprint(spark, [str(tmp_path)]) for _ in range(2)}
    assert len(fingerprints) == 3


def test_large_listing_is_complete_and_scan_planning_uses_few_tasks(spark, tmp_path):
    names = [f"{n % 7}/{n % 5}/WQP {n}.csv" for n in range(1500)] + [
        "_x/.y/a\nb é",
        "top",
    ]
    write_files(tmp_path, dict.fromkeys(names, "x"))
    (tmp_path / "bare").mkdir()
    file_set = FileSet.at(spark, str(tmp_path))
    original_conf = spark.conf.getAll
    assert [entry[:2] for entry in file_set.entries] == [
        (name, 1) for name in sorted(names)
    ]
    with measured(spark) as planning_metrics:
        scanned_df = file_set.scan("binaryFile")
    assert planning_metrics["tasks"] <= max(6, spark.sparkContext.defaultParallelism)
    assert spark.conf.getAll == original_conf
    assert_rows(scanned_df.select(file_set.name_of("path")), zip(names))


def test_large_duplicate_files_are_detected_by_line_digest(spark, tmp_path):
    bodies = {
        "a": "x\n\ny\n",
        "_b": "x\n\ny\n",
        "c": "x\ny\n\n",
        "d": "y\n\nx\n",
        "e": "x\n",
    }
    write_files(tmp_path, bodies)
    inventory_df = LandingFolder(spark, str(tmp_path), large_bytes=3).inventory()
    files_by_digest = group_by_key(
        collect_rows(inventory_df.select("n_bytes", "digest", "file_name")), 2
    )
    assert sorted(map(sorted, files_by_digest.values())) == [
        ["_b", "a"],
        ["c"],
        ["d"],
        ["e"],
    ]


def test_manifest_matches_sql_spec_except_workbook_status_and_row_counts(
    spark, data_dir
):
    rows = collect_rows(landing_manifest(spark, data_dir))
    masked_rows = [
        (*r[:2], None, None, *r[4:]) if r[1] in ("samples", "sites") else r
        for r in rows
    ]
    assert_rows(masked_rows, spec_rows(data_dir, "landed_file_accounts"))
