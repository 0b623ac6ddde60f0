from datetime import date

import pytest

from brackish import cli
from brackish.sources.datasets import Dataset
from brackish.sources.formats import PARQUET, TSV


def test_job_arguments_become_options():
    def parse(*arguments):
        return cli.build_parser().parse_args([*arguments, "--data", "in"])

    assert parse("rolling_gauge_means", "--spans", "3", "14").spans == [3, 14]
    assert parse("low_oxygen_episodes").threshold == 5.0
    holdout_start = parse(
        "predict_qc_rejection", "--holdout-start", "2015-01-01"
    ).holdout_start
    assert holdout_start == date(2015, 1, 1)
    with pytest.raises(SystemExit):
        parse("no_such_job")


def test_writes_result_in_requested_format(spark, small_data, tmp_path):
    path_args = ["--data", small_data, "--output", str(tmp_path)]
    cli.main(["provider_previews", *path_args, "--n", "2", "--format", "tsv"])
    cli.main(["curate_ridoh", *path_args])
    assert Dataset(spark, str(tmp_path / "provider_previews"), TSV).read().count() == 8
    assert Dataset(spark, str(tmp_path / "ridoh"), TSV).read().columns[0] == "stn_id"


def test_prints_rows_when_output_dir_is_omitted(spark, small_data, capsys):
    cli.main(["site_last_seen", "--data", small_data])
    assert "end_date" in capsys.readouterr().out


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="has no nwis_catalog"):
        cli.main(["available_gauges", "--data", str(tmp_path)])


def test_custom_job_output_is_named_after_command(spark, small_data, tmp_path):
    def generate_range(spark, data_dir, count=1):
        """Return a DataFrame of `count` sequential IDs."""
        return spark.range(count)

    parser = cli.build_parser({"counted": generate_range})
    cli.main(
        ["counted", "--data", small_data, "--output", str(tmp_path), "--count", "3"],
        parser,
    )
    assert Dataset(spark, str(tmp_path / "counted"), PARQUET).read().count() == 3
