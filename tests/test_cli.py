from datetime import date

import pytest

from tallyhouse import jobs
from tallyhouse.cli import main
from tests import small_country
from tests.support import assert_same_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())


def test_report_runs_on_raw_files_and_saves_result(spark, tmp_path):
    assert (
        main(
            [
                "downward_revisions",
                small_country.write_source_files(tmp_path),
                "--save",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    expected = [("c", "24", "24033", 1, -1, -1, date(2020, 3, 4), 0.2)]
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), expected)


def test_forwards_options_to_job_and_exits_nonzero_on_failure(
    spark, tmp_path, out_dir, capsys
):
    data_dir = small_country.write_input_tables(
        tmp_path, states=[(4, 9, "60", "Atlantis")]
    )
    assert main(["prepare_hierarchy", data_dir, "--out-dir", out_dir, "--strict"]) == 1
    assert main(["prepare_hierarchy", data_dir, "--out-dir", out_dir]) == 0
    assert f"stg_hierarchy: file:{out_dir}/" in capsys.readouterr().out
