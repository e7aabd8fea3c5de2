"""Test the command-line interface."""

import pytest

from sheetpress.cli import main
from sheetpress.plans.catalog import JOBS
from tests.support.pdf_reader import read_pdf
from tests.support.workbooks import make_main_sheet_workbook, write_files

pytestmark = pytest.mark.usefixtures("spark")


def test_convert_renders_sections_in_argument_order(tmp_path, capsys):
    write_files(
        tmp_path / "in",
        {"a.xlsx": make_main_sheet_workbook(A1="one", B2="two"), "b.xlsx": b"x"},
    )
    dir_args = [f"{tmp_path}/in", f"{tmp_path}/out"]

    assert (
        main(["convert", *dir_args, "--section", "Second=B2", "--page", "First=A1:A2"])
        == 0
    )
    pages = read_pdf((tmp_path / "out/a.pdf").read_bytes())
    assert [page.text for page in pages] == ["Secondtwo", "Firstone"]
    assert "failed" in capsys.readouterr().out


def test_strict_mode_failure_returns_nonzero_exit_code(tmp_path, capsys):
    write_files(tmp_path / "in", {"b.xlsx": b"x"})

    assert main(["convert", f"{tmp_path}/in", f"{tmp_path}/out", "--strict"]) == 1
    assert "b.xlsx (unreadable)" in capsys.readouterr().err


@pytest.mark.parametrize("mode", [[], ["--tree"]])
def test_missing_source_directory_reports_error(tmp_path, capsys, mode):
    assert main(["convert", f"{tmp_path}/nowhere", f"{tmp_path}/out", *mode]) == 1
    assert "does not exist" in capsys.readouterr().err


def test_convert_volume_validates_required_settings(tmp_path, capsys):
    write_files(
        tmp_path / "Volumes/main/inbox/lab",
        {"a.xlsx": make_main_sheet_workbook(A1="one")},
    )
    command = [
        "convert-volume",
        f"--root={tmp_path}",
        "--catalog-name=main",
        "--dest-schema=docs",
    ]
    command += ["--source-schema=inbox", "--source-volume=lab", "--dest-subfolder=new"]

    assert main(command) == 1
    assert (
        "missing settings: dest_volume, dest_metadata_table" in capsys.readouterr().err
    )
    assert main([*command, "--dest-volume=pdf", "--dest-metadata-table=lab_log"]) == 0
    assert (tmp_path / "Volumes/main/docs/pdf/new/a.pdf").exists()


def test_convert_volume_supports_sections_and_strict_mode_and_registers_ledger(
    spark, tmp_path, capsys
):
    contents = {"a.xlsx": make_main_sheet_workbook(A1="one", B2="two"), "b.xlsx": b"x"}
    write_files(tmp_path / "Volumes/spark_catalog/inbox/lab", contents)
    command = ["convert-volume", f"--root={tmp_path}", "--catalog-name=spark_catalog"]
    command += ["--source-schema=inbox", "--source-volume=lab", "--dest-schema=printed"]
    command += ["--dest-volume=pdf", "--dest-metadata-table=log", "--section=Only=B2"]

    assert main([*command, "--strict"]) == 1
    assert "b.xlsx (unreadable)" in capsys.readouterr().err
    assert spark.table("spark_catalog.printed.log").count() == 0
    assert main(command) == 0
    assert spark.table("spark_catalog.printed.log").count() == 2
    (page,) = read_pdf(
        (tmp_path / "Volumes/spark_catalog/printed/pdf/a.pdf").read_bytes()
    )
    assert page.text == "Onlytwo"


def test_run_saves_the_result(spark, sample_dir, tmp_path):
    assert (
        main(["run", "ledger_status", sample_dir, "--save", f"{tmp_path}/status"]) == 0
    )
    assert spark.read.parquet(f"{tmp_path}/status").count() == 2


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
