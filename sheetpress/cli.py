"""Convert a folder of workbooks to PDFs, or run one of the ready-made jobs over a data folder."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.errors import AnalysisException

from sheetpress.layouts import DEFAULT_SHEET, NAMED_LAYOUTS, CellRange, Section
from sheetpress.operators.audits import status_totals
from sheetpress.operators.conversion import Conversion, ConversionError
from sheetpress.operators.settings import REQUIRED_SETTINGS
from sheetpress.plans.catalog import JOBS
from sheetpress.session import build_session
from sheetpress.streaming.conversion import (
    LOG_COLUMNS,
    FolderJob,
    run_folder_job,
    run_tree_job,
)

_VOLUME_SETTINGS = (*REQUIRED_SETTINGS, "dest_subfolder")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (AnalysisException, ConversionError, FileNotFoundError, ValueError) as exc:
        print(f"sheetpress: {exc}", file=sys.stderr)
        return 1
    return 0


def _convert(options: argparse.Namespace) -> None:
    layout = options.sections or NAMED_LAYOUTS[options.layout]
    job = FolderJob(
        source_folder=options.source,
        conversion=Conversion(
            options.output, options.sheet, layout, options.keep_folders, options.strict
        ),
        ledger_folder=options.ledger or f"{options.output}/ledger",
        checkpoint_folder=options.checkpoint or f"{options.output}/checkpoints",
        ledger_table=options.table,
    )
    _run_and_report(job, options)


def _convert_volume(options: argparse.Namespace) -> None:
    job = FolderJob.between_volumes(
        **{name: getattr(options, name) for name in _VOLUME_SETTINGS},
        layout=options.sections or NAMED_LAYOUTS[options.layout],
        strict=options.strict,
        root=options.root,
    )
    _run_and_report(job, options)


def _run_and_report(job: FolderJob, options: argparse.Namespace) -> None:
    spark = build_session()
    job = replace(
        job,
        files_per_batch=options.files_per_batch,
        log_columns=options.log,
        skip_logged=options.skip_logged,
    )
    if options.listing:
        ledger = run_tree_job(spark, job, spark.read.parquet(options.listing))
    else:
        ledger = (
            run_tree_job(spark, job) if options.tree else run_folder_job(spark, job)
        )
    status_totals(ledger.read()).show(truncate=False)


def _run_job(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    if options.work_dir:
        if "work_dir" not in inspect.signature(job).parameters:
            raise ValueError(f"{options.job} keeps nothing, so it takes no --work-dir")
        job = partial(job, work_dir=options.work_dir)
    result_df = job(build_session(), options.data_dir)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=60)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _parse_section(text: str, page_break: bool) -> Section:
    title, _, address = text.rpartition("=")
    try:
        return Section(title or address, CellRange.parse(address), page_break)
    except ValueError as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--layout",
        choices=NAMED_LAYOUTS,
        default="standard",
        help="used without --section",
    )
    for flag, page_break in (("--section", False), ("--page", True)):
        add(
            flag,
            dest="sections",
            action="append",
            type=partial(_parse_section, page_break=page_break),
            metavar="TITLE=RANGE",
            help="print this range next" + (", on a new page" if page_break else ""),
        )
    add("--strict", action="store_true", help="stop at the first workbook that fails")
    add(
        "--log",
        nargs="+",
        choices=LOG_COLUMNS,
        default=[],
        help="further ledger columns",
    )
    add(
        "--skip-logged", action="store_true", help="pass over paths that the ledger has"
    )
    add(
        "--tree",
        action="store_true",
        help="list on the executors, and take rewritten files too",
    )
    add(
        "--listing",
        metavar="TABLE",
        help="as --tree, for the files that a Parquet table lists",
    )
    add("--files-per-batch", type=int, default=FolderJob.files_per_batch, metavar="N")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sheetpress", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    convert_parser = subparsers.add_parser(
        "convert", help="convert the new workbooks below a folder"
    )
    convert_parser.set_defaults(command=_convert)
    add = convert_parser.add_argument
    add("source", help="folder of workbooks; subfolders are included")
    add("output", help="folder for the PDFs")
    add(
        "--sheet",
        default=DEFAULT_SHEET,
        help="worksheet to print (default: %(default)s)",
    )
    add("--keep-folders", action="store_true", help="mirror the source tree")
    add("--ledger", help="folder of the ledger (default: OUTPUT/ledger)")
    add("--table", help="name of the ledger in the catalog")
    add("--checkpoint", help="folder of the checkpoint (default: OUTPUT/checkpoints)")
    _add_job_options(convert_parser)

    volume_parser = subparsers.add_parser(
        "convert-volume", help="the same, from one row of job settings"
    )
    for name in _VOLUME_SETTINGS:
        volume_parser.add_argument("--" + name.replace("_", "-"))
    volume_parser.add_argument("--root", default="", help="where /Volumes is mounted")
    volume_parser.set_defaults(command=_convert_volume, worksheet_name=DEFAULT_SHEET)
    _add_job_options(volume_parser)

    run_parser = subparsers.add_parser("run", help="run a ready-made job")
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="see the command 'list'"
    )
    run_parser.add_argument("data_dir", help="folder of the Parquet tables")
    run_parser.add_argument(
        "--work-dir", help="where the job keeps its files, tables and checkpoint"
    )
    run_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result as Parquet, not a preview"
    )

    subparsers.add_parser("list", help="name the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser
