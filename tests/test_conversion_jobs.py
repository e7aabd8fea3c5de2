"""Test that conversion jobs match the reference model and write only the expected PDFs."""

import re
from collections import defaultdict

from sheetpress.plans import conversions
from sheetpress.sinks.ledger import Ledger
from tests.support import plain
from tests.support.pdf_reader import pdf_text, read_pdf
from tests.support.tables import assert_rows_equal, read_stored_rows, collect_tuples
from tests.support.workbooks import list_relative_paths


def expected_fingerprint(file, layout=plain.STANDARD_LAYOUT):
    return plain.letters_and_digits(file.main.shown_text(layout)) if file.main else None


def mirrored(file):
    return "/out/" + re.sub("^file:/*", "", file.path) + ".pdf"


def read_ledger_history(data_dir):
    return [
        tuple(row.values()) for row in read_stored_rows(data_dir, "conversion_ledger")
    ]


def read_ledger(spark, work_dir):
    return Ledger(spark, f"{work_dir}/ledger").create().read()


def assert_pdfs_match_files(files, work_dir, layout=plain.STANDARD_LAYOUT):
    """Assert that the output directory contains exactly the expected PDFs and that each is valid.

    If several source files map to the same output name, the PDF may match any one of them.
    """
    fingerprints_by_name = defaultdict(set)
    for file in files:
        if file.main:
            fingerprints_by_name[f"{file.stem}.pdf"].add(
                expected_fingerprint(file, layout)
            )
    assert list_relative_paths(work_dir / "out") == fingerprints_by_name.keys()
    for name, fingerprints in fingerprints_by_name.items():
        assert (
            plain.letters_and_digits(pdf_text((work_dir / "out" / name).read_bytes()))
            in fingerprints
        )


def test_convert_workbooks(spark, data_dir, tmp_path):
    files = plain.workbook_files(data_dir)
    report_df = conversions.convert_workbooks(spark, data_dir, str(tmp_path))

    expected = [
        (file.path, file.dest_path, expected_fingerprint(file)) for file in files
    ]
    assert_rows_equal(report_df.drop("n_pages"), expected)
    page_counts = dict(collect_tuples(report_df.select("path", "n_pages")))
    for file in files:
        if file.main:
            assert page_counts[file.path] >= (2 if file.main.last_row >= 8 else 1)
        else:
            assert page_counts[file.path] is None
    assert_pdfs_match_files(files, tmp_path)


def test_convert_keep_folders(spark, data_dir, tmp_path):
    files = plain.convertible_files(data_dir)
    report_df = conversions.convert_keep_folders(spark, data_dir, str(tmp_path))

    assert_rows_equal(
        report_df,
        [(file.path, mirrored(file), expected_fingerprint(file)) for file in files],
    )
    assert {f"/out/{name}" for name in list_relative_paths(tmp_path / "out")} == set(
        map(mirrored, files)
    )


def test_pdf_page_text(spark, data_dir, tmp_path):
    report_rows = collect_tuples(
        conversions.pdf_page_text(spark, data_dir, str(tmp_path))
    )

    expected = []
    for file in plain.convertible_files(data_dir):
        pages = read_pdf((tmp_path / mirrored(file)[1:]).read_bytes())
        assert plain.letters_and_digits(
            "".join(page.text for page in pages)
        ) == expected_fingerprint(file)
        for page_no, page in enumerate(pages, 1):
            expected.append((file.path, mirrored(file), page_no, len(pages), page.text))
    assert_rows_equal(
        [(*row[:-1], re.sub("[\t\n]", "", row[-1])) for row in report_rows], expected
    )


def test_convert_all_sheets(spark, data_dir, tmp_path):
    report_df = conversions.convert_all_sheets(spark, data_dir, str(tmp_path))

    expected = []
    fingerprints_by_name = defaultdict(set)
    for file in plain.workbook_files(data_dir):
        if file.sheets is None:
            continue
        visible_sheets = {
            n: s.values
            for n, s in file.sheets.items()
            if s.state == "visible" and s.values
        }
        n_rows = sum(
            len({row for row, _ in cells}) for cells in visible_sheets.values()
        )
        texts = []
        for name, cells in visible_sheets.items():
            texts += [name, *[cells[position].text for position in sorted(cells)]]
        fingerprint = plain.letters_and_digits("".join(texts))
        expected.append(
            (
                file.path,
                f"/out/{file.stem}.pdf",
                len(visible_sheets),
                n_rows,
                len(fingerprint),
            )
        )
        fingerprints_by_name[f"{file.stem}.pdf"].add(fingerprint)
    assert_rows_equal(report_df.drop("n_pages"), expected)
    assert report_df.filter("n_pages < greatest(n_sections, 1)").isEmpty()
    for name, fingerprints in fingerprints_by_name.items():
        assert (
            plain.letters_and_digits(pdf_text((tmp_path / "out" / name).read_bytes()))
            in fingerprints
        )


def test_convert_by_settings(spark, data_dir, tmp_path, caplog):
    report_df = conversions.convert_by_settings(spark, data_dir, str(tmp_path))

    expected, ledger_rows = [], []
    for job in read_stored_rows(data_dir, "job_settings"):
        if not all(job[name] for name in job.keys() - {"dest_subfolder", "layout_id"}):
            assert f"job {job['job_id']} is skipped" in caplog.text
            continue
        source_dir = (
            "file:/Volumes/{catalog_name}/{source_schema}/{source_volume}/".format(
                **job
            )
        )
        output_dir = "/Volumes/{catalog_name}/{dest_schema}/{dest_volume}/".format(
            **job
        )
        output_dir += job["dest_subfolder"] + "/" if job["dest_subfolder"] else ""
        table = "{catalog_name}.{dest_schema}.{dest_metadata_table}".format(**job)
        layout = plain.job_layout(data_dir, job["layout_id"]).values()
        for file in plain.workbook_files(data_dir):
            if file.path.startswith(source_dir):
                result = (None, None, None)
                if sheet := (file.sheets or {}).get(job["worksheet_name"]):
                    n_rows = sum(len(sheet.grid(*bounds)) for _, _, bounds in layout)
                    result = (f"{output_dir}{file.stem}.pdf", len(layout), n_rows)
                expected.append((job["job_id"], file.path, table, *result))
                ledger_rows.append(
                    (*file.ledger_row[:3], result[0], file.length, table)
                )
    assert_rows_equal(report_df, expected)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/ledgers").drop("commit"), ledger_rows
    )
    for table in {row[-1] for row in ledger_rows}:
        table_without_catalog = table.partition(".")[2]
        assert_rows_equal(
            spark.table(table_without_catalog),
            [row[:-1] for row in ledger_rows if row[-1] == table],
        )
        spark.sql(f"DROP TABLE {table_without_catalog}")
    output_paths = {
        f"/Volumes/{name}" for name in list_relative_paths(tmp_path / "Volumes")
    }
    assert output_paths == {row[3] for row in expected} - {None}
    assert "is left out" in caplog.text


def test_relayout_backfill(spark, data_dir, tmp_path):
    wide_layout = [plain.STANDARD_LAYOUT[0], ("Measurements", True, (8, 50, 3, 9))]
    report_df = conversions.relayout_backfill(spark, data_dir, str(tmp_path))

    affected_files, expected = [], []
    for file in plain.convertible_files(data_dir):
        if n_added_cells := sum(
            8 <= row <= 50 and 7 <= col <= 9 for row, col in file.main.values
        ):
            affected_files.append(file)
            expected.append(
                (
                    file.path,
                    file.dest_path,
                    n_added_cells,
                    expected_fingerprint(file, wide_layout),
                )
            )
    assert_rows_equal(report_df, expected)
    assert_pdfs_match_files(affected_files, tmp_path, wide_layout)


def test_quarantine_failures(spark, data_dir, tmp_path):
    files = plain.workbook_files(data_dir)
    quarantine_df = conversions.quarantine_failures(spark, data_dir, str(tmp_path))

    expected = [
        (f.path, f.source_volume, f.length, f.outcome, f.sheets and ", ".join(f.sheets))
        for f in files
        if not f.main
    ]
    assert_rows_equal(quarantine_df, expected)
    assert_rows_equal(read_ledger(spark, tmp_path), [file.ledger_row for file in files])
    assert_pdfs_match_files(files, tmp_path)


def test_convert_fail_fast(spark, data_dir, tmp_path):
    valid_files = plain.convertible_files(data_dir)
    first_run, second_run = sorted(
        collect_tuples(conversions.convert_fail_fast(spark, data_dir, str(tmp_path)))
    )

    invalid_paths = {
        file.path for file in plain.workbook_files(data_dir) if not file.main
    }
    assert first_run in [(1, True, path, 0) for path in invalid_paths]
    assert second_run == (2, False, None, len(valid_files))
    assert_rows_equal(
        read_ledger(spark, tmp_path), [file.ledger_row for file in valid_files]
    )


def test_evolve_ledger(spark, data_dir, tmp_path):
    later_files = plain.workbook_files(data_dir, "later_files")
    ledger_df = conversions.evolve_ledger(spark, data_dir, str(tmp_path))

    existing_rows = [(*row, None) for row in read_ledger_history(data_dir)]
    assert_rows_equal(
        ledger_df,
        existing_rows + [(*file.ledger_row, file.outcome) for file in later_files],
    )
    assert_pdfs_match_files(later_files, tmp_path)


def test_resume_from_ledger(spark, data_dir, tmp_path):
    processed_paths = {path for _, path, *_ in read_ledger_history(data_dir)}
    new_files = [
        file
        for file in plain.workbook_files(data_dir)
        if file.path not in processed_paths
    ]
    appended_df = conversions.resume_from_ledger(spark, data_dir, str(tmp_path))

    expected = [file.ledger_row for file in new_files]
    assert_rows_equal(appended_df, expected)
    assert_rows_equal(
        read_ledger(spark, tmp_path), read_ledger_history(data_dir) + expected
    )
    assert_pdfs_match_files(new_files, tmp_path)


def test_retry_failed(spark, data_dir, tmp_path):
    attempts_by_path = defaultdict(list)
    for _, path, mtime, dest_path, _ in read_ledger_history(data_dir):
        attempts_by_path[path].append((mtime, dest_path is not None))
    replaced_paths = {row["path"] for row in read_stored_rows(data_dir, "later_files")}
    current_files = [
        file
        for file in plain.workbook_files(data_dir)
        if file.path not in replaced_paths
    ]
    current_files += plain.workbook_files(data_dir, "later_files")
    failure_counts = {
        path: sum(not succeeded for _, succeeded in attempts)
        for path, attempts in attempts_by_path.items()
        if not max(attempts)[1]
    }
    retried_files = [file for file in current_files if file.path in failure_counts]
    report_df = conversions.retry_failed(spark, data_dir, str(tmp_path))

    assert retried_files
    assert_rows_equal(
        report_df,
        [(*file.ledger_row, failure_counts[file.path]) for file in retried_files],
    )
    appended_rows = [file.ledger_row for file in retried_files]
    assert_rows_equal(
        read_ledger(spark, tmp_path), read_ledger_history(data_dir) + appended_rows
    )
    assert_pdfs_match_files(retried_files, tmp_path)


def test_refresh_rewritten(spark, data_dir, tmp_path):
    initial_files = plain.workbook_files(data_dir)
    latest_by_path = {file.path: (file, "kept") for file in initial_files}
    for file in plain.workbook_files(data_dir, "later_files"):
        if file.path not in latest_by_path:
            latest_by_path[file.path] = file, "inserted"
        elif latest_by_path[file.path][0].modification_time < file.modification_time:
            latest_by_path[file.path] = file, "updated"
    merged_df = conversions.refresh_rewritten(spark, data_dir, str(tmp_path))

    assert_rows_equal(
        merged_df,
        [(*file.ledger_row, action) for file, action in latest_by_path.values()],
    )
    assert_pdfs_match_files(
        initial_files + [file for file, _ in latest_by_path.values()], tmp_path
    )
