"""Test jobs on small tables with hand-computed results, covering ties, nulls and boundaries."""

from datetime import datetime, timedelta

import pytest

from sheetpress.layouts import CellRange
from sheetpress.plans.catalog import JOBS
from tests.support.tables import add_rows, assert_rows_equal


def at(minutes, **kwargs):
    return datetime(2025, 3, 9, 2) + timedelta(minutes=minutes, **kwargs)


def cells(workbook_id, sheet="Database", **values):
    """Yield cell table rows, e.g. ``cells(1, A1="Sample", B1=None)``; None is a stored blank cell."""
    type_names = {str: "string", int: "int", float: "float"}
    for address, value in values.items():
        cell_range = CellRange.parse(address)
        typed_values = [
            value if isinstance(value, value_type) else None
            for value_type in type_names
        ]
        cell_key = workbook_id, sheet, cell_range.min_row, cell_range.min_col
        yield *cell_key, type_names.get(type(value)), *typed_values, None, None, None


def opened(workbook_id, job_id=None, path="a.xlsx", minutes=0, sheets=("Database",)):
    return workbook_id, job_id, path, at(minutes), list(sheets)


def job(job_id, layout_id, sheet="Database"):
    return job_id, "main", "inbox", "lab", "docs", "pdf", None, "log", sheet, layout_id


def make_attempt(path, minutes, dest_path=None):
    return "id", path, at(minutes), dest_path, 1


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **tables):
        for table, rows in tables.items():
            add_rows(tmp_path, table, rows)
        return JOBS[name](spark, str(tmp_path))

    return run_job


def test_revision_diff(run):
    # The revision order for a.xlsx is 3, 1, 2; workbooks 1 and 2 have the same timestamp.
    workbooks = [
        opened(2, minutes=5),
        opened(1, minutes=5),
        opened(3),
        opened(4, path="A.xlsx"),
    ]
    cell_rows = [
        *cells(3, A1="same", B18=5, B19="x", C7=None, F50="a"),
        *cells(1, A1="same", B18=5.0, B19=None, C7="", F50="a "),
        *cells(2, A1="same", B18="5.0", C7="", F50="a "),
        *cells(2, "Notes", A1=1),
        *cells(4, A1="another path"),
    ]
    assert_rows_equal(
        run("revision_diff", opened_workbooks=workbooks, sheet_cells=cell_rows),
        [
            (1, "Database", 18, 2, 3, "changed", "5", "5.0", True),
            (1, "Database", 19, 2, 3, "removed", "x", None, False),
            (1, "Database", 7, 3, 3, "added", None, "", False),
            (1, "Database", 50, 6, 3, "changed", "a", "a ", True),
            (2, "Database", 18, 2, 1, "changed", "5.0", "5.0", True),
            (2, "Notes", 1, 1, 1, "added", None, "1", False),
        ],
    )


def test_failure_spells(run):
    ledger = [make_attempt("a", minutes) for minutes in (6, 1, 1, 2, 3, 4, 7)]
    ledger += [make_attempt("a", 3, "/a.pdf"), make_attempt("a", 5, "/a.pdf")]
    ledger += [make_attempt("A", 2), make_attempt("b", 1, "/b.pdf")]
    assert_rows_equal(
        run("failure_spells", conversion_ledger=ledger),
        [
            ("a", at(1), at(2), 2, at(3)),
            ("a", at(4), at(4), 1, at(5)),
            ("a", at(6), at(7), 2, None),
            ("A", at(2), at(2), 1, None),
        ],
    )


def test_conversion_lag(run):
    lab_dir = "file:/Volumes/main/inbox/lab/"
    lags = {f"{lab_dir}{n}": n for n in range(1, 21)} | {
        "short": -0.25,
        f"{lab_dir}shared": 999,
    }
    arrivals = [
        (path, "other", at(0), None, at(minutes))
        for path in lags
        for minutes in (30, 10)
    ]
    ledger = [make_attempt(path, 0, f"/{lag}.pdf") for path, lag in lags.items()] * 2
    ledger += [
        make_attempt(f"{lab_dir}shared", 1, "/999.pdf"),
        make_attempt(f"{lab_dir}1", 0),
    ]
    ledger += [
        make_attempt(f"{lab_dir}unseen", 0, "/unseen.pdf"),
        make_attempt(f"{lab_dir}2", 0, "/lost.pdf"),
    ]
    outputs = [(f"file:/{lag}.pdf", at(10, seconds=lag), 1) for lag in lags.values()]
    outputs += [("file:/unseen.pdf", at(99), 1)]
    tables = {
        "file_arrivals": arrivals,
        "conversion_ledger": ledger,
        "output_listing": outputs,
    }

    expected = [("lab", 20, 10.0, 19.0, 20.0), ("", 1, -0.25, -0.25, -0.25)]
    assert_rows_equal(run("conversion_lag", **tables), expected)


def test_layout_coverage(run):
    sections = [(1, 1, "B2:C3", 2, 3, 2, 3, None), (1, 2, "C3:D4", 3, 4, 3, 4, None)]
    sections += [(1, 3, "unusable", 9, 1, 1, 9, None)]
    workbooks = [
        opened(1, 10),
        opened(2),
        opened(3, 11),
        opened(4, 10),
        opened(5, sheets=["x"]),
    ]
    cell_rows = [
        *cells(1, B2="", C3=1, D4=1, B3=None, B4=1, D500=1, B1=1, D2=1, E4=1),
        *cells(1, "Notes", A1=1, A2=None),
        *cells(2, E20=1, E21=1, F20=1),
        *cells(3, A1=1),
        *cells(5, "x", A1=1),
    ]
    tables = {"job_settings": [job(10, 1), job(11, 7)], "layout_sections": sections}
    assert_rows_equal(
        run(
            "layout_coverage",
            opened_workbooks=workbooks,
            sheet_cells=cell_rows,
            **tables,
        ),
        [
            (1, 8, 3, 2, 3, 1),
            (2, 3, 1, 1, 1, 0),
            (3, 1, 0, 0, 1, 0),
            (4, 0, 0, 0, 0, 0),
        ],
    )


def test_validate_layouts(run):
    section_bounds = [
        (1, 2, 1, 2),
        (2, 3, 2, 3),
        (4, 4, 1, 3),
        (0, None, 1, 1),
        (4, 4, 3, 1),
    ]
    sections = [
        (1, n, "title", *bounds, None) for n, bounds in enumerate(section_bounds, 1)
    ]
    sections += [(2, 1, "unused", 1, 1, 1, 1, None)]
    workbooks = [
        opened(1, 10),
        opened(2, 10),
        opened(3, 10),
        opened(4, 10, sheets=["database"]),
    ]
    cell_rows = [
        *cells(1, A1="", Z4=None),
        *cells(2, C3=1),
        *cells(4, "database", A1=1),
    ]
    tables = {
        "job_settings": [job(10, 1, ""), job(11, 2), job(12, None)],
        "sheet_cells": cell_rows,
    }
    assert_rows_equal(
        run(
            "validate_layouts",
            opened_workbooks=workbooks,
            layout_sections=sections,
            **tables,
        ),
        [
            (10, 1, "overlap", 3, 1, 1),
            (10, 2, "overlap", 3, 1, 1),
            (10, 3, None, 3, 2, 1),
            (10, 4, "missing_bound", None, None, None),
            (10, 5, "bad_bounds", None, None, None),
            (11, 1, None, 0, 0, 0),
        ],
    )


def test_realign_sections(run):
    cell_rows = [
        *cells(1, A1="Name:", A2="Unit", B1="only here"),
        *cells(2, A1=" name", A2="UNIT"),
        *cells(3, C31="name", G50=1, G51=1, H50=1, D40=None, B9=1),
        # Shifting up one row and shifting right one column tie for the best match.
        *cells(4, B1="name", A1="unit", F1=1),
        *cells(5, A1="other"),
    ]
    tables = {"opened_workbooks": map(opened, range(1, 7)), "sheet_cells": cell_rows}
    shifts = [(0, 0, 0), (0, 0, 0), (30, 2, 2), (-1, 0, 0), (None,) * 3, (None,) * 3]
    assert_rows_equal(
        run("realign_sections", job_settings=[], layout_sections=[], **tables),
        [(workbook_id, 1, 2, *shift) for workbook_id, shift in enumerate(shifts, 1)],
    )


def test_measurement_stats(run):
    cell_rows = [
        *cells(1, A2=" Instrument:", B2="SCALE ", A3="instrument", B3="second"),
        *cells(
            1,
            D8="Reading",
            E8="UNIT",
            F8="reading",
            D9=1,
            E9="mg",
            F9=100,
            D50=3.0,
            E50="mg",
        ),
        *cells(1, D10="7", D11=float("inf"), D12=4, E12="MG", D51=100, E51="mg"),
        *cells(
            2, A18="instrument", B18="scale", C8="unit", I8="reading", C9="mg", I9=5
        ),
        *cells(3, A19="instrument", B19="too low", C8="reading", C9=0.1, C10=0.1),
        *cells(4, J8="reading", J9=100),
        *cells(5, "database", C8="reading", C9=100),
    ]
    assert_rows_equal(
        run("measurement_stats", sheet_cells=cell_rows),
        [
            ("scale", "mg", 2, 3, 3.0, 2.0, 1.0, 5.0),
            ("scale", "MG", 1, 1, 4.0, None, 4.0, 4.0),
            ("", "", 1, 2, 0.1, 0.0, 0.1, 0.1),
        ],
    )


def test_gap_of_exactly_ten_minutes_does_not_end_upload_burst(run):
    after_gap = at(30, microseconds=1)
    uploads = [
        ("lab", 5, at(0)),
        ("lab", 5, at(0)),
        ("lab", None, at(10)),
        ("lab", 1, at(20)),
    ]
    uploads += [("lab", None, after_gap), ("Lab", 2, at(25))]
    arrivals = [
        ("a.txt", volume, at(0), length, arrived_at)
        for volume, length, arrived_at in uploads
    ]
    assert_rows_equal(
        run("stream_upload_bursts", file_arrivals=arrivals),
        [
            ("lab", at(0), at(20), 4, 11),
            ("lab", after_gap, after_gap, 1, 0),
            ("Lab", at(25), at(25), 1, 2),
        ],
    )
