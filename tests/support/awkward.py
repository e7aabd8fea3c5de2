"""A small synthetic dataset in which nearly every row is an edge case.

Values are sampled from short lists, so ties, duplicates and collisions are common. Each table is
a directory of several Parquet files.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random

from tests.support.tables import add_rows
from tests.support.workbooks import (
    LEGACY_BYTES,
    make_file_row,
    make_main_sheet_workbook,
    make_sheet_data,
    make_workbook,
    make_zip,
)

LAB = "file:/Volumes/main/inbox/lab"
# In the test time zone, the first timestamp falls in a DST gap and the second in a DST overlap.
IN_GAP = datetime(2025, 3, 9, 2, 30, 0, 120000)
TWICE = datetime(2024, 11, 3, 1, 30)
TIMES = [
    IN_GAP,
    TWICE,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2025, 4, 1),
]
TIMES += [
    IN_GAP + timedelta(minutes=minutes)
    for minutes in (10, 20.001, 60, 210, 7 * 24 * 60)
]

TEXTS = [
    "",
    " ",
    " padded ",
    "5",
    "<b>bold</b> &amp; </td>",
    "(open \\ close) Tj",
    "two\nlines\r\nand\ta tab",
    "µL – naïve €",
    "測定 \U0001f9ea é",
    "a|b",
    "x" * 81,
    "many words " * 30,
]
LABELS = [
    "Instrument:",
    " instrument ",
    "Started",
    "APPROVED",
    "Temperature :",
    "Experiment",
    "::",
]
HEADERS = ["Sample", "Taken at", "Reading", "reading:", "Unit", " UNIT", "column_4", ""]
FLOATS = [
    0.0,
    -0.0,
    5.0,
    1e-05,
    0.0001,
    12345678.9,
    2e23,
    -1.5e16,
    float("nan"),
    float("inf"),
]
DURATIONS = [0, 1, -1, 48_600_000_000, 86_400_000_000, -93_600_000_000, 200_000_500_000]
VALUES = [
    TEXTS + ["bell\a"],
    [0, 5, -7, 2**63 - 1],
    FLOATS,
    [True, False],
    TIMES,
    DURATIONS,
]
KINDS = [
    "string",
    "int",
    "float",
    "bool",
    "datetime",
    "time",
    "duration",
    "error",
    "other",
    None,
]

PATHS = [
    f"{LAB}/{name}"
    for name in ("a.xlsx", "sub/a.xlsx", "b.XLSX", "~$a.xlsx", "old.xls")
]
PATHS += [
    f"{LAB}/{name}"
    for name in ("cut.xlsx", "c.xlsx ", "c.xlsx\n", "v1.0/plain", "dot.")
]
PATHS += [
    f"{LAB}_2/a.xlsm",
    f"{LAB}/x/y.xlsx",
    "file:///a.xlsx",
    "s3://bucket/é.xlsm",
    "a.xls",
]

SECTIONS = [
    (1, 1, "First <&>", 1, 18, 1, 2, True),
    (1, 5, "Overlapping", 8, 50, 2, 6, True),
    (1, 3, "", 55, 58, 1, 1, None),
    (2, 1, "Tall " * 40, 500, 1100, 2, 3, False),
    (2, 2, "Wide 表", 2, 3, 1, 30, True),
    (3, 1, "Reversed", 9, 2, 1, 2, False),
    (3, 2, "Open", 1, None, 1, 2, True),
    (3, 3, "From zero", 0, 4, 1, 2, True),
    (4, 1, "To the end", 40, 2**31 - 1, 3, 3, True),
]
JOBS = [
    (1, "main", "inbox", "lab", "docs", "out", "pdf", "log", "Database", 1),
    (2, "main", "inbox", "lab", "docs", "out", "", "log", "Notes", None),
    (3, "main", "inbox", "lab_2", "docs", "out 2", None, "other", "Database", 3),
    (4, "main", "inbox", "lab/x", "docs", "deep", "a/b", "log", "Database", 4),
    (5, "main", "inbox", "l_b", "docs", "out", "pdf", "log", " ", 9),
    (6, "main", "", None, "docs", "out", "pdf", "log", "", 2),
    (7, None, "inbox", "lab", "docs", "out", "pdf", "log", None, 2),
]


def write_edge_case_tables(data_dir: Path) -> None:
    rng = Random(7)
    landing_files, later_files = _make_file_rows()
    workbooks = _make_opened_workbooks(rng)
    tables = {
        "landing_files": landing_files,
        "later_files": later_files,
        "opened_workbooks": workbooks,
        "sheet_cells": _make_cells(rng),
        "layout_sections": SECTIONS,
        "job_settings": JOBS,
        "layout_labels": [
            (rng.randrange(45), rng.choice([1, 1, 2])) for _ in range(50)
        ],
        **_make_history_tables(rng),
    }
    for name, rows in tables.items():
        for part in range(2):
            add_rows(data_dir, name, rows[part::2])


def _make_opened_workbooks(rng: Random) -> list[tuple]:
    sheet_lists = [["Database", "Notes"]] * 6 + [
        [" database", None, "NOTES"],
        ["Database"],
        [],
    ]
    job_ids = [1, 1, 2, 3, 4, 5, 6, 99, None]
    rows = [
        (
            n,
            job_ids[n % len(job_ids)],
            rng.choice(PATHS[:12]),
            rng.choice(TIMES[:3]),
            sheets,
        )
        for n, sheets in zip(range(1, 40), rng.choices(sheet_lists, k=39))
    ]
    return [(0, 7, PATHS[0], IN_GAP, ["Database"]), *rows]


def _make_cells(rng: Random) -> list[tuple]:
    """Generate cell rows. Workbook 0 has many rows, some are empty, and some cells are orphaned."""
    cells = []
    for workbook_id, sheet in product([*range(34), 43], ["Database", "Notes"]):
        n_rows = 1200 if workbook_id == 0 else rng.choice([3, 8, 12, 30, 60])
        density = rng.choice([0.1, 0.4, 0.9]) if workbook_id else 0.3
        for row_no, col_no in product(
            range(1, n_rows + 1), [*range(1, 11), 63, 64, 65]
        ):
            if rng.random() < density:
                cell_type = rng.choice(KINDS)
                values = [rng.choice([*v, None]) for v in VALUES]
                if (col_no == 1 or row_no == 8) and rng.random() < 0.8:
                    cell_type, values[0] = "string", rng.choice(
                        LABELS if col_no == 1 else HEADERS
                    )
                cells.append((workbook_id, sheet, row_no, col_no, cell_type, *values))
    rng.shuffle(cells)
    return cells


def _make_history_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    paths = PATHS + [f"{LAB}/run {n}.xlsx" for n in range(25)]
    outputs = [f"/docs/{n}.pdf" for n in range(90)] + [""]
    lengths = [None, 0, -1, *range(1, 60)]
    arrivals = [
        (
            choice(paths),
            choice(["lab", "Lab", ""]),
            choice(TIMES),
            choice(lengths),
            choice(TIMES),
        )
        for _ in range(200)
    ]
    ledger = [
        (
            choice("ab"),
            choice(paths[6:-5]),
            choice(TIMES),
            choice([None, choice(outputs)]),
            choice([1, 9]),
        )
        for _ in range(200)
    ]
    ledger += [("c", path, IN_GAP, None, 3) for path in PATHS[:6] if "sub/" not in path]
    ledger += [
        ("d", PATHS[0], TWICE, "/docs/a.pdf", 3),
        ("e", PATHS[3], IN_GAP, "/docs/b.pdf", 3),
    ]
    listed_paths = [f"file:{path}" for path in outputs[10:]]
    listed_paths += ["file:/x.PDF", "s3://x.pdf", "/docs/1.pdf"]
    return {
        "file_arrivals": arrivals + arrivals[:20],
        "conversion_ledger": ledger + ledger[:20],
        "output_listing": [
            (path, choice(TIMES), choice([0, 700, 900])) for path in listed_paths
        ],
    }


def _make_file_rows() -> tuple[list[tuple], list[tuple]]:
    text_workbook = make_main_sheet_workbook(
        **{f"B{n}": text for n, text in enumerate(TEXTS, 1)}, C9="word " * 3000
    )
    table_workbook = make_workbook(
        {
            "Notes": make_sheet_data(C3="aside", AAB900=2),
            "Empty": "<sheetData/>",
            "Secret": make_sheet_data(A1="not printed"),
            "Database": """<sheetData>
                <row r="8"><c r="C8" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c>
                    <c t="s"><v>3</v></c><c t="s"><v>2</v></c></row>
                <row><c r="C9"><v>123456789012345678901234</v></c><c s="1"><v>45725.1042</v></c>
                    <c s="2"><v>0.25</v></c><c t="e"><f>1/0</f><v>#DIV/0!</v></c>
                    <c><v>9</v></c></row>
                <row><c r="D10" s="1"><v>0.5</v></c><c><f>A1</f></c><c t="b"><v>0</v></c></row>
                <row r="12"><c r="D12" s="1"><v>59</v></c><c t="str"><f>A1</f><v>7</v></c></row>
                <row r="70"><c r="Z70" s="1"/></row></sheetData>
                <mergeCells><mergeCell ref="B18:C19"/><mergeCell ref="G1:H60"/></mergeCells>""",
        },
        strings=["<t>Sample</t>", "<t>Taken at:</t>", "<t>READING</t>", "<t>Unit</t>"],
        formats=[0, 22, 9],
        states={"Secret": "veryHidden", "Database": "hidden"},
    )
    long_workbook = make_main_sheet_workbook(
        **{f"{'CDH'[n // 4000]}{n}": n * 0.5 for n in range(1, 9000) if n % 7}
    )
    landing_files = {
        "a.xlsx": text_workbook,
        "sub/a.xlsx": table_workbook,
        "x/y.v2 100%25 #&+[é].xlsm": table_workbook,
        "long.xlsx": long_workbook,
        "no cells.xlsx": make_main_sheet_workbook(),
        "emptied.xlsx": make_main_sheet_workbook(A1="soon gone", I50=""),
        "really a zip.xls": make_main_sheet_workbook(A1=1),
        "wrong sheet.xlsx": make_workbook(
            {"database": make_sheet_data(A1=1), "Database ": "<sheetData/>"}
        ),
        "other sheet broken.xlsx": make_workbook(
            {"Database": make_sheet_data(A1=1), "Notes": "<sheetData>"}
        ),
        "cut.xlsx": table_workbook[:-30],
        "old.xls": LEGACY_BYTES,
        "~$a.xlsx": b"\x05owner",
        "archive.xlsx": make_zip({"readings.csv": "1,2"}),
        "nothing.xlsx": b"",
        "b.XLSX": table_workbook,
        ".hidden.xlsx": table_workbook,
        "_drafts=1/c.xlsx": table_workbook,
    }
    later_files = {
        "a.xlsx": (table_workbook, IN_GAP + timedelta(milliseconds=1)),
        "sub/a.xlsx": (b"overwritten", TIMES[3]),
        "long.xlsx": (table_workbook, IN_GAP),
        "really a zip.xls": (table_workbook, TWICE),
        "emptied.xlsx": (make_main_sheet_workbook(), TIMES[3]),
        "cut.xlsx": (table_workbook, TWICE),
        "new/very old.xlsx": (text_workbook, datetime(2001, 1, 1)),
    }
    return (
        [
            make_file_row(f"{LAB}/{name}", content, IN_GAP)
            for name, content in landing_files.items()
        ]
        + [make_file_row(f"{LAB}_2/z.xlsx", table_workbook, TWICE)],
        [
            make_file_row(f"{LAB}/{name}", *version)
            for name, version in later_files.items()
        ],
    )
