"""A simple, unoptimized reference model of workbooks in pure Python, independent of the library."""

from __future__ import annotations

import hashlib
import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from fractions import Fraction
from functools import cache
from typing import NamedTuple
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support.tables import read_stored_rows

# Each section is (title, page_break, (min_row, max_row, min_col, max_col)), with inclusive bounds.
STANDARD_LAYOUT = [
    ("Run details", False, (1, 18, 1, 2)),
    ("Measurements", True, (8, 50, 3, 6)),
]
FALLBACK_LAYOUT = [("Sheet extract", False, (1, 20, 1, 5))]


class Cell(NamedTuple):
    kind: str | None = None
    value: object = None
    formula: bool = False
    percent: bool = False

    @property
    def text(self) -> str:
        if self.kind == "time":
            return str((datetime.min + self.value % timedelta(days=1)).time())
        return str(self.value) if self.kind else ""


@dataclass
class Sheet:
    stored: dict[tuple[int, int], Cell] = field(default_factory=dict)
    state: str = "visible"
    merged: list[tuple[int, int, int, int]] = field(default_factory=list)

    @property
    def values(self) -> dict[tuple[int, int], Cell]:
        return {position: cell for position, cell in self.stored.items() if cell.kind}

    @property
    def last_row(self) -> int:
        return max((row for row, _ in self.stored), default=0)

    def grid(
        self, min_row: int, max_row: int, min_col: int, max_col: int
    ) -> dict[int, list[Cell]]:
        return {
            row: [
                self.stored.get((row, col), Cell())
                for col in range(min_col, max_col + 1)
            ]
            for row in range(min_row, min(max_row, self.last_row) + 1)
        }

    def shown_text(self, layout: list[tuple]) -> str:
        """Return the concatenated section titles and cell text for the given layout."""
        texts = []
        for title, _, bounds in layout:
            cell_texts = [
                cell.text for row in self.grid(*bounds).values() for cell in row
            ]
            texts += [title, *(cell_texts or ["No data"])]
        return "".join(texts)


@dataclass
class File:
    path: str
    source_volume: str
    modification_time: datetime
    length: int
    content: bytes

    def __post_init__(self) -> None:
        self.sheets = read_workbook(self.content)
        self.main = (self.sheets or {}).get("Database")
        self.stem = self.path.split("/")[-1].rpartition(".")[0]
        self.dest_path = f"/out/{self.stem}.pdf" if self.main else None

    @property
    def outcome(self) -> str:
        if self.content.startswith(b"\xd0\xcf\x11\xe0"):
            return "legacy_format"
        if self.sheets is None:
            return "unreadable"
        return "converted" if self.main else "missing_sheet"

    @property
    def ledger_row(self) -> tuple:
        timestamp = f"{self.modification_time:%Y-%m-%d %H:%M:%S.%f}".rstrip("0").rstrip(
            "."
        )
        file_id = hashlib.md5(f"{timestamp}|{self.path}".encode()).hexdigest()
        return file_id, self.path, self.modification_time, self.dest_path, self.length


@cache
def workbook_files(data_dir: str, table: str = "landing_files") -> list[File]:
    return [
        File(**row)
        for row in read_stored_rows(data_dir, table)
        if row["path"].endswith((".xlsx", ".xlsm", ".xls"))
        and row["length"]
        and not any(part.startswith((".", "_")) for part in row["path"].split("/"))
    ]


def convertible_files(data_dir: str, table: str = "landing_files") -> list[File]:
    return [file for file in workbook_files(data_dir, table) if file.main]


@cache
def opened_sheets(data_dir: str) -> dict[tuple[int, str], Sheet]:
    """Load the ``sheet_cells`` table into sheets keyed by workbook ID and sheet name."""
    sheets = defaultdict(Sheet)
    for row in read_stored_rows(data_dir, "sheet_cells"):
        span = (
            None
            if row["span_micros"] is None
            else timedelta(microseconds=row["span_micros"])
        )
        values = {
            kind: row[f"{kind}_value"] for kind in ("string", "int", "float", "bool")
        }
        values |= {"error": row["string_value"], "datetime": row["ts_value"]}
        value = (values | {"time": span, "duration": span}).get(row["kind"])
        cell = Cell() if value is None else Cell(row["kind"], value)
        sheets[row["workbook_id"], row["sheet_name"]].stored[
            row["row_no"], row["col_no"]
        ] = cell
    return dict(sheets)


def job_layout(data_dir: str, layout_id: int | None) -> dict[int, tuple]:
    """Return the layout's sections that have valid bounds, keyed by section number."""
    if layout_id is None:
        return dict(enumerate(FALLBACK_LAYOUT, 1))
    layout = {}
    for row in read_stored_rows(data_dir, "layout_sections"):
        top = row["min_row"]
        bottom = row["max_row"]
        left = row["min_col"]
        right = row["max_col"]
        if row["layout_id"] == layout_id and None not in (top, bottom, left, right):
            if 1 <= top <= bottom and 1 <= left <= right:
                section = (
                    row["title"],
                    bool(row["page_break"]),
                    (top, bottom, left, right),
                )
                layout[row["section_no"]] = section
    return dict(sorted(layout.items()))


@cache
def job_documents(data_dir: str) -> dict[int, tuple[Sheet, dict[int, tuple]]]:
    """Return (sheet, layout) for each opened workbook that contains its job's configured sheet."""
    jobs = {job["job_id"]: job for job in read_stored_rows(data_dir, "job_settings")}
    documents = {}
    for workbook in read_stored_rows(data_dir, "opened_workbooks"):
        job = jobs.get(workbook["job_id"], {})
        sheet_name = job.get("worksheet_name") or "Database"
        if sheet_name in workbook["sheet_names"]:
            sheet = opened_sheets(data_dir).get(
                (workbook["workbook_id"], sheet_name), Sheet()
            )
            documents[workbook["workbook_id"]] = sheet, job_layout(
                data_dir, job.get("layout_id")
            )
    return documents


def letters_and_digits(text: str) -> str:
    return re.sub("[^A-Za-z0-9]", "", text)


def remove_whitespace(text: str) -> str:
    return re.sub("[ \t\n\r]", "", text)


def groups(
    nodes: Iterable[Hashable], get_neighbours: Callable[[Hashable], Iterable]
) -> list[list]:
    """Find connected components using breadth-first search."""
    unvisited, components = set(nodes), []
    while unvisited:
        components.append([unvisited.pop()])
        for node in components[-1]:
            discovered = unvisited.intersection(get_neighbours(node))
            unvisited -= discovered
            components[-1] += discovered
    return components


def read_workbook(content: bytes) -> dict[str, Sheet] | None:
    """Return the workbook's sheets in tab order, or None if it is unreadable."""
    try:
        return _read_package(zipfile.ZipFile(io.BytesIO(content)))
    except (zipfile.BadZipFile, KeyError, ExpatError):
        return None


def _read_package(package: zipfile.ZipFile) -> dict[str, Sheet]:
    def read_part(target: str) -> minidom.Document:
        return minidom.parseString(
            package.read(target[1:] if target[0] == "/" else "xl/" + target)
        )

    workbook = read_part("workbook.xml")
    targets = {}
    shared_strings = []
    formats = []
    for relationship in _find_elements(
        read_part("_rels/workbook.xml.rels"), "Relationship"
    ):
        target = targets[relationship.getAttribute("Id")] = relationship.getAttribute(
            "Target"
        )
        if relationship.getAttribute("Type").endswith("/sharedStrings"):
            shared_strings = [
                _get_text(item, "t") for item in _find_elements(read_part(target), "si")
            ]
        if relationship.getAttribute("Type").endswith("/styles"):
            formats = _read_format_codes(read_part(target))
    date1904 = any(
        pr.getAttribute("date1904") in ("1", "true")
        for pr in _find_elements(workbook, "workbookPr")
    )

    sheets = {}
    for sheet_element in _find_elements(workbook, "sheet"):
        sheet = Sheet(state=sheet_element.getAttribute("state") or "visible")
        sheets[sheet_element.getAttribute("name")] = sheet
        root = read_part(targets[sheet_element.getAttribute("r:id")])
        row_no = 0
        for row in _find_elements(root, "row"):
            row_no = int(row.getAttribute("r") or row_no + 1)
            col_no = 0
            for cell in _find_elements(row, "c"):
                col_no = _parse_cell_address(cell.getAttribute("r"))[1] or col_no + 1
                sheet.stored[row_no, col_no] = _read_cell(
                    cell, shared_strings, formats, date1904
                )
        for merged_range in _find_elements(root, "mergeCell"):
            (top, left), (bottom, right) = map(
                _parse_cell_address, merged_range.getAttribute("ref").split(":")
            )
            sheet.merged.append((top, bottom, left, right))
    return sheets


def _read_format_codes(styles: minidom.Document) -> list[str]:
    """Return each cell style's format code without literals, or a placeholder if it is built in."""
    codes = dict.fromkeys([*range(14, 23), 45, 47], "d") | {46: "[h]", 9: "%", 10: "%"}
    for entry in _find_elements(styles, "numFmt"):
        code = re.sub(r'".*?"|\\.', "", entry.getAttribute("formatCode").lower())
        codes[int(entry.getAttribute("numFmtId"))] = re.sub(
            r"\[(?![hms]+\]).*?\]", "", code
        )
    cell_styles = _find_elements(_find_elements(styles, "cellXfs")[0], "xf")
    return [codes.get(int(style.getAttribute("numFmtId")), "") for style in cell_styles]


def _read_cell(
    cell: minidom.Element, shared_strings: list, formats: list, date1904: bool
) -> Cell:
    raw_value = _get_text(cell, "v")
    cell_type = cell.getAttribute("t")
    has_formula = bool(_find_elements(cell, "f"))
    if cell_type == "inlineStr" and _find_elements(cell, "is"):
        return Cell("string", _get_text(cell, "t"), has_formula)
    if not raw_value:
        return Cell(formula=has_formula)
    parsers = {
        "s": ("string", lambda index: shared_strings[int(index)]),
        "str": ("string", str),
        "e": ("error", str),
        "b": ("bool", lambda flag: flag == "1"),
        "d": (
            "datetime",
            lambda timestamp: datetime.fromisoformat(timestamp).replace(tzinfo=None),
        ),
    }
    if cell_type in parsers:
        kind, parse = parsers[cell_type]
        return Cell(kind, parse(raw_value), has_formula)

    format_code = formats[int(cell.getAttribute("s") or 0)]
    number = float(raw_value)
    if not re.search("[dmyhs]", format_code):
        kind, value = (
            ("float", number)
            if re.search("[.eE]", raw_value)
            else ("int", int(raw_value))
        )
        return Cell(kind, value, has_formula, "%" in format_code)
    span = timedelta(milliseconds=round(Fraction(number) * 86_400_000))
    if "[" in format_code or 0 <= number < 1:
        return Cell("duration" if "[" in format_code else "time", span, has_formula)
    epoch = (
        datetime(1904, 1, 1)
        if date1904
        else datetime(1899, 12, 31 if number < 60 else 30)
    )
    return Cell("datetime", epoch + span, has_formula)


def _parse_cell_address(address: str) -> tuple[int, int]:
    letters, digits = re.fullmatch("([A-Z]*)([0-9]*)", address).groups()
    col_no = 0
    for letter in letters:
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    return int(digits or 0), col_no


def _find_elements(node: minidom.Node, tag: str) -> list[minidom.Element]:
    return node.getElementsByTagNameNS("*", tag)


def _get_text(node: minidom.Node, tag: str) -> str:
    return "".join(
        text.data
        for element in _find_elements(node, tag)
        for text in element.childNodes
    )
