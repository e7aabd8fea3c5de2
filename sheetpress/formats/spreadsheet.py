"""Unzip an ECMA-376 workbook and read its raw cell values.

Type inference, date conversion and text formatting happen downstream in Spark expressions; see
``sheetpress.functions.decoding``.
"""

from __future__ import annotations

import io
import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple
from xml.etree import ElementTree
from xml.parsers import expat

# Exceptions that the zip reader and XML parser raise on corrupt or unsupported input.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    KeyError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)
_XML_ERRORS = (ElementTree.ParseError, expat.ExpatError, LookupError, ValueError)

_CHUNK_BYTES = 64 * 1024
_MAX_INDEX = 2**31 - 1
_WHOLE_SHEET = (1, _MAX_INDEX, 1, _MAX_INDEX)


class UnreadableWorkbook(Exception):
    """Raised when the input is not a complete package with a well-formed workbook and sheets."""


class Sheet(NamedTuple):
    name: str
    state: str | None
    part: str


class SheetChunk(NamedTuple):
    """A chunk of consecutive rows, along with the sheet dimensions seen so far.

    ``cells`` maps each position to ``(row, column, type, raw value, number, format, formula)``.
    """

    cells: dict[tuple[int, int], tuple]
    last_row: int
    last_col: int
    merged: list[str]


def column_number(letters: str) -> int:
    """Convert column letters to a 1-based index (``A`` is 1, ``AA`` is 27), or 0 if invalid."""
    if not (letters.isascii() and letters.isalpha() and len(letters) <= 3):
        return 0
    return sum(
        (ord(letter) - 64) * 26**n for n, letter in enumerate(reversed(letters.upper()))
    )


class Workbook:
    """Workbook package reader. Opening or reading a corrupt file raises ``UnreadableWorkbook``.

    Only package and XML errors raise; invalid cells never do. A row or cell with an invalid address
    is placed after the previous one, and a reference to a missing shared string becomes an error
    cell. Tabs with no sheet part, which occur in macro workbooks, are skipped.
    """

    def __init__(self, content: bytes) -> None:
        with _raise_unreadable_on(_ZIP_ERRORS):
            self._zip = zipfile.ZipFile(io.BytesIO(content))
            self._zip.getinfo("[Content_Types].xml")
        workbook_part = _get_required(
            dict(self._relationships("").values()), "officeDocument"
        )
        rels = self._relationships(workbook_part)
        parts = dict(rels.values())
        root = self._parse(workbook_part)
        if not root.tag.endswith("}workbook"):
            raise UnreadableWorkbook("the package holds no workbook")
        ns = _get_namespace(root)
        self.sheets = [
            Sheet(
                _get_required(tab.attrib, "name"),
                tab.get("state"),
                _get_required(rels, rel_id)[1],
            )
            for tab in root.iter(ns + "sheet")
            if (rel_id := _get_relationship_id(tab))
        ]
        self.date1904 = any(
            props.get("date1904") in ("1", "true")
            for props in root.iter(ns + "workbookPr")
        )
        # Deduplicate number formats, since thousands of styles can share just a few.
        style_formats = (
            self._number_formats(parts["styles"]) if "styles" in parts else []
        )
        format_indexes = {
            fmt: idx for idx, fmt in enumerate(dict.fromkeys(style_formats))
        }
        self.formats = list(format_indexes)
        self._format_of = {
            str(style_id): format_indexes[fmt]
            for style_id, fmt in enumerate(style_formats)
        }
        self._strings = []
        if "sharedStrings" in parts:
            for _, items in self._parse_in_steps(parts["sharedStrings"], "."):
                self._strings += [_join_text_runs(item, ns) for item in items]

    def check(self, sheet: Sheet) -> None:
        """Validate a sheet's XML without building cells.

        Raises in exactly the same cases as ``pieces``, but is several times faster.
        """
        parser = expat.ParserCreate(namespace_separator="}")
        with _raise_unreadable_on(_XML_ERRORS):
            for chunk in self._chunks(sheet.part):
                parser.Parse(chunk, False)
            parser.Parse(b"", True)

    def pieces(
        self,
        sheet: Sheet,
        bounds: tuple = _WHOLE_SHEET,
        formulas: bool = False,
        blanks: bool = False,
    ) -> Iterator[SheetChunk]:
        """Yield the non-blank cells within ``bounds`` in one or more chunks.

        With ``formulas``, formula cells are flagged and included even without a cached result.
        With ``blanks``, every stored cell is included. The final chunk has the merged ranges and
        last row of the whole sheet, and the last column of the rows within ``bounds``.
        """
        min_row, max_row, min_col, max_col = bounds
        row_no = last_row = last_col = 0
        get_col_no = cache(column_number)
        for root, rows in self._parse_in_steps(sheet.part, "{*}sheetData"):
            ns, cells = _get_namespace(root), {}
            cell_tag = ns + "c"
            value_tag = ns + "v"
            formula_tag = ns + "f"
            for row in rows:
                row_no = _parse_index(row.get("r"), _MAX_INDEX) or min(
                    row_no + 1, _MAX_INDEX
                )
                cell_elements, col_no = row.findall(cell_tag), 0
                if cell_elements and row_no > last_row:
                    last_row = row_no
                if not min_row <= row_no <= max_row:
                    continue
                for cell in cell_elements:
                    col_no = (
                        get_col_no(cell.get("r", "").rstrip("0123456789")) or col_no + 1
                    )
                    if col_no > last_col:
                        last_col = col_no
                    if not min_col <= col_no <= max_col:
                        continue
                    cell_type = cell.get("t", "n")
                    raw_value = cell.findtext(value_tag) or None
                    number = format_no = None
                    if cell_type == "s" and raw_value:
                        cell_type, raw_value = self._shared_string(raw_value)
                    elif cell_type == "n" and raw_value:
                        number = _parse_number(raw_value)
                        format_no = self._format_of.get(cell.get("s", "0"))
                    elif cell_type == "inlineStr":
                        raw_value = _join_text_runs(cell.find(ns + "is"), ns)
                    has_formula = formulas and cell.find(formula_tag) is not None
                    if raw_value is not None or has_formula or blanks:
                        record = (
                            row_no,
                            col_no,
                            cell_type,
                            raw_value,
                            number,
                            format_no,
                            has_formula,
                        )
                        cells[row_no, col_no] = record
            merged_ranges = [
                entry.get("ref") for entry in root.iterfind(f"{ns}mergeCells/*")
            ]
            yield SheetChunk(cells, last_row, last_col, merged_ranges)

    def _shared_string(self, reference: str) -> tuple[str, str]:
        """Resolve a shared string reference to a cell type and raw value."""
        index = _parse_index(reference, len(self._strings) - 1)
        return ("e", "#REF!") if index is None else ("s", self._strings[index])

    def _relationships(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the relationships of ``part`` as a mapping from id to ``(type, target part)``."""
        folder, name = posixpath.split(part)
        root = self._parse(posixpath.join(folder, "_rels", name + ".rels"))
        rels = {}
        for rel in root:
            rel_id, rel_type, target = (
                _get_required(rel.attrib, key) for key in ("Id", "Type", "Target")
            )
            target = posixpath.normpath(posixpath.join(folder, target)).lstrip("/")
            rels[rel_id] = posixpath.basename(rel_type), target
        return rels

    def _number_formats(self, part: str) -> list[tuple[str, str | None]]:
        """Return each cell style's number format id and code (None for built-in formats)."""
        root = self._parse(part)
        ns = _get_namespace(root)
        custom_formats = root.iterfind(f"{ns}numFmts/{ns}numFmt")
        codes = {fmt.get("numFmtId"): fmt.get("formatCode") for fmt in custom_formats}
        format_ids = [
            style.get("numFmtId", "0") for style in root.iterfind(f"{ns}cellXfs/{ns}xf")
        ]
        return [(format_id, codes.get(format_id)) for format_id in format_ids]

    def _chunks(self, part: str) -> Iterator[bytes]:
        with _raise_unreadable_on(_ZIP_ERRORS), self._zip.open(part) as stream:
            chunk = stream.read(_CHUNK_BYTES)
            # Strip null bytes so the DOCTYPE check works for UTF-16 as well as UTF-8.
            if b"<!DOCTYPE" in chunk.replace(b"\0", b"").partition(b"xmlns")[0]:
                raise UnreadableWorkbook(
                    f"{part} declares a document type, which no package may"
                )
            while chunk:
                yield chunk
                chunk = stream.read(_CHUNK_BYTES)

    def _parse(self, part: str) -> ElementTree.Element:
        with _raise_unreadable_on(_XML_ERRORS):
            return ElementTree.fromstringlist(self._chunks(part))

    def _parse_in_steps(self, part: str, parent_path: str) -> Iterator[tuple]:
        """Parse a large part incrementally, detaching completed elements to bound memory use.

        Each step yields the root and the newly completed children of ``parent_path``.
        """
        builder = ElementTree.TreeBuilder()
        wrapper = builder.start("holder", {})
        parser = ElementTree.XMLParser(target=builder)
        with _raise_unreadable_on(_XML_ERRORS):
            for chunk in self._chunks(part):
                parent = wrapper.find("*/" + parent_path)
                if parent is not None:
                    yield wrapper[0], parent[:-1]
                    del parent[:-1]
                parser.feed(chunk)
            parser.close()
        yield wrapper[0], wrapper.findall(f"*/{parent_path}/*")


@contextmanager
def _raise_unreadable_on(errors: tuple[type[Exception], ...]) -> Iterator[None]:
    try:
        yield
    except errors as exc:
        raise UnreadableWorkbook(repr(exc)) from exc


def _get_required[Value](mapping: dict[str, Value], key: str) -> Value:
    if key not in mapping:
        raise UnreadableWorkbook(f"the package lacks an entry {key!r}")
    return mapping[key]


def _parse_index(text: str | None, max_index: int) -> int | None:
    """Parse an integer from 0 to ``max_index``, returning None if invalid or out of range."""
    try:
        return index if text and 0 <= (index := int(text)) <= max_index else None
    except ValueError:
        return None


def _parse_number(raw_value: str) -> float | None:
    try:
        return float(raw_value)
    except ValueError:
        return None


def _get_namespace(element: ElementTree.Element) -> str:
    return element.tag[: element.tag.find("}") + 1]


def _get_relationship_id(element: ElementTree.Element) -> str | None:
    return {name.rpartition("}")[2]: value for name, value in element.items()}.get("id")


def _join_text_runs(item: ElementTree.Element | None, ns: str) -> str | None:
    """Concatenate the text runs of a string item, excluding phonetic hints."""
    if item is None:
        return None
    text = item.findtext(ns + "t", "")
    for run in item.findall(ns + "r"):
        text += run.findtext(ns + "t", "")
    return text
