"""Build workbook files from hand-written sheet XML."""

from __future__ import annotations

import io
import os
import re
import zipfile
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

from pyspark.sql import DataFrame, SparkSession

from sheetpress.sources.tables import SCHEMAS

SAVED_AT = datetime(2025, 1, 2, 3, 4, 5)
# Synthetic header of a workbook in the legacy binary (.xls) format.
LEGACY_BYTES = b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1" + bytes(24)

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"


def make_sheet_data(**values: str | float | bool) -> str:
    """Build a ``sheetData`` element from values, e.g. ``make_sheet_data(A1="Sample", B1=3)``."""
    rows = defaultdict(str)
    for address, value in values.items():
        if isinstance(value, str):
            text = escape(value, {"\r": "&#13;"})
            cell = f'<c r="{address}" t="inlineStr"><is><t>{text}</t></is></c>'
        elif isinstance(value, bool):
            cell = f'<c r="{address}" t="b"><v>{value:d}</v></c>'
        else:
            cell = f'<c r="{address}"><v>{value!r}</v></c>'
        rows[int(re.sub("[A-Z]", "", address))] += cell
    body = "".join(f'<row r="{row_no}">{rows[row_no]}</row>' for row_no in sorted(rows))
    return f"<sheetData>{body}</sheetData>"


def make_workbook(
    sheets: Mapping[str, str],
    strings: Sequence[str] = (),
    formats: Sequence[int | str] = (0,),
    states: Mapping[str, str] | None = None,
    date1904: bool = False,
) -> bytes:
    """Build an XLSX package from the given sheet bodies and shared string items.

    Cell style n uses ``formats[n]``, either a built-in format ID or a custom format code. Sheet
    files are numbered in reverse tab order, so a reader has to resolve the relationships.
    """
    sheet_ids = {name: len(sheets) - index for index, name in enumerate(sheets)}
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="link{n}"'
        f' state="{(states or {}).get(name, "visible")}"/>'
        for name, n in sheet_ids.items()
    )
    custom_codes = {
        164 + n: code for n, code in enumerate(formats) if isinstance(code, str)
    }
    formats_xml = "".join(
        f'<numFmt numFmtId="{n}" formatCode={quoteattr(custom_codes[n])}/>'
        for n in custom_codes
    )
    format_ids = [
        164 + n if isinstance(code, str) else code for n, code in enumerate(formats)
    ]
    styles_xml = "".join(f'<xf numFmtId="{n}"/>' for n in format_ids)
    rels = {f"link{n}": ("worksheet", f"tabs/{n}.xml") for n in sheet_ids.values()}
    rels |= {
        "look": ("styles", "/xl/styles.xml"),
        "text": ("sharedStrings", "strings.xml"),
    }
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types"/>',
        "_rels/.rels": _relationships({"book": ("officeDocument", "xl/workbook.xml")}),
        "xl/_rels/workbook.xml.rels": _relationships(rels),
        "xl/workbook.xml": _make_xml_part(
            "workbook",
            f'<workbookPr date1904="{date1904:d}"/><sheets>{sheets_xml}</sheets>',
        ),
        "xl/styles.xml": _make_xml_part(
            "styleSheet",
            f"<numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs>",
        ),
        "xl/strings.xml": _make_xml_part(
            "sst", "".join(f"<si>{item}</si>" for item in strings)
        ),
    }
    for name, body in sheets.items():
        parts[f"xl/tabs/{sheet_ids[name]}.xml"] = _make_xml_part("worksheet", body)
    return make_zip(parts)


def make_main_sheet_workbook(**values: str | float | bool) -> bytes:
    """Build a workbook with a single sheet named ``Database``."""
    return make_workbook({"Database": make_sheet_data(**values)})


def make_zip(parts: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in parts.items():
            archive.writestr(zipfile.ZipInfo(name), content, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_file_row(path: str, content: bytes, mtime: datetime = SAVED_AT) -> tuple:
    return path, "lab", mtime, len(content), content


def make_files_df(spark: SparkSession, contents: Mapping[str, bytes]) -> DataFrame:
    rows = [make_file_row(path, content) for path, content in contents.items()]
    return spark.createDataFrame(rows, SCHEMAS["landing_files"])


def write_files(
    base_dir: Path, contents: Mapping[str, bytes], mtime: datetime = SAVED_AT
) -> None:
    mtime_ns = (mtime - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1000
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
        os.utime(base_dir / name, ns=(mtime_ns, mtime_ns))


def list_relative_paths(base_dir: Path) -> set[str]:
    return {
        str(path.relative_to(base_dir))
        for path in base_dir.rglob("*")
        if path.is_file()
    }


def _make_xml_part(tag: str, body: str) -> str:
    return f'<{tag} xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{body}</{tag}>'


def _relationships(rels: Mapping[str, tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in rels.items()
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{entries}</Relationships>'
    )
