"""Paginate typeset table rows, serialize them as a PDF (ISO 32000-1), and extract the page text.

Character mapping and line wrapping happen upstream in Spark (``sheetpress.functions.typesetting``):
each row arrives as one string, with tabs between cells and newlines between the lines of a cell.
Text is drawn in reading order. Output has no timestamps and is byte-for-byte deterministic.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

# Page geometry in points: A4, with the standard monospace font, whose glyphs are 0.6 em wide.
PAGE_WIDTH, PAGE_HEIGHT, MARGIN = 595, 842, 37
TABLE_WIDTH = 520
MIN_COLUMN_WIDTH = 62
PADDING = 2
BODY_SIZE, BODY_LEADING = 8, 10
TITLE_SIZE, TITLE_LEADING, TITLE_GAP = 12, 14, 16
GLYPH_WIDTH = 0.6
ENCODING = "cp1252"

_CONTENT_HEIGHT = PAGE_HEIGHT - 2 * MARGIN
_MAX_ROW_LINES = (
    _CONTENT_HEIGHT - TITLE_LEADING - TITLE_GAP - 2 * PADDING
) // BODY_LEADING
_MAX_TITLE_LINES = (_CONTENT_HEIGHT - TITLE_GAP) // TITLE_LEADING
_BODY_START = f"/F1 {BODY_SIZE} Tf {BODY_LEADING} TL {PADDING} -{BODY_LEADING} Td"
_TITLE_START = (
    f"/F2 {TITLE_SIZE} Tf {TITLE_LEADING} TL 0 -{TITLE_LEADING + TITLE_GAP // 2} Td"
)

_STREAM_START = re.compile(rb"<< /Length (\d+) /Filter /FlateDecode >>\nstream\n")
# Each Tj (show text) operator is followed by a move to the next line or cell, or by the row's end.
_SHOW_TEXT_PATTERN = re.compile(r"\(([^\\)]*(?:\\.[^\\)]*)*)\) Tj (T\*|ET|)")
_SEPARATORS = {"T*": "", "": "\t", "ET": "\n"}


def write_pdf(blocks: Iterable[dict]) -> tuple[bytes, int]:
    """Render blocks as a PDF and return its bytes and page count.

    Each block has a ``title`` (null if it continues a table), ``starts_page``, ``column_width``,
    ``rows``, and a ``note`` to display when there is no table.
    """
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"",
        b"<< /Type /Font /Subtype /Type1 /BaseFont /Courier /Encoding /WinAnsiEncoding >>",
        b"<< /Type /Font /Subtype /Type1 /BaseFont /Courier-Bold /Encoding /WinAnsiEncoding >>",
    ]
    page_refs = []
    for width, content in _paginate(blocks):
        stream = zlib.compress(content.encode(ENCODING), level=3)
        page_refs.append(b"%d 0 R" % (len(objects) + 1))
        objects += [
            b"<< /Type /Page /Parent 2 0 R /MediaBox [0 0 %d %d] /Contents %d 0 R /Resources"
            b" << /Font << /F1 3 0 R /F2 4 0 R >> >> >>"
            % (width, PAGE_HEIGHT, len(objects) + 2),
            b"<< /Length %d /Filter /FlateDecode >>\nstream\n%b\nendstream"
            % (len(stream), stream),
        ]
    objects[1] = b"<< /Type /Pages /Kids [%b] /Count %d >>" % (
        b" ".join(page_refs),
        len(page_refs),
    )

    body = [b"%PDF-1.4\n%\xe2\xe3\xcf\xd3\n"]
    body += [
        b"%d 0 obj\n%b\nendobj\n" % numbered_obj
        for numbered_obj in enumerate(objects, 1)
    ]
    *offsets, xref_offset = accumulate(map(len, body))
    xref_size = len(objects) + 1
    body.append(b"xref\n0 %d\n0000000000 65535 f \n" % xref_size)
    body += [b"%010d 00000 n \n" % offset for offset in offsets]
    body.append(
        b"trailer\n<< /Size %d /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n"
        % (xref_size, xref_offset)
    )
    return b"".join(body), len(page_refs)


def extract_page_texts(pdf: bytes) -> list[str] | None:
    """Extract each page's text from ``write_pdf`` output, as one tab-separated line per table row.

    Returns None if the input is truncated, corrupt or not a PDF.
    """
    if not (pdf.startswith(b"%PDF-") and pdf.endswith(b"%%EOF\n")):
        return None
    page_texts, offset = [], 0
    while header := _STREAM_START.search(pdf, offset):
        offset = header.end() + int(header[1])
        try:
            content = zlib.decompress(pdf[header.end() : offset]).decode(ENCODING)
        except (zlib.error, UnicodeDecodeError):
            return None
        escaped_text = "".join(
            [text + _SEPARATORS[op] for text, op in _SHOW_TEXT_PATTERN.findall(content)]
        )
        page_texts.append(re.sub(r"\\(.)", r"\1", escaped_text).removesuffix("\n"))
    return page_texts or None


def _paginate(blocks: Iterable[dict]) -> Iterator[tuple[int, str]]:
    """Lay out strips on pages from top to bottom, widening each page to fit its widest table."""
    used_height = 0
    page_width = PAGE_WIDTH
    page_ops = []
    for block in blocks:
        strips, required_height = list(_render_strips(block)), 0
        if block["title"] is not None:
            # Reserve space for the first two strips to keep a heading with the row below it.
            required_height = (
                _CONTENT_HEIGHT
                if block["starts_page"]
                else sum(strip[0] for strip in strips[:2])
            )
        for height, strip_width, strip_ops in strips:
            if (
                page_ops
                and used_height + max(height, required_height) > _CONTENT_HEIGHT
            ):
                yield page_width, "".join(page_ops)
                used_height = 0
                page_width = PAGE_WIDTH
                page_ops = []
            page_ops.append(
                f"q 1 0 0 1 {MARGIN} {PAGE_HEIGHT - MARGIN - used_height} cm {strip_ops} Q\n"
            )
            used_height = used_height + height
            page_width = max(page_width, strip_width + 2 * MARGIN)
            required_height = 0
    yield page_width, "".join(page_ops)


def _render_strips(block: dict) -> Iterator[tuple[int, int, str]]:
    """Render a block as horizontal strips that each fit on a page.

    Yields each strip's height, width and the PDF operators that draw it below the origin.
    """
    if block["title"] is not None:
        for title, n_lines in _split_tall_row(
            _escape_text(block["title"]), _MAX_TITLE_LINES
        ):
            yield n_lines * TITLE_LEADING + TITLE_GAP, 0, _render_row(
                _TITLE_START, title
            )
    if block["note"]:
        yield BODY_LEADING + 2 * PADDING, 0, _render_row(
            _BODY_START, _escape_text(block["note"])
        )
    if not block["rows"]:
        return
    col_width = block["column_width"]
    x_offsets = [
        col_width * col_idx for col_idx in range(block["rows"][0].count("\t") + 1)
    ]
    border_cache: dict[int, str] = {}
    for row in block["rows"]:
        for row_part, n_lines in _split_tall_row(_escape_text(row), _MAX_ROW_LINES):
            height = n_lines * BODY_LEADING + 2 * PADDING
            if height not in border_cache:
                border_cache[height] = "".join(
                    f"{x} 0 {col_width} -{height} re " for x in x_offsets
                )
            yield height, col_width * len(
                x_offsets
            ), f"{border_cache[height]}S {_render_row(_BODY_START, row_part, col_width)}"


def _split_tall_row(row: str, max_lines: int) -> list[tuple[str, int]]:
    """Split a row into ``(text, line count)`` parts of at most ``max_lines`` lines.

    Each cell starts in the part where the previous cell ends, so its text stays contiguous in
    reading order across pages.
    """
    if "\n" not in row:
        return [(row, 1)]
    cells = [text.split("\n") for text in row.split("\t")]
    parts = [[[]] * len(cells)]
    for col_idx, lines in enumerate(cells):
        for start in range(0, len(lines), max_lines):
            if start:
                parts.append([[]] * len(cells))
            parts[-1][col_idx] = lines[start : start + max_lines]
    return [("\t".join(map("\n".join, part)), max(map(len, part))) for part in parts]


def _render_row(setup_ops: str, row: str, col_width: int = 0) -> str:
    """Render a row's cells ``col_width`` apart, returning to the top line between cells."""
    if "\n" in row:
        *cells, last_cell = row.split("\t")
        y_offsets = [text.count("\n") * BODY_LEADING for text in cells]
        row = (
            "".join(
                f"{text}) Tj {col_width} {dy} Td ("
                for text, dy in zip(cells, y_offsets)
            )
            + last_cell
        )
    text_ops = row.replace("\t", f") Tj {col_width} 0 Td (").replace("\n", ") Tj T* (")
    return f"BT {setup_ops} ({text_ops}) Tj ET"


def _escape_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("(", "\\(").replace(")", "\\)")
