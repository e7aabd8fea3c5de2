"""A minimal, strict PDF reader that shares no code with the library.

Like a viewer, it resolves objects through the cross-reference table and page tree, then
interprets the content stream operators to find the position of each string and rectangle.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from typing import NamedTuple

_TOKEN = re.compile(r"\((?:[^\\()]|\\.)*\)|[^\s()]+|\S", re.DOTALL)
_COURIER_WIDTH = 0.6


class Box(NamedTuple):
    left: float
    bottom: float
    right: float
    top: float

    def holds(self, other: Box) -> bool:
        fits_horizontally = self.left <= other.left and other.right <= self.right
        return (
            fits_horizontally and self.bottom <= other.bottom and other.top <= self.top
        )


class TextSpan(NamedTuple):
    text: str
    box: Box
    bold: bool


@dataclass
class Page:
    box: Box
    strings: list[TextSpan] = field(default_factory=list)
    borders: list[Box] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(span.text for span in self.strings)


def read_pdf(pdf: bytes) -> list[Page]:
    """Parse a PDF into pages. Fail if it is malformed or any content is outside the page bounds."""
    assert pdf.startswith(b"%PDF-1.")
    tail = pdf[int(re.search(rb"startxref\s+(\d+)\s+%%EOF\s*\Z", pdf)[1]) :]
    offsets = [int(entry) for entry in re.findall(rb"(\d{10}) \d{5} [nf] \n", tail)]
    assert (
        tail.startswith(b"xref\n0 %d\n" % len(offsets))
        and b"/Size %d " % len(offsets) in tail
    )

    def load_object(obj_id: bytes) -> tuple[bytes, int]:
        header = re.compile(
            obj_id + rb" 0 obj\s*(<<.*?>>)\s*(?:endobj|stream\n)", re.DOTALL
        )
        header_match = header.match(pdf, offsets[int(obj_id)])
        return header_match[1], header_match.end()

    def resolve_ref(source: bytes, key: bytes) -> tuple[bytes, int]:
        return load_object(re.search(key + rb" (\d+) 0 R", source)[1])

    page_tree, _ = resolve_ref(resolve_ref(tail, b"/Root")[0], b"/Pages")
    pages = []
    for page_id in re.findall(rb"(\d+) 0 R", page_tree):
        page_dict, _ = load_object(page_id)
        contents, start = resolve_ref(page_dict, b"/Contents")
        end = start + int(re.search(rb"/Length (\d+)", contents)[1])
        assert pdf.startswith(b"\nendstream", end)
        fonts = re.findall(rb"(/F\d+) (\d+) 0 R", page_dict)
        bold_by_font = {
            name.decode(): b"Courier-Bold" in load_object(obj_id)[0]
            for name, obj_id in fonts
        }
        page = Page(
            Box(*map(float, re.search(rb"/MediaBox \[(.*?)\]", page_dict)[1].split()))
        )
        _draw(zlib.decompress(pdf[start:end]).decode("cp1252"), bold_by_font, page)
        assert all(
            map(page.box.holds, page.borders + [span.box for span in page.strings])
        )
        pages.append(page)
    assert b"/Count %d " % len(pages) in page_tree
    return pages


def pdf_text(pdf: bytes) -> str:
    return "".join(page.text for page in read_pdf(pdf))


def _draw(content_stream: str, bold_by_font: dict[str, bool], page: Page) -> None:
    origins, operands = [(0.0, 0.0)], []
    x = y = size = leading = bold = None
    for token in _TOKEN.findall(content_stream):
        if token[0] in "(/" or re.fullmatch(r"-?[\d.]+", token):
            operands.append(token if token[0] in "(/" else float(token))
            continue
        left, bottom = origins[-1]
        match token, *operands:
            case ("q",):
                origins.append(origins[-1])
            case ("Q",):
                origins.pop()
            case "cm", 1, 0, 0, 1, dx, dy:
                origins[-1] = (left + dx, bottom + dy)
            case "re", dx, dy, width, height:
                y_min, y_max = sorted([bottom + dy, bottom + dy + height])
                page.borders.append(Box(left + dx, y_min, left + dx + width, y_max))
            case ("BT",):
                x, y = left, bottom
            case "Tf", font, size:
                bold = bold_by_font[font]
            case "TL", leading:
                pass
            case "Td", dx, dy:
                x, y = x + dx, y + dy
            case ("T*",):
                y -= leading
            case "Tj", string:
                text = re.sub(r"\\(.)", r"\1", string[1:-1])
                box = Box(x, y, x + len(text) * size * _COURIER_WIDTH, y + size)
                page.strings.append(TextSpan(text, box, bold))
            case ("ET",) | ("S",):
                x = y = None
            case unknown:
                raise AssertionError(f"unexpected operator {unknown}")
        operands = []
    assert len(origins) == 1 and not operands
