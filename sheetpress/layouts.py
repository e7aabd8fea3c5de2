"""Layout definitions: the titled cell ranges to extract from a worksheet, in output order."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from sheetpress.formats.spreadsheet import column_number

_ADDRESS_PATTERN = re.compile(r"([A-Z]{1,3})([0-9]+)(?::([A-Z]{1,3})([0-9]+))?")


@dataclass(frozen=True)
class CellRange:
    """A rectangular cell range with inclusive, 1-based bounds."""

    min_row: int
    max_row: int
    min_col: int
    max_col: int

    def __post_init__(self) -> None:
        if not (
            1 <= self.min_row <= self.max_row and 1 <= self.min_col <= self.max_col
        ):
            raise ValueError(f"bounds must satisfy 1 <= min <= max: {self}")

    @classmethod
    def parse(cls, address: str) -> CellRange:
        """Parse an address in A1 notation, such as ``C8:F50`` or ``B2``."""
        match = _ADDRESS_PATTERN.fullmatch(address.replace("$", "").upper())
        if not match:
            raise ValueError(f"not a cell range: {address!r}")
        left, top, right, bottom = match.groups()
        return cls(
            int(top),
            int(bottom or top),
            column_number(left),
            column_number(right or left),
        )


@dataclass(frozen=True)
class Section:
    """A titled cell range. If ``page_break`` is set, it starts a new page unless it is empty."""

    title: str
    bounds: CellRange
    page_break: bool = False


Layout = Sequence[Section]

DEFAULT_SHEET = "Database"

# Locations of the key-value metadata and the measurements table in the laboratory template.
INFO_RANGE = CellRange.parse("A1:B18")
DATA_RANGE = CellRange.parse("C8:I50")

STANDARD_LAYOUT: Layout = (
    Section("Run details", INFO_RANGE),
    Section("Measurements", CellRange.parse("C8:F50"), page_break=True),
)
WIDE_LAYOUT: Layout = (
    Section("Run details", INFO_RANGE),
    Section("Measurements", DATA_RANGE, page_break=True),
)
EXTENDED_LAYOUT: Layout = (
    *STANDARD_LAYOUT,
    Section("Checks", CellRange.parse("G8:I50"), page_break=True),
    Section("Timing and yield", CellRange.parse("J8:L50"), page_break=True),
)
FALLBACK_LAYOUT: Layout = (Section("Sheet extract", CellRange.parse("A1:E20")),)

NAMED_LAYOUTS = {
    "standard": STANDARD_LAYOUT,
    "wide": WIDE_LAYOUT,
    "extended": EXTENDED_LAYOUT,
    "fallback": FALLBACK_LAYOUT,
}


def get_layout_ranges(layout: Layout) -> list[CellRange]:
    """Return the cell range of each section in a layout."""
    return [section.bounds for section in layout]
