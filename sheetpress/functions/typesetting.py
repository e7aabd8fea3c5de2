"""Prepare extracted sections for PDF rendering: replace unsupported characters and wrap lines.

The font is monospaced, so wrapping is based on character counts.
"""

from __future__ import annotations

from sheetpress.formats import pdf
from sheetpress.functions.binding import let_sql
from sheetpress.functions.markup import EMPTY_SECTION_NOTE

MISSING_GLYPH = "?"

# The standard PDF fonts support printable Latin-1 plus the extra punctuation in their encoding.
_EXTRA_CP1252_GLYPHS = bytes(range(0x80, 0xA0)).decode(pdf.ENCODING, errors="ignore")
_UNSUPPORTED_CHAR_PATTERN = rf"[^ -~\t\n\r\xA0-\xFF{_EXTRA_CP1252_GLYPHS}]"
_TITLE_CHARS_PER_LINE = int(pdf.TABLE_WIDTH / (pdf.TITLE_SIZE * pdf.GLYPH_WIDTH))


def block_sql(title: str, starts_page: str, grid: str) -> str:
    """Build a ``write_pdf`` block from a title and grid. A null title continues the prior table."""
    # Fast path: most values are short printable ASCII and need no replacement or wrapping.
    cell_text = rf"""IF(text IS NULL OR octet_length(text) <= per_line AND text NOT RLIKE '[^ -~]',
        text, {_wrap_text_sql("text", "too_long")})"""
    column_width = f"greatest({pdf.TABLE_WIDTH} DIV array_size(get({grid}, 0)), {pdf.MIN_COLUMN_WIDTH})"
    rows = let_sql(
        rf"transform({grid}, texts -> array_join(transform(texts, text -> {cell_text}), '\t', ''))",
        per_line=f"int(({column_width} - {2 * pdf.PADDING}) / {pdf.BODY_SIZE * pdf.GLYPH_WIDTH}D)",
        too_long=_long_line_pattern_sql("per_line"),
    )
    return f"""struct(
        {_wrap_text_sql(title, _long_line_pattern_sql(_TITLE_CHARS_PER_LINE))} AS title,
        {starts_page} AS starts_page,
        IF(size({grid}) = 0, '{EMPTY_SECTION_NOTE}', NULL) AS note,
        {column_width} AS column_width,
        {rows} AS rows)"""


def missing_glyph_count_sql(title: str, grid: str) -> str:
    """Count the unsupported characters in a title and grid, which render as ``MISSING_GLYPH``."""
    special_chars = (
        f"regexp_replace(concat_ws('', {title}, flatten({grid})), '[ -~]+', '')"
    )
    return f"regexp_count({special_chars}, r'{_UNSUPPORTED_CHAR_PATTERN}')"


def _long_line_pattern_sql(chars_per_line: int | str) -> str:
    """Build a regex matching an overlong line up to the last space that fits, else the limit."""
    pattern = "(?=.{%1$d}.)(?:.{1,%2$d} |.{%1$d})"
    return f"format_string('{pattern}', {chars_per_line}, {chars_per_line} - 1)"


def _wrap_text_sql(text: str, long_line_pattern: str) -> str:
    """Sanitize and wrap text. Lines keep trailing spaces so rejoining them does not merge words."""
    sanitized = (
        f"regexp_replace({text}, r'{_UNSUPPORTED_CHAR_PATTERN}', '{MISSING_GLYPH}')"
    )
    normalized = rf"regexp_replace(replace({sanitized}, '\t', ' '), r'\r\n?|\n', ' \n')"
    return rf"regexp_replace({normalized}, {long_line_pattern}, '$0\n')"
