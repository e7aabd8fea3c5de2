"""Render extracted sections as HTML. All text is escaped, so cell values cannot inject markup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Table width in pixels, and the placeholder text for an empty table.
TABLE_WIDTH = 600
EMPTY_SECTION_NOTE = "No data"

_PAGE_START = (
    '<!DOCTYPE html>\n<html><head><meta charset="utf-8">'
    "<style>body{font:12px sans-serif}td{padding:3px;white-space:pre-wrap}</style></head><body>\n"
)
_PAGE_END = "</body></html>\n"
_TABLE_START = f'<table border="1" style="width:{TABLE_WIDTH}px;table-layout:fixed;border-collapse:collapse">'
_COLUMN = '<col style="width:%dpx"/>'
_BODY_START = '<tbody style="vertical-align:top;overflow-wrap:break-word">\n'


def column_width_sql(grid: str) -> str:
    """Divide the table width evenly among the columns, rounding down. Null for an empty grid."""
    return f"int({TABLE_WIDTH} DIV array_size(get({grid}, 0)))"


def section_html_sql(section: str) -> str:
    """Render a section as a heading followed by its table, or a placeholder if it has no rows."""
    grid = f"{section}.grid"
    columns = f"repeat(format_string('{_COLUMN}', {column_width_sql(grid)}), size(get({grid}, 0)))"
    cells = f"array_join(transform(texts, text -> {_escape_html_sql('text')}), '</td><td>', '')"
    rows = rf"concat_ws('', transform({grid}, texts -> '<tr><td>' || {cells} || '</td></tr>\n'))"
    return rf"""concat(
        IF({section}.starts_page, '<h2 style="page-break-before:always">', '<h2>'),
        {_escape_html_sql(f"{section}.title")}, '</h2>\n',
        IF(size({grid}) = 0, '<p>{EMPTY_SECTION_NOTE}</p>\n', concat(
            '{_TABLE_START}<colgroup>', {columns}, '</colgroup>{_BODY_START}',
            {rows}, '</tbody></table>\n')))"""


def page_html(sections: str = "sections") -> Column:
    """Render an array of extracted sections, in order, as a full HTML page. Null for null input."""
    body = f"array_join(transform({sections}, part -> {section_html_sql('part')}), '')"
    return F.expr(f"concat('{_PAGE_START}', {body}, '{_PAGE_END}')")


def visible_text(html: str = "html") -> Column:
    """Extract the visible text from HTML rendered by this module, with whitespace removed."""
    text = rf"regexp_replace({html}, r'<style>[^<]*|<[^>]*>|[ \t\n\r]+', '')"
    return F.expr(
        f"replace(replace(replace({text}, '&lt;', '<'), '&gt;', '>'), '&amp;', '&')"
    )


def _escape_html_sql(text: str) -> str:
    return f"replace(replace(replace({text}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
