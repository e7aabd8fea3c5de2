"""Test HTML and PDFs rendered from the cell table against the reference model.

The output is read back with parsers that are independent of the library.
"""

import re

from sheetpress.plans import sections
from tests.support import plain
from tests.support.html_reader import ParsedHtml
from tests.support.pdf_reader import read_pdf
from tests.support.tables import collect_tuples


def expected_table(sheet, bounds):
    return [[cell.text for cell in row] for row in sheet.grid(*bounds).values()]


def test_section_html(spark, data_dir):
    rows = collect_tuples(sections.section_html(spark, data_dir))
    documents = plain.job_documents(data_dir)

    keys = [
        (workbook_id, section_no)
        for workbook_id, (_, layout) in documents.items()
        for section_no in layout
    ]
    assert sorted(row[:2] for row in rows) == sorted(keys)
    for (
        workbook_id,
        section_no,
        n_rows,
        col_width,
        starts_page,
        markup,
        visible_text,
    ) in rows:
        sheet, layout = documents[workbook_id]
        _, page_break, bounds = layout[section_no]
        table = expected_table(sheet, bounds)
        html = ParsedHtml(markup)
        n_cols = len(table[0]) if table else 0
        assert html.tables == ([table] if table else [])
        assert (n_rows, col_width) == (len(table), 600 // n_cols if table else None)
        assert html.column_styles == [f"width:{col_width}px"] * n_cols
        assert html.page_breaks == [starts_page] == [page_break and bool(table)]
        assert visible_text == plain.remove_whitespace(html.text)
        assert visible_text == plain.remove_whitespace(
            sheet.shown_text([layout[section_no]])
        )


def test_document_html(spark, data_dir):
    rows = collect_tuples(sections.document_html(spark, data_dir))
    documents = plain.job_documents(data_dir)

    assert sorted(row[0] for row in rows) == sorted(documents)
    for workbook_id, n_sections, n_tables, n_page_breaks, markup, visible_text in rows:
        sheet, layout = documents[workbook_id]
        tables = [expected_table(sheet, bounds) for _, _, bounds in layout.values()]
        page_breaks = [
            flag and bool(table) for (_, flag, _), table in zip(layout.values(), tables)
        ]
        html = ParsedHtml(markup)
        assert markup.startswith("<!DOCTYPE html>")
        assert (html.tables, html.page_breaks) == (
            [table for table in tables if table],
            page_breaks,
        )
        assert (n_sections, n_tables, n_page_breaks) == (
            len(layout),
            len(html.tables),
            sum(page_breaks),
        )
        assert visible_text == plain.remove_whitespace(html.text)
        assert visible_text == plain.remove_whitespace(
            sheet.shown_text(layout.values())
        )


def test_render_pdf(spark, data_dir):
    rows = collect_tuples(sections.render_pdf(spark, data_dir))
    documents = plain.job_documents(data_dir)

    assert sorted(row[0] for row in rows) == sorted(documents)
    for workbook_id, pdf, n_pages, min_pages, drawn_chars, undrawn_chars in rows:
        sheet, layout = documents[workbook_id]
        text, pages = plain.remove_whitespace(
            sheet.shown_text(layout.values())
        ), read_pdf(pdf)
        expected_text = (
            re.sub("[\x00-\x1f\x7f]", "?", text)
            .encode("cp1252", "replace")
            .decode("cp1252")
        )
        later_sections = list(layout.values())[1:]
        assert (
            plain.remove_whitespace("".join(page.text for page in pages))
            == expected_text
        )
        assert drawn_chars == len(plain.letters_and_digits(text))
        assert undrawn_chars == expected_text.count("?") - text.count("?")
        assert min_pages == 1 + sum(
            flag and bool(sheet.grid(*bounds)) for _, flag, bounds in later_sections
        )
        assert n_pages == len(pages) >= min_pages
