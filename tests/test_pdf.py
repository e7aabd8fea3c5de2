"""Tests for PDF text layout, pagination and text extraction."""

import pytest

from sheetpress.formats.pdf import extract_page_texts
from sheetpress.operators.documents import render_documents
from tests.support.pdf_reader import pdf_text, read_pdf
from tests.support.tables import collect_tuples

WORDS = " ".join(f"w{n}" for n in range(6000))
DOCUMENTS = {
    "plain": [("Run (1)", False, [["a\\b", None, "µ)"], ["two\nlines", "", "end"]])],
    "breaks": [("One", True, [["a"]]), ("Two", False, []), ("Three", True, [["b"]])],
    "tall row": [
        ("Notes", False, [["first", WORDS, "x" * 9000, "last"], ["a", "b", "c", "d"]])
    ],
    "many rows": [
        (
            "Log",
            False,
            [[str(n), "some words that wrap " * (n % 7)] for n in range(400)],
        )
    ],
    "wide": [("Plate", False, [[f"well number {n}" for n in range(40)]])],
    "many sections": [(f"Part {n}", False, [["x"]] * (n % 5 + 1)) for n in range(60)],
    "long title": [(WORDS, False, [["x"]])],
    "nothing": [],
}


def render(spark, documents):
    sections_type = (
        "array<struct<title string, starts_page boolean, grid array<array<string>>>>"
    )
    documents_df = spark.createDataFrame(
        documents.items(), f"name string, sections {sections_type}"
    )
    return dict(collect_tuples(render_documents(documents_df).select("name", "pdf")))


@pytest.fixture(scope="module")
def pdfs(spark):
    return render(spark, DOCUMENTS)


@pytest.mark.parametrize("name", DOCUMENTS)
def test_renders_all_text_once_and_in_order(pdfs, name):
    expected = "".join(
        title
        + ("".join(text or "" for row in grid for text in row) if grid else "No data")
        for title, _, grid in DOCUMENTS[name]
    )
    assert pdf_text(pdfs[name]) == expected.replace("\n", " ")


@pytest.mark.parametrize("name", ["plain", "tall row", "many rows", "wide"])
def test_cell_text_stays_inside_its_borders(pdfs, name):
    for page in read_pdf(pdfs[name]):
        for span in page.strings:
            assert span.bold or any(border.holds(span.box) for border in page.borders)


def test_page_breaks_only_at_flagged_sections_without_leading_blank_page(pdfs):
    assert [page.text for page in read_pdf(pdfs["breaks"])] == [
        "OneaTwoNo data",
        "Threeb",
    ]


def test_no_page_ends_with_a_heading(pdfs):
    pages = read_pdf(pdfs["many sections"])
    assert len(pages) > 3
    assert not any(page.strings[-1].bold for page in pages)


def test_document_without_sections_has_one_page(pdfs):
    assert len(read_pdf(pdfs["nothing"])) == 1


def test_rendering_is_deterministic(spark, pdfs):
    assert render(spark, dict(reversed(DOCUMENTS.items()))) == pdfs


def test_text_extraction_preserves_row_and_cell_boundaries(pdfs):
    assert extract_page_texts(pdfs["plain"]) == [
        "Run (1)\na\\b\t\tµ)\ntwo lines\t\tend"
    ]


def test_text_extraction_returns_none_for_corrupted_files(pdfs):
    valid_pdf = pdfs["plain"]
    offset = valid_pdf.index(b"stream\n") + 20
    # Simulate empty, non-PDF, truncated and corrupted files.
    for corrupted_pdf in (
        b"",
        b"text",
        valid_pdf[:-9],
        valid_pdf[:offset] + valid_pdf[offset + 5 :],
    ):
        assert extract_page_texts(corrupted_pdf) is None
