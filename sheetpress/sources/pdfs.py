"""Extract text from the PDFs that this library writes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetpress.formats.pdf import extract_page_texts
from sheetpress.operators.joins import salted_join
from sheetpress.sources.trees import fetch_contents
from sheetpress.tasks import Step


def build_page_text_step(column: str = "pdf", keep_bytes: bool = False) -> Step:
    """Build a step that adds ``pages``: the text of each page, or null for an incomplete PDF."""
    return Step(
        _extract_page_texts,
        [column],
        "pages array<string>",
        [column] if keep_bytes else [],
    )


def fetch_pages(
    df: DataFrame, root: str = "", path_col: str = "dest_path"
) -> DataFrame:
    """Add the ``pages`` of the PDF currently at the path in ``path_col``, relative to ``root``."""
    return fetch_contents(df, root, path_col, then=[build_page_text_step("content")])


def check_pdfs(ledger_df: DataFrame, root: str = "") -> DataFrame:
    """Add ``pdf_found``: whether ``dest_path`` is a complete PDF. False for failed conversions."""
    pages_df = fetch_pages(ledger_df, root)
    return pages_df.withColumn("pdf_found", F.col("pages").isNotNull()).drop("pages")


def with_pdf_text(ledger_df: DataFrame, root: str = "") -> DataFrame:
    """Add ``pdf_text``, the alphanumeric text of the stored PDF.

    It is null for failed conversions and for rows that share a ``dest_path``, since that PDF
    reflects only one of them.
    """
    unique_path = F.expr("IF(count(*) = 1, max(dest_path), NULL) AS _own_pdf")
    paths_df = ledger_df.groupBy("dest_path").agg(unique_path)
    # Force a sort-merge join: paths compress so well that Spark would broadcast a million rows.
    joined_df = salted_join(
        ledger_df.hint("merge"), paths_df.hint("merge"), ["dest_path"], "id", "left"
    )
    # The text is far larger than the ledger, so fetch it last to avoid shuffling it.
    pages_df = fetch_pages(joined_df, root, "_own_pdf")
    return pages_df.select(*ledger_df.columns, letters_and_digits().alias("pdf_text"))


def letters_and_digits(pages_col: str = "pages") -> Column:
    """Return the ASCII letters and digits of all pages, a fingerprint unaffected by wrapping."""
    return F.expr(f"regexp_replace(array_join({pages_col}, ''), '[^A-Za-z0-9]+', '')")


def _extract_page_texts(pdf: bytes | None) -> list[tuple]:
    return [(extract_page_texts(pdf) if pdf else None,)]
