"""Extract visible content from HTML using the standard library parser."""

from __future__ import annotations

from html.parser import HTMLParser

_VOID_ELEMENTS = ("meta", "col")


class ParsedHtml(HTMLParser):
    """Parse HTML into body ``text``, ``tables`` as rows of text and per-heading ``page_breaks``."""

    def __init__(self, markup: str) -> None:
        super().__init__()
        self.text = ""
        self.tables = []
        self.page_breaks = []
        self.column_styles = []
        self._open: list[str] = []
        self.feed(markup)
        self.close()
        assert not self._open

    def handle_starttag(self, tag: str, attrs: list) -> None:
        style = dict(attrs).get("style", "")
        if tag == "h2":
            self.page_breaks.append("page-break-before" in style)
        elif tag == "table":
            self.tables.append([])
        elif tag == "col":
            self.column_styles.append(style)
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag == "td":
            self.tables[-1][-1].append("")
        if tag not in _VOID_ELEMENTS:
            self._open.append(tag)

    def handle_endtag(self, tag: str) -> None:
        assert tag in _VOID_ELEMENTS or self._open.pop() == tag

    def handle_data(self, data: str) -> None:
        if "head" not in self._open:
            self.text += data
        if "td" in self._open:
            self.tables[-1][-1][-1] += data
