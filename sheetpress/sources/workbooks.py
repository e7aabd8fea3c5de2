"""Decode workbooks from the binary ``content`` column of a DataFrame of files.

Tasks unzip the files, then Spark expressions cast and format the cells. All functions avoid
shuffles, pass other columns through, and support streaming DataFrames. Formula cells return their
cached result. A corrupt file does not affect the others.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetpress.formats.spreadsheet import (
    SheetChunk,
    Sheet,
    UnreadableWorkbook,
    Workbook,
)
from sheetpress.functions.decoding import decoded_cells_sql
from sheetpress.functions.ranges import ranges_column
from sheetpress.layouts import DEFAULT_SHEET, CellRange
from sheetpress.tasks import Step, run_steps

# Magic bytes of the OLE2 container used by legacy and encrypted workbooks.
_LEGACY_SIGNATURE = b"\xd0\xcf\x11\xe0"

_RAW_CELLS_SCHEMA = """date1904 boolean, formats array<struct<id string, code string>>,
    stored_cells array<struct<row_no int, col_no int, type string, stored string, number double,
                              format_no int, has_formula boolean>>"""
_MAX_CHUNKS_IN_MEMORY = 256


def read_sheet(
    files: DataFrame,
    ranges: Sequence[CellRange] | Column,
    sheet: str | Column = DEFAULT_SHEET,
) -> DataFrame:
    """Read the bounding box of ``ranges`` from one worksheet, returning one row per file.

    Adds ``sheet_names`` and the sheet's formatted ``cells``, ``last_row`` and ``merged`` ranges.
    If the sheet cannot be read, the row has a ``cause`` (``missing_file``, ``legacy_format``,
    ``unreadable`` or ``missing_sheet``) and an ``error`` message instead. Pass ``ranges`` or
    ``sheet`` as a column to vary it per file.
    """
    ranges = ranges if isinstance(ranges, Column) else ranges_column(ranges)
    bounds_sql = """IF(size(_reach) = 0, array(0, 0, 0, 0), array(array_min(_reach.min_row),
        array_max(_reach.max_row), array_min(_reach.min_col), array_max(_reach.max_col)))"""
    parse_step = Step(
        _parse_sheet,
        ["content", "_sheet", "_reach"],
        f"""cause string, error string, sheet_names array<string>, last_row int,
            merged array<string>, {_RAW_CELLS_SCHEMA}""",
        computed={"_sheet": F.lit(sheet), "_reach": F.expr(bounds_sql)},
    )
    return _decode_raw_cells(run_steps(files.withColumn("_reach", ranges), parse_step))


def read_sheet_chunks(
    files: DataFrame,
    sheet: str | None = None,
    typed: bool = False,
    blanks: bool = False,
) -> DataFrame:
    """Read all sheets, or the named one, of each readable file in chunks of thousands of ``cells``.

    Adds ``sheet_no``, ``sheet_name``, ``visibility`` and the sheet's sorted ``used_columns``; its
    running ``last_row`` and ``last_col``; and the chunk's ``n_values`` and ``n_values_before``
    offset. Chunks contain whole rows and are emitted in order, at least one per sheet. With
    ``blanks``, stored cells without a value are also included and counted.
    """
    parse_step = Step(
        partial(_parse_sheet_chunks, blanks=blanks),
        ["content", "_sheet"],
        f"""sheet_no int, sheet_name string, visibility string, used_columns array<int>,
            last_row int, last_col int, n_values int, n_values_before bigint, {_RAW_CELLS_SCHEMA}""",
        computed={"_sheet": F.lit(sheet).cast("string")},
    )
    visibility_sql = """CASE visibility WHEN 'hidden' THEN 'hidden'
        WHEN 'veryHidden' THEN 'very_hidden' ELSE 'visible' END"""
    return _decode_raw_cells(
        run_steps(files, parse_step).withColumn("visibility", F.expr(visibility_sql)),
        typed,
    )


def read_cells(
    files: DataFrame, sheet: str | None = None, keep_empty: bool = False
) -> DataFrame:
    """Return one row per non-blank cell of each readable file, from all sheets or the named one.

    Adds ``sheet_name``, ``row_no``, ``col_no``, ``kind``, ``cell_text`` and the typed columns
    ``int_value``, ``float_value``, ``bool_value``, ``ts_value`` and ``span_micros``. With
    ``keep_empty``, empty sheets are included as rows with a null position.
    """
    unnest = F.inline_outer if keep_empty else F.inline
    passthrough_cols = [name for name in files.columns if name != "content"]
    # Without the coalesce, Spark would infer a non-empty filter and decode the cells twice.
    cells = unnest(F.coalesce("cells", F.array()))
    return read_sheet_chunks(files, sheet, typed=True).select(
        *passthrough_cols, "sheet_name", cells
    )


def _decode_raw_cells(raw_df: DataFrame, typed: bool = False) -> DataFrame:
    cells = F.expr(decoded_cells_sql(typed))
    return raw_df.withColumn("cells", cells).drop("date1904", "formats", "stored_cells")


def _parse_sheet(content: bytes | None, name: str, bounds: list[int]) -> list[tuple]:
    if content is None:
        return _failure_result("missing_file", "the file is no longer there")
    if content.startswith(_LEGACY_SIGNATURE):
        return _failure_result(
            "legacy_format", "the file is in the old binary format, or encrypted"
        )
    try:
        workbook = Workbook(content)
        chunks = [
            chunk
            for _, _, chunk in _pieces(workbook, name, bounds=bounds, formulas=True)
        ]
    except UnreadableWorkbook as exc:
        return _failure_result("unreadable", f"not a readable workbook: {exc}")
    sheet_names = [sheet.name for sheet in workbook.sheets]
    if not chunks:
        error = (
            f"no sheet is named '{name}'; the workbook has: {', '.join(sheet_names)}"
        )
        return _failure_result("missing_sheet", error, sheet_names)
    *earlier_chunks, last = chunks
    for chunk in earlier_chunks:
        last.cells.update(chunk.cells)
    return [
        (
            None,
            None,
            sheet_names,
            last.last_row,
            last.merged,
            *_raw_cell_fields(workbook, last),
        )
    ]


def _parse_sheet_chunks(
    content: bytes | None, name: str | None, blanks: bool
) -> Iterator[tuple]:
    """Yield all chunks of a file, or none if it is unreadable. A file too large to buffer is read
    twice: first to validate it, then to stream its chunks."""
    if content is None or content.startswith(_LEGACY_SIGNATURE):
        return
    buffer = []
    used_columns = defaultdict(set)
    offsets = Counter()
    try:
        workbook = Workbook(content)
        for sheet_no, sheet, chunk in _pieces(workbook, name, blanks=blanks):
            used_columns[sheet_no].update([col_no for _, col_no in chunk.cells])
            if len(buffer) < _MAX_CHUNKS_IN_MEMORY:
                buffer.append((sheet_no, sheet, chunk))
    except UnreadableWorkbook:
        return
    chunks = (
        buffer
        if len(buffer) < _MAX_CHUNKS_IN_MEMORY
        else _pieces(workbook, name, blanks=blanks)
    )
    for sheet_no, sheet, chunk in chunks:
        sheet_metadata = (
            sheet_no,
            sheet.name,
            sheet.state,
            sorted(used_columns[sheet_no]),
        )
        chunk_stats = (
            chunk.last_row,
            chunk.last_col,
            len(chunk.cells),
            offsets[sheet_no],
        )
        yield *sheet_metadata, *chunk_stats, *_raw_cell_fields(workbook, chunk)
        offsets[sheet_no] += len(chunk.cells)


def _pieces(
    workbook: Workbook, name: str | None, **options
) -> Iterator[tuple[int, Sheet, SheetChunk]]:
    """Yield the chunks of the selected sheets. Other sheets are only validated."""
    for sheet_no, sheet in enumerate(workbook.sheets, 1):
        if name in (None, sheet.name):
            yield from (
                (sheet_no, sheet, chunk) for chunk in workbook.pieces(sheet, **options)
            )
        else:
            workbook.check(sheet)


def _raw_cell_fields(workbook: Workbook, chunk: SheetChunk) -> tuple:
    return workbook.date1904, workbook.formats, list(chunk.cells.values())


def _failure_result(
    cause: str, error: str, sheet_names: list[str] | None = None
) -> list[tuple]:
    return [(cause, error, sheet_names, None, None, None, None, None)]
