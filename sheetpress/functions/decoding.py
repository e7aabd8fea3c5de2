"""Decode raw workbook cells into their kind, typed value and display text.

Workbooks store dates, times and durations as serial day numbers, distinguishable from plain numbers
only by the cell's number format. These expressions read the columns produced by the workbook
source: ``stored_cells``, ``formats`` and ``date1904``.
"""

from __future__ import annotations

from sheetpress.functions.binding import let_sql
from sheetpress.functions.cells import VALUE_COLUMNS
from sheetpress.functions.printing import format_value_sql

TYPED_COLUMNS = {
    "int_value": "bigint",
    "float_value": "double",
    "bool_value": "boolean",
    "ts_value": "timestamp_ntz",
    "span_micros": "bigint",
}

# Strip quoted text and escaped, padding or fill characters from the code, then bracketed sections.
_FORMAT_CODE = r"""regexp_replace(format.code, r'"[^"]*"|[\\_*].', '')"""
_STRIPPED_FORMAT_CODE = rf"regexp_replace({_FORMAT_CODE}, r'\[[^\]]*\]', '')"

# Classify a number format. The ids refer to the ECMA-376 built-in formats.
_FORMAT_CATEGORY = rf"""CASE
    WHEN format.code IS NULL THEN CASE
        WHEN format.id = '46' THEN 'duration'
        WHEN format.id IN ('14', '15', '16', '17', '18', '19', '20', '21', '22', '45', '47')
            THEN 'date'
        WHEN format.id IN ('9', '10') THEN 'percent' END
    WHEN {_FORMAT_CODE} RLIKE r'(?i)\[(h+|m+|s+)\]' THEN 'duration'
    WHEN {_STRIPPED_FORMAT_CODE} RLIKE '(?i)[dmyhs]' THEN 'date'
    WHEN contains({_STRIPPED_FORMAT_CODE}, '%') THEN 'percent'
END"""
_CELL_FORMAT_CATEGORY = "get(meanings, cell.format_no)"
_IS_PLAIN_NUMBER = f"({_CELL_FORMAT_CATEGORY} IN ('date', 'duration')) IS NOT TRUE"

# Convert serial days to microseconds, rounded to the nearest millisecond.
_MICROS = (
    "(bigint(cell.number) * 86400000L + bigint(rint(cell.number % 1D * 864e5))) * 1000L"
)
# The 1900 date system counts the nonexistent 29 February 1900 as day 60 (Excel's leap year bug).
_EXCEL_EPOCH = """CASE WHEN date1904 THEN TIMESTAMP_NTZ '1904-01-01'
    WHEN cell.number < 60D THEN TIMESTAMP_NTZ '1899-12-31' ELSE TIMESTAMP_NTZ '1899-12-30' END"""
_SERIAL_TIMESTAMP = f"timestampadd(MICROSECOND, {_MICROS}, {_EXCEL_EPOCH})"
_IN_YEARS_1_TO_9999 = (
    "cell.number >= -693594D AND cell.number < IF(date1904, 2957004D, 2958466D)"
)
_ISO_TIMESTAMP = "try_cast(cell.stored AS timestamp_ntz)"
_IS_INTEGER = (
    r"cell.number = rint(cell.number) AND cell.stored RLIKE r'^\s*[+-]?\d+\s*$'"
)
# Keep integers as strings so values beyond 64 bits do not lose precision.
_DIGITS = r"""coalesce(string(try_cast(cell.stored AS bigint)),
    regexp_replace(cell.stored, r'^\s*\+?(-?)0*(\d+)\s*$', '$1$2'))"""

# (condition, kind, value) rules for a raw cell. The first match applies. Values that fit no kind,
# such as dates outside the years 1 to 9999, are decoded as errors.
_DECODING_RULES = (
    ("cell.stored IS NULL", None, "NULL"),
    ("cell.type IN ('s', 'inlineStr', 'str')", "string", "cell.stored"),
    (f"{_IS_INTEGER} AND {_IS_PLAIN_NUMBER}", "int", _DIGITS),
    (f"cell.number IS NOT NULL AND {_IS_PLAIN_NUMBER}", "float", "cell.number"),
    (
        f"{_CELL_FORMAT_CATEGORY} = 'date' AND cell.number >= 0D AND cell.number < 1D",
        "time",
        _MICROS,
    ),
    (
        f"{_CELL_FORMAT_CATEGORY} = 'date' AND {_IN_YEARS_1_TO_9999}",
        "datetime",
        _SERIAL_TIMESTAMP,
    ),
    (
        f"{_CELL_FORMAT_CATEGORY} = 'duration' AND abs(cell.number) < 1e8",
        "duration",
        _MICROS,
    ),
    ("cell.type = 'b'", "bool", "trim(cell.stored) NOT IN ('0', 'false')"),
    (f"cell.type = 'd' AND {_ISO_TIMESTAMP} IS NOT NULL", "datetime", _ISO_TIMESTAMP),
    ("true", "error", "IF(cell.type = 'e', cell.stored, '#VALUE!')"),
)


def decoded_cells_sql(typed: bool = False) -> str:
    """Decode raw cells into formatted cells. Formulas with no result get a null kind and text.

    Each cell also has ``has_formula`` and ``is_percent``, or the ``TYPED_COLUMNS`` if ``typed``.
    """

    def build_cell_struct(kind: str | None, value: str) -> str:
        fields = {"row_no": "cell.row_no", "col_no": "cell.col_no"}
        fields["kind"] = f"'{kind}'" if kind else "string(NULL)"
        fields["cell_text"] = format_value_sql(kind, value)
        if typed:
            for column, data_type in TYPED_COLUMNS.items():
                column_value = value if VALUE_COLUMNS.get(kind) == column else "NULL"
                fields[column] = f"try_cast({column_value} AS {data_type})"
        else:
            fields["has_formula"] = "cell.has_formula"
            is_number = kind in ("int", "float")
            fields["is_percent"] = (
                f"{_CELL_FORMAT_CATEGORY} <=> 'percent'" if is_number else "false"
            )
        return (
            f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"
        )

    cases = [
        f"WHEN {condition} THEN {build_cell_struct(*kind_and_value)}"
        for condition, *kind_and_value in _DECODING_RULES
    ]
    return let_sql(
        f"transform(stored_cells, cell -> CASE {' '.join(cases)} END)",
        meanings=f"transform(formats, format -> {_FORMAT_CATEGORY})",
    )
