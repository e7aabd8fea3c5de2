"""Test workbook parsing jobs against a reference implementation that reads the same bytes."""

from datetime import timedelta

from sheetpress.plans import sections, streams
from tests.support import plain
from tests.support.tables import assert_rows_equal


def get_typed_values(cell):
    return (
        cell.value if cell.kind == "int" and -(2**63) <= cell.value < 2**63 else None,
        *[
            cell.value if cell.kind == kind else None
            for kind in ("float", "bool", "datetime")
        ],
        (
            cell.value // timedelta(microseconds=1)
            if cell.kind in ("time", "duration")
            else None
        ),
    )


def parse_measurement(headers, row):
    required_headers = ("sample", "taken at", "reading", "unit")
    sample_cell, time_cell, reading_cell, unit_cell = [
        row[headers.index(name)] if name in headers else plain.Cell()
        for name in required_headers
    ]
    taken_at = time_cell.value if time_cell.kind == "datetime" else None
    reading = (
        float(reading_cell.value) if reading_cell.kind in ("int", "float") else None
    )
    error_flags = {
        "missing_header": not set(required_headers) <= set(headers),
        "bad_time": taken_at is None,
        "bad_reading": reading is None,
    }
    status = next((error for error, failed in error_flags.items() if failed), "ok")
    return (
        sample_cell.kind and sample_cell.text,
        taken_at,
        reading,
        unit_cell.kind and unit_cell.text,
        status,
    )


def test_stream_sections(spark, data_dir):
    section_bounds = [(1, 18, 1, 2), (8, 50, 3, 6), (8, 50, 7, 9), (8, 50, 10, 12)]
    expected = [
        (
            file.path,
            section_no,
            row_no,
            "|".join(c.text for c in row),
            sum(bool(c.kind) for c in row),
        )
        for file in plain.convertible_files(data_dir)
        for section_no, bounds in enumerate(section_bounds, 1)
        for row_no, row in file.main.grid(*bounds).items()
    ]
    assert_rows_equal(streams.stream_sections(spark, data_dir), expected)
