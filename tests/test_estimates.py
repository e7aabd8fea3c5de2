"""Test that approximate aggregations match exact results within their documented error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from sheetpress.plans import contents, folders
from tests.support import plain
from tests.support.tables import read_stored_rows, collect_tuples

pytestmark = pytest.mark.parametrize("data_dir", ["large", "awkward"], indirect=True)


def test_size_quantiles(spark, data_dir):
    sizes_by_volume = defaultdict(list)
    for row in read_stored_rows(data_dir, "file_arrivals"):
        if row["length"] is not None and row["path"].endswith(
            (".xlsx", ".xlsm", ".xls")
        ):
            sizes_by_volume[row["source_volume"]].append(row["length"])
    rows = collect_tuples(folders.size_quantiles(spark, data_dir))

    assert sorted(row[0] for row in rows) == sorted(sizes_by_volume)
    for volume, n_rows, *estimates, max_bytes in rows:
        sorted_sizes = sorted(sizes_by_volume[volume])
        assert (n_rows, max_bytes) == (len(sorted_sizes), sorted_sizes[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.005) * n_rows)
            max_rank = math.ceil((quantile + 0.005) * n_rows)
            assert estimate in sorted_sizes[max(min_rank - 1, 0) : max_rank]


def test_distinct_values(spark, data_dir):
    values_by_column = defaultdict(list)
    for (workbook_id, sheet_name), sheet in plain.opened_sheets(data_dir).items():
        for (_, col_no), cell in sheet.values.items():
            values_by_column[sheet_name, col_no].append((cell.text, workbook_id))
    rows = collect_tuples(contents.distinct_values(spark, data_dir))

    assert sorted(row[:2] for row in rows) == sorted(values_by_column)
    for sheet_name, col_no, n_values, *estimates in rows:
        assert n_values == len(values_by_column[sheet_name, col_no])
        for estimate, values in zip(
            estimates, zip(*values_by_column[sheet_name, col_no]), strict=True
        ):
            assert estimate >= 1
            assert estimate == pytest.approx(len(set(values)), rel=0.05, abs=3)


def test_frequent_labels(spark, data_dir):
    cells = [
        cell
        for s in plain.opened_sheets(data_dir).values()
        for cell in s.values.values()
    ]
    exact_counts = Counter(
        cell.text.strip(" :").lower() for cell in cells if cell.kind == "string"
    )
    del exact_counts[""]
    total = exact_counts.total()
    estimates = dict(collect_tuples(contents.frequent_labels(spark, data_dir)))

    assert {
        label for label, n in exact_counts.items() if n >= 0.005 * total
    } <= estimates.keys()
    for label, estimate in estimates.items():
        assert exact_counts[label] >= 0.004 * total
        assert abs(estimate - exact_counts[label]) <= 0.001 * total
