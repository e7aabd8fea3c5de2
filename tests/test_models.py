"""Tests for model accuracy on held-out data, reproducibility and edge cases."""

import statistics
from collections import Counter, defaultdict
from dataclasses import astuple

import numpy as np
import pytest

from sheetpress.layouts import CellRange
from sheetpress.operators.templates import cluster_shapes
from sheetpress.plans import layouts, ledger
from sheetpress.sources.tables import read_table
from tests.support import plain
from tests.support.awkward import IN_GAP, JOBS
from tests.support.tables import (
    add_rows,
    assert_rows_equal,
    read_stored_rows,
    collect_tuples,
)


def copy_data_with_table(source_dir, target_dir, table_name, rows):
    """Create a data directory with `rows` as one table and symlinks to the other input tables."""
    add_rows(target_dir, table_name, rows)
    for other_table in {"opened_workbooks", "sheet_cells", "conversion_ledger"} - {
        table_name
    }:
        (target_dir / f"{other_table}.parquet").symlink_to(
            f"{source_dir}/{other_table}.parquet"
        )
    return str(target_dir)


def reference_shapes(data_dir):
    shapes = defaultdict(lambda: np.zeros((50, 12)))
    for (workbook_id, name), sheet in plain.opened_sheets(data_dir).items():
        for row, col in sheet.values:
            if name == "Database" and row <= 50 and col <= 12:
                shapes[workbook_id][row - 1, col - 1] = 1
    return shapes


def assert_clusters_consistent(rows, shapes):
    clusters = defaultdict(list)
    for workbook_id, _, cluster_id, _ in rows:
        clusters[cluster_id].append(workbook_id)
    expected = []
    for members in clusters.values():
        centroid = np.mean([shapes[member] for member in members], axis=0)
        for member in members:
            distance = float(((shapes[member] - centroid) ** 2).sum())
            expected.append((member, int(shapes[member].sum()), min(members), distance))
    assert len(clusters) <= 8
    assert sorted(row[0] for row in rows) == sorted(shapes)
    assert_rows_equal(rows, expected)


def test_clusters_explain_variance_and_are_independent_of_partitioning(
    spark, large_dir
):
    rows = collect_tuples(layouts.cluster_templates(spark, large_dir))
    shapes = reference_shapes(large_dir)

    assert_clusters_consistent(rows, shapes)
    total_sum_of_squares = np.var(list(shapes.values()), axis=0).sum() * len(shapes)
    assert sum(distance for *_, distance in rows) <= 0.6 * total_sum_of_squares
    assert_rows_equal(
        cluster_shapes(read_table(spark, large_dir, "sheet_cells").repartition(7)), rows
    )


@pytest.mark.parametrize("n_shapes", [0, 1, 3])
def test_assigns_one_cluster_per_shape_when_fewer_shapes_than_clusters(
    spark, tmp_path, n_shapes
):
    ids = range(2 * n_shapes)
    cells = [
        (n, "Database", n % n_shapes + 1, 1, "int", None, 1, *[None] * 4) for n in ids
    ]
    add_rows(tmp_path, "sheet_cells", cells)

    clusters_df = layouts.cluster_templates(spark, str(tmp_path))
    assert_rows_equal(clusters_df, [(n, 1, n % n_shapes, 0.0) for n in ids])


def test_classifies_layouts_accurately_without_label_leakage(
    spark, large_dir, tmp_path
):
    rows = collect_tuples(layouts.classify_layout(spark, large_dir))
    is_correct = [
        label == predicted for _, split, label, predicted in rows if split == "test"
    ]
    assert len(is_correct) >= 100
    assert statistics.mean(is_correct) >= 0.8

    labels = [
        (r["workbook_id"], r["layout_id"])
        for r in read_stored_rows(large_dir, "layout_labels")
    ]
    corrupted_labels = [
        (workbook_id, 99 if workbook_id % 5 == 0 else label)
        for workbook_id, label in labels
    ]
    rerun_df = layouts.classify_layout(
        spark,
        copy_data_with_table(large_dir, tmp_path, "layout_labels", corrupted_labels),
    )
    assert_rows_equal(
        rerun_df.select("workbook_id", "predicted_layout_id"),
        [row[::3] for row in rows],
    )


def test_ignores_conflicting_labels(spark, awkward_dir):
    labels = defaultdict(set)
    for row in read_stored_rows(awkward_dir, "layout_labels"):
        labels[row["workbook_id"]].add(row["layout_id"])
    expected = []
    for workbook_id in [
        row["workbook_id"] for row in read_stored_rows(awkward_dir, "opened_workbooks")
    ]:
        if len(labels[workbook_id]) == 1:
            expected.append(
                (
                    workbook_id,
                    "train" if workbook_id % 5 else "test",
                    *labels[workbook_id],
                )
            )
        else:
            expected.append((workbook_id, "unlabelled", None))
    rows = collect_tuples(layouts.classify_layout(spark, awkward_dir))

    assert_rows_equal([row[:3] for row in rows], expected)
    assert {row[3] for row in rows} <= {
        label for _, split, label in expected if split == "train"
    }


def test_predictions_are_null_without_labels(spark, sample_dir, tmp_path):
    result_df = layouts.classify_layout(
        spark, copy_data_with_table(sample_dir, tmp_path, "layout_labels", [])
    )
    assert {row[1:] for row in collect_tuples(result_df)} == {
        ("unlabelled", None, None)
    }


def test_predicts_pdf_sizes_accurately_without_target_leakage(
    spark, large_dir, tmp_path
):
    rows = collect_tuples(ledger.predict_pdf_size(spark, large_dir))
    relative_errors = {
        f"file:{r[0]}": abs(r[4] - r[3]) / r[3] for r in rows if r[1] == "test"
    }
    assert len(relative_errors) >= 200
    assert statistics.median(relative_errors.values()) <= 0.15

    listing = [
        tuple(row.values()) for row in read_stored_rows(large_dir, "output_listing")
    ]
    corrupted_listing = [
        (path, mtime, 1 if path in relative_errors else length)
        for path, mtime, length in listing
    ]
    corrupted_dir = copy_data_with_table(
        large_dir, tmp_path, "output_listing", corrupted_listing
    )
    rerun_df = ledger.predict_pdf_size(spark, corrupted_dir)
    assert_rows_equal(
        rerun_df.select("dest_path", "predicted_bytes"), [row[::4] for row in rows]
    )


@pytest.mark.parametrize("cutoff", ["2025-04-01", "1900-01-01"])
def test_predicts_size_for_each_non_empty_pdf_with_unique_source(
    spark, data_dir, cutoff
):
    sizes = {
        row["path"]: row["length"]
        for row in read_stored_rows(data_dir, "output_listing")
    }
    sources_by_dest = defaultdict(set)
    for row in read_stored_rows(data_dir, "conversion_ledger"):
        sources_by_dest[row["dest_path"]].add(
            (row["path"], row["modification_time"], row["length"])
        )
    expected = [
        (
            dest_path,
            "train" if str(mtime) < cutoff else "test",
            length,
            sizes[f"file:{dest_path}"],
        )
        for dest_path, ((_, mtime, length), *other_sources) in sources_by_dest.items()
        if not other_sources and sizes.get(f"file:{dest_path}", 0) > 0
    ]
    rows = collect_tuples(ledger.predict_pdf_size(spark, data_dir, cutoff))

    assert_rows_equal([row[:4] for row in rows], expected)
    has_training_data = any(split == "train" for _, split, *_ in expected)
    assert all(row[4] > 0 if has_training_data else row[4] is None for row in rows)


def test_suggest_layouts_detects_template_tables(spark, tmp_path):
    cells = []
    for workbook_id in range(40):
        detail_coords = [
            (row, col) for row in range(1, 13) for col in (1, 2) if row != 7
        ]
        table_coords = [
            (row, col) for row in range(8, 20 + workbook_id % 10) for col in range(3, 7)
        ]
        texts = dict.fromkeys(
            [*detail_coords, *table_coords, (100 + workbook_id, 30)], "x"
        )
        texts |= {(1, 1): "Experiment:", (8, 3): "Sample" if workbook_id else "Smaple"}
        cells += [
            (workbook_id, "Database", *coord, "string", texts[coord], *[None] * 5)
            for coord in texts
        ]
    add_rows(tmp_path, "sheet_cells", cells)
    add_rows(
        tmp_path,
        "opened_workbooks",
        [(n, 1, "a", IN_GAP, ["Database"]) for n in range(40)],
    )
    add_rows(tmp_path, "job_settings", JOBS)

    suggestions_df = layouts.suggest_layouts(spark, str(tmp_path))
    assert_rows_equal(
        suggestions_df.select("job_id", "section_no", "title", "cell_range"),
        [(1, 1, "Experiment", "A1:B12"), (1, 2, "Sample", "C8:F28")],
    )


def test_suggest_layouts_reports_accurate_coverage(spark, large_dir):
    job_by_workbook = {
        r["workbook_id"]: r["job_id"]
        for r in read_stored_rows(large_dir, "opened_workbooks")
    }
    cell_counts_by_job = defaultdict(Counter)
    for workbook_id, (sheet, _) in plain.job_documents(large_dir).items():
        cell_counts_by_job[job_by_workbook[workbook_id]].update(sheet.values.keys())
    totals = {job_id: counts.total() for job_id, counts in cell_counts_by_job.items()}
    coverage_by_job = Counter()
    for section in (
        layouts.suggest_layouts(spark, large_dir).orderBy("section_no").collect()
    ):
        top, bottom, left, right = bounds = astuple(CellRange.parse(section.cell_range))
        assert bounds == (
            section.min_row,
            section.max_row,
            section.min_col,
            section.max_col,
        )
        assert section.title and section.section_no <= 5
        counts = cell_counts_by_job[section.job_id]
        covered_coords = [
            (r, c) for r, c in counts if top <= r <= bottom and left <= c <= right
        ]
        assert section.n_values == sum(map(counts.pop, covered_coords))
        assert section.share == pytest.approx(section.n_values / totals[section.job_id])
        coverage_by_job[section.job_id] += section.share

    job_ids = {row["job_id"] for row in read_stored_rows(large_dir, "job_settings")}
    assert coverage_by_job.keys() == {
        job_id for job_id in job_ids if totals.get(job_id)
    }
    assert statistics.median(coverage_by_job.values()) >= 0.9
    assert min(coverage_by_job.values()) > 0.5


def test_suggest_layouts_handles_sparse_values_and_long_titles(spark, tmp_path):
    title = "A heading that goes on and on " * 4 + "to its end"
    cells = []
    for workbook_id in range(40):
        texts = {
            (10 + 30 * workbook_id + 3 * n, 1 + (workbook_id + 2 * n) % 20): "x"
            for n in range(10)
        }
        texts[1, 1] = title if workbook_id > 9 else "Short"
        cells += [
            (workbook_id, "Database", *coord, "string", texts[coord], *[None] * 5)
            for coord in texts
        ]
    add_rows(tmp_path, "sheet_cells", cells)
    add_rows(
        tmp_path,
        "opened_workbooks",
        [(n, 1, "a", IN_GAP, ["Database"]) for n in range(40)],
    )
    add_rows(tmp_path, "job_settings", JOBS)

    suggestions_df = layouts.suggest_layouts(spark, str(tmp_path))
    assert_rows_equal(
        suggestions_df.select("title", "cell_range", "share"),
        [(title, "A1:T1207", 1.0)],
    )


def test_distinguishes_layouts_differing_only_in_distant_cells_or_other_sheets(
    spark, tmp_path
):
    distinguishing_cells = [
        [],
        [("Database", 51, 1)],
        [("Database", 900_000, 1)],
        [("Database", 1, 13)],
    ]
    distinguishing_cells += [[("Database", 1, 16_000)], [("Notes", 1, 1)]]
    common_cells = [("Database", row, 1) for row in range(1, 9)]
    cell_keys = [
        (n, *coord)
        for n in range(60)
        for coord in common_cells + distinguishing_cells[n % 6]
    ]
    cells = [(*key, "int", None, 1, *[None] * 4) for key in cell_keys]
    add_rows(tmp_path, "sheet_cells", cells)
    add_rows(
        tmp_path,
        "opened_workbooks",
        [(n, 1, "a", IN_GAP, ["Database"]) for n in range(60)],
    )
    add_rows(tmp_path, "layout_labels", [(n, n % 6) for n in range(48)])

    predictions_df = layouts.classify_layout(spark, str(tmp_path))
    expected = [(n, n % 6) for n in range(60)]
    assert_rows_equal(
        predictions_df.select("workbook_id", "predicted_layout_id"), expected
    )
