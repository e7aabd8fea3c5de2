"""Tests for the ordering, size limit and maximum count of OCR manifest batches."""

from collections import defaultdict
from itertools import groupby
from random import Random

from sheetpress.operators.manifests import assign_batches
from sheetpress.plans.ledger import ocr_manifest
from sheetpress.session import session_defaults
from tests.support.tables import assert_rows_equal, read_stored_rows


def assert_valid_batches(manifest_df, max_bytes):
    rows = manifest_df.toArrow().to_pylist()
    rows.sort(key=lambda row: (row["volume"], row["written_at"], row["dest_path"]))
    for _, volume_rows in groupby(rows, lambda row: row["volume"]):
        batch_groups = groupby(volume_rows, lambda row: row["batch_no"])
        batch_numbers, batches = zip(
            *[(n, [row["pdf_bytes"] for row in group]) for n, group in batch_groups]
        )
        assert batch_numbers == tuple(range(1, len(batches) + 1))
        assert all(sum(sizes) <= max_bytes or len(sizes) == 1 for sizes in batches)
        assert len(batches) <= 1 + 2 * sum(map(sum, batches)) / max_bytes


def test_batches_mixed_sizes_within_limits_across_partitions(spark):
    rng = Random(1)
    size_distributions = [
        [1, 2, 3],
        [1, 51],
        [50],
        [100],
        [1, 49, 50, 51, 99, 100, 101, 150, 151, 950],
    ]
    rows = [
        (f"{n}.pdf", f"{sizes} {n_files}", n // 7, rng.choice(sizes))
        for sizes in size_distributions
        for n_files in (1, 2, 3, 5, 900)
        for n in range(n_files)
    ]
    schema = "dest_path string, volume string, written_at int, pdf_bytes bigint"
    with session_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        manifest_df = assign_batches(spark.createDataFrame(rows, schema), limit=100)

    assert_rows_equal(manifest_df.drop("batch_no"), rows)
    assert_valid_batches(manifest_df, 100)


def test_manifest_lists_every_completed_pdf_with_lineage(spark, data_dir):
    files_by_path = {
        row["path"]: row for row in read_stored_rows(data_dir, "output_listing")
    }
    sources_by_dest, expected = defaultdict(set), []
    for row in read_stored_rows(data_dir, "conversion_ledger"):
        sources_by_dest[row["dest_path"]].add(row["path"])
    for dest_path, (source, *other_sources) in sources_by_dest.items():
        if (file := files_by_path.get(f"file:{dest_path}")) and file["length"] > 0:
            volume = (dest_path + "////").split("/")[4]
            file_metadata = file["modification_time"], file["length"]
            expected.append(
                (dest_path, None if other_sources else source, volume, *file_metadata)
            )
    manifest_df = ocr_manifest(spark, data_dir)

    assert_rows_equal(manifest_df.drop("batch_no"), expected)
    assert_valid_batches(manifest_df, 1_000_000)
