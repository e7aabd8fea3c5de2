"""Test cell blocks and file copy families against a pure-Python breadth-first search."""

from collections import defaultdict
from itertools import pairwise, product
from random import Random

import pytest

from sheetpress.operators.blocks import find_blocks
from sheetpress.operators.components import connected_components
from sheetpress.plans import folders, layouts
from sheetpress.sources.tables import SCHEMAS
from tests.support import plain
from tests.support.tables import assert_rows_equal, read_stored_rows, collect_tuples


def around(position):
    return product(*[(n - 1, n, n + 1) for n in position])


def reference_blocks(positions):
    for block in plain.groups(positions, around):
        rows, cols = zip(*block)
        yield *min(block), max(rows), min(cols), max(cols), len(block)


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_connected_components_with_chain_star_self_loop_and_random_edges(
    spark, links_per_task
):
    rng = Random(2)
    edges = list(pairwise(f"chain {n}" for n in rng.sample(range(900), 900)))
    edges += [("hub", f"spoke {n}") for n in range(700)] + [("alone", "alone")]
    edges += [
        (str(rng.randrange(600)), str(600 + rng.randrange(600))) for _ in range(500)
    ]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    nodes_by_component = defaultdict(list)
    edges_df = spark.createDataFrame(edges, "a string, b string")
    for node, component in collect_tuples(
        connected_components(edges_df, links_per_task)
    ):
        nodes_by_component[component].append(node)

    expected = [
        group for group in plain.groups(neighbours, neighbours.get) if len(group) > 1
    ]
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_blocks_merge_across_tile_edges_and_corners(spark):
    rng = Random(4)
    shapes = {
        "falling": {(n + 192, n) for n in range(1, 400)},
        "rising": {(319 - n, n) for n in range(1, 300)},
        "comb": {(row, col) for row in range(1, 600) for col in (1, 3)} | {(600, 2)},
        "noise": {
            p for p in product(range(200, 300), range(30, 140)) if rng.random() < 0.38
        },
    }
    rows = [
        (1, name, *p, "int", None, 0, *[None] * 4)
        for name in shapes
        for p in shapes[name]
    ]
    blocks_df = find_blocks(spark.createDataFrame(rows, SCHEMAS["sheet_cells"]))

    assert_rows_equal(
        blocks_df,
        [
            (1, name, *block)
            for name in shapes
            for block in reference_blocks(shapes[name])
        ],
    )


def test_detect_tables(spark, data_dir):
    sheets = plain.opened_sheets(data_dir)
    expected = [
        (*key, *block)
        for key in sheets
        for block in reference_blocks(sheets[key].values)
    ]
    assert_rows_equal(layouts.detect_tables(spark, data_dir), expected)


def test_copy_families(spark, data_dir):
    arrival_times = defaultdict(list)
    neighbours = defaultdict(set)
    for row in read_stored_rows(data_dir, "file_arrivals"):
        path, signature = row["path"], (row["modification_time"], row["length"])
        if path.endswith((".xlsx", ".xlsm", ".xls")):
            arrival_times[path].append(row["seen_at"])
            if (row["length"] or 0) > 0:
                neighbours[path].add(signature)
                neighbours[signature].add(path)

    expected = []
    for component in plain.groups(neighbours, neighbours.get):
        paths = [node for node in component if isinstance(node, str)]
        _, origin_path = min((min(arrival_times[path]), path) for path in paths)
        expected += [
            (path, origin_path, len(paths)) for path in paths if len(paths) > 1
        ]
    assert expected
    assert_rows_equal(folders.copy_families(spark, data_dir), expected)
