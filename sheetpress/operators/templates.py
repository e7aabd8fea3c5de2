"""Detect templates from a sheet's *shape*: the positions of its non-empty cells.

A shape is encoded as one row bitmask per column, so a sheet of any size is reduced to a few
integers before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetpress.functions.cells import has_value
from sheetpress.layouts import DEFAULT_SHEET
from sheetpress.storage import reliable_checkpoint

_SHAPE_ROWS, _SHAPE_COLS = 50, 12
# Clustering uses a shape's *outline*: its non-empty cell counts in five-row bins. This finds the
# same templates with a fifth of the dimensions.
_OUTLINE_ROW_RANGES = [(start, start + 4) for start in range(1, _SHAPE_ROWS, 5)]
_OUTLINES_PER_TASK = 100_000
# Classifier features flag whether a column has any value in these row ranges, where templates have
# their details, headers and gaps. This makes them robust to missing cells and small table shifts.
_CLASSIFIER_ROW_RANGES = [
    (1, 6),
    (7, 7),
    (8, 8),
    (9, 9),
    (13, 18),
    (19, 25),
    (26, 27),
    (28, 50),
]
_CLASSIFIER_ROW_RANGES += [(8, 12), (8, 50), (51, 53), (52, 53), (53, 53)]
# Rows and columns beyond A1:L50 are binned using these lower bounds, with one shape row or column
# per bin. The last bins are open-ended so that every cell is included.
_FAR_ROWS = (51, 101, 1001)
_FAR_COLS = (13, 14, 27)
_TOTAL_COLS = _SHAPE_COLS + len(_FAR_COLS)


def compute_sheet_shapes(cells: DataFrame) -> DataFrame:
    """Compute ``shape`` and ``n_filled`` over all cells of each non-empty sheet."""

    def bin_index(col_name: str, bin_starts: Sequence[int]) -> Column:
        offset_sql = " + ".join(f"int({col_name} >= {start})" for start in bin_starts)
        return F.expr(f"least({col_name}, {bin_starts[0] - 1}) + {offset_sql}")

    masks_sql = ", ".join(
        f"bit_or(IF(col_no = {col_no}, shiftleft(1L, row_no - 1), 0L))"
        for col_no in range(1, _TOTAL_COLS + 1)
    )
    return (
        cells.filter(has_value() & F.expr("row_no >= 1 AND col_no >= 1"))
        .withColumns(
            {
                "row_no": bin_index("row_no", _FAR_ROWS),
                "col_no": bin_index("col_no", _FAR_COLS),
            }
        )
        .groupBy("workbook_id", "sheet_name")
        .agg(
            F.expr(f"array({masks_sql}) AS shape"), F.expr("int(count(*)) AS n_filled")
        )
    )


def cluster_shapes(
    cells: DataFrame, sheet: str = DEFAULT_SHEET, n_clusters: int = 8
) -> DataFrame:
    """Cluster workbooks with k-means on the shape of A1:L50 in the given sheet.

    ``cluster_id`` is the cluster's minimum ``workbook_id``. ``distance`` is the squared distance to
    the cluster's mean shape, and is large for a workbook that matches no template.
    """
    top_left_cells = cells.filter(
        f"row_no <= {_SHAPE_ROWS} AND col_no <= {_SHAPE_COLS}"
    )
    shapes = compute_sheet_shapes(top_left_cells.filter(F.col("sheet_name") == sheet))
    shapes = shapes.withColumn("shape", F.slice("shape", 1, _SHAPE_COLS))
    outlines = reliable_checkpoint(
        shapes.withColumn("outline", _count_filled_cells(_OUTLINE_ROW_RANGES))
    )
    assignments = reliable_checkpoint(
        _assign_clusters(outlines, n_clusters).drop("outline")
    )
    filled_positions = (
        assignments.selectExpr("*", "posexplode(shape) AS (across, mask)")
        .selectExpr("*", f"explode(sequence(0, {_SHAPE_ROWS - 1})) AS down")
        .filter("getbit(mask, down) = 1")
    )
    # Both are small enough to broadcast: one row per cluster, and one per cluster and position.
    clusters = assignments.groupBy("cluster").agg(
        F.min("workbook_id").alias("cluster_id"), F.count("*").alias("n_members")
    )
    centroids = (
        filled_positions.groupBy("cluster", "across", "down")
        .count()
        .join(F.broadcast(clusters), "cluster")
        .withColumn("mean", F.expr("count / n_members"))
        .withColumn("norm", F.expr("sum(mean * mean) OVER (PARTITION BY cluster)"))
    )
    # The squared distance is the centroid's squared norm plus (1 - 2 * mean) per filled position.
    return (
        filled_positions.join(F.broadcast(centroids), ["cluster", "across", "down"])
        .groupBy("workbook_id", "n_filled", "cluster_id")
        .agg(F.expr("greatest(max(norm) + sum(1 - 2 * mean), 0) AS distance"))
    )


def get_unanimous_labels(labels: DataFrame) -> DataFrame:
    """Return ``known_layout_id`` for each workbook whose labels all agree on one layout."""
    label_bounds = labels.groupBy("workbook_id").agg(
        F.min("layout_id").alias("known_layout_id"),
        F.max("layout_id").alias("greatest"),
    )
    return label_bounds.filter("known_layout_id = greatest").drop("greatest")


def predict_layouts(
    workbooks: DataFrame, cells: DataFrame, is_training: Column
) -> DataFrame:
    """Add ``predicted_layout_id`` from a model fitted to the training rows' ``known_layout_id``.

    The decision tree uses two shapes per workbook, which together cover all its cells: that of the
    sheet with the most values, and the bitwise OR of the others. Features are declared as binary,
    so fitting needs no sampling and is independent of partitioning.
    """
    rank_window = Window.partitionBy("workbook_id").orderBy(
        F.desc("n_filled"), F.desc("shape")
    )
    masks_sql = ", ".join(
        f"bit_or(IF({rank_filter}, shape[{col_index}], 0L))"
        for rank_filter in ("place = 1", "place > 1")
        for col_index in range(_TOTAL_COLS)
    )
    shapes = (
        compute_sheet_shapes(cells)
        .withColumn("place", F.row_number().over(rank_window))
        .groupBy("workbook_id")
        .agg(F.expr(f"array({masks_sql}) AS shape"))
    )
    shape = F.expr(f"coalesce(shape, array_repeat(0L, {2 * _TOTAL_COLS}))")
    joined = workbooks.join(shapes, "workbook_id", "left")
    examples = reliable_checkpoint(joined.withColumn("shape", shape))
    indexer = StringIndexer(inputCol="known_layout_id", outputCol="label")
    indexer = indexer.setStringOrderType("alphabetAsc").fit(
        examples.filter(is_training)
    )
    if not indexer.labels:
        return examples.drop("shape").withColumn(
            "predicted_layout_id", F.lit(None).cast("bigint")
        )

    n_features = 2 * _TOTAL_COLS * len(_CLASSIFIER_ROW_RANGES)
    binary_attrs = {"attrs": {"binary": [{"idx": i} for i in range(n_features)]}}
    features = array_to_vector(
        _count_filled_cells(_CLASSIFIER_ROW_RANGES, at_most=1)
    ).alias("features", metadata={"ml_attr": {**binary_attrs, "num_attrs": n_features}})
    features_df = examples.select("*", features)
    classifier = DecisionTreeClassifier(maxDepth=7, minInstancesPerNode=3, seed=1)
    model = classifier.fit(indexer.transform(features_df.filter(is_training)))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="layout", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(features_df)).select(
        *workbooks.columns, F.col("layout").cast("bigint").alias("predicted_layout_id")
    )


def _assign_clusters(workbooks: DataFrame, n_clusters: int) -> DataFrame:
    """Add ``cluster``. Outlines are deduplicated and weighted by count before fitting, so many
    copies of one template add no training cost."""
    distinct_counts = workbooks.select(
        F.count_distinct("shape"), F.count_distinct("outline")
    )
    n_shapes, n_outlines = distinct_counts.first()
    if n_shapes <= n_clusters:
        return workbooks.withColumn("cluster", F.col("shape"))
    k = min(n_clusters, n_outlines)
    if k == 1:
        return workbooks.withColumn("cluster", F.lit(0))
    features = array_to_vector("outline")
    # K-means initialization samples per partition, so partitioning and order must be deterministic.
    training_df = (
        workbooks.groupBy("outline")
        .count()
        .repartition(n_outlines // _OUTLINES_PER_TASK + 2, "outline")
        .sortWithinPartitions("outline")
        .withColumn("features", features)
    )
    kmeans = KMeans(k=k, weightCol="count", predictionCol="cluster", maxIter=10, seed=1)
    model = kmeans.fit(training_df)
    return model.transform(workbooks.withColumn("features", features)).drop("features")


def _count_filled_cells(
    row_ranges: Sequence[tuple[int, int]], at_most: int = _SHAPE_ROWS
) -> Column:
    """Count non-empty cells per ``shape`` column and row range, capped at ``at_most``."""
    masks_sql = ", ".join(f"{2**end - 2 ** (start - 1)}L" for start, end in row_ranges)
    return F.expr(
        f"""flatten(transform(shape, filled ->
            transform(array({masks_sql}), rows -> least(bit_count(filled & rows), {at_most}))))"""
    )
