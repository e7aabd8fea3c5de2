"""Apply per-file Python functions to Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keep output batches small because a single row can hold an entire document.
_RESULTS_PER_BATCH = 64

# Session settings for steps whose rows are entire files or documents. By default Spark sends a
# Python worker 10,000 rows per batch, and each of a task's workers buffers several batches.
DOCUMENT_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(1024**2)}

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Step:
    """A Python function that maps the ``arguments`` columns to those in the DDL schema ``adds``.

    The function is called per input row and returns one tuple per output row. Other columns pass
    through, as do the arguments listed in ``keeps``. Spark adds the ``computed`` columns first.

    With ``per_run``, it is called once per group of consecutive rows with equal passthrough values.
    It receives a lazy iterator over the group's arguments and returns a single tuple.
    """

    function: Callable
    arguments: Sequence[str]
    adds: str
    keeps: Sequence[str] = ()
    computed: Mapping[str, Column] = field(default_factory=dict)
    per_run: bool = False


def run_steps(df: DataFrame, *steps: Step) -> DataFrame:
    """Apply steps in order, in one Python worker per task. Stateless and requires no shuffle."""
    computed_columns = {
        name: value for step in steps for name, value in step.computed.items()
    }
    df = df.withColumns(computed_columns)
    schema, transforms = df.schema, []
    for step in steps:
        dropped_columns = set(step.arguments) - set(step.keeps)
        passthrough_schema = StructType(
            [column for column in schema if column.name not in dropped_columns]
        )
        added_schema = StructType.fromDDL(step.adds)
        apply_step = partial(
            _apply_per_group if step.per_run else _apply_per_row,
            step.function,
            step.arguments,
        )
        transforms.append(
            partial(apply_step, passthrough_schema.names, to_arrow_schema(added_schema))
        )
        schema = StructType(passthrough_schema.fields + added_schema.fields)

    def apply_transforms(batches: Batches) -> Batches:
        for transform in transforms:
            batches = transform(batches)
        return batches

    return df.mapInArrow(apply_transforms, schema)


def _apply_per_row(
    function: Callable,
    arguments: list[str],
    passed: list[str],
    added: pa.Schema,
    batches: Batches,
) -> Batches:
    for batch in batches:
        results = (
            (index, result)
            for index, values in enumerate(_to_python_rows(batch, arguments))
            for result in function(*values)
        )
        for chunk in batched(results, _RESULTS_PER_BATCH):
            indices, rows = zip(*chunk)
            columns = [batch[name].take(list(indices)) for name in passed]
            yield pa.record_batch(
                columns + _to_arrow_columns(rows, added), passed + added.names
            )


def _apply_per_group(
    function: Callable,
    arguments: list[str],
    passed: list[str],
    added: pa.Schema,
    batches: Batches,
) -> Batches:
    keyed_rows = (
        row
        for batch in batches
        for row in zip(
            zip(*batch.select(passed).columns), _to_python_rows(batch, arguments)
        )
    )
    groups = groupby(keyed_rows, itemgetter(0))
    results = ((key, function(values for _, values in group)) for key, group in groups)
    for chunk in batched(results, _RESULTS_PER_BATCH):
        keys, rows = zip(*chunk)
        columns = [pa.array(scalars) for scalars in zip(*keys)]
        yield pa.record_batch(
            columns + _to_arrow_columns(rows, added), passed + added.names
        )


def _to_python_rows(
    batch: pa.RecordBatch, column_names: Sequence[str]
) -> Iterator[list]:
    return (
        [scalar.as_py() for scalar in row]
        for row in zip(*batch.select(column_names).columns)
    )


def _to_arrow_columns(rows: Iterable[tuple], schema: pa.Schema) -> list[pa.Array]:
    return [
        pa.array(values, data_type)
        for values, data_type in zip(zip(*rows), schema.types)
    ]
