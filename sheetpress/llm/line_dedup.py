"""Deduplicate passages across a corpus using sliding windows of lines.

Uses only native Spark expressions. Duplicate detection shuffles only hashes and positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetpress.functions.binding import let_sql
from sheetpress.llm.batches import get_passthrough_columns, named
from sheetpress.operators.skew import SALT_COLUMN, with_salt

_RESULT_COLUMNS = ("text", "n_lines", "n_removed", "removed")
_LINES = r"split(text, '\n')"


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = 3, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, deduplicated ``text``, ``n_lines``, ``n_removed`` and merged
    ``removed`` spans for each row. Each span has a zero-based ``first_line`` and ``last_line``.

    Lines are split on line feeds and trimmed, and windows are compared by 128-bit hash. The first
    occurrence by ``doc_id`` and position is kept, and every line covered by a later occurrence is
    removed, including within the same document. Windows containing only blank lines are ignored.

    Texts shorter than one window are unchanged; null texts stay null and have no lines. If every
    line is removed, the text becomes empty. Null ids sort last, and different texts with the same
    id are ordered by hash. Rows with the same id and text are treated as one document, and each
    receives the same result.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    passthrough_cols = get_passthrough_columns(keep, _RESULT_COLUMNS)
    texts_df = docs.select(
        F.expr(
            "struct(doc_id IS NULL, nvl(bigint(doc_id), 0), xxhash64(text)) AS document"
        ),
        F.col("text").cast("string").alias("text"),
        *[named(name).alias(f"kept_{i}") for i, name in enumerate(passthrough_cols)],
    )
    spans_df = (
        _find_duplicate_windows(_hash_line_windows(texts_df, window_lines))
        .groupBy("document")
        .agg(
            F.expr(
                _merge_spans_sql("sort_array(collect_set(line))", window_lines)
            ).alias("removed")
        )
    )
    n_removed = (
        "aggregate(removed, 0L, (n, span) -> n + span.last_line - span.first_line + 1)"
    )
    return texts_df.join(spans_df, "document", "left").select(
        *[F.col(f"kept_{i}").alias(name) for i, name in enumerate(passthrough_cols)],
        F.expr(f"if(removed IS NULL, text, {_remaining_text_sql()}) AS text"),
        F.expr(f"bigint(nvl(array_size({_LINES}), 0)) AS n_lines"),
        F.expr(f"nvl({n_removed}, 0) AS n_removed"),
        F.expr("nvl(removed, array()) AS removed"),
    )


def _hash_line_windows(texts_df: DataFrame, width: int) -> DataFrame:
    """Return one row per window with its ``document``, starting ``line`` and two 64-bit hashes."""
    n_windows = f"greatest(size(lines) - {width - 1}, 0)"
    shifted = ", ".join(f"slice(lines, {i + 1}, {n_windows})" for i in range(width))
    trimmed = ", ".join(rf"btrim(members.`{i}`, ' \t\r')" for i in range(width))
    return (
        texts_df.selectExpr("document", f"{_LINES} AS lines")
        .selectExpr("document", f"posexplode(arrays_zip({shifted})) AS (line, members)")
        .selectExpr("document", "line", rf"concat_ws('\n', {trimmed}) AS passage")
        .filter(f"octet_length(passage) >= {width}")
        .selectExpr(
            "document",
            "line",
            "xxhash64(passage) AS high",
            "xxhash64(1, passage) AS low",
        )
    )


def _find_duplicate_windows(windows_df: DataFrame) -> DataFrame:
    """Return every occurrence of each window except the first.

    Deduplicates within salted groups first to limit skew: for a very common passage, only the
    earliest row of each group is shuffled to the task that makes the global comparison.
    """

    def flag_duplicates(df: DataFrame, *extra_keys: str) -> DataFrame:
        first_position = F.min(position).over(
            Window.partitionBy("high", "low", *extra_keys)
        )
        return df.withColumn("is_later", position > first_position)

    position = F.struct("document", "line")
    salted_df = flag_duplicates(with_salt(windows_df, position), SALT_COLUMN)
    global_df = flag_duplicates(salted_df.filter("NOT is_later"))
    return (
        salted_df.unionByName(global_df).filter("is_later").select("document", "line")
    )


def _merge_spans_sql(starts: str, width: int) -> str:
    """Build SQL to merge overlapping or adjacent windows at the sorted ``starts`` into spans."""
    first_starts = (
        f"filter(starts, (s, i) -> nvl(s > get(starts, i - 1) + {width}, true))"
    )
    last_starts = (
        f"filter(starts, (s, i) -> nvl(get(starts, i + 1) > s + {width}, true))"
    )
    span = f"named_struct('first_line', a, 'last_line', b + {width - 1})"
    return let_sql(
        f"zip_with({first_starts}, {last_starts}, (a, b) -> {span})", starts=starts
    )


def _remaining_text_sql() -> str:
    """Build SQL to reassemble the text from the lines outside the ``removed`` spans."""
    segments = """zip_with(
        array_prepend(removed.last_line, -1), array_append(removed.first_line, size(lines)),
        (cut, resume) -> slice(lines, cut + 2, resume - cut - 1))"""
    return let_sql(rf"array_join(flatten({segments}), '\n')", lines=_LINES)
