"""Joins that minimize shuffling of the large side or handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetpress.operators.skew import SALT_COLUMN, with_salt

# Maximum number of bitmap rows (two longs each), regardless of the number of keys.
_BITMAP_WORDS = 2**21
_MAX_LOOKUP_ROWS = 50_000


def bitmap_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` that may match ``keys_df`` on its columns, without shuffling ``df``.

    The keys are hashed into a broadcast bitmap of bounded size. There are no false negatives, but
    the false positive rate is about 1 in 14 for ten million keys, so an exact join must follow.
    """
    return _with_bitmap_match(df, keys_df).filter("_maybe").select(df.columns)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that have a match in ``keys_df``.

    Prefiltering keeps most unmatched rows out of the shuffle even if ``keys_df`` is too large to
    broadcast, which matters when rows contain entire files.
    """
    return (
        bitmap_prefilter(df, keys_df)
        .join(keys_df, keys_df.columns, "left_semi")
        .select(df.columns)
    )


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys_df``, shuffling only candidate matches.

    ``keys_df`` is broadcast if its row count is small enough. Otherwise ``df`` is scanned twice.
    """
    if _is_broadcastable(keys_df):
        return df.join(F.broadcast(keys_df), keys_df.columns, "left_anti").select(
            df.columns
        )
    flagged = _with_bitmap_match(df, keys_df)
    false_positives = flagged.filter("_maybe").join(
        keys_df, keys_df.columns, "left_anti"
    )
    return flagged.filter("NOT _maybe").unionByName(false_positives).select(df.columns)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``table`` with few rows per key.

    Rows are salted with a hash of ``salt_by``. Rows of ``table`` are replicated only for the salt
    values that occur with their key, so rare keys add no overhead.
    """
    salted = with_salt(df, salt_by)
    salted_keys = [*join_keys, SALT_COLUMN]
    replicated = salted.select(salted_keys).distinct().join(table, list(join_keys))
    return salted.join(replicated, salted_keys, how).drop(SALT_COLUMN)


def lookup_join(
    df: DataFrame, table: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table, such as settings, on a low-cardinality key prone to skew.

    The table is broadcast if its row count is small enough. Otherwise the join is salted.
    """
    if _is_broadcastable(table):
        return df.join(F.broadcast(table), key, how)
    return salted_join(df, table, [key], F.struct(df.columns), how)


def _is_broadcastable(table: DataFrame) -> bool:
    return table.offset(_MAX_LOOKUP_ROWS).isEmpty()


def _with_bitmap_match(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Add ``_maybe``, which is true if the row's key hashes to a bit set in the key bitmap."""
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word = f"pmod(shiftright({key_hash}, 6), {_BITMAP_WORDS}) AS _word"
    bit = f"int({key_hash} & 63)"
    bitmap = keys_df.groupBy(F.expr(word)).agg(
        F.expr(f"bit_or(shiftleft(1L, {bit})) AS _bits")
    )
    return (
        df.selectExpr("*", word)
        .join(F.broadcast(bitmap), "_word", "left")
        .selectExpr(*df.columns, f"getbit(_bits, {bit}) <=> 1 AS _maybe")
    )
