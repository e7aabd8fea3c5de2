"""Word shingle sets and prefix filtering for set similarity joins.

Given a global ordering of shingles, two sets with similarity at least t share a shingle within the
first 1 - t of each set (Chaudhuri et al., 2006). Any ordering gives exact results, but putting rare
shingles first produces the fewest false candidate pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sheetpress.llm.batches import map_texts, slice_batches, sanitize_text
from sheetpress.llm.counting import select_most_frequent
from sheetpress.llm.words import WHITE_SPACE, find_sorted, hash_ngrams, split_words
from sheetpress.storage import stage_as_parquet
from sheetpress.tasks import Batches

MAX_COMMON_SHINGLES = 2**19
# A shingle's frequency level is log2 of its count. Shingles at or above this level are hot keys.
_HOT_LEVEL = 6

# The top four bits of a shingle's hash encode its length in three-byte steps (higher is shorter).
_LENGTH_BITS, _LENGTH_STEP = 4, 3


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased, and a text with fewer words forms a single shingle. Long shingles
    sort first because long words are rare and seldom co-occur by chance.
    """
    words = split_words(pc.ascii_lower(texts), WHITE_SPACE)
    hashes = words.hashes()
    ends = np.cumsum(
        np.append(0, pc.binary_length(words.distinct).to_numpy()[words.index])
    )
    length_rank = np.maximum(
        2**_LENGTH_BITS - 1 - (ends[width:] - ends[:-width]) // _LENGTH_STEP, 0
    )
    shingles = hash_ngrams(hashes, width) >> np.uint64(_LENGTH_BITS)
    shingles |= length_rank.astype(np.uint64) << np.uint64(64 - _LENGTH_BITS)
    for start, end in zip(words.offsets.tolist(), words.offsets[1:].tolist()):
        if end - start < width:
            yield hash_ngrams(hashes[start:end], max(end - start, 1))
        else:
            doc_shingles = np.sort(shingles[start : end - width + 1])
            yield doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]


def build_set_profiles(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each row's ``doc_id``, shingle set ``size`` and ``digest``, and blocking keys.

    The keys are the prefix of the ordered set, split into ``rare_keys`` and ``hot_keys``.
    ``typical`` is their mean frequency level, which is highest for the original text in a cluster
    of near-duplicates.
    """
    broadcast_levels = docs.sparkSession.sparkContext.broadcast(
        _find_frequent_shingles(docs, width)
    )

    def build_profile(shingles: np.ndarray) -> tuple:
        frequent_shingles, levels = broadcast_levels.value
        level = levels[find_sorted(frequent_shingles, shingles)]
        n_keys = len(shingles) - math.ceil(threshold * len(shingles)) + 1
        prefix = np.argsort(level, kind="stable")[:n_keys]
        mean_level = int(level[prefix].sum()) / n_keys
        keys = shingles[prefix].view(np.int64)
        n_rare = np.count_nonzero(level[prefix] < _HOT_LEVEL)
        digest = xxh3_128_digest(shingles)
        return len(shingles), digest, mean_level, n_rare, keys[:n_rare], keys[n_rare:]

    def profile_batch(texts: pa.Array) -> list:
        return list(zip(*map(build_profile, iter_shingle_sets(texts, width))))

    added_schema = """size int, digest binary, typical float, n_rare_keys int, rare_keys array<bigint>,
        hot_keys array<bigint>"""
    return map_texts(docs, profile_batch, added_schema, ["doc_id"])


def _find_frequent_shingles(
    docs: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles repeated most within batches, sorted by hash, and their log2 counts.

    The levels array ends with an extra zero, the default for all other shingles.
    """

    def count_repeated_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", limit=2**24):
            chunks = (
                iter_shingle_sets(rows["text"], width)
                for rows in slice_batches([batch], "text")
            )
            shingles = np.concatenate(
                [doc_shingles for chunk in chunks for doc_shingles in chunk]
            )
            shingles.sort()
            repeated, n = np.unique(
                shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
            )
            yield pa.record_batch({"shingle": repeated.view(np.int64), "n": n + 1})

    counts_df = stage_as_parquet(
        docs.select(sanitize_text().alias("text"))
        .mapInArrow(count_repeated_shingles, "shingle bigint, n bigint")
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    top_k = select_most_frequent(counts_df, MAX_COMMON_SHINGLES).toArrow()
    shingles = top_k["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], np.log2(np.append(top_k["n"].to_numpy()[order], 1)).astype(
        np.uint8
    )
