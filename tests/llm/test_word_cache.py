"""Tests that the word cache avoids re-encoding without changing results."""

import tracemalloc
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetpress.llm.batches import ragged_bytes
from sheetpress.llm.word_cache import WordCache


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("abc", max_size=3).map(str.encode), unique=True), max_size=8
    ),
    st.sampled_from([0, 60, 10**6]),
)
def test_results_are_independent_of_capacity(batches, max_bytes):
    cache = WordCache(ragged_bytes, max_bytes)
    for words in batches:
        ids, offsets = cache(pa.array(words, pa.binary()))
        assert [ids[start:end].tobytes() for start, end in pairwise(offsets)] == words


def test_evicts_rare_words_and_retains_common_words():
    encoded = []

    def encode(words):
        encoded.extend(words.to_pylist())
        return ragged_bytes(words)

    cache = WordCache(encode, max_bytes=100)
    for i in [*range(50), 0]:
        cache(pa.array([b"rare %d" % i, b"common"]))
    assert (encoded.count(b"common"), encoded.count(b"rare 0")) == (1, 2)


def test_lookup_does_not_build_hash_table_of_all_cached_words():
    cache = WordCache(ragged_bytes)
    words = pa.array([b"%d" % n for n in range(200_000)])
    cache(words)
    allocated_before = pa.default_memory_pool().total_bytes_allocated()
    ids, _ = cache(pa.array([b"199999", b"new", b"7"]))

    assert ids.tobytes() == b"199999new7"
    assert (
        pa.default_memory_pool().total_bytes_allocated() - allocated_before
        < 2 * words.nbytes
    )


def test_eviction_peak_memory_is_bounded():
    capacity = 2**22
    cache = WordCache(ragged_bytes, capacity)
    cache(pa.array([b"%0100d" % n for n in range(30_000)]))
    tracemalloc.start()
    try:
        cache(pa.array([b"%0100d" % n for n in range(30_000, 30_010)]))
        assert tracemalloc.get_traced_memory()[1] < 3 * capacity
    finally:
        tracemalloc.stop()
