"""Tests that Huffman codes are optimal and canonical and that token files round-trip token IDs."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sheetpress.llm import queries
from sheetpress.llm.huffman import HuffmanCode, compute_code_lengths
from sheetpress.llm.token_files import (
    Shard,
    TextEncoder,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm.corpus import LONG_TEXTS, ODD_TEXTS, make_documents_df
from tests.support.tables import assert_rows_equal, read_stored_rows, collect_tuples


@pytest.fixture(scope="module")
def path():
    return queries.get_tokenizer_path(queries.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def plain_ids(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder(path):
    return TextEncoder(path, 2)


def reference_token_rows(rows, tokenize):
    start = 0
    for doc_id, text in rows:
        ids = tokenize(text)
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6), st.integers(3, 4))
def test_length_limited_prefix_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits).astype(int)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    decodable = candidates[(0.5**candidates).sum(axis=1) <= 1]

    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert lengths @ counts == (decodable @ counts).min()


def test_codes_are_ordered_by_length_then_id():
    packed, checkpoints = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8)).encode(
        np.array([1, 4, 0, 3]), 2
    )
    assert f"{int.from_bytes(packed):032b}" == ("0" + "10" + "110" + "111").ljust(
        32, "0"
    )
    assert checkpoints.tolist() == [0, 3]


@pytest.mark.parametrize("max_bits", [12, 24])
def test_blocks_decode_independently(max_bits):
    ids = np.minimum(np.random.default_rng(3).zipf(1.3, 64 * 1_000), 3_000)
    code = HuffmanCode(compute_code_lengths(np.bincount(ids) ** 2, max_bits))
    packed, checkpoints = code.encode(ids, 64)

    block_ids = [999, 0, 500, 128]
    assert code.lengths.max() == max_bits
    assert (code.decode(packed, checkpoints, 64).ravel() == ids).all()
    assert (
        code.decode(packed, checkpoints[block_ids], 64)
        == ids.reshape(-1, 64)[block_ids]
    ).all()


def test_rejects_infeasible_bit_limit_and_ids_without_a_code():
    with pytest.raises(ValueError, match="at most 2 bits"):
        compute_code_lengths(np.ones(5, int), 2)
    with pytest.raises(ValueError, match="no code"):
        HuffmanCode(np.array([1, 0, 1], np.uint8)).encode(np.array([1]), 8)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(" \n\t  \x1f'sa1.é😀", max_size=14), min_size=1, max_size=5))
@example(["a\n\n", "b", "\n\n\nc.'s"])
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    (encoded,) = encoder(pa.array(texts))
    actual = [
        np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded.to_pylist()
    ]
    assert actual == [plain_ids(text) for text in texts]


def test_round_trips_all_documents_in_order(spark, tmp_path, path, plain_ids):
    texts = ODD_TEXTS + LONG_TEXTS + [f"number {i} " * i for i in range(60)]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate(texts),
        (2**62, "far"),
    ]
    write_token_files(
        make_documents_df(spark, rows), str(tmp_path), path, 2, 12, 32, shard_tokens=500
    )
    expected = list(reference_token_rows(rows, plain_ids))
    assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)

    index = pq.read_table(tmp_path / "index").sort_by("file").to_pylist()
    shards = [
        Shard((tmp_path / "shards" / entry["file"]).read_bytes()) for entry in index
    ]
    stream = np.frombuffer(b"".join(row[-1] for row in expected), "<u4")
    assert len(shards) > 5
    for entry, shard in zip(index, shards):
        start = entry["n_tokens"] // 3
        end = entry["n_tokens"]
        assert (shard.ids(start, end) == stream[entry["start"] :][start:end]).all()
    with pytest.raises(FileExistsError):
        write_token_files(make_documents_df(spark, rows), str(tmp_path), path, 2)


def test_reads_token_ranges_across_shards(spark, tmp_path, path, plain_ids):
    rows = list(enumerate(ODD_TEXTS + [f"number {i} " * i for i in range(40)]))
    write_token_files(
        make_documents_df(spark, rows), str(tmp_path), path, 2, 12, 32, shard_tokens=200
    )

    for start, end in [
        (0, 1),
        (150, 777),
        (1_501, 1_503),
        (-5, 10**12),
        (9, 9),
        (10**6, 10**7),
    ]:
        expected = [
            (
                doc_id,
                low,
                high - low,
                ids[4 * (low - doc_start) : 4 * (high - doc_start)],
            )
            for doc_id, doc_start, n_tokens, ids in reference_token_rows(
                rows, plain_ids
            )
            if (low := max(start, doc_start)) < (high := min(end, doc_start + n_tokens))
        ]
        assert_rows_equal(read_token_range(spark, str(tmp_path), start, end), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "one id only"]
)
def test_corpora_without_text(spark, tmp_path, path, plain_ids, rows):
    write_token_files(make_documents_df(spark, rows), str(tmp_path), path, 2)
    assert_rows_equal(
        read_token_files(spark, str(tmp_path)), reference_token_rows(rows, plain_ids)
    )


def test_rejects_corrupt_shard():
    code = HuffmanCode(np.array([1, 1], np.uint8))
    content = bytearray(
        Shard.pack(code, pa.array([7]), np.array([3]), np.array([0, 1, 1]), 2)
    )
    # Flip one bit to simulate corruption.
    content[-8] ^= 0x80
    with pytest.raises(ValueError, match="damaged"):
        Shard(bytes(content))


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TextEncoder(queries.get_tokenizer_path("word_bpe_49k.json"), 2)


def test_job_matches_reference_tokenizer(spark, sample_dir, plain_ids):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_stored_rows(sample_dir, "documents")
    )
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in reference_token_rows(rows, plain_ids)
    ]
    assert (
        sorted(collect_tuples(queries.stored_token_ids(spark, sample_dir))) == expected
    )
