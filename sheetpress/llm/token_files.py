"""Write and read a corpus as Huffman-coded token ids.

A dataset directory contains ``shards``, a set of self-describing files, and ``index``, a Parquet
table with one row per shard. The index is written last, so only complete datasets can be read.

Shard layout (little-endian, sizes in bytes): the header; a code length per vocabulary id (1); one
array each of document ids (8), null flags (1) and token counts (8); the bit offset of each
block (8); the packed codes; and a CRC-32 of all preceding bytes (4).
"""

from __future__ import annotations

import json
import math
import string
import struct
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetpress import storage
from sheetpress.filesystems import FileStore
from sheetpress.llm.batches import (
    to_binary_array,
    map_texts,
    lengths_to_offsets,
    ragged_bytes,
    slice_batches,
)
from sheetpress.llm.huffman import HuffmanCode, compute_code_lengths
from sheetpress.llm.word_cache import WordCache
from sheetpress.llm.words import ENCODING_SLICE_BYTES, encode_by_words
from sheetpress.session import shuffle_partitions
from sheetpress.tasks import Batches

_MAGIC = b"HUF1"
# Magic bytes, vocabulary size, tokens per block and document count.
_HEADER_FORMAT = "<4sIII"
_INDEX_SCHEMA = (
    "file string, part int, n_documents bigint, n_tokens bigint, n_bytes bigint"
)
_BYTES_PER_CALL = 4_096


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    max_bits: int = 18,
    block_tokens: int = 512,
    shard_tokens: int = 2**22,
) -> None:
    """Tokenize each text in full, append ``eos_id``, and write in ascending ``doc_id`` order.

    All shards share one Huffman code, built from corpus-wide token counts, with codewords of at
    most ``max_bits``. A shard is closed after the document that brings it to ``shard_tokens``.

    Null and empty texts encode to just ``eos_id``, and special token strings are treated as plain
    text. Null ``doc_id`` values sort first. Rows with duplicate ids are all written, ordered by
    their encoded bytes. Empty input produces an empty index. Raises ``FileExistsError`` if ``path``
    already has an index.
    """
    spark = docs.sparkSession
    path = storage.qualify_path(spark, path)
    if storage.exists(spark, f"{path}/index"):
        raise FileExistsError(f"{path} already holds token files")
    encoder = TextEncoder(tokenizer_path, eos_id)
    texts_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    # Workers reuse broadcast values across tasks, which also preserves the word cache.
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    encoded_df = map_texts(
        texts_df,
        lambda texts: broadcast_encoder.value(texts),
        "ids binary",
        ["doc_id"],
        limit=ENCODING_SLICE_BYTES,
    )
    encoded_df = storage.stage_as_parquet(encoded_df, compression="zstd")
    counts = _count_token_ids(encoded_df, encoder.id_type, encoder.n_ids)
    code = HuffmanCode(compute_code_lengths(counts, max_bits))
    id_type = encoder.id_type

    def write_partition(batches: Batches) -> Batches:
        store = FileStore(f"{path}/shards")
        part_id = TaskContext.get().partitionId()
        for shard_id, rows in enumerate(
            _split_into_shards(batches, shard_tokens * id_type.itemsize)
        ):
            data, offsets = ragged_bytes(rows["ids"])
            ids = data.view(id_type)
            lengths = np.diff(offsets) // id_type.itemsize
            content = Shard.pack(code, rows["doc_id"], lengths, ids, block_tokens)
            store.write(name := f"{part_id:07d}-{shard_id:05d}.huff", content)
            row = [
                [name],
                pa.array([part_id], pa.int32()),
                [len(rows)],
                [len(ids)],
                [len(content)],
            ]
            yield pa.record_batch(
                row, ["file", "part", "n_documents", "n_tokens", "n_bytes"]
            )

    n_partitions = _choose_writer_count(
        counts.sum() / shard_tokens, shuffle_partitions(spark)
    )
    sorted_df = encoded_df.repartitionByRange(
        n_partitions, "doc_id"
    ).sortWithinPartitions("doc_id", "ids")
    shards_df = storage.stage_as_parquet(
        sorted_df.mapInArrow(write_partition, _INDEX_SCHEMA)
    )
    _with_start_offsets(shards_df, n_partitions).write.parquet(f"{path}/index")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. A missing or corrupt shard fails the job.
    """

    def decode_shard(shard: Shard, shard_start: int) -> dict:
        return {
            "doc_id": shard.doc_ids,
            "start": shard_start + shard.offsets[:-1],
            "n_tokens": np.diff(shard.offsets),
            "ids": to_binary_array(shard.ids(0, shard.offsets[-1]), shard.offsets),
        }

    return _read_shards(spark, path, "true", decode_shard)


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the global token range [``start``, ``end``), with the schema of ``read_token_files``.

    The first and last documents are clipped to the range, and an empty range returns no rows. Only
    overlapping shards are opened, and only overlapping blocks are decoded.
    """

    def decode_shard(shard: Shard, shard_start: int) -> dict:
        low = max(start - shard_start, 0)
        high = min(end - shard_start, shard.offsets[-1])
        offsets = shard.offsets.clip(low, high)
        rows = np.flatnonzero(np.diff(offsets))
        return {
            "doc_id": shard.doc_ids.take(rows),
            "start": shard_start + offsets[rows],
            "n_tokens": np.diff(offsets)[rows],
            "ids": to_binary_array(
                shard.ids(low, high), np.append(offsets[rows], high) - low
            ),
        }

    overlaps_range = f"greatest(start, {start:d}) < least(start + n_tokens, {end:d})"
    return _read_shards(spark, path, overlaps_range, decode_shard)


class Shard:
    """A shard file with its ``doc_ids``, their token ``offsets`` and random access to token ids."""

    def __init__(self, content: bytes) -> None:
        body = memoryview(content)[:-4]
        if content[:4] != _MAGIC or zlib.crc32(body) != int.from_bytes(
            content[-4:], "little"
        ):
            raise ValueError("the token file is damaged")
        _, vocab_size, self._block_tokens, n_documents = struct.unpack_from(
            _HEADER_FORMAT, body
        )
        self._unread = body[struct.calcsize(_HEADER_FORMAT) :]
        self._code = HuffmanCode(self._next_array("u1", vocab_size))
        doc_ids = self._next_array("<i8", n_documents).copy()
        self.doc_ids = pa.array(doc_ids, mask=self._next_array("?", n_documents))
        self.offsets = lengths_to_offsets(self._next_array("<i8", n_documents))
        self._checkpoints = self._next_array(
            "<u8", -(-self.offsets[-1] // self._block_tokens)
        )

    @staticmethod
    def pack(
        code: HuffmanCode,
        doc_ids: pa.Array,
        lengths: np.ndarray,
        ids: np.ndarray,
        block_tokens: int,
    ) -> bytes:
        """Serialise a shard from concatenated token ``ids`` and per-document ``lengths``."""
        packed, checkpoints = code.encode(ids, block_tokens)
        sections = (
            code.lengths,
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
            lengths.astype("<i8"),
            checkpoints.astype("<u8"),
        )
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, len(code.lengths), block_tokens, len(doc_ids)
        )
        body = b"".join([header, *(section.tobytes() for section in sections), packed])
        return body + zlib.crc32(body).to_bytes(4, "little")

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in [``start``, ``end``), decoding only the blocks that hold them."""
        first_block, offset = divmod(start, self._block_tokens)
        checkpoints = self._checkpoints[first_block : -(-end // self._block_tokens)]
        blocks = self._code.decode(self._unread, checkpoints, self._block_tokens)
        return blocks.ravel()[offset : offset + end - start].astype("<u4", copy=False)

    def _next_array(self, dtype: str, length: int) -> np.ndarray:
        values = np.frombuffer(self._unread, dtype, length)
        self._unread = self._unread[values.nbytes :]
        return values


class TextEncoder:
    """Encodes texts as packed token ids using a byte-level BPE file from ``tokenizers``."""

    def __init__(self, tokenizer_path: str, eos_id: int) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            any(config[step] for step in ("normalizer", "truncation", "padding"))
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer")
        vocabulary = config["model"]["vocab"]
        self._end_id = eos_id
        self.n_ids = max(eos_id, *vocabulary.values()) + 1
        self.id_type = np.dtype("<u2" if self.n_ids <= 2**16 else "<u4")
        # Byte-level token strings use one character per byte.
        self._token_bytes = np.zeros(self.n_ids, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._tokenizer: Tokenizer | None = None
        self._cache = WordCache(self._encode_words)

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        ids, offsets = encode_by_words(texts, _find_word_boundaries, self._cache)
        ids_with_eos = np.insert(ids, offsets[1:], self._end_id)
        return [to_binary_array(ids_with_eos, offsets + np.arange(len(offsets)))]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
        # To reduce per-input overhead, leave words joined where the tokenizer splits them anyway.
        data, offsets = ragged_bytes(words)
        is_split = np.ones(len(offsets), bool)
        before = data[offsets[1:-1] - 1]
        after = data[offsets[1:-1]]
        is_split[1:-1] = (
            (after != ord(" ")) | (before <= ord(" ")) | (before > ord("~"))
        )
        runs = pa.record_batch(
            {"text": to_binary_array(data, offsets[is_split]).cast(pa.string())}
        )
        id_chunks = [np.zeros(0, self.id_type)]
        for batch in slice_batches([runs], "text", limit=_BYTES_PER_CALL):
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch["text"].to_pylist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_chunks.append(np.array(encoding.ids, self.id_type))
        ids = np.concatenate(id_chunks)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)


def _read_shards(
    spark: SparkSession,
    path: str,
    predicate: str,
    decode_shard: Callable[[Shard, int], dict],
) -> DataFrame:
    """Read shards matching ``predicate``, passing each and its start offset to ``decode_shard``."""
    path = storage.qualify_path(spark, path)

    def read_partition(batches: Batches) -> Batches:
        store = FileStore(f"{path}/shards")
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if (content := store.read(entry["file"])) is None:
                raise FileNotFoundError(f"{path} lacks the shard {entry['file']}")
            yield from slice_batches(
                [pa.record_batch(decode_shard(Shard(content), entry["start"]))], "ids"
            )

    index_df = spark.read.parquet(f"{path}/index").filter(predicate)
    return index_df.repartition(shuffle_partitions(spark), "file").mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Find boundaries where the byte-level regex always splits and the two sides are independent.

    These occur before a space or line feed with a visible ASCII neighbour, between a line feed
    and a visible character, and between a letter and a punctuation mark.
    """
    raw = data.tobytes()
    letter, punct, digit = (
        np.frombuffer(
            raw.translate(bytes(chr(code) in charset for code in range(256))), bool
        )
        for charset in (string.ascii_letters, string.punctuation, string.digits)
    )
    visible = np.append(letter | punct | digit, False)
    line_feed = data == ord("\n")
    before_whitespace = (line_feed | (data == ord(" ")))[1:] & (
        visible[:-2] | visible[2:]
    )
    return before_whitespace | line_feed[:-1] & visible[1:-1] | letter[:-1] & punct[1:]


def _count_token_ids(
    encoded_df: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count the occurrences of each token id. Each task pre-aggregates to one row per id seen."""

    def count_partition(batches: Batches) -> Batches:
        local_counts = np.zeros(vocab_size, np.int64)
        for batch in slice_batches(batches, "ids"):
            local_counts += np.bincount(
                ragged_bytes(batch["ids"])[0].view(id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(local_counts), "n": local_counts[local_counts > 0]}
        )

    partial_counts_df = encoded_df.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _choose_writer_count(n_shards: float, default_count: int) -> int:
    """Return the default task count, clamped so each task writes about 0.25 to 32 shards."""
    return max(min(default_count, math.ceil(4 * n_shards)), math.ceil(n_shards / 32), 1)


def _split_into_shards(batches: Batches, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Group consecutive rows into shards, closing each once its ids reach ``shard_bytes``."""
    buffer, remaining_bytes = [], shard_bytes
    for batch in batches:
        while len(batch):
            end_offsets = ragged_bytes(batch["ids"])[1][1:]
            n_rows = min(np.searchsorted(end_offsets, remaining_bytes) + 1, len(batch))
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_bytes = remaining_bytes - end_offsets[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining_bytes = [], shard_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def _with_start_offsets(shards_df: DataFrame, n_partitions: int) -> DataFrame:
    """Add ``start``, each shard's global token offset. Collects only one total per partition."""
    totals = dict(shards_df.groupBy("part").sum("n_tokens").collect())
    offsets = lengths_to_offsets(
        [totals.get(part_id, 0) for part_id in range(n_partitions)]
    )
    base_offsets = pa.table(
        {"part": np.arange(n_partitions, dtype=np.int32), "base": offsets[:-1]}
    )
    running_total = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("file"))
    return (
        shards_df.join(
            F.broadcast(shards_df.sparkSession.createDataFrame(base_offsets)), "part"
        )
        .withColumn("start", F.col("base") + running_total - F.col("n_tokens"))
        .drop("part", "base")
    )
