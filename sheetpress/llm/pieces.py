"""Encode text to SentencePiece token ids and decode it back. Neither operation shuffles."""

from __future__ import annotations

from array import array
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpress.llm.batches import (
    get_passthrough_columns,
    map_texts,
    named,
    lengths_to_offsets,
    release_freed_memory,
    take_rows,
)
from sheetpress.llm.piece_model import CONTROL, NORMAL, SPACE_MARK, UNKNOWN, PieceModel
from sheetpress.llm.transducer import TEXT_START, Transducer
from sheetpress.llm.word_cache import WordCache
from sheetpress.llm.words import encode_by_words

_UNKNOWN_SURFACE = " ⁇ "
_WORDS_PER_BATCH = 50_000
# The word cache persists across slices, so larger slices would only use more memory.
_SLICE_BYTES = 2**22
_CONTINUATION_BYTES = slice(0x80, 0xC0)

# Each invalid UTF-8 byte decodes to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode_pieces(
    docs: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each row, returning the ``keep`` columns, ``ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text, which holds unless normalisation
    changed it (e.g. a literal ``▁``). Null and empty texts produce no ids, and long texts are
    not truncated. The leftmost merge wins on tied scores. Duplicate rows are each encoded.
    """
    # Workers reuse broadcast values across tasks, which also preserves the word cache.
    broadcast_codec = docs.sparkSession.sparkContext.broadcast(
        PieceCodec(PieceModel.load(model_path))
    )

    def encode_batch(texts: pa.Array) -> list:
        codec = broadcast_codec.value
        ids = codec.encode(texts)
        release_freed_memory()
        round_trip = [
            codec.decode(row.values) == text.as_py() for row, text in zip(ids, texts)
        ]
        return [ids, pc.list_value_length(ids), round_trip]

    added_schema = "ids array<int>, n_tokens bigint, round_trip boolean"
    return map_texts(docs, encode_batch, added_schema, keep, limit=_SLICE_BYTES)


def decode_pieces(
    df: DataFrame, model_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids``, returning the ``keep`` columns and ``text``.

    Null and empty lists decode to an empty string. Control ids produce no output, and null or
    out-of-vocabulary ids decode as the unknown piece.
    """
    codec = PieceCodec(PieceModel.load(model_path))

    def decode(id_lists: pa.Array) -> pa.Array:
        texts = [codec.decode(row.values) if row.is_valid else "" for row in id_lists]
        return pa.array(texts, pa.string())

    text = F.arrow_udf(decode, "string")(F.col("ids").cast("array<int>"))
    return df.select(
        *map(named, get_passthrough_columns(keep, ["text"])), text.alias("text")
    )


class PieceCodec:
    """Encoder and decoder for one model. Each worker compiles the transducer on first encode."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._cache = WordCache(_WordEncoder(model))
        special_surfaces = {CONTROL: "", UNKNOWN: _UNKNOWN_SURFACE}
        surfaces = [
            special_surfaces.get(kind, piece.replace(SPACE_MARK, " ")).encode()
            for piece, kind in zip(model.spellings, model.kinds)
        ]
        for byte_value, piece_id in model.byte_ids().items():
            surfaces[piece_id] = bytes([byte_value])
        self._surfaces = np.array(surfaces, object)
        self._is_control = np.array(model.kinds) == CONTROL
        self._cuts = _build_split_table(model).ravel()
        self._unknown = model.kinds.index(UNKNOWN)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        ids, offsets = encode_by_words(
            self._announced(texts), self._may_cut, self._cache
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, ids: pa.Array) -> str:
        """Decode one list of token ids to text."""
        pieces = ids.fill_null(self._unknown).to_numpy()
        pieces = np.where(
            (pieces >= 0) & (pieces < len(self._surfaces)), pieces, self._unknown
        )
        # Control ids produce no output, but bytes on either side must not merge into one character.
        runs = np.split(
            self._surfaces[pieces], np.flatnonzero(self._is_control[pieces])
        )
        text = "".join(_decode_utf8(b"".join(run.tolist())) for run in runs)
        return text[self._n_added_spaces(pieces) :]

    def _announced(self, texts: pa.Array) -> pa.Array:
        """Build the transducer input: apply the character map and prepend ``TEXT_START``."""
        model, prefix = self._model, TEXT_START
        mapped = model.character_map.rewrite(texts) if model.character_map else texts
        if model.squeeze_spaces:
            # In this mode the normaliser also treats trailing literal space marks as spaces.
            mapped = pc.utf8_rtrim(mapped, " " + SPACE_MARK)
        elif model.character_map and model.dummy_prefix:
            # Keep the dummy prefix for texts that are empty only after character mapping.
            became_empty = pc.and_(pc.not_equal(texts, ""), pc.equal(mapped, ""))
            prefix = pc.if_else(became_empty, SPACE_MARK.encode(), TEXT_START)
        return pc.binary_join_element_wise(prefix, mapped.cast(pa.binary()), b"")

    def _n_added_spaces(self, pieces: np.ndarray) -> int:
        """Count the leading decoded spaces that cannot have come from the original text."""
        model, n_spaces = self._model, 0
        for piece_id in (
            piece_id for piece_id in pieces if model.kinds[piece_id] != CONTROL
        ):
            n_spaces += model.spellings[piece_id].startswith(SPACE_MARK)
            if model.spellings[piece_id] != SPACE_MARK:
                break
        return (
            n_spaces if model.squeeze_spaces else min(n_spaces, int(model.dummy_prefix))
        )

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        return self._cuts.take(data[:-1].astype(np.uint16) << 8 | data[1:])


class _WordEncoder:
    """Encodes distinct words to token ids.

    Holds no reference to its codec. Without a reference cycle, a codec and its cache are freed as
    soon as the worker releases it.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._transducer: Transducer | None = None

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        self._transducer = self._transducer or Transducer(self._model)
        order = pc.sort_indices(words).to_numpy()
        ids, lengths = array("i"), array("i")
        for start in range(0, len(order), _WORDS_PER_BATCH):
            batch = words.take(order[start : start + _WORDS_PER_BATCH])
            for path in self._transducer.shortest_paths(
                batch.to_numpy(zero_copy_only=False)
            ):
                ids.extend(path)
                lengths.append(len(path))
        return take_rows(
            np.asarray(ids), lengths_to_offsets(lengths), np.argsort(order)
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return data.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _build_split_table(model: PieceModel) -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that are safe to split.

    A split is safe if every transducer path passes through the root there, which holds at character
    boundaries unless a piece contains the byte pair. Splits after a space are excluded because the
    normaliser may still have a space mark pending.
    """
    table = np.ones((256, 256), bool)
    table[:, _CONTINUATION_BYTES] = False
    table[[ord(" "), SPACE_MARK.encode()[-1], *TEXT_START]] = False
    for piece, kind in zip(model.spellings, model.kinds):
        if kind == NORMAL:
            for pair in pairwise(piece.encode()):
                table[pair] = False
    return table
