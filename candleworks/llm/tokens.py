"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from candleworks.llm.arrays import offsets
from candleworks.llm.columns import text_or_empty
from candleworks.llm.tasks import Batches, map_batches, group_batches, split_batches

SEQUENCE_TOKENS = 2048
ID_BYTES = 4
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNKS_PER_LINE = 64
_CHUNKS_PER_CALL = 4096
_SPACE = ord(" ")
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def token_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize documents into one row per piece: ``doc_id``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    ``eos_token_id`` is appended to every document, so a null or empty text is one token long. Only
    documents longer than ``max_tokens`` are split: the first piece holds the remainder and the rest
    are full. ``ids`` holds little-endian unsigned 32-bit integers. Each row is treated as a separate
    document, regardless of its id.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and defaults to ``byte_bpe_50k.json`` in
    ``$TOKENIZER_DIR``. It is read on the driver and broadcast, so executors need no local copy.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    eos_bytes = struct.pack("<I", eos_token_id)

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = None
        # A batch group holds enough text that most of its words are duplicates.
        for batch_group in group_batches(split_batches(batches)):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            for batch, encoded in zip(
                batch_group, encoder.encode([batch["text"] for batch in batch_group])
            ):
                pieces = [
                    (doc_id, *piece)
                    for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded)
                    for piece in _split_into_pieces(ids + eos_bytes, max_tokens)
                ]
                yield pa.record_batch(list(zip(*pieces)), schema=_PIECES_SCHEMA)

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class Encoder:
    """Tokenizer wrapper that produces identical ids but tokenizes each distinct word only once per call.

    A byte-level tokenizer always starts a new token at a space followed by a visible character, so
    texts can be split into chunks there, and the chunks recombined, without changing any id. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._works_by_word = (
            isinstance(tokenizer.pre_tokenizer, ByteLevel)
            and tokenizer.pre_tokenizer.use_regex
            and not tokenizer.pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and not any(
                token.lstrip or token.rstrip or " " in token.content
                for token in added_tokens.values()
            )
        )
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        self._is_visible = np.arange(256) > _SPACE
        self._is_visible[
            [
                *_MULTIBYTE_SPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens.values()),
            ]
        ] = False

    def encode(self, text_arrays: Sequence[pa.Array]) -> Iterator[list[bytes]]:
        """Yield one list per array, holding each text's token ids as little-endian unsigned 32-bit integers."""
        if not self._works_by_word:
            for texts in text_arrays:
                yield [self._tokenize([text]).tobytes() for text in texts.to_pylist()]
            return
        chunks, first_chunk_indices = zip(*map(self._chunks, text_arrays))
        dict_encoded = pa.chunked_array(chunks).dictionary_encode().combine_chunks()
        batch_starts = range(0, len(dict_encoded.dictionary) + 1, _CHUNKS_PER_CALL)
        ids_by_chunk = pa.concat_arrays(
            [
                self._ids_of(dict_encoded.dictionary[i : i + _CHUNKS_PER_CALL])
                for i in batch_starts
            ]
        )
        for (start, stop), text_starts in zip(
            pairwise(offsets([*map(len, chunks)])), first_chunk_indices
        ):
            ids, byte_offsets = _flatten(
                ids_by_chunk.take(dict_encoded.indices[start:stop])
            )
            yield _to_binary_array(ids, byte_offsets[text_starts]).to_pylist()

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks, and return them with the index of each text's first chunk."""
        data, byte_offsets = _flatten(texts)
        is_boundary = self._fresh_starts(data)
        is_boundary[byte_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return _to_binary_array(data, chunk_offsets), np.searchsorted(
            chunk_offsets, byte_offsets
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids, joining chunks into lines to amortize the tokenizer's call overhead."""
        data, byte_offsets = _flatten(chunks)
        continues_line = self._fresh_starts(data)[byte_offsets] & (
            np.diff(byte_offsets, append=len(data)) > 1
        )
        continues_line[::_CHUNKS_PER_LINE] = False
        ids = self._tokenize(
            _to_binary_array(data, byte_offsets[~continues_line])
            .cast(pa.string())
            .to_pylist()
        )
        return _to_binary_array(
            ids,
            ID_BYTES * np.searchsorted(offsets(self._token_bytes[ids]), byte_offsets),
        )

    def _fresh_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of length ``len(data) + 1`` marking each space followed by a visible character."""
        space_positions = np.flatnonzero(data[:-1] == _SPACE)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_positions] = self._is_visible[data[space_positions + 1]]
        return is_boundary

    def _tokenize(self, texts: list[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
        )


def _flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values' concatenated bytes and their start offsets, followed by the final end offset."""
    values = values.cast(pa.binary())
    _, byte_offsets, data = values.buffers()
    byte_offsets = np.frombuffer(byte_offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[byte_offsets[0] : byte_offsets[-1]],
        byte_offsets - byte_offsets[0],
    )


def _to_binary_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Build a binary array of the bytes between consecutive offsets, without copying the data."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def _split_into_pieces(
    ids: bytes, max_tokens: int
) -> list[tuple[int, int, int, bytes]]:
    """Return the index, start, length and token ids of each piece of a document."""
    token_offsets = [0, *reversed(range(len(ids) // ID_BYTES, 0, -max_tokens))]
    return [
        (index, start, end - start, ids[ID_BYTES * start : ID_BYTES * end])
        for index, (start, end) in enumerate(pairwise(token_offsets))
    ]
