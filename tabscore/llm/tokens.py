"""Tokenize documents and split their token ids into pieces.

Most words in a corpus repeat, and a byte-level tokenizer never merges across the start of a word.
Each task therefore splits its texts into chunks at those boundaries, tokenizes each distinct chunk
once and caches the ids. Other tokenizers encode whole texts. Both paths produce the same ids.
"""

from __future__ import annotations

import json
import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tabscore.cluster import spread
from tabscore.functions.runs import sizes_to_offsets, concat_ranges
from tabscore.llm.arrays import get_utf8_buffers, rebatch_by_text_size
from tabscore.llm.expressions import null_to_empty
from tabscore.operators.batches import Batches, map_batches

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_BYTES = 4
PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"

_BLOCK_BYTES = 4 << 20
_CACHE_BYTES = 16 << 20

# Bytes that cannot start a UTF-8 whitespace character.
_IS_NON_SPACE_START = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class ChunkEncoder:
    """Tokenizer wrapper with a bounded cache of token ids per chunk."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._is_byte_level = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.large_string())
        self._ids, self._offsets = np.zeros(0, "<u4"), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._is_byte_level:
            return self._tokenize(texts.to_pylist(), is_pretokenized=False)
        data, offsets = get_utf8_buffers(texts)
        boundaries = _find_chunk_boundaries(data, offsets)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        ).dictionary_encode()
        cache_indices = self._entries(chunks.dictionary)
        codes = chunks.indices.to_numpy()
        starts = self._offsets[cache_indices][codes]
        sizes = np.diff(self._offsets)[cache_indices][codes]
        return (
            self._ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(boundaries, offsets)],
        )

    def _entries(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct chunk, tokenizing and caching any misses."""
        if self._chunks.nbytes > _CACHE_BYTES:
            self._forget()
        matches = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))

        ids, _ = self._tokenize(
            list(batched(misses.to_pylist(), 256)), is_pretokenized=True
        )
        # Tokenization is lossless, so cumulative byte lengths locate the end of each chunk.
        ends = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), get_utf8_buffers(misses)[1][1:]
        )
        self._offsets = np.concatenate([self._offsets, len(self._ids) + ends])
        self._ids = np.concatenate([self._ids, ids])
        self._chunks = pa.concat_arrays([self._chunks, misses])
        return cache_indices

    def _tokenize(
        self, inputs: list, is_pretokenized: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encode([item], is_pretokenized, add_special_tokens=False)[0].ids
            for item in inputs
        ]
        return np.fromiter(chain.from_iterable(id_lists), "<u4"), sizes_to_offsets(
            list(map(len, id_lists))
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a lossless BPE with the standard byte-level pre-tokenizer and no normalization."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and "merges" in model
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(model.get(option) for option in unsupported_options)
        and all(token["special"] for token in config.get("added_tokens", []))
    )


def _find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find boundaries between texts and before a word's leading space or trailing period/comma."""
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[_IS_NON_SPACE_START[data[spaces + 1]]]] = True
    is_boundary[offsets - 1] = False
    punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punctuation[_IS_LETTER[data[punctuation - 1]]]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def tokenize_into_pieces(
    documents: DataFrame,
    window: int = 2048,
    tokenizer_path: str | None = None,
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows, append ``eos_id``, and split every ``window`` tokens.

    Each piece has ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian 32-bit integers). ``tokenizer_path`` defaults to the byte-level tokenizer
    in ``TOKENIZER_DIR`` and is only read on the driver. Special token strings are treated as plain
    text. A null or empty text yields only ``eos_id``. Duplicate rows and rows with a null id are
    processed normally, and other columns are ignored.
    """
    path = tokenizer_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(path).read_text("utf-8")
    )

    def tokenize_partition(batches: Batches) -> Batches:
        encoder = None
        for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
            encoder = encoder or ChunkEncoder(tokenizer_broadcast.value)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            yield _pieces(batch["doc_id"], ids, np.diff(offsets) + 1, window)

    texts = documents.select(col("doc_id").cast("long"), null_to_empty("text"))
    return map_batches(spread(texts), tokenize_partition, PIECE_SCHEMA)


def _pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, window: int
) -> pa.RecordBatch:
    n_pieces = -(-doc_lengths // window)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    starts = concat_ranges(np.zeros_like(doc_lengths), n_pieces) * window
    lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
    buffers = [
        None,
        pa.py_buffer(sizes_to_offsets(lengths) * ID_BYTES),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
