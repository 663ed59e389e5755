"""Vectorized tokenization of text batches in roughly 1 MiB chunks, avoiding a Python object per word."""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from blockreach.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN,
    sizes_to_bounds,
    sliding_uint64_view,
    run_bounds,
    mix64,
)

CHUNK_BYTES = 1 << 20

_PADDING = b" " * 8
_LONG_WORD_BYTES = 32


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to the 1-based index of its first matching pattern, or 0 for delimiters."""

    def classify_byte(byte: int) -> int:
        return next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )

    return bytes(map(classify_byte, range(256)))


NON_SPACE = build_byte_classes(rb"\S")
ALPHANUMERIC = build_byte_classes(rb"[0-9A-Za-z\x80-\xff]")


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges of ``data``. Text ``i`` has the word indices ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word."""
        uint64_view = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts
        prefixes = uint64_view[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(prefixes ^ (lengths.astype(np.uint64) * GOLDEN))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            next_bytes = (
                uint64_view[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_bytes)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def text_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to ``bytes`` objects, replacing nulls with empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode non-null, valid UTF-8 texts into a flat array of code points and per-text offsets."""
    points = np.frombuffer(
        b"".join(text_bytes(texts)).decode().encode("utf-32-le"), np.uint32
    )
    return points, sizes_to_bounds(pc.utf8_length(texts).to_numpy())


def character_bytes(texts: pa.Array) -> np.ndarray:
    """Return each character's last byte in non-null, valid UTF-8 texts, plus seven zeros to pad the final lanes."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [texts.offset, texts.offset + len(texts)]
    ]
    signed_bytes = np.concatenate(
        [np.frombuffer(data, np.int8)[start:end], np.zeros(8, np.int8)]
    )
    # UTF-8 continuation bytes are below -64 when read as int8.
    return signed_bytes[:-1][signed_bytes[1:] >= -64].view(np.uint8)


def split_words(texts: pa.Array, byte_classes: bytes, lower: bool = True) -> Words:
    """Tokenize texts into runs of same-class bytes (see ``build_byte_classes``), lowercasing ASCII by default."""
    data = b" ".join([b"", *text_bytes(texts), _PADDING])
    class_ids = np.frombuffer(data.translate(byte_classes), np.uint8)
    run_starts = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
    word_runs = np.flatnonzero(class_ids[run_starts])
    starts = run_starts[word_runs]
    text_starts = sizes_to_bounds(byte_lengths(texts) + 1) + 1
    bounds = np.searchsorted(starts, text_starts)
    return Words(
        data.lower() if lower else data,
        starts,
        run_starts[word_runs + 1],
        bounds,
        text_starts[:-1],
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices covering about ``chunk_bytes`` of text each, to bound a task's memory usage."""
    for start, end in pairwise(
        run_bounds(sizes_to_bounds(byte_lengths(texts))[:-1] // chunk_bytes).tolist()
    ):
        yield slice(start, end)


def batch_chunks(
    batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a partition's record batches into chunks by applying ``chunk_slices`` to a text column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in chunk_slices(batch[column], chunk_bytes)
        )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column in chunks."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in chunk_slices(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)
