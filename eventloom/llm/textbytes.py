"""Whole-column text work on UTF-8 bytes in NumPy, for use inside Spark tasks.

A column of texts is one byte buffer with an offset per row.  Hashing every
word or window of a batch is then a handful of array operations instead of a
Python loop per row.  Batches are cut into slices of about ``SLICE_BYTES`` so
that working memory follows the slice, or the longest single text if that is
longer, and never the partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard

SLICE_BYTES = 1 << 19
SLICE_ROWS = 8192

# Space and the control characters 9 to 13 separate words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20250101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yields ``(first_row, last_row, data, offsets)``; a null text counts as empty."""
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, raw_offsets, raw = texts.buffers()
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(raw_offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
        end = min(max(end, at + 1), at + SLICE_ROWS, n)
        yield at, end, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    n = 1 << bits
    up, down = np.full(n, _MULTIPLIER, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return sums, down


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, equal for equal spans wherever they stand."""
    sums, down = _prefix_sums(data)
    return mix((sums[ends] - sums[starts]) * down[starts])


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` bytes that start at each position."""
    out = np.empty(max(0, len(data) - length + 1), np.uint64)
    for at in range(0, len(out), SLICE_BYTES):
        sums, down = _prefix_sums(data[at:at + SLICE_BYTES + length - 1])
        out[at:at + SLICE_BYTES] = mix((sums[length:] - sums[:-length]) * down[:len(sums) - length])
    return out


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` for ``counts[0]`` values, then the same for the next start."""
    total = int(counts.sum())
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(total)


def pieces(whole: bytes | list, sizes: np.ndarray) -> list:
    """``whole`` cut into parts of these sizes."""
    ends = np.cumsum(sizes).tolist()
    return [whole[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)] if ends else []


def pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes; bytes of equal weight stand together, which compresses sorted values well."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def unpack(packed: bytes, dtype: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).reshape(-1)


def binary_rows(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """One binary value for each stretch ``values[edges[i]:edges[i + 1]]``, without a copy."""
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(edges) - 1,
        [None, pa.py_buffer((edges * values.itemsize).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Buckets follow the order of the keys, so a sorted array splits into stretches."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def stretches(sorted_values: np.ndarray) -> np.ndarray:
    """Edges of the runs of equal values."""
    if not len(sorted_values):
        return np.zeros(1, np.int64)
    return np.r_[0, np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1, len(sorted_values)]


def bucket_rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"bucket": pa.int64(), "known": pa.bool_()}
    columns = list(zip(*rows, strict=True)) or [[] for _ in names]
    return pa.record_batch([pa.array(c, kinds.get(n, pa.binary())) for n, c in zip(names, columns, strict=True)], names)


def unpack_all(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *[unpack(x, dtype) for x in column.to_pylist()]])


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of its first word for each row (and the total).

    ``inside`` marks the bytes of words if they aren't all bytes but white space.
    """
    inside = ~IS_SPACE[data] if inside is None else inside
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[edges] |= inside[edges]
    before = edges[edges > 0] - 1
    finishes[before] |= inside[before]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, offsets)
