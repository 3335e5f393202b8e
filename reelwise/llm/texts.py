"""Batches of texts stored as a single byte array, with vectorized word splitting and fingerprinting."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1 << 20


def byte_class(members: bytes) -> np.ndarray:
    """Return a 256-entry boolean lookup table marking the byte values in ``members``."""
    return np.isin(np.arange(256), list(members))


NOT_SPACE = ~byte_class(b" \t\n\v\f\r")
# ASCII letters and digits, plus all non-ASCII bytes.
ALPHANUMERIC = np.array([value > 127 or chr(value).isalnum() for value in range(256)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * 0xBF58476D1CE4E5B9
    bits = (bits ^ (bits >> 27)) * 0x94D049BB133111EB
    return (bits ^ (bits >> 31)).view(np.int64)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sums(values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Sum each segment of ``values``. Empty segments sum to 0."""
    non_empty = np.diff(bounds) > 0
    result = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    result[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return result


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Return the segments of ``values`` as an Arrow list array."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``limit``. An oversized row gets its own slice."""
    bounds, start = lengths_to_bounds(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, end)
        start = end


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each offset as a little-endian integer, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<i8", padded, strides=(1,))


def window_fingerprints(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` bytes by repeatedly doubling the hashed width."""
    current_width = min(width, 8)
    hashes = uint64_windows(data)[: max(len(data) - current_width + 1, 0)] << (
        64 - 8 * current_width
    )
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] + current_width) + hashes[step:]
        current_width = current_width + step
    return mix64(hashes)


def sliding_extreme(reduce_fn: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width = current_width + step
    return values


@dataclass(frozen=True)
class Spans:
    """Non-empty byte spans in a batch of texts. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return a 64-bit hash of each span's full contents."""
        lengths = self.ends - self.starts
        chunk_bounds = lengths_to_bounds((lengths + 7) >> 3)
        span_idx = segment_ids(chunk_bounds)
        offsets = (np.arange(len(span_idx)) - chunk_bounds[span_idx]) << 3
        n_remaining = lengths[span_idx] - offsets
        chunks = uint64_windows(self.data)[self.starts[span_idx] + offsets] << (
            np.maximum(8 - n_remaining, 0) << 3
        )
        prefix_sums = np.concatenate(
            [[0], np.cumsum(mix64(mix64(chunks) + n_remaining))]
        )
        return np.diff(prefix_sums[chunk_bounds])

    def texts(self, selection: np.ndarray) -> "Texts":
        """Return the selected spans as a new batch of texts."""
        lengths = self.ends[selection] - self.starts[selection]
        return Texts(
            self.data[concat_ranges(self.starts[selection], lengths)],
            lengths_to_bounds(lengths),
        )


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in a contiguous buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a non-null Arrow string or binary array."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.column().to_pylist())

    def column(self) -> pa.BinaryArray:
        """Return the texts as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds)

    def mapped(self, table: np.ndarray) -> np.ndarray:
        """Map each byte through a lookup table of 256 one-byte values."""
        return np.frombuffer(
            self.data.tobytes().translate(table.tobytes()), table.dtype
        )

    def words(self, word_bytes: np.ndarray = NOT_SPACE) -> Spans:
        """Split each text into words, defined as maximal runs of ``word_bytes``."""
        in_word = self.mapped(word_bytes)
        is_boundary = np.ones(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.bounds] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.bounds))


def hash_word_windows(words: Spans, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text.

    Return the hashes and the number of words remaining in the text at each position, including the current word.
    """
    n_remaining = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(words.starts)
    )
    word_hashes = np.append(words.fingerprints(), np.zeros(width, np.int64))
    window_hashes = np.zeros(len(n_remaining), np.int64)
    for offset in range(width):
        window_hashes *= 0x2545F4914F6CDD1D
        window_hashes += word_hashes[offset : offset + len(n_remaining)] * (
            n_remaining > offset
        )
    return mix64(window_hashes), n_remaining
