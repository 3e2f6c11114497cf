"""NumPy helpers for vectorized processing of batches of texts."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Target number of text bytes to convert to arrays at a time.
SLICE_BYTES = 1 << 19

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and each text's bounds. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at ``bounds``, without copying them."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``bounds``."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of ``lists`` and each list's bounds. Nulls count as empty."""
    return lists.flatten().to_numpy(), sizes_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def as_list(values: pa.Array) -> list:
    """Convert ``values`` to a Python list; many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split ``texts`` into contiguous slices that exceed ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = run_bounds(sizes_to_bounds(sizes)[:-1] // max_bytes).tolist()
    return map(slice, bounds, bounds[1:])


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in text_slices(batch["text"]))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to bounds: each group's start offset, then the last group's end."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of consecutive equal ``values``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def filter_grouped_values(
    values: np.ndarray, bounds: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values selected by ``mask`` and the updated group bounds."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, bounds)


def sorted_unique_per_group(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each group, returning values and bounds. Sorts ``values`` in place."""
    offsets = bounds.tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[bounds] = True
    return filter_grouped_values(values, bounds, is_first[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= _MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes starting at each position as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def hash_ranges(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte range."""
    windows = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return mix64(
            mix64(chunks) + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_chunks(starts, sizes)
    long_indices = np.flatnonzero(sizes > 8)
    n_tail_chunks = (sizes[long_indices] - 1) // 8
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[long_indices].repeat(n_tail_chunks) + offsets,
        sizes[long_indices].repeat(n_tail_chunks) - offsets,
    )
    hashes[long_indices] += np.add.reduceat(
        tail_hashes, sizes_to_bounds(n_tail_chunks)[:-1]
    )
    return hashes


def hash_words(
    data: np.ndarray, bounds: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash for each run of bytes selected by ``word_mask``, and each text's word bounds."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return hash_ranges(data, starts, ends - starts), np.searchsorted(starts, bounds)
