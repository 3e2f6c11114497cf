"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from feedtide.llm.arrays import sliding_uint64, run_bounds

#: Length of the q-grams that define the initial buckets.
QGRAM_SIZE = 8


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return, for each suffix of ``data``, the end position of its bucket in the suffix array.

    Two suffixes of at least ``depth`` bytes share a bucket if and only if their first ``depth``
    bytes are equal. Buckets are in lexicographic order.

    Suffixes are initially bucketed by q-gram. A bucket whose members share an ``offset``-byte
    prefix is then sorted by the pointers of the suffixes ``offset`` bytes ahead, and split. Those
    pointers are already refined, so each level doubles the sorted prefix length. All buckets of a
    level are sorted in one call, and singleton buckets are skipped in later levels.
    """
    sorted_depth = min(QGRAM_SIZE, depth)
    keys = sliding_uint64(data, ">").astype(np.uint64) >> 8 * (8 - sorted_depth)
    suffixes = np.arange(len(data))
    positions = np.arange(1, len(data) + 1, dtype=np.uint32)
    pointers = np.zeros(len(data) + depth, np.uint32)
    while len(suffixes):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        bounds = run_bounds(keys[order])
        bucket_sizes = np.diff(bounds)
        pointers[suffixes] = positions[bounds[1:] - 1].repeat(bucket_sizes)
        if sorted_depth == depth:
            break
        needs_refinement = np.repeat(bucket_sizes > 1, bucket_sizes)
        suffixes = suffixes[needs_refinement]
        positions = positions[needs_refinement]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = pointers[suffixes].astype(np.uint64) << 32 | pointers[offset:][suffixes]
        sorted_depth += offset
    return pointers[: len(data)]
