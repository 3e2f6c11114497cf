"""Find hashed values, such as shingles, that occur more than once in a corpus.

There is roughly one value per word, far too many to shuffle as individual rows. Instead, each task
hash-partitions its occurrences into buckets and shuffles one packed binary cell per bucket, at
about five bytes per occurrence. A value that is frequent within a task (a hot key) is already known
to recur. The task sends one marker record to that key's bucket and salts its occurrences across all
buckets, so hot keys do not skew bucket sizes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedtide.llm.arrays import (
    as_list,
    sizes_to_bounds,
    filter_grouped_values,
    list_array,
    mix64,
    run_bounds,
)

#: A key is hot if its count exceeds these limits within one chunk of a task or overall, respectively.
HOT_KEY_CHUNK_THRESHOLD = 16
HOT_KEY_THRESHOLD = 1_000

RECORDS_PER_BUCKET = 1 << 19
RECORDS_PER_CHUNK = 1 << 19
#: Each shuffle has a fan-out of at most 2 ** FAN_BITS. Larger bucket counts take multiple shuffle
#: rounds, so cells stay large enough to be worth packing.
FAN_BITS = 14

# Row indices of the record matrix, which has one column per occurrence.
_BUCKET, _KEY, _DOC, _PLACE, _CROWDED = _FIELDS = range(5)
# Sentinel in the otherwise 0/1 _CROWDED row: a marker record that only flags its key as hot.
_WITNESS = 2

Batches = Iterable[pa.RecordBatch]


class Occurrences(NamedTuple):
    """A batch of value occurrences: 64-bit ``hashes`` with their document IDs and positions.

    Values within a bucket are compared on 32 bits of the hash, giving a false positive rate of one
    in a few thousand. Supplying 32 more bits in ``checks`` lowers it to one in 10 ** 13.
    """

    hashes: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray | int = 0
    checks: np.ndarray | int = 0


def find_recurring_values(
    df: DataFrame, extract: Callable[[Batches], Iterator[Occurrences]], n_expected: int
) -> DataFrame:
    """Return the positions of recurring values per ``doc_id`` in ``places`` and ``crowded_places``.

    There are no false negatives. All occurrences of a hot key go to ``crowded_places``, and all
    others to ``places``. ``n_expected``, the estimated occurrence count, sets the number of buckets.
    """
    bits = min(max((n_expected // RECORDS_PER_BUCKET).bit_length(), 4), 32)
    by_value = _shuffle_records(df, partial(_assign_buckets, extract, bits), bits)
    by_doc = _shuffle_records(by_value, partial(_filter_recurring, bits), bits)
    return by_doc.mapInArrow(
        _listed, "doc_id long, places array<long>, crowded_places array<long>"
    )


def _shuffle_records(
    df: DataFrame, produce: Callable[[Batches], Iterator[np.ndarray]], bits: int
) -> DataFrame:
    """Shuffle the records from ``produce`` as packed cells, so each bucket's cells are contiguous."""
    for remaining_bits in range(bits, 0, -FAN_BITS):
        serialize = partial(
            _serialize_for_shuffle, produce, max(remaining_bits - FAN_BITS, 0)
        )
        cells = df.mapInArrow(serialize, "route long, cell binary")
        df = cells.repartition("route").sortWithinPartitions("route")
        produce = _decode_batches
    return df


def _assign_buckets(
    extract: Callable[[Batches], Iterator[Occurrences]], bits: int, batches: Batches
) -> Iterator[np.ndarray]:
    def partition_chunk(load: np.ndarray) -> np.ndarray:
        _sort_in_place(load, _BUCKET)
        bounds = run_bounds(load[_BUCKET])
        load[_KEY] = load[_KEY] << 32 | load[_BUCKET] << bits >> 32
        load[_BUCKET] >>= 64 - bits
        is_hot = np.diff(bounds) > HOT_KEY_CHUNK_THRESHOLD
        markers = load[:, bounds[:-1][is_hot]]
        markers[_CROWDED] = _WITNESS
        # The salt depends only on the record's content, so task retries are deterministic.
        hot_indices = np.flatnonzero(is_hot.repeat(np.diff(bounds)))
        keys, doc_ids, positions = load[_KEY:_CROWDED, hot_indices]
        load[_BUCKET, hot_indices] = (
            mix64(mix64(doc_ids + keys) + positions) >> 64 - bits
        )
        load[_KEY, hot_indices], load[_CROWDED, hot_indices] = 0, 1
        return np.hstack([load, np.ascontiguousarray(markers)])

    return map(partition_chunk, _rechunk(map(_as_matrix, extract(batches))))


def _filter_recurring(bits: int, batches: Batches) -> Iterator[np.ndarray]:
    def filter_and_rebucket(records: np.ndarray) -> np.ndarray:
        order = np.argsort(records[_KEY])
        bounds = run_bounds(records[_KEY, order])
        counts = np.diff(bounds)
        is_hot = (counts > HOT_KEY_THRESHOLD) | np.logical_or.reduceat(
            records[_CROWDED, order], bounds[:-1]
        )
        is_recurring = is_hot | (counts > 1)
        keep_mask = is_recurring.repeat(counts) & (records[_CROWDED, order] != _WITNESS)
        records = records.take(order[keep_mask], axis=1)
        records[_CROWDED] = is_hot.repeat(counts)[keep_mask]
        records[_BUCKET] = mix64(records[_DOC]) >> 64 - bits
        records[_KEY] = 0
        return records

    return map(
        partial(_sort_in_place, by=_DOC),
        _rechunk(map(filter_and_rebucket, _buckets(batches))),
    )


def _listed(batches: Batches) -> Iterator[pa.RecordBatch]:
    for records in _buckets(batches):
        doc_ids, positions, hot_flags = records[_DOC:].view(np.int64)[
            :, np.argsort(records[_DOC])
        ]
        bounds = run_bounds(doc_ids)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[bounds[:-1]],
                "places": list_array(
                    *filter_grouped_values(positions, bounds, hot_flags == 0)
                ),
                "crowded_places": list_array(
                    *filter_grouped_values(positions, bounds, hot_flags == 1)
                ),
            }
        )


def _sort_in_place(records: np.ndarray, by: int) -> np.ndarray:
    """Sort records in place, one field at a time, to avoid allocating a second matrix."""
    order = np.argsort(records[by])
    for field in records:
        field[:] = field[order]
    return records


def _as_matrix(found: Occurrences) -> np.ndarray:
    """Build a record matrix with the full hash as the bucket and the check bits as the key."""
    records = np.zeros((len(_FIELDS), len(found.hashes)), np.uint64)
    records[_BUCKET], records[_DOC], records[_PLACE], records[_KEY] = found
    return records


def _rechunk(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Combine record matrices into non-empty chunks of about ``RECORDS_PER_CHUNK`` records."""
    buffer, n_buffered = [], 0
    for part in parts:
        buffer.append(part)
        n_buffered += part.shape[1]
        if n_buffered >= RECORDS_PER_CHUNK:
            buffer, n_buffered = [np.hstack(buffer)], 0
            yield buffer.pop()
    if n_buffered:
        yield np.hstack(buffer)


def _serialize_for_shuffle(
    produce: Callable[[Batches], Iterator[np.ndarray]], shift: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    # Unlike a loop, map() holds no reference to the previous chunk while the next one is built.
    return map(partial(_encode_cells, shift), produce(batches))


def _encode_cells(shift: int, load: np.ndarray) -> pa.RecordBatch:
    """Encode a chunk as one binary cell per route: a header of field widths, then the byte planes.

    Storing bytes of equal significance together creates runs that shuffle compression can exploit.
    Keys are mostly ascending, so they are delta-encoded to save space.
    """
    routes = load[_BUCKET] >> shift
    relative_routes = routes - routes.min()
    order = np.argsort(
        relative_routes.astype(np.min_scalar_type(relative_routes.max())), kind="stable"
    )
    bounds = run_bounds(routes[order])
    widths = [(int(field.max()).bit_length() + 7) // 8 for field in load]
    widths[_BUCKET] = max(widths[_BUCKET], 1)
    prev_keys = np.roll(load[_KEY, order], 1)
    prev_keys[bounds[:-1]] = 0
    load[_KEY, order] -= prev_keys
    planes = np.empty((sum(widths), len(order)), np.uint8)
    for plane, values in zip(planes, _byte_planes(load, widths)):
        np.ascontiguousarray(values).take(order, out=plane, mode="clip")
    header, offsets = bytes(widths), bounds.tolist()
    cells = [
        header + planes[:, start:end].tobytes()
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.record_batch(
        {"route": routes[order[bounds[:-1]]].view(np.int64), "cell": cells}
    )


def _byte_planes(records: np.ndarray, widths: Iterable[int]) -> Iterator[np.ndarray]:
    """Yield one view per byte plane, covering the low ``widths`` bytes of each field."""
    for field, width in zip(records, widths):
        yield from field.view(np.uint8).reshape(-1, 8).T[:width]


def _decode_cells(cells: Iterable[bytes]) -> np.ndarray:
    get_header = itemgetter(slice(len(_FIELDS)))
    parts = []
    for widths, group in groupby(sorted(cells, key=get_header), get_header):
        payloads = [np.frombuffer(cell, np.uint8, offset=len(widths)) for cell in group]
        sizes = np.array([len(payload) for payload in payloads]) // sum(widths)
        planes = np.hstack([payload.reshape(sum(widths), -1) for payload in payloads])
        records = np.zeros((len(_FIELDS), sizes.sum()), np.uint64)
        for values, plane in zip(_byte_planes(records, widths), planes):
            values[:] = plane
        prefix_sums = np.cumulative_sum(records[_KEY], include_initial=True)
        records[_KEY] = prefix_sums[1:] - prefix_sums[
            sizes_to_bounds(sizes)[:-1]
        ].repeat(sizes)
        records[_KEY] &= (1 << 8 * widths[_KEY]) - 1
        parts.append(records)
    return np.hstack(parts)


def _buckets(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the decoded records one bucket at a time."""
    cells = (pair for batch in batches for pair in zip(*map(as_list, batch.columns)))
    return (
        _decode_cells(map(itemgetter(1), pairs))
        for _, pairs in groupby(cells, itemgetter(0))
    )


def _decode_batches(batches: Batches) -> Iterator[np.ndarray]:
    return _rechunk(_decode_cells(as_list(batch["cell"])) for batch in batches)
