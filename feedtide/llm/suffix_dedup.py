"""Exact substring deduplication: remove byte sequences that occur more than once in a corpus.

A *window* is a fixed-length byte substring starting at a given position. Sorting all suffixes of a
corpus would shuffle many times its size, so the suffix array is built only over the regions that
can contain duplicate windows:

1. Each window gets an *anchor*, a content-defined minimizer one third of its length. Equal windows
   have equal anchors. Adjacent windows usually share an anchor, and together they form a *segment*.
2. Segments with a unique anchor contain no duplicates, which prunes most of the corpus.
3. The rest are shuffled by anchor, and their suffixes are sorted by bucket-pointer refinement.
4. Anchors in boilerplate can be hot keys, with too many segments for one task. Their windows are
   bucketed by a wide hash of the full window instead, which avoids the skew.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from feedtide.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    sizes_to_bounds,
    sliding_uint64,
    flatten_texts,
    flatten_lists,
    hash_ranges,
    list_array,
    group_indices,
    concat_ranges,
    run_bounds,
    split_batches,
)
from feedtide.llm.bucket_pointers import compute_bucket_pointers
from feedtide.llm.corpus import select_id_and_text, deduplicate_by_doc_id, total_bytes
from feedtide.llm.recurring import Batches, Occurrences, find_recurring_values
from feedtide.llm.workspace import materialize_shared, ship_package

WINDOW = 200

# A document span is packed into one integer: its start, followed by 16 bits for its length.
# A segment location (an entry of ``places``) adds 16 bits for the anchor's offset in the segment.
_OFFSET_BITS = 16
_OFFSET_MASK = (1 << _OFFSET_BITS) - 1

_BYTES_PER_OCCURRENCE = 16
_WINDOWS_PER_CHUNK = 1 << 16
_SEGMENTS_PER_BATCH = 1 << 11
_MAX_CACHE_SIZE = 1 << 18


def remove_duplicate_substrings(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that occurs more than once.

    Returns ``doc_id``, the UTF-8 length ``n_bytes``, the maximal ``removed`` ranges as ``start``
    and ``end``, and the ``kept`` bytes. A range can split a multi-byte character; use Spark's
    ``make_valid_utf8`` to convert ``kept`` to text. All occurrences are removed, including
    overlapping ones and those within a single document. Duplicates are detected on the original
    input and never cross document boundaries.

    Null text is treated as empty, and text shorter than ``window`` is unchanged. Rows with a null
    id are dropped; for duplicate ids, only the row with the greatest text is used.
    """
    if not 0 < window <= _OFFSET_MASK // 2:
        raise ValueError(f"window must lie between 1 and {_OFFSET_MASK // 2}")
    ship_package(docs.sparkSession)
    texts = deduplicate_by_doc_id(select_id_and_text(docs))
    n_expected = total_bytes(docs) // _BYTES_PER_OCCURRENCE
    candidates = materialize_shared(
        find_recurring_values(texts, partial(_extract_anchors, window), n_expected),
        "suspect-stretches",
    )

    def join_locations(column: str) -> DataFrame:
        locations = candidates.select("doc_id", F.col(column).alias("places")).filter(
            F.size("places") > 0
        )
        return texts.join(locations, "doc_id")

    suffix_matches = (
        join_locations("places")
        .mapInArrow(
            partial(_extract_segment_batches, window),
            "anchor long, doc_id long, start long, text binary",
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_find_repeats_by_suffix_sort, window), "doc_id long, span long"
        )
    )
    hash_matches = find_recurring_values(
        join_locations("crowded_places"), partial(_windows, window), n_expected
    )
    spans = suffix_matches.union(
        hash_matches.select("doc_id", F.explode(F.concat("places", "crowded_places")))
    )
    spans_by_doc = spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))
    return texts.join(spans_by_doc, "doc_id", "left").mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _anchor_size(window: int) -> int:
    return -(-window // 3)


def _extract_anchors(window: int, batches: Batches) -> Iterator[Occurrences]:
    """Yield the anchor hash and packed location of every segment."""
    anchor_size = _anchor_size(window)
    for batch in split_batches(batches):
        data, bounds = flatten_texts(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        tail_sizes = np.minimum(np.diff(bounds), window - 1)
        is_valid_start = np.ones(len(data), bool)
        is_valid_start[concat_ranges(bounds[1:] - tail_sizes, tail_sizes)] = False
        for offset in range(0, len(data) - window + 1, _WINDOWS_PER_CHUNK):
            chunk = data[offset : offset + _WINDOWS_PER_CHUNK + window - 1]
            anchor_starts = _anchor_starts(chunk, window)
            anchor_starts[~is_valid_start[offset : offset + len(anchor_starts)]] = -1
            runs = run_bounds(anchor_starts)
            is_segment = anchor_starts[runs[:-1]] >= 0
            starts = runs[:-1][is_segment]
            n_windows = np.diff(runs)[is_segment]
            doc_idx = np.searchsorted(bounds, offset + starts, "right") - 1
            spans = (
                offset + starts - bounds[doc_idx]
            ) << _OFFSET_BITS | n_windows + window - 1
            hashes = hash_ranges(
                chunk, anchor_starts[starts], np.full(len(starts), anchor_size)
            )
            yield Occurrences(
                hashes,
                doc_ids[doc_idx],
                spans << _OFFSET_BITS | anchor_starts[starts] - starts,
            )


def _anchor_starts(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's anchor position: the leftmost candidate with the lowest prefix hash."""
    anchor_size = _anchor_size(window)
    prefixes = sliding_uint64(data)[: len(data) - anchor_size + 1] << 8 * max(
        8 - anchor_size, 0
    )
    minima = prefixes * GOLDEN_RATIO_64 >> 32 << 32 | np.arange(
        len(prefixes), dtype=np.uint64
    )
    covered = 1
    n_candidates = window - anchor_size + 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _iter_segments(
    batches: Batches,
) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Yield document ids, locations and bytes of the segments in ``places``, in bounded batches."""
    for batch in split_batches(batches):
        data, bounds = flatten_texts(batch["text"])
        all_locations, location_bounds = flatten_lists(batch["places"])
        text, all_doc_idx = data.tobytes(), group_indices(location_bounds)
        for offset in range(0, len(all_locations), _SEGMENTS_PER_BATCH):
            batch_slice = slice(offset, offset + _SEGMENTS_PER_BATCH)
            locations = all_locations[batch_slice]
            doc_idx = all_doc_idx[batch_slice]
            starts = bounds[doc_idx] + (locations >> 2 * _OFFSET_BITS)
            ends = starts + (locations >> _OFFSET_BITS & _OFFSET_MASK)
            segments = [
                text[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
            yield batch["doc_id"].to_numpy()[doc_idx], locations, segments


def _extract_segment_batches(window: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    anchor_size = _anchor_size(window)
    for doc_ids, locations, segments in _iter_segments(batches):
        offsets = (locations & _OFFSET_MASK).tolist()
        anchors = [
            xxh3_64_intdigest(segment[offset : offset + anchor_size])
            for segment, offset in zip(segments, offsets)
        ]
        yield pa.record_batch(
            {
                "anchor": np.array(anchors, np.uint64).view(np.int64),
                "doc_id": doc_ids,
                "start": locations >> 2 * _OFFSET_BITS,
                "text": segments,
            }
        )


def _windows(window: int, batches: Batches) -> Iterator[Occurrences]:
    """Yield hashes of each segment and, unless this task has already seen it, of its windows."""
    seen: set[bytes] = set()
    for doc_ids, locations, segments in _iter_segments(batches):
        if len(seen) > _MAX_CACHE_SIZE:
            seen.clear()
        digests = list(map(xxh3_128_digest, segments))
        n_windows = np.zeros(len(segments), np.int64)
        for i, segment in enumerate(segments):
            if len(segment) > window and digests[i] not in seen:
                seen.add(digests[i])
                n_windows[i] = count = len(segment) - window + 1
                digests += [
                    xxh3_128_digest(segment[offset : offset + window])
                    for offset in range(count)
                ]
        hashes, checksums = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T
        spans = np.append(
            locations >> _OFFSET_BITS,
            concat_ranges(locations >> 2 * _OFFSET_BITS, n_windows) << _OFFSET_BITS
            | window,
        )
        yield Occurrences(
            hashes,
            np.append(doc_ids, doc_ids.repeat(n_windows)),
            spans,
            checksums >> 32,
        )


def _rebatch_by_anchor(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that all segments with the same anchor are in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_group_start = int(run_bounds(batch["anchor"].to_numpy())[-2])
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


def _find_repeats_by_suffix_sort(
    window: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans: identical segments, then suffix-sort matches among distinct ones."""
    for batch in _rebatch_by_anchor(batches):
        doc_ids = batch["doc_id"].to_numpy()
        starts = batch["start"].to_numpy()
        text_codes = batch["text"].dictionary_encode().indices.to_numpy()
        _, first_rows, counts = np.unique(
            text_codes, return_index=True, return_counts=True
        )
        segment_spans = starts << _OFFSET_BITS | np.diff(
            flatten_texts(batch["text"])[1]
        )
        is_duplicate = counts[text_codes] > 1
        yield pa.record_batch(
            {"doc_id": doc_ids[is_duplicate], "span": segment_spans[is_duplicate]}
        )

        group_bounds = run_bounds(batch["anchor"].to_numpy()[first_rows])
        needs_sort = (np.diff(group_bounds) > 1) & (
            np.minimum.reduceat(counts, group_bounds[:-1]) == 1
        )
        rows = first_rows[needs_sort.repeat(np.diff(group_bounds))]
        segment_idx, offsets, sizes = _find_repeated_runs(
            *flatten_texts(batch["text"].take(rows)), window
        )
        spans = (starts[rows[segment_idx]] + offsets) << _OFFSET_BITS | sizes
        yield pa.record_batch({"doc_id": doc_ids[rows[segment_idx]], "span": spans})


def _find_repeated_runs(
    data: np.ndarray, bounds: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the segment index, offset and size of each run of duplicate windows."""
    n_windows = np.diff(bounds) - window + 1
    starts = concat_ranges(bounds[:-1], n_windows)
    segment_idx = group_indices(sizes_to_bounds(n_windows))
    buckets = compute_bucket_pointers(data, window)[starts]
    is_duplicate = np.bincount(buckets)[buckets] > 1
    runs = run_bounds(2 * segment_idx + is_duplicate)
    is_duplicate_run = is_duplicate[runs[:-1]]
    run_starts = runs[:-1][is_duplicate_run]
    run_segment_idx = segment_idx[run_starts]
    return (
        run_segment_idx,
        starts[run_starts] - bounds[run_segment_idx],
        np.diff(runs)[is_duplicate_run] + window - 1,
    )


def _remove_spans(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, bounds = flatten_texts(batch["text"])
        doc_idx, starts, ends = _merge_spans(*flatten_lists(batch["spans"]), bounds)
        split_points = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
        )
        kept_bytes = data[
            np.repeat(np.arange(len(split_points) - 1) % 2 == 0, np.diff(split_points))
        ]
        removed_bounds = np.searchsorted(doc_idx, np.arange(len(bounds)))
        removed_ranges = pa.StructArray.from_arrays(
            [starts - bounds[doc_idx], ends - bounds[doc_idx]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "removed": list_array(removed_ranges, removed_bounds),
                "kept": binary_array(
                    kept_bytes, bounds - sizes_to_bounds(ends - starts)[removed_bounds]
                ),
            }
        )


def _merge_spans(
    spans: np.ndarray, span_bounds: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans into (doc index, start, end) in the flattened text."""
    doc_idx = group_indices(span_bounds)
    spans = np.sort(spans + (text_bounds[doc_idx] << _OFFSET_BITS))
    starts = spans >> _OFFSET_BITS
    max_ends = np.maximum.accumulate(starts + (spans & _OFFSET_MASK))
    is_gap = np.ones(len(spans) + 1, bool)
    is_gap[1:-1] = (starts[1:] > max_ends[:-1]) | (doc_idx[1:] != doc_idx[:-1])
    return doc_idx[is_gap[:-1]], starts[is_gap[:-1]], max_ends[is_gap[1:]]
