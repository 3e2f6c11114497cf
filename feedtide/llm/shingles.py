"""Build per-document word shingle sets, pruning those that cannot meet the similarity threshold."""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from feedtide.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_bounds,
    flatten_texts,
    filter_grouped_values,
    list_array,
    mix64,
    concat_ranges,
    split_batches,
    sorted_unique_per_group,
    hash_words,
)
from feedtide.llm.corpus import select_id_and_text, deduplicate_by_doc_id, total_bytes
from feedtide.llm.recurring import Batches, Occurrences, find_recurring_values

_BYTES_PER_WORD = 6


def shingle_sets(docs: DataFrame, n_words: int, threshold: Fraction) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, the sorted ``shingles`` and their ``digest`` per document.

    A document can only meet the similarity ``threshold`` with another if at least that fraction of
    its shingles occurs elsewhere. Most documents fail this check and get an empty ``shingles``
    array and a null ``digest``.
    """
    texts = deduplicate_by_doc_id(select_id_and_text(docs))
    shared_shingles = find_recurring_values(
        texts,
        partial(_shingle_occurrences, n_words),
        total_bytes(docs) // _BYTES_PER_WORD,
    )
    shared_counts = shared_shingles.select(
        "doc_id", (F.size("places") + F.size("crowded_places")).alias("n_shared")
    )
    return texts.join(shared_counts, "doc_id", "left").mapInArrow(
        partial(_build_shingle_batches, n_words, threshold),
        "doc_id long, n_shingles long, digest binary, shingles array<long>",
    )


def hashed_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's ``n_words``-word shingles, and their bounds.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``n_words`` words produces a single shingle, and a text with no words produces none.
    """
    data, bounds = flatten_texts(texts)
    lowercased = data + np.uint8(32) * (data - np.uint8(ord("A")) < 26)
    in_word = (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))
    word_hashes, word_bounds = hash_words(lowercased, bounds, in_word)
    word_counts = np.diff(word_bounds)
    pad_width = n_words - 1
    # Zero-pad each text so that short texts still fill one shingle.
    padded_bounds = sizes_to_bounds(word_counts + pad_width)
    padded = np.zeros(padded_bounds[-1] + pad_width, np.uint64)
    padded[concat_ranges(padded_bounds[:-1], word_counts)] = word_hashes
    hashes = np.zeros(padded_bounds[-1], np.uint64)
    for offset in range(n_words):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
    n_shingles = np.maximum(word_counts - pad_width, np.sign(word_counts))
    shingles = mix64(hashes[concat_ranges(padded_bounds[:-1], n_shingles)])
    return sorted_unique_per_group(shingles.view(np.int64), sizes_to_bounds(n_shingles))


def _shingle_occurrences(n_words: int, batches: Batches) -> Iterator[Occurrences]:
    for batch in split_batches(batches):
        shingles, bounds = hashed_shingles(batch["text"], n_words)
        yield Occurrences(
            shingles.view(np.uint64), batch["doc_id"].to_numpy().repeat(np.diff(bounds))
        )


def _build_shingle_batches(
    n_words: int, threshold: Fraction, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles, bounds = hashed_shingles(batch["text"], n_words)
        sizes = np.diff(bounds)
        n_shared = batch["n_shared"].fill_null(0).to_numpy().astype(np.int64)
        is_candidate = n_shared * threshold.denominator >= sizes * threshold.numerator
        shingles, bounds = filter_grouped_values(
            shingles, bounds, is_candidate.repeat(sizes)
        )
        digests = [
            xxh3_128_digest(shingles[a:b]) if a < b else None
            for a, b in pairwise(bounds)
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shingles": list_array(shingles, bounds),
            }
        )
