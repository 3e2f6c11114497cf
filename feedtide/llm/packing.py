"""Packing of documents into training sequences, in ``doc_id`` order.

The token ids of consecutive documents are concatenated and cut into sequences. Dynamic programming
chooses the cuts that minimize padding plus penalties. The corpus is packed in independent *runs* of
a few megabytes, at the cost of one partially filled sequence per run.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedtide.llm.arrays import binary_array, concat_ranges
from feedtide.llm.corpus import RANGE_BYTES, IdRangePartitioner, select_id_and_text
from feedtide.llm.tokenizing import (
    TOKEN_DTYPE,
    Encoder,
    SharedTokenizer,
    default_tokenizer_file,
    append_separator,
)
from feedtide.llm.workspace import ship_package

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, token_ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)
_IDS_PER_RANGE = 1 << 40


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and cut penalties, with penalties measured in padding tokens.

    A cut between documents has no penalty. A sentence longer than ``stride`` tokens may also be cut
    every ``stride`` tokens, which guarantees that a valid packing exists.
    """

    length: int = 1024
    separator: int = 0
    sentence_penalty: int = 8
    mid_sentence_penalty: int = 48
    stride: int = 32

    def __post_init__(self):
        if not 0 < self.stride <= self.length:
            raise ValueError("stride must lie between 1 and length")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    packing: PackingConfig = PackingConfig(),
    run_bytes: int = 2 * RANGE_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece of a document in a sequence.

    A document has ``doc_tokens`` tokens, ending with the separator. A piece covers ``length`` of
    them from ``start``, stored in ``token_ids`` as little-endian uint32, and is placed at
    ``offset`` in sequence ``sequence_id``. Sequence ids are deterministic and increase with
    ``doc_id``, but are not contiguous.

    A null or empty text yields only the separator, and a long one spans multiple sequences.
    Rows with a null id are dropped; for duplicate ids, only the greatest text is packed.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = SharedTokenizer(tokenizer_file or default_tokenizer_file())
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def pack_run(run: pa.Table) -> pa.Table:
        return _pack_run(
            run.sort_by("doc_id"), broadcast_tokenizer.value.encoder, packing
        )

    window = Window.partitionBy("id_range").orderBy("doc_id", F.desc("text"))
    doc_bytes = F.octet_length("text") + 1
    cumulative_bytes = F.sum(doc_bytes).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        select_id_and_text(docs)
        .withColumn(
            "id_range",
            IdRangePartitioner(docs, max(run_bytes // 2, 1)).number("doc_id"),
        )
        .withColumn("previous_id", F.lag("doc_id").over(window))
        .filter(~F.col("doc_id").eqNullSafe(F.col("previous_id")))
        .select(
            "doc_id",
            "text",
            "id_range",
            (cumulative_bytes - doc_bytes).alias("bytes_before"),
        )
        .withColumn("run", F.floor(F.col("bytes_before") / run_bytes))
        .groupBy("id_range", "run")
        .applyInArrow(pack_run, _PIECES_SCHEMA)
    )


def build_sequences(
    pieces: DataFrame, length: int = PackingConfig.length, padding: int = 0
) -> DataFrame:
    """Assemble pieces into padded ``token_ids`` and ``piece_lengths`` for each ``sequence_id``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    pad_bytes = F.lit(np.array(padding, TOKEN_DTYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.rpad(token_ids, length * TOKEN_DTYPE.itemsize, pad_bytes).alias(
                "token_ids"
            ),
            F.col("parts.length").alias("piece_lengths"),
        )
    )


def find_optimal_cuts(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Select the minimum-cost cuts from ascending ``positions``, at most ``length`` apart.

    The first and last positions are always selected. Total padding is the number of sequences times
    ``length`` minus a constant, so each cut costs ``length`` plus its penalty regardless of where
    the previous cut is. The best predecessor is then a sliding window minimum, which a monotonic
    queue gives in amortized constant time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - length:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += length + penalties[index]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _candidate_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, packing: PackingConfig
) -> tuple[list[int], list[int]]:
    """Return the positions at which a sequence may end, and the penalty for each."""
    penalties = np.full(doc_bounds[-1] + 1, -1, np.int32)
    penalties[sentence_ends] = packing.sentence_penalty
    penalties[doc_bounds] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    n_stride_cuts = (np.diff(boundaries) - 1) // packing.stride
    stride_cuts = boundaries[:-1].repeat(
        n_stride_cuts
    ) + packing.stride * concat_ranges(1, n_stride_cuts)
    penalties[stride_cuts] = packing.mid_sentence_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions.tolist(), penalties[positions].tolist()


def _pack_run(run: pa.Table, encoder: Encoder, packing: PackingConfig) -> pa.Table:
    texts = run["text"].combine_chunks()
    token_ids, doc_bounds = append_separator(*encoder.encode(texts), packing.separator)
    candidates = _candidate_cuts(doc_bounds, encoder.sentence_ends(token_ids), packing)
    cuts = np.array(find_optimal_cuts(*candidates, packing.length))
    piece_bounds = np.union1d(cuts, doc_bounds)
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    # A run has fewer sequences than bytes, so its sequence ids cannot overlap the next run's.
    first_sequence_id = (
        run["id_range"][0].as_py() * _IDS_PER_RANGE + run["bytes_before"][0].as_py()
    )
    return pa.table(
        {
            "doc_id": run["doc_id"].to_numpy()[doc_indices],
            "start": starts - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "token_ids": binary_array(token_ids, piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
        }
    )
