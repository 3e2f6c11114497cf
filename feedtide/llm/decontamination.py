"""Detect documents that contain exact or approximate matches of benchmark items."""

import math
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.llm.corpus import unique_column_name, text_or_empty
from feedtide.llm.edit_search import EditSearch
from feedtide.llm.workspace import ship_package
from feedtide.operators.frames import scalar
from feedtide.storage import checkpointed

ERROR_RATE = 0.08
#: Minimum length of a partial pattern: one line of an item, or its first and last lines joined.
MIN_LINE_CHARS = 64
#: Size of the benchmark block that a task holds in memory at a time.
BLOCK_BYTES = 2 << 20

_MATCHES_TYPE = "array<struct<item_id: bigint, is_partial: boolean, distance: int>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        [("item_id", pa.int64()), ("is_partial", pa.bool_()), ("distance", pa.int32())]
    )
)
_ITEM_BYTES = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
    name: str = "matches",
) -> DataFrame:
    """Add column ``name`` with the ``item_id`` and ``distance`` of each matched benchmark item.

    An item matches if some substring of the text is within ``error_rate`` edits per item character.
    Both are case-folded and have their whitespace collapsed before comparison. Cleaning steps can
    remove individual lines, so each long line of an item is also searched for separately, as are
    its first and last lines joined together. If only such a part matches, ``is_partial`` is set.

    Documents are not shuffled. A benchmark larger than ``block_bytes`` is processed in multiple
    passes, one per block. All rows are kept, including duplicates and null ids. Null or blank
    texts and items never match, and duplicate items count once.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and less than 1")
    ship_package(docs.sparkSession)
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    benchmark_bytes = scalar(
        items, F.sum(F.octet_length("text") + _ITEM_BYTES), default=0
    )
    n_blocks = math.ceil(benchmark_bytes / block_bytes)
    docs = docs.withColumn(name, F.array().cast(_MATCHES_TYPE))
    for block_id in range(n_blocks):
        if block_id:
            docs = checkpointed(docs)
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        docs = docs.withColumn(
            name, F.sort_array(F.concat(name, _match_block(block, error_rate)))
        )
    return docs


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Return the rows of ``docs`` with no :func:`find_contamination` matches, unchanged."""
    matches_col = unique_column_name(docs, "matches")
    with_matches = find_contamination(docs, benchmark, error_rate, name=matches_col)
    return with_matches.filter(F.size(matches_col) == 0).drop(matches_col)


def normalised(text: str) -> str:
    """Case-fold ``text`` and collapse its whitespace for comparison."""
    return " ".join(text.casefold().split())


def _search_patterns(item: str) -> Iterator[tuple[bool, str]]:
    """Yield ``(is_partial, pattern)`` for each search pattern of a benchmark item."""
    full_text = normalised(item)
    if full_text:
        yield False, full_text
    lines = [line for line in map(normalised, item.split("\n")) if line]
    parts = {*lines, _line_dedup_remainder(lines)} - {full_text}
    yield from ((True, part) for part in sorted(parts) if len(part) >= MIN_LINE_CHARS)


def _line_dedup_remainder(lines: list[str]) -> str:
    """Return what line dedup leaves of a repeated item whose outer lines merge with other text."""
    outer_indices = 0, len(lines) - 1
    return " ".join(
        line
        for i, line in enumerate(lines)
        if i in outer_indices or not any(map(str.isalnum, line))
    )


def _match_block(block: DataFrame, error_rate: float) -> Column:
    """Return the best match for each item of ``block`` found in the ``text`` column."""
    patterns = [
        (item_id, *entry)
        for item_id, text in block.collect()
        for entry in _search_patterns(text)
    ]
    patterns_bc = block.sparkSession.sparkContext.broadcast(patterns)

    def select_best_matches(distances: dict[int, int]) -> list[tuple]:
        matches = [
            (*patterns_bc.value[i][:2], distance) for i, distance in distances.items()
        ]
        worst_to_best = sorted(matches, key=itemgetter(1, 2), reverse=True)
        return list({match[0]: match for match in worst_to_best}.values())

    @F.arrow_udf(_MATCHES_TYPE)
    def benchmark_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        search = EditSearch([pattern for *_, pattern in patterns_bc.value], error_rate)
        for texts in batches:
            results = (search.find(normalised(text.as_py())) for text in texts)
            yield pa.array(list(map(select_best_matches, results)), _MATCHES_ARROW_TYPE)

    return benchmark_matches(text_or_empty())
