"""Filtering of word arrays by membership in a word list."""

import json
import operator
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.text import text_digest
from feedtide.operators.joins import salted_join
from feedtide.storage import checkpointed

MAX_INLINED_WORDS = 100_000
MAX_INLINED_CHARACTERS = 2_000_000
WORDS_PER_BUCKET = 2
# Up to this many substring searches are cheaper than tokenizing the text.
MAX_LINEAR_SEARCH_WORDS = 8


class WordSet:
    """A set of words, loaded once and matched exactly.

    A set within the size limits is inlined in the query plan, so matching needs no shuffle. A
    larger set stays distributed and is joined, with the same result. A streaming DataFrame cannot
    re-aggregate its words after a join, so for streams the set is inlined regardless of size. This
    library's jobs match inside their micro-batches and never need that fallback.

    ``isin`` would match just as fast, but it adds one plan node per word, and planning thousands
    of nodes takes seconds per micro-batch. The set is therefore a single hash-bucketed literal.
    """

    def __init__(self, words: DataFrame):
        """``words`` must have a single string column."""
        words = words.toDF("word").dropna()
        head = words.select("word", F.hash("word")).take(MAX_INLINED_WORDS + 1)
        self.is_inlined = (
            len(head) <= MAX_INLINED_WORDS
            and sum(len(word) for word, _ in head) <= MAX_INLINED_CHARACTERS
        )
        if self.is_inlined:
            self._hashes: dict[str, int] = dict(sorted(head))
        else:
            self._words = checkpointed(words.distinct())

    @cached_property
    def _buckets(self) -> tuple[Column, int]:
        if self.is_inlined:
            return _build_hash_buckets(self._hashes)
        return _build_hash_buckets(
            dict(self._words.select("word", F.hash("word")).toLocalIterator())
        )

    def may_occur_in(self, text: Column) -> Column:
        """Return a cheap prefilter on ``text``, with false positives but no false negatives."""
        if not self.is_inlined or len(self._hashes) > MAX_LINEAR_SEARCH_WORDS:
            return F.lit(True)
        return reduce(operator.or_, map(text.contains, self._hashes), F.lit(False))

    def listed(self, df: DataFrame, words: Column | str, output_col: str) -> DataFrame:
        """Add ``output_col``: the ``words`` in the set, preserving order and duplicates."""
        return self._filter(df, words, output_col, wanted=True)

    def unlisted(
        self, df: DataFrame, words: Column | str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``: the ``words`` not in the set, preserving order and duplicates."""
        return self._filter(df, words, output_col, wanted=False)

    def _filter(
        self, df: DataFrame, words: Column | str, output_col: str, wanted: bool
    ) -> DataFrame:
        words = F.col(words) if isinstance(words, str) else words
        if self.is_inlined or df.isStreaming:
            return df.withColumn(
                output_col, F.filter(words, lambda word: self._has(word) == wanted)
            )
        return self._filter_by_join(df.withColumn("asked", words), output_col, wanted)

    def _has(self, word: Column) -> Column:
        buckets, n_buckets = self._buckets
        return F.array_contains(buckets[F.pmod(F.hash(word), n_buckets)], word)

    def _filter_by_join(
        self, df: DataFrame, output_col: str, wanted: bool
    ) -> DataFrame:
        """Filter words with a join, looking up each distinct word array only once."""
        df = checkpointed(df.withColumn("digest", text_digest(F.to_json("asked"))))
        input_words = df.select("digest", F.explode("asked").alias("word")).distinct()
        matches = (
            salted_join(input_words, self._words, ["word"])
            .groupBy("digest")
            .agg(F.collect_set("word").alias("found_words"))
        )
        filtered_words = F.filter(
            "asked",
            lambda word: F.array_contains("found_words", word).eqNullSafe(True)
            == wanted,
        )
        return (
            salted_join(df, matches, ["digest"], "left")
            .withColumn(output_col, filtered_words)
            .drop("digest", "asked", "found_words")
        )


def _build_hash_buckets(hashes: dict[str, int]) -> tuple[Column, int]:
    """Return a constant array of word buckets and the bucket count.

    The JSON is parsed only once, during constant folding.
    """
    buckets = [[] for _ in range(len(hashes) // WORDS_PER_BUCKET + 1)]
    for word, word_hash in hashes.items():
        buckets[word_hash % len(buckets)].append(word)
    literal = F.from_json(
        F.lit(json.dumps(buckets, separators=",:")), "ARRAY<ARRAY<STRING>>"
    )
    return literal, len(buckets)
