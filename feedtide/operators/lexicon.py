"""Lexicon-based sentiment scoring and labelling using stop, positive and negative word lists.

The two scorers differ in tokenization. A *score* counts only tokens made of plain letters. A
*label* strips punctuation first, so it also matches ``good!``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedtide.functions.labels import score_to_label
from feedtide.functions.text import (
    english_text,
    is_plain_word,
    tokenize_on_spaces,
    stripped_words,
)
from feedtide.operators.deliveries import deduplicate_posts, deduplicate_english_posts
from feedtide.operators.frames import evaluated_once, union_all
from feedtide.operators.word_set import WordSet
from feedtide.storage import checkpointed

WORD_LIST_NAMES = ("stop", "positive", "negative")
FLAG_COLUMNS = tuple(f"is_{name}" for name in WORD_LIST_NAMES)


class Lexicon:
    """A snapshot of the three word lists, taken at construction time.

    ``entries`` has one row per word, with ``is_stop``, ``is_positive`` and ``is_negative``, the
    derived ``polarity``, and ``is_plain``: whether :meth:`score` can match the word.
    """

    def __init__(self, word_flags: DataFrame):
        """``word_flags`` has one row per word, with the three ``is_...`` flags."""
        self.entries = checkpointed(
            word_flags.select(
                "word",
                *FLAG_COLUMNS,
                _polarity().alias("polarity"),
                is_plain_word("word").alias("is_plain"),
            )
        )

    @classmethod
    def from_lists(
        cls, stop: DataFrame, positive: DataFrame, negative: DataFrame
    ) -> Lexicon:
        """Build a lexicon from three ``word`` tables. Entries are not trimmed or lowercased."""
        word_lists = zip(WORD_LIST_NAMES, (stop, positive, negative))
        all_words = union_all(
            *(df.withColumn("list", F.lit(name)) for name, df in word_lists)
        )
        flags = [
            F.bool_or(F.col("list") == name).alias(f"is_{name}")
            for name in WORD_LIST_NAMES
        ]
        return cls(all_words.groupBy("word").agg(*flags))

    @cached_property
    def stop_words(self) -> WordSet:
        return self._word_set(F.col("is_stop"))

    @cached_property
    def feeling_words(self) -> WordSet:
        return self._word_set(F.col("polarity") != 0)

    @cached_property
    def _plain_feeling_words(self) -> WordSet:
        return self._word_set(F.col("is_plain") & (F.col("polarity") != 0))

    @cached_property
    def _positive_words(self) -> WordSet:
        return self._word_set(F.col("polarity") > 0)

    def _word_set(self, condition: Column) -> WordSet:
        return WordSet(self.entries.filter(condition).select("word"))

    def tally(self, df: DataFrame, words: Column) -> DataFrame:
        """Add ``n_positive`` and ``n_negative``: the counts of positive and negative ``words``."""
        return self._tally(df, words, self.feeling_words)

    def score(self, df: DataFrame, text: Column | str = "text") -> DataFrame:
        """Add ``score``: positive minus negative occurrences among the text's plain words.

        Only plain entries are looked up, so the tokens need no separate validation.
        """
        return _with_net_score(
            self._tally(df, tokenize_on_spaces(text), self._plain_feeling_words)
        )

    def forgiving_score(self, df: DataFrame, text: Column | str = "text") -> DataFrame:
        """Add the ``score`` used for labelling, computed after stripping punctuation."""
        return _with_net_score(self.tally(df, stripped_words(text)))

    def label(self, df: DataFrame, text: Column | str = "text") -> DataFrame:
        """Add ``sentiment``. Text with no words or no lexicon matches is neutral."""
        return _with_sentiment_label(self.forgiving_score(df, text))

    def scored_posts(self, deliveries: DataFrame, *columns: Column | str) -> DataFrame:
        """Return deduplicated posts in all languages, with ``score`` and ``columns``."""
        return deduplicate_posts(self.score(deliveries), "score", *columns)

    def labelled_posts(
        self, deliveries: DataFrame, *columns: Column | str
    ) -> DataFrame:
        """Return deduplicated English posts, with ``sentiment`` and ``columns``."""
        scored = self.forgiving_score(deliveries, english_text())
        return _with_sentiment_label(
            deduplicate_english_posts(scored, "score", *columns)
        )

    def edited(self, edits: DataFrame) -> Lexicon:
        """Return a new lexicon with all ``edits`` applied."""
        latest_flags = [
            F.max_by(flag, "edited_at").alias(flag) for flag in FLAG_COLUMNS
        ]
        changed = self._history(edits).groupBy("word").agg(*latest_flags)
        unchanged = self.entries.join(changed, "word", "left_anti")
        return Lexicon(union_all(changed, unchanged))

    def score_changes(self, edits: DataFrame) -> DataFrame:
        """Return each polarity change of a plain word as ``word``, ``edited_at``, ``change``."""
        word_window = Window.partitionBy("word").orderBy("edited_at")
        previous_polarity = F.coalesce(
            F.lag(_polarity()).over(word_window), "polarity", F.lit(0)
        )
        return (
            self._history(edits)
            .select(
                "word", "edited_at", (_polarity() - previous_polarity).alias("change")
            )
            .filter(is_plain_word("word") & (F.col("change") != 0))
        )

    def _tally(self, df: DataFrame, words: Column, word_set: WordSet) -> DataFrame:
        """Count matches by polarity. Only the few matches need a second lookup, for their sign."""
        matches = self._positive_words.listed(
            word_set.listed(df, words, "hits"), "hits", "praise"
        )
        n_matches = F.size("hits")
        n_positive = F.size("praise")
        counts = evaluated_once(
            matches, n_positive=n_positive, n_negative=n_matches - n_positive
        )
        return counts.drop("hits", "praise")

    def _history(self, edits: DataFrame) -> DataFrame:
        """Return each edited word's flags as of each edit time, with its original polarity."""
        is_valid = F.col("edit_kind").isin("add", "remove") & F.col("list_name").isin(
            *WORD_LIST_NAMES
        )
        is_add = F.col("edit_kind") == "add"
        latest_edits = [
            F.max_by(
                is_add, F.when(F.col("list_name") == name, F.col("edit_id"))
            ).alias(name)
            for name in WORD_LIST_NAMES
        ]
        word_window = Window.partitionBy("word").orderBy("edited_at")
        flags = [
            F.coalesce(
                F.last(name, ignorenulls=True).over(word_window), flag, F.lit(False)
            ).alias(flag)
            for name, flag in zip(WORD_LIST_NAMES, FLAG_COLUMNS)
        ]
        return (
            edits.filter(is_valid)
            .groupBy("word", "edited_at")
            .agg(*latest_edits)
            .join(self.entries, "word", "left")
            .select("word", "edited_at", "polarity", *flags)
        )


def _polarity() -> Column:
    """Return a word's polarity. Stop (0) overrides positive (1), which overrides negative (-1)."""
    return (
        F.when(F.col("is_stop"), 0)
        .when(F.col("is_positive"), 1)
        .when(F.col("is_negative"), -1)
        .otherwise(0)
    )


def _with_net_score(counts: DataFrame) -> DataFrame:
    score = F.col("n_positive") - F.col("n_negative")
    return counts.withColumn("score", score).drop("n_positive", "n_negative")


def _with_sentiment_label(scored: DataFrame) -> DataFrame:
    return scored.withColumn("sentiment", score_to_label(F.col("score"))).drop("score")
