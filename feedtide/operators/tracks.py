"""Keyword subscriptions. A post matches a track if any of its tokens is one of the track's terms.

Matching is case-insensitive but otherwise exact: ``abc`` matches neither ``#abc`` nor ``abc,``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedtide.functions.text import tokenize_for_tracking, split_on_whitespace
from feedtide.operators.frames import evaluated_once
from feedtide.operators.joins import is_small, salted_join
from feedtide.operators.word_set import WordSet
from feedtide.storage import checkpointed


class Track:
    """A single subscription from a table of ``track_name`` and ``term``."""

    def __init__(self, track_terms: DataFrame, name: str):
        terms = _normalize_terms(track_terms).filter(F.col("track_name") == name)
        self._terms = WordSet(terms.select("term"))

    def matching(self, posts: DataFrame) -> DataFrame:
        """Return the posts that match this track."""
        return self._with_found(posts).filter(F.size("found") > 0).drop("found")

    def blanking_others(self, posts: DataFrame) -> DataFrame:
        """Return all posts, setting ``text`` to null for those that do not match.

        Windowed jobs still need the unmatched posts to advance event time.
        """
        masked_text = F.when(F.size("found") > 0, F.col("text"))
        return evaluated_once(self._with_found(posts), text=masked_text).drop("found")

    def _with_found(self, posts: DataFrame) -> DataFrame:
        """Add matched terms as ``found``. A substring prefilter avoids tokenizing most posts."""
        lower_text = F.col("lowered")
        tokens = split_on_whitespace(
            F.when(self._terms.may_occur_in(lower_text), lower_text)
        )
        posts = evaluated_once(posts, lowered=F.lower("text"))
        return self._terms.listed(posts, tokens, "found").drop("lowered")


class Tracks:
    """All subscriptions in a table of ``track_name`` and ``term``, matched in one pass.

    Call :meth:`find_terms`, then :meth:`route`. The steps are separate so that callers can shuffle
    a post's few matched terms instead of its full text.
    """

    def __init__(self, track_terms: DataFrame):
        self.terms = checkpointed(_normalize_terms(track_terms).distinct())
        self._any_term = WordSet(self.terms.select("term"))
        self._are_few = is_small(self.terms)

    def find_terms(self, posts: DataFrame, text: Column | str = "text") -> DataFrame:
        """Add ``found``: the sorted, distinct tokens of the text that match any track."""
        with_matches = self._any_term.listed(
            posts, tokenize_for_tracking(text), "found"
        )
        return evaluated_once(
            with_matches, found=F.sort_array(F.array_distinct("found"))
        )

    def route(self, df: DataFrame) -> DataFrame:
        """Expand ``found`` into one row per matching track, with ``track_name`` and ``terms``."""
        routed = self._route_in_place(df) if self._are_few else self._join(df)
        return routed.drop("found")

    def _route_in_place(self, df: DataFrame) -> DataFrame:
        """Route with broadcast joins to avoid a shuffle, keeping a row's first match per track."""
        terms_by_track = self.terms.groupBy("track_name").agg(
            F.collect_set("term").alias("followed")
        )
        return (
            df.withColumn("term", F.explode("found"))
            .join(F.broadcast(self.terms), "term")
            .join(F.broadcast(terms_by_track), "track_name")
            .withColumn("terms", F.array_intersect("found", "followed"))
            .filter(F.col("term") == F.array_min("terms"))
            .drop("term", "followed")
        )

    def _join(self, df: DataFrame) -> DataFrame:
        """Resolve tracks per distinct ``found``, then join back. Scales to any number of terms."""
        df = df.filter(F.size("found") > 0)
        matched_terms = (
            df.select("found").distinct().withColumn("term", F.explode("found"))
        )
        tracks = (
            salted_join(matched_terms, self.terms, ["term"])
            .groupBy("found", "track_name")
            .agg(F.sort_array(F.collect_set("term")).alias("terms"))
        )
        return salted_join(df, tracks, ["found"])


def _normalize_terms(track_terms: DataFrame) -> DataFrame:
    """Lowercase the terms and drop null or empty ones, which never match."""
    normalized = track_terms.select("track_name", F.lower("term").alias("term"))
    return normalized.filter(F.col("term") != "")
